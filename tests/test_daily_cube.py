"""The daily cube from day to day: stored profiles, and writes that fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.expressions import utc_date
from feedlens.operators.cube import daily_cube_rows, user_profiles
from feedlens.operators.filters import between_dates
from feedlens.plans.cube_etl import daily_cube_etl, extend_profiles
from feedlens.schemas import CUBE_SCHEMA
from feedlens.sources.sinks import ensure_cube_table, read_cube_table, write_cube
from feedlens.sources.tables import read_feed, read_messages


def ordered(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_days_built_from_stored_profiles_equal_days_built_from_all_messages(spark, sf001, scratch):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    for day in (dt.date(2026, 3, 10), dt.date(2026, 3, 11), dt.date(2026, 3, 20)):
        # What the log holds on the morning after, late rows of earlier days included.
        then = messages.where(utc_date("received_at") <= F.lit(day))
        found = daily_cube_etl(spark, feed, then, day + dt.timedelta(days=1), f"{scratch}/cube")
        expected = daily_cube_rows(between_dates(feed, day, day), between_dates(then, day, day), user_profiles(then))
        assert ordered(found) == ordered(expected.select(*found.columns))


def test_profiles_are_extended_by_new_messages_only(spark, sf0001, scratch):
    messages = read_messages(spark, sf0001)
    halves = [messages.where(utc_date("received_at") < F.lit("2026-03-15")), messages]
    for log in [*halves, messages]:
        assert ordered(extend_profiles(spark, log, scratch)) == ordered(user_profiles(log))
    # Read again without the early messages: they are not needed any more.
    late = messages.where(utc_date("received_at") >= F.lit("2026-03-25"))
    assert ordered(extend_profiles(spark, late, scratch)) == ordered(user_profiles(messages))
    assert extend_profiles(spark, messages.limit(0), f"{scratch}/none").count() == 0


def test_a_failed_write_leaves_the_stored_day(spark, scratch):
    day, other = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = spark.createDataFrame([(d, "os", "iOS", *[n] * 6) for n, d in enumerate((day, other))], CUBE_SCHEMA)
    path = f"{scratch}/cube"
    ensure_cube_table(spark, path, rows)
    broken = rows.withColumn("views", F.raise_error(F.lit("made to fail")).cast("long"))
    for days in (None, [day]):
        with pytest.raises(Exception, match="made to fail"):
            write_cube(broken, path, days=days)
        assert ordered(read_cube_table(spark, path)) == ordered(rows)
    write_cube(rows.limit(0), path, days=[day])
    assert [r["event_date"] for r in read_cube_table(spark, path).collect()] == [other]
