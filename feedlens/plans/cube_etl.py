"""The daily cube ETL: yesterday's counters by OS, gender and age, written into
the cube table, and the backfill that recomputes every logged day.

Days are replaced whole, so reruns leave exactly one copy of a day and
other stored days are never touched. Profiles always come from message
rows of all days. The daily job keeps them in a table, which every run extends
by the messages received since the one before, whatever day they are from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.expressions import as_date, utc_date
from feedlens.functions.joins import join_small
from feedlens.operators.cube import CUBE_COUNTERS, daily_cube_rows, user_profiles
from feedlens.operators.filters import between_dates
from feedlens.session import complete_parts, materialize
from feedlens.sources.sinks import ensure_cube_table, read_cube_table, write_cube


def extend_profiles(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """The distinct sender profiles of all messages, kept in the table at ``path``.

    Reads only messages received since the last call (all of them in the first one)
    and adds the profiles they bring, each once. Returns the whole table.
    """
    table, progress = f"{path.rstrip('/')}/profiles", f"{path.rstrip('/')}/received_until"
    parts = complete_parts(spark, progress)
    known, fresh = None, messages
    if parts:
        known = spark.read.parquet(*[f"{table}/part={n}" for n in parts])
        until = spark.read.parquet(f"{progress}/part={parts[-1]}").first()["until"]
        # Messages may share their last moment, so that moment is read again.
        fresh = messages.where(F.col("received_at") >= F.timestamp_micros(F.lit(until)))
    latest = fresh.agg(F.max(F.unix_micros("received_at"))).first()[0]
    if latest is None:
        return known if known is not None else user_profiles(messages)
    number = parts[-1] + 1 if parts else 0
    found = user_profiles(fresh.where(F.col("received_at") <= F.timestamp_micros(F.lit(latest))))
    new = found if known is None else found.subtract(known)
    new.write.mode("overwrite").parquet(f"{table}/part={number}")
    # A part counts once this is written; until then the next run replaces it.
    spark.range(1).select(F.lit(latest).alias("until")).coalesce(1).write.mode("overwrite").parquet(f"{progress}/part={number}")
    return spark.read.parquet(*[f"{table}/part={n}" for n in [*parts, number]])


def cube_for_day(feed: DataFrame, messages: DataFrame, day: dt.date, profiles: DataFrame) -> DataFrame:
    """Cube rows of one day, with the sender ``profiles`` of all days."""
    return daily_cube_rows(between_dates(feed, day, day), between_dates(messages, day, day), profiles)


def daily_cube_etl(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    as_of,
    target: str,
    stored: DataFrame | None = None,
    profiles: str | None = None,
) -> DataFrame:
    """Compute day D = as_of - 1 and replace its rows in the cube table at ``target``.

    A missing table is created first, seeded with ``stored`` (the cube as
    kept so far) when given. ``profiles`` names the folder of the profile table, by
    default one beside the cube table. Returns the day's rows as written.
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    ensure_cube_table(spark, target, stored)
    known = extend_profiles(spark, messages, profiles or f"{target.rstrip('/')}-profiles")
    write_cube(cube_for_day(feed, messages, day, known), target, days=[day])
    return read_cube_table(spark, target).where(F.col("event_date") == F.lit(day))


def cube_backfill_merge(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    target: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Recompute every day with feed or message rows and merge it into the table.

    All of those days are computed in one job (the same per-day rules, with
    the day as a grouping key) and replace their partitions; other stored
    days stay as found, repeated rows included. Returns the whole table.
    """
    ensure_cube_table(spark, target, stored)
    rows = daily_cube_rows(feed, messages, user_profiles(messages))
    write_cube(rows, target)
    return read_cube_table(spark, target)


def logged_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """UTC dates with at least one feed or message row."""
    return feed.select(utc_date("time").alias("event_date")).union(
        messages.select(utc_date("time").alias("event_date"))
    ).distinct()


def cube_missing_days(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    as_of,
    target: str,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Append the logged days before ``as_of`` that the cube table at ``target`` lacks.

    Stored days stay as found. Returns the appended rows; none when no day is missing.
    """
    ensure_cube_table(spark, target, stored)
    days = logged_days(feed, messages).where(F.col("event_date") < F.lit(as_date(as_of)))
    have = read_cube_table(spark, target).select("event_date").distinct()
    missing = materialize(days.join(have, "event_date", "left_anti"), "missing-days")
    span = missing.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).first()
    if span["first"] is None:
        return read_cube_table(spark, target).limit(0)

    def on_missing_days(log: DataFrame) -> DataFrame:
        rows = between_dates(log, span["first"], span["last"]).withColumn("_day", utc_date("time"))
        return join_small(rows, missing.withColumnRenamed("event_date", "_day"), "_day", "left_semi").drop("_day")

    rows = daily_cube_rows(on_missing_days(feed), on_missing_days(messages), user_profiles(messages))
    new = materialize(rows, "missing-cube-days")
    write_cube(new, target, append=True)
    return new


def cube_audit(feed: DataFrame, messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per logged day, how the stored cube differs from the one the logs give.

    ``expected`` slices split into ``correct``, ``stale`` (a stored copy has another
    counter) and ``missing``; ``unfounded`` slices are stored without cause, and
    ``repeated`` counts the copies beyond the first.
    """
    counters = F.struct(*CUBE_COUNTERS)
    slices = ["event_date", "dimension", "dimension_value"]
    wanted = daily_cube_rows(feed, messages, user_profiles(messages)).select(
        *slices, counters.alias("wanted"), F.lit(None).cast(_counter_type()).alias("kept")
    )
    kept = stored.select(*slices, F.lit(None).cast(_counter_type()).alias("wanted"), counters.alias("kept"))
    # Grouping matches a null value with a null value, which an equi-join would not.
    matched = wanted.unionByName(kept).groupBy(*slices).agg(
        F.max("wanted").alias("wanted"), F.count("kept").alias("copies"), F.min("kept").alias("low"), F.max("kept").alias("high")
    )
    due, held = F.col("wanted").isNotNull(), F.col("copies") > 0
    equal = (F.col("low") == F.col("wanted")) & (F.col("high") == F.col("wanted"))
    per_day = matched.groupBy("event_date").agg(
        F.count_if(due).alias("expected"),
        F.count_if(due & held & equal).alias("correct"),
        F.count_if(due & held & ~equal).alias("stale"),
        F.count_if(due & ~held).alias("missing"),
        F.count_if(~due & held).alias("unfounded"),
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("repeated"),
    )
    found = logged_days(feed, messages).where("event_date is not null").join(per_day, "event_date", "left")
    return found.na.fill(0)


def _counter_type() -> str:
    return f"struct<{','.join(f'{c}:bigint' for c in CUBE_COUNTERS)}>"
