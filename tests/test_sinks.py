"""Writes: whole-day replacement in the cube, outbox de-duplication, CSV export, ingestion."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from feedlens.plans import alerts, cube_etl, reports
from feedlens.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlens.sources import ingest, sinks
from feedlens.sources.tables import read_cube, read_feed, read_messages, read_outbox
from feedlens.plans.reference_sql import DAILY_CUBE_ETL, FULL_REPORT_CSV
from tests.compare import assert_same


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_daily_cube_replaces_only_its_day(spark, sf001, scratch):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    stored = read_cube(spark, sf001)
    target = os.path.join(scratch, "cube")
    day = dt.date(2026, 3, 28)
    first = cube_etl.daily_cube_etl(spark, feed, messages, "2026-03-29", target, stored)
    assert_same(first, sf001, DAILY_CUBE_ETL)
    table = sinks.read_cube_table(spark, target)
    others = table.where(F.col("event_date") != F.lit(day))
    assert multiset(others) == multiset(stored.where(F.col("event_date") != F.lit(day)))
    before = multiset(table)
    cube_etl.daily_cube_etl(spark, feed, messages, "2026-03-29", target, stored)
    assert multiset(sinks.read_cube_table(spark, target)) == before


def test_daily_cube_overwrites_a_stale_stored_day(spark, sf001, scratch):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    stored = read_cube(spark, sf001)
    first_logged = stored.agg(F.max("event_date")).first()[0]
    target = os.path.join(scratch, "cube")
    as_of = first_logged + dt.timedelta(days=1)
    out = cube_etl.daily_cube_etl(spark, feed, messages, as_of, target, stored)
    table = sinks.read_cube_table(spark, target).where(F.col("event_date") == F.lit(first_logged))
    assert multiset(table) == multiset(out)
    keys = [(r["dimension"], r["dimension_value"]) for r in table.collect()]
    assert len(keys) == len(set(keys))


def test_backfill_is_order_free_and_rerunnable(spark, sf001, scratch):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    stored = read_cube(spark, sf001)
    target = os.path.join(scratch, "cube")
    merged = multiset(cube_etl.cube_backfill_merge(spark, feed, messages, target, stored))
    assert multiset(cube_etl.cube_backfill_merge(spark, feed, messages, target, stored)) == merged
    # Day by day through the daily job gives the same table.
    other = os.path.join(scratch, "cube_daily")
    days = sorted(r[0] for r in cube_etl.logged_days(feed, messages).collect())
    for day in reversed(days):
        cube_etl.daily_cube_etl(spark, feed, messages, day + dt.timedelta(days=1), other, stored)
    assert multiset(sinks.read_cube_table(spark, other)) == merged


def test_outbox_never_sends_a_key_twice(spark, sf001, scratch):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    outbox = os.path.join(scratch, "outbox")
    existing = read_outbox(spark, sf001)
    sinks.ensure_outbox(spark, outbox, existing)
    now = "2026-03-20T14:31:00+00:00"
    candidates = reports.full_report_message(reports.full_daily_report(feed, messages, "2026-03-29"), "2026-03-29", "chat:x").unionByName(
        alerts.alert_messages(alerts.metric_alerts(feed, messages, now), now, "chat:x")
    )
    sent = sinks.write_outbox(candidates, outbox)
    keys = {r[0] for r in sent.collect()}
    assert keys.isdisjoint({r[0] for r in existing.select("message_key").collect()})
    assert sinks.write_outbox(candidates, outbox).count() == 0
    table = sinks.read_outbox_table(spark, outbox)
    assert table.count() == existing.count() + len(keys)


def test_full_report_csv_file(spark, sf001, scratch):
    feed, messages = read_feed(spark, sf001), read_messages(spark, sf001)
    path = os.path.join(scratch, "csv")
    sinks.export_csv(reports.full_report_table(feed, messages, "2026-03-29"), path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["idx", "date", "dau", "likes", "views", "ctr", "messages", "dau_msg"]
    assert [r[0] for r in lines[1:]] == [str(i) for i in range(len(lines) - 1)]
    from feedlens.plans.jobs import read_report_csv

    assert_same(read_report_csv(spark, path), sf001, FULL_REPORT_CSV)


def test_ingest_splits_input_as_a_multiset(spark, scratch):
    t = dt.datetime(2026, 3, 2, 23, 59, 59, tzinfo=dt.timezone.utc)
    row = (1, 2, "view", t, t, 0, 20, "X", "Y", "iOS", "ads", 1)
    # Made-up rows for the test: a repeat, other spellings and missing keys.
    rows = [row, row, (1, 2, "View", t, t, 0, 20, "X", None, None, "ads", 1), (None, 2, "like", t, t, 0, 20, "X", "Y", "iOS", "ads", 1),
            (3, 2, "like ", None, t, None, None, "X", "Y", "iOS", "ads", 1), (4, 2, None, t, t, 1, 30, "X", "Y", "iOS", "ads", 2)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    out = ingest.ingest_feed_actions(df, os.path.join(scratch, "log"), os.path.join(scratch, "q"))
    assert out.count() == 2
    assert {r["event_date"] for r in out.collect()} == {dt.date(2026, 3, 2)}
    q = spark.read.parquet(os.path.join(scratch, "q"))
    reasons = sorted(r["reason"] for r in q.collect())
    assert reasons == sorted(["action is not 'view' or 'like'", "user_id is null", "time is null", "action is null"])
    again = ingest.ingest_feed_actions(df, os.path.join(scratch, "log"), os.path.join(scratch, "q"))
    assert again.count() == 2


def test_ingest_rejects_a_wrong_schema(spark, scratch):
    import pytest

    bad = spark.createDataFrame([(1, "x")], "user_id bigint, receiver_id string")
    with pytest.raises(ValueError):
        ingest.ingest_message_actions(bad, os.path.join(scratch, "l"), os.path.join(scratch, "q"))
    ok = spark.createDataFrame([], MESSAGE_SCHEMA)
    assert ingest.ingest_message_actions(ok, os.path.join(scratch, "l2"), os.path.join(scratch, "q2")).count() == 0
