"""Jobs that keep tables between runs, and streams whose files arrive in any order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlens.operators.distributions import histogram
from feedlens.plans import jobs
from feedlens.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlens.sources.sinks import ensure_outbox, read_cube_table
from feedlens.sources.tables import read_feed, read_messages
from feedlens.streaming.interval_stream import read_log_stream
from feedlens.streaming.jobs import run_interval_metrics
from tests.test_streaming import batch_final_windows, rows


def test_newest_files_first_lose_no_bucket(spark, sf0001, scratch):
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    for name, log in (("feed", feed), ("msg", messages)):
        for n, (start, end) in enumerate(((22, 32), (15, 22), (8, 15), (1, 8))):
            day = F.dayofmonth("time")
            part = log.where((day >= start) & (day < end)).coalesce(1)
            part.write.parquet(os.path.join(scratch, name, f"part={n}"))
            # The last file bears an old date, as one restored from an archive does.
            stamp = dt.datetime(2026, 4, 1).timestamp() + n - (n == 3) * 30 * 86400
            for file in os.scandir(os.path.join(scratch, name, f"part={n}")):
                os.utime(file.path, (stamp, stamp))
    sink = os.path.join(scratch, "sink")
    fs = read_log_stream(spark, os.path.join(scratch, "feed"), FEED_SCHEMA, max_files_per_trigger=1)
    ms = read_log_stream(spark, os.path.join(scratch, "msg"), MESSAGE_SCHEMA, max_files_per_trigger=1)
    run_interval_metrics(fs, ms, sink, os.path.join(scratch, "ckpt")).awaitTermination()
    assert rows(spark.read.parquet(sink)) == rows(batch_final_windows(feed, messages))


def test_second_outbox_merge_sends_nothing(spark, sf0001, scratch):
    ensure_outbox(spark, os.path.join(scratch, "sent_notifications"))  # a chat without any message yet
    assert jobs.notification_outbox_merge(spark, sf0001, folder=scratch).count() > 0
    assert jobs.notification_outbox_merge(spark, sf0001, folder=scratch).count() == 0


def test_two_days_meet_in_one_cube_table(spark, sf0001, scratch):
    for day in (27, 28):
        jobs.daily_cube_etl(spark, sf0001, as_of=dt.date(2026, 3, day), folder=scratch)
    table = read_cube_table(spark, os.path.join(scratch, "activity_cube"))
    days = {r[0].day for r in table.where("event_date >= '2026-03-26'").select("event_date").distinct().collect()}
    assert days == {26, 27}


def test_histogram_puts_a_value_on_an_edge_into_its_own_bin(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.58), (1, 1.0)], "exp_group int, x double")
    assert [r["bin"] for r in histogram(df, "x", 50).where("count > 0").orderBy("bin").collect()] == [0, 29, 49]


def test_habits_of_readers_by_messages_written(spark, scratch):
    at = dt.datetime(2026, 3, 1, 12)
    feed = [(1, "view"), (1, "view"), (1, "like"), (2, "view"), (3, "like")]
    base = {f.name: None for f in FEED_SCHEMA.fields} | {"time": at, "received_at": at, "post_id": 1}
    acts = [tuple((base | {"user_id": u, "action": a})[f.name] for f in FEED_SCHEMA.fields) for u, a in feed]
    spark.createDataFrame(acts, FEED_SCHEMA).write.parquet(os.path.join(scratch, "feed_actions.parquet"))
    base = {f.name: None for f in MESSAGE_SCHEMA.fields} | {"time": at, "received_at": at}
    sent = [tuple((base | {"user_id": u})[f.name] for f in MESSAGE_SCHEMA.fields) for u in [1] * 10 + [2]]
    spark.createDataFrame(sent, MESSAGE_SCHEMA).write.parquet(os.path.join(scratch, "message_actions.parquet"))
    got = {r["habit"]: tuple(r)[1:] for r in jobs.sql_over_logs(spark, scratch).collect()}
    assert got == {"chatty": (1, 2, 0.5), "occasional": (1, 1, 0.0), "silent": (1, 0, None)}
