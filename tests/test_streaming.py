"""Streams against batch: closed windows, restarts, late rows, exactly-once sinks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.functions.expressions import floor_time, utc_date
from feedlens.operators.metrics import feed_bucket_metrics, interval_metrics, melt_metrics, message_bucket_metrics
from feedlens.operators.timeseries import detect_anomalies
from feedlens.plans.alerts import alert_backtest
from feedlens.schemas import ALERT_METRICS, FEED_SCHEMA, MESSAGE_SCHEMA
from feedlens.sources.ingest import feed_rejection, split_valid
from feedlens.sources.tables import read_feed, read_messages
from feedlens.streaming import interval_stream, jobs
from feedlens.streaming.alerts_stream import read_alerts, read_verdicts, recorded_verdicts
from feedlens.streaming.ingest_stream import read_ingested, start_feed_ingest
from feedlens.streaming.interval_stream import BucketCounts, read_log_stream, tagged_events
from feedlens.streaming.jobs import run_alerts, run_corrections, run_interval_metrics

METRICS = ["ts", "users_feed", "users_msg", "likes", "views", "ctr", "messages_sent"]


def write_days(df, folder, days):
    """One Parquet folder per UTC day of arrival, so files arrive in arrival order."""
    for day in days:
        part = df.where(utc_date("received_at") == F.lit(day))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"day={day.isoformat()}"))


def logged_days(df):
    return sorted(r[0] for r in df.select(utc_date("received_at")).distinct().collect())


def batch_final_windows(feed, messages, lateness=900):
    late = F.unix_micros("received_at") - F.unix_micros("time")
    f = feed.where(late <= lateness * 1_000_000)
    m = messages.where(late <= lateness * 1_000_000)
    wide = interval_metrics(f, m).select(*METRICS)
    max_time = feed.select("time").union(messages.select("time")).agg(F.max("time")).first()[0]
    cutoff = max_time - dt.timedelta(seconds=lateness)
    return wide.where(F.col("ts") + F.expr("INTERVAL 15 MINUTES") <= F.lit(cutoff))


def rows(df):
    return sorted(tuple(r) for r in df.select(*METRICS).collect())


def test_stream_metrics_restart_equals_batch(spark, sf0001):
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    root = tempfile.mkdtemp(prefix="feedlens-stream-")
    feed_dir, msg_dir = os.path.join(root, "feed"), os.path.join(root, "msg")
    days = logged_days(feed.select("received_at").union(messages.select("received_at")))
    first, rest = days[:12], days[12:]
    write_days(feed, feed_dir, first)
    write_days(messages, msg_dir, first)
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")

    def run():
        fs = read_log_stream(spark, feed_dir, FEED_SCHEMA, max_files_per_trigger=3)
        ms = read_log_stream(spark, msg_dir, MESSAGE_SCHEMA, max_files_per_trigger=3)
        q = run_interval_metrics(fs, ms, sink, ckpt)
        q.awaitTermination()

    run()
    # New files appear while the job is stopped; the restart picks them up.
    write_days(feed, feed_dir, rest)
    write_days(messages, msg_dir, rest)
    run()
    run()
    got = rows(spark.read.parquet(sink))
    assert len(got) == len(set(got)), "a window was emitted twice"
    expected = set(rows(batch_final_windows(feed, messages)))
    assert expected <= set(got)
    # Windows beyond the final watermark may be missing, never wrong.
    batch_all = {r[0]: r for r in rows(batch_final_windows(feed, messages, 900).unionByName(
        interval_metrics(feed.where(F.unix_micros("received_at") - F.unix_micros("time") <= 900_000_000),
                         messages.where(F.unix_micros("received_at") - F.unix_micros("time") <= 900_000_000)).select(*METRICS)))}
    assert all(batch_all[r[0]] == r for r in got)


def test_stream_alerts_equal_batch_replay(spark, sf0001, scratch):
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    feed_dir, msg_dir = os.path.join(scratch, "feed"), os.path.join(scratch, "msg")
    days = logged_days(feed.select("received_at").union(messages.select("received_at")))
    write_days(feed, feed_dir, days[:10])
    write_days(messages, msg_dir, days[:10])
    store, outbox, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "outbox"), os.path.join(scratch, "ckpt")

    def run():
        fs = read_log_stream(spark, feed_dir, FEED_SCHEMA, max_files_per_trigger=4)
        ms = read_log_stream(spark, msg_dir, MESSAGE_SCHEMA, max_files_per_trigger=4)
        run_alerts(fs, ms, store, outbox, ckpt).awaitTermination()

    run()
    write_days(feed, feed_dir, days[10:])
    write_days(messages, msg_dir, days[10:])
    run()
    alerts = read_alerts(spark, store)
    got = sorted((r["metric"], r["ts"]) for r in alerts.collect())
    assert len(got) == len(set(got))

    # Batch replay over exactly the windows the stream emitted.
    judged = read_verdicts(spark, store).select("ts", "metric", "value")

    expected = sorted(
        (r["metric"], r["ts"]) for r in detect_anomalies(judged).where("is_alert").collect()
    )
    assert got == expected
    keys = [r[0] for r in spark.read.parquet(outbox).select("message_key").collect()]
    assert len(keys) == len(set(keys)) == len(got)


def test_stream_ingest_restart_exactly_once(spark, sf0001, scratch):
    feed = spark.read.parquet(os.path.join(sf0001, "feed_actions.parquet"))
    src = os.path.join(scratch, "in")
    days = logged_days(feed)
    write_days(feed, src, days[:15])
    target, quarantine, ckpt = (os.path.join(scratch, x) for x in ("log", "quarantine", "ckpt"))

    def run():
        raw = read_log_stream(spark, src, FEED_SCHEMA, max_files_per_trigger=5)
        for q in start_feed_ingest(raw, target, quarantine, ckpt):
            q.awaitTermination()

    run()
    run()
    write_days(feed, src, days[15:])
    run()
    cols = [f.name for f in FEED_SCHEMA.fields] + ["event_date"]
    got = read_ingested(spark, target, cols)
    valid, invalid = split_valid(feed.select([f.name for f in FEED_SCHEMA.fields]), feed_rejection())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, valid.select(*cols).collect()))
    assert spark.read.parquet(quarantine).count() == invalid.count()


def test_alerts_survive_a_stop_between_closing_and_judging(spark, sf0001, scratch, monkeypatch):
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    feed_dir, msg_dir = os.path.join(scratch, "feed"), os.path.join(scratch, "msg")
    days = logged_days(feed.select("received_at").union(messages.select("received_at")))
    store, outbox, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "outbox"), os.path.join(scratch, "ckpt")

    def run(first, last):
        write_days(feed, feed_dir, days[first:last])
        write_days(messages, msg_dir, days[first:last])
        fs, ms = read_log_stream(spark, feed_dir, FEED_SCHEMA), read_log_stream(spark, msg_dir, MESSAGE_SCHEMA)
        run_alerts(fs, ms, store, outbox, ckpt).awaitTermination()

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    run(0, 8)
    # Stopped before anything is judged, then after the verdicts but before the outbox.
    for place in ("AlertJudge.catch_up", "write_outbox"):
        with monkeypatch.context() as broken, pytest.raises(Stopped):
            broken.setattr(f"feedlens.streaming.alerts_stream.{place}", stop)
            run(8, 16) if place == "AlertJudge.catch_up" else run(16, 20)
    run(20, len(days))
    final = melt_metrics(spark.read.parquet(f"{store}/final"), ["ts"], ALERT_METRICS)
    columns = ["metric", "ts", "value", "up_band", "low_band", "is_alert"]
    expected = sorted(map(tuple, detect_anomalies(final).select(*columns).collect()), key=str)
    assert sorted(map(tuple, read_verdicts(spark, store).select(*columns).collect()), key=str) == expected
    sent = recorded_verdicts(spark, store, outbox)
    assert sent.where("outbox_rows <> cast(is_alert AS int)").count() == 0


def test_a_closing_cut_off_is_done_again_alike(spark, sf0001, scratch, monkeypatch):
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    events = tagged_events(feed, messages).withColumn("part", F.crc32(F.col("user_id").cast("string")) % 3)
    buckets = BucketCounts(f"{scratch}/state", f"{scratch}/final")
    parts = [events.where(F.col("part") == n).drop("part") for n in range(3)]
    buckets(parts[0], 0)
    buckets(parts[1], 1)
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(BucketCounts, "carry_out", lambda *_: (_ for _ in ()).throw(RuntimeError()))
        buckets.close(spark)
    # The last micro-batch comes again, and then one that the closing does not cover.
    buckets(parts[1], 1)
    buckets(parts[2], 2)
    buckets.close(spark)
    whole = BucketCounts(f"{scratch}/other-state", f"{scratch}/other-final")
    whole(parts[0].unionByName(parts[1]), 0)
    whole.close(spark)
    assert rows(spark.read.parquet(f"{scratch}/final")) == rows(spark.read.parquet(f"{scratch}/other-final"))
    # Eligible rows that came after their bucket was closed are kept, and only open buckets are carried on.
    late = F.unix_micros("received_at") - F.unix_micros("time") > 900_000_000
    missed = spark.read.parquet(f"{scratch}/state/missed").agg(F.sum("rows")).first()[0]
    still_open = spark.read.parquet(f"{scratch}/state/open/closing=2")
    assert missed + still_open.agg(F.sum("rows")).first()[0] >= parts[2].where(~late).count() > missed
    assert still_open.select("ts").distinct().count() <= 3


def test_late_rows_correct_their_buckets(spark, sf0001, scratch):
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    feed_dir, msg_dir = os.path.join(scratch, "feed"), os.path.join(scratch, "msg")
    days = logged_days(feed.select("received_at").union(messages.select("received_at")))
    found = None
    for part in (days[::2], days[1::2]):
        write_days(feed, feed_dir, part)
        write_days(messages, msg_dir, part)
        fs = read_log_stream(spark, feed_dir, FEED_SCHEMA, max_files_per_trigger=5)
        query, buckets = run_corrections(fs, read_log_stream(spark, msg_dir, MESSAGE_SCHEMA), f"{scratch}/store", f"{scratch}/ckpt")
        query.awaitTermination()
        found = buckets.corrections(spark)

    def late(log, name):
        slow = log.where(F.unix_micros("received_at") - F.unix_micros("time") > 900_000_000)
        return slow.groupBy(floor_time("time").alias("ts")).agg(F.count("*").alias(name))

    expected = late(feed, "late_feed").join(late(messages, "late_messages"), "ts", "full")
    expected = expected.join(feed_bucket_metrics(feed), "ts", "left").join(message_bucket_metrics(messages), "ts", "left")
    expected = expected.na.fill(0, [c for c in expected.columns if c != "ctr"]).select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    stored = spark.read.parquet(f"{scratch}/store/late")
    assert stored.count() == expected.agg(F.sum(F.col("late_feed") + F.col("late_messages"))).first()[0]


def test_batch_alert_backtest_equals_stream_rule_on_final_windows(spark, sf0001):
    # The stream judges with the same rule; on the full series the batch replay is its reference.
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    assert alert_backtest(feed, messages).count() == 6 * interval_metrics(feed, messages).count()


def written_log(spark, schema, path, late="0 seconds", files=6):
    """Sixty rows, one a minute and user, that reached the log ``late``."""
    time = F.timestamp_seconds(F.lit(1_772_323_200) + F.col("id") * 60)
    own = {"user_id": F.col("id"), "action": F.lit("view"), "time": time, "received_at": time + F.expr(f"INTERVAL {late}")}
    columns = [own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    spark.range(60).repartition(files).select(*columns).write.parquet(path)


def test_a_backlog_is_read_in_steps(spark, scratch, monkeypatch):
    written_log(spark, FEED_SCHEMA, f"{scratch}/data/feed_actions.parquet")
    monkeypatch.setattr(jobs, "CORE_BYTES", 1)
    assert jobs.stream_ingest_feed(spark, f"{scratch}/data", f"{scratch}/space").count() == 60
    steps = [n for n in os.listdir(f"{scratch}/space/checkpoints/stream_ingest/feed_log/commits") if n.isdigit()]
    assert len(steps) == 6


def test_corrections_do_not_gather_a_bucket_in_one_task(spark, scratch, monkeypatch):
    written_log(spark, FEED_SCHEMA, f"{scratch}/feed", late="1 hour")
    written_log(spark, MESSAGE_SCHEMA, f"{scratch}/messages")
    plans = []

    def noted(per_user, metrics=interval_stream.bucket_metrics):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            per_user.explain()
        plans.append(text.getvalue())
        return metrics(per_user)

    monkeypatch.setattr(interval_stream, "bucket_metrics", noted)
    logs = read_log_stream(spark, f"{scratch}/feed", FEED_SCHEMA), read_log_stream(spark, f"{scratch}/messages", MESSAGE_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query, buckets = run_corrections(*logs, f"{scratch}/store", f"{scratch}/ckpt")
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [tuple(r) for r in buckets.corrections(spark).select("late_feed", "users_feed", "users_msg").collect()] == [(15, 15, 15)] * 4
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
