"""Streaming jobs as functions of ``(spark, data_dir)``.

Each job reads the logs of ``data_dir`` as file streams, runs until all
available input is processed (``availableNow``), and returns the table its
sink holds. Checkpoints and sinks live in ``folder``, by default one place per
job in the session's workspace, so a second call resumes from the checkpoint
and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedlens.session import is_folder, table_exists, workspace
from feedlens.sources.tables import read_outbox, table_path
from feedlens.streaming.alerts_stream import AlertJudge, read_alerts
from feedlens.streaming.ingest_stream import read_ingested, start_feed_ingest
from feedlens.streaming.interval_stream import BucketCounts, ClosingQuery, CorrectedCounts, read_log_stream, tagged_events

LATENESS_SECONDS = 900
# Input of one micro-batch for each core, so that a backlog is worked off in steps whose tasks stay small.
CORE_BYTES = 32 << 20
RECIPIENT = "chat:analytics-team"
METRIC_COLUMNS = "ts timestamp, users_feed bigint, users_msg bigint, likes bigint, views bigint, ctr double, messages_sent bigint"

CORRECTION_COLUMNS = (
    "ts timestamp, late_feed bigint, late_messages bigint, users_feed bigint, likes bigint, views bigint, ctr double, "
    "users_msg bigint, messages_sent bigint"
)


def _log_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """The log ``name`` of ``data_dir`` as a file stream.

    A log stored as a folder (plain or partitioned by date) is streamed
    from that folder, so files added to it are picked up; a single file is
    streamed from ``data_dir`` with a file-name filter.
    """
    path = table_path(data_dir, name)
    step = CORE_BYTES * spark.sparkContext.defaultParallelism
    if is_folder(spark, path):
        return read_log_stream(spark, path, schema, max_bytes_per_trigger=step)
    return read_log_stream(spark, data_dir, schema, glob=f"{name}.parquet", max_bytes_per_trigger=step)


def _streams(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = _log_stream(spark, data_dir, "feed_actions", FEED_SCHEMA)
    messages = _log_stream(spark, data_dir, "message_actions", MESSAGE_SCHEMA)
    return feed, messages


def _count(feed: DataFrame, messages: DataFrame, buckets: BucketCounts, checkpoint: str, trigger: dict | None):
    events = tagged_events(feed, messages)
    return (
        events.writeStream.foreachBatch(buckets)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_interval_metrics(feed: DataFrame, messages: DataFrame, sink: str, checkpoint: str, lateness_seconds: int = LATENESS_SECONDS, trigger: dict | None = None) -> ClosingQuery:
    """Start counting buckets; the final ones are appended to the table ``sink`` when the input is read."""
    buckets = BucketCounts(f"{sink.rstrip('/')}-counts", sink, lateness_seconds)
    query = _count(feed, messages, buckets, checkpoint, trigger)
    return ClosingQuery(query, lambda: buckets.close(feed.sparkSession))


def run_alerts(feed: DataFrame, messages: DataFrame, store: str, outbox: str, checkpoint: str,
               seed_outbox: DataFrame | None = None, lateness_seconds: int = LATENESS_SECONDS, trigger: dict | None = None) -> ClosingQuery:
    """Start counting buckets; the final ones are judged when the input is read."""
    final = f"{store.rstrip('/')}/final"
    judge = AlertJudge(store, final, outbox, RECIPIENT, seed_outbox=seed_outbox)
    buckets = BucketCounts(f"{store.rstrip('/')}/counts", final, lateness_seconds)

    def finish() -> None:
        buckets.close(feed.sparkSession)
        judge.catch_up(feed.sparkSession)

    return ClosingQuery(_count(feed, messages, buckets, checkpoint, trigger), finish)


def run_corrections(feed: DataFrame, messages: DataFrame, store: str, checkpoint: str, lateness_seconds: int = LATENESS_SECONDS, trigger: dict | None = None) -> tuple[ClosingQuery, CorrectedCounts]:
    """Start counting buckets and keeping late rows; ``corrections`` of the second value are up to date when the input is read."""
    buckets = CorrectedCounts(store, f"{store.rstrip('/')}/final", lateness_seconds)
    query = _count(feed, messages, buckets, checkpoint, trigger)
    return ClosingQuery(query, lambda: buckets.close(feed.sparkSession)), buckets


def _space(spark: SparkSession, data_dir: str, job: str, folder: str | None) -> str:
    return folder.rstrip("/") if folder else f"{workspace(spark, data_dir)}/{job}"


def stream_interval_metrics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Final 15-minute windows of the six alert metrics, from the logs read as streams."""
    space = _space(spark, data_dir, "stream_interval_metrics", folder)
    sink = f"{space}/stream_interval_metrics"
    query = run_interval_metrics(*_streams(spark, data_dir), sink, f"{space}/checkpoints/stream_interval_metrics")
    query.awaitTermination()
    if not table_exists(spark, sink):
        return spark.createDataFrame([], METRIC_COLUMNS)
    return spark.read.parquet(sink).select(*[c.split()[0] for c in METRIC_COLUMNS.split(", ")])


def stream_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alerts judged once per final window, recorded in tables and the outbox."""
    space = _space(spark, data_dir, "stream_alerts", folder)
    store = f"{space}/stream_alerts"
    query = run_alerts(
        *_streams(spark, data_dir), store, f"{space}/sent_notifications",
        f"{space}/checkpoints/stream_alerts", seed_outbox=read_outbox(spark, data_dir),
    )
    query.awaitTermination()
    return read_alerts(spark, store)


def stream_late_corrections(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Buckets with late rows: how many, and the metrics with them; the buckets emitted before stay as they are."""
    space = _space(spark, data_dir, "stream_late_corrections", folder)
    query, buckets = run_corrections(*_streams(spark, data_dir), f"{space}/late_corrections", f"{space}/checkpoints/late_corrections")
    query.awaitTermination()
    found = buckets.corrections(spark)
    if found is None:
        return spark.createDataFrame([], CORRECTION_COLUMNS)
    return found.select(*[c.split()[0] for c in CORRECTION_COLUMNS.split(", ")])


def stream_ingest_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The typed feed log written by the ingestion stream."""
    space = _space(spark, data_dir, "stream_ingest_feed", folder)
    raw = _log_stream(spark, data_dir, "feed_actions", FEED_SCHEMA)
    target = f"{space}/stream_feed_log"
    queries = start_feed_ingest(raw, target, f"{space}/stream_feed_quarantine", f"{space}/checkpoints/stream_ingest")
    for q in queries:
        q.awaitTermination()
    columns = [f.name for f in FEED_SCHEMA.fields] + ["event_date"]
    if not table_exists(spark, target):
        return spark.createDataFrame([], FEED_SCHEMA).withColumn("event_date", F.lit(None).cast("date"))
    return read_ingested(spark, target, columns)
