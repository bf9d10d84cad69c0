"""Continuous ingestion of feed files into the typed, date-partitioned feed log.

Two streaming queries share the file source: valid rows go to the log
table partitioned by ``event_date``, invalid rows to the quarantine with a
reason. Both use the Parquet file sink, whose commit log makes each
micro-batch visible exactly once, so a stop and restart from the
checkpoints neither loses nor repeats rows. There is no watermark: late
rows are written like any other, so arrival order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.ingest import feed_rejection, split_valid


def start_feed_ingest(raw_stream: DataFrame, target: str, quarantine: str, checkpoints: str, trigger: dict | None = None):
    """Start the two queries; returns (log query, quarantine query)."""
    valid, invalid = split_valid(raw_stream, feed_rejection())
    trigger = trigger or {"availableNow": True}
    log_query = (
        valid.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{checkpoints.rstrip('/')}/feed_log")
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    quarantine_query = (
        invalid.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoints.rstrip('/')}/feed_quarantine")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return log_query, quarantine_query


def read_ingested(spark, target: str, columns: list[str]) -> DataFrame:
    out = spark.read.parquet(target)
    return out.select(*[c for c in columns if c != "event_date"], F.col("event_date").cast("date"))
