"""Sinks: the partitioned cube table, the report CSV and the notification outbox.

Tables are Parquet folders partitioned by ``event_date`` (cube, logs), so a
day is replaced by overwriting its partition and readers prune partitions
by date. Writes are idempotent: a rerun replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import CUBE_SCHEMA, OUTBOX_SCHEMA
from feedlens.session import materialize, table_exists


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ensure_cube_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> bool:
    """Create the nine-column cube table at ``path`` if it is absent.

    ``initial`` (for example the cube as stored so far) seeds a new table;
    its rows are kept exactly, repeated rows included. Returns True when the
    table was created by this call.
    """
    if table_exists(spark, path):
        return False
    seed = initial if initial is not None else spark.createDataFrame([], CUBE_SCHEMA)
    _conform(seed, CUBE_SCHEMA).write.mode("overwrite").partitionBy("event_date").parquet(path)
    return True


def read_cube_table(spark: SparkSession, path: str) -> DataFrame:
    return _conform(spark.read.schema(CUBE_SCHEMA).parquet(path), CUBE_SCHEMA)


def write_cube(rows: DataFrame, path: str, days: list[dt.date] | None = None, append: bool = False) -> None:
    """Replace whole days of the cube table with ``rows``; other days stay untouched.

    Every day present in ``rows`` is replaced, and with ``days`` given each of those,
    even when ``rows`` has nothing for it (it is emptied then). New rows are written
    beside the old ones and swapped in once complete, so a write that fails leaves the
    stored days as they were. ``append`` adds the rows and replaces nothing.
    """
    rows = _conform(rows, CUBE_SCHEMA)
    if append:
        rows.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)
        return
    if days is not None:
        rows = materialize(rows.where(F.col("event_date").isin(days)), "cube-days")
    (
        rows.hint("rebalance", "event_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    if days is not None:
        filled = {row["event_date"] for row in rows.select("event_date").distinct().collect()}
        for day in set(days) - filled:
            rows.limit(0).drop("event_date").write.mode("overwrite").parquet(f"{path.rstrip('/')}/event_date={day.isoformat()}")


def export_csv(df: DataFrame, path: str, order_by: str = "date", index_col: str = "idx") -> DataFrame:
    """Write a small report table as one CSV file with a header and a 0-based index.

    The index is the row's position in ``order_by`` order. Null fields are
    written empty. Meant for report-sized tables (a handful of rows), which
    are written by a single task so the result is one file.
    """
    from pyspark.sql import Window

    indexed = df.withColumn(index_col, (F.row_number().over(Window.orderBy(order_by)) - 1).cast("int"))
    indexed = indexed.select(index_col, *[c for c in df.columns])
    (
        indexed.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return indexed


def ensure_outbox(spark: SparkSession, path: str, initial: DataFrame | None = None) -> bool:
    """Create the outbox table at ``path`` if it is absent, seeded with ``initial``."""
    if table_exists(spark, path):
        return False
    seed = initial if initial is not None else spark.createDataFrame([], OUTBOX_SCHEMA)
    _conform(seed, OUTBOX_SCHEMA).write.mode("overwrite").parquet(path)
    return True


def read_outbox_table(spark: SparkSession, path: str) -> DataFrame:
    return _conform(spark.read.schema(OUTBOX_SCHEMA).parquet(path), OUTBOX_SCHEMA)


def write_outbox(messages: DataFrame, path: str) -> DataFrame:
    """Append the messages whose key was never delivered; return what was appended.

    Keys are compared exactly against everything already in the outbox, and
    the candidates are de-duplicated by key, so a replayed run appends
    nothing. The new rows are materialized in the shared checkpoint folder
    before the append, so the anti-join is never re-run against the outbox
    it is changing.
    """
    spark = messages.sparkSession
    messages = _conform(messages, OUTBOX_SCHEMA).dropDuplicates(["message_key"])
    sent = read_outbox_table(spark, path).select("message_key").distinct()
    new = materialize(messages.join(sent, "message_key", "left_anti"), "outbox")
    new.write.mode("append").parquet(path)
    return new
