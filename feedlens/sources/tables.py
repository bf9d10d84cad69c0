"""Typed reads of the event logs and of the small tables the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.schemas import (
    CUBE_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    OUTBOX_SCHEMA,
    PLAN_SCHEMA,
    schema_mismatches,
)


# Partition column of stored logs: the UTC calendar date of ``time``.
PARTITION_COLUMN = "event_date"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_events(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    fmt: str = "parquet",
    strict: bool = True,
    **options: str,
) -> DataFrame:
    """Load an event log and project it onto its declared schema.

    Columns are selected in declared order and cast to the declared types,
    so later stages can rely on names and types whatever the storage format.
    A date column ``event_date`` (the partition column of ingested logs)
    is kept after them.
    With ``strict`` a missing column or a type that would need a lossy cast
    fails the load instead.
    """
    df = spark.read.format(fmt).options(**options).load(source)
    if strict:
        problems = schema_mismatches(df.schema, schema)
        if problems:
            raise ValueError(f"{source}: " + "; ".join(problems))
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    # A log stored partitioned by its UTC event date (as ingestion writes it)
    # keeps that column, so date filters can also prune whole partitions.
    names = {f.name for f in schema.fields}
    if PARTITION_COLUMN not in names and isinstance(_field_type(df, PARTITION_COLUMN), T.DateType):
        columns.append(F.col(PARTITION_COLUMN))
    return df.select(columns)


def _field_type(df: DataFrame, name: str):
    return df.schema[name].dataType if name in df.schema.fieldNames() else None


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_events(spark, table_path(base_dir, "feed_actions"), FEED_SCHEMA)


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_events(spark, table_path(base_dir, "message_actions"), MESSAGE_SCHEMA)


def read_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_events(spark, table_path(base_dir, "experiment_plans"), PLAN_SCHEMA)


def read_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_events(spark, table_path(base_dir, "activity_cube"), CUBE_SCHEMA)


def read_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_events(spark, table_path(base_dir, "sent_notifications"), OUTBOX_SCHEMA)


def query_events(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run a Spark SQL statement over DataFrames named at call time.

    ``tables`` binds names used as ``{name}`` in the statement; ``args``
    binds ``:name`` parameters. Subqueries in ``FROM`` and joins are plain
    Spark SQL, so Catalyst optimizes the statement as a whole.
    """
    return spark.sql(sql, args=args, **tables)
