"""Ingestion of raw logs: schema check, validation with quarantine, and a
typed log table partitioned by event date.

Validation is a column expression: the first failed check names the
reason, in a fixed order. Valid rows are written unchanged plus their UTC
``event_date``; repeated rows stay repeated, because the logs have no event
id and every job counts each row. A rerun overwrites what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.expressions import utc_date
from feedlens.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, schema_mismatches

FEED_ACTIONS = ("view", "like")


def feed_rejection(action: str = "action") -> Column:
    """Reason a feed row is invalid (null when valid): user_id, time, then action."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("user_id is null"))
        .when(F.col("time").isNull(), F.lit("time is null"))
        .when(F.col(action).isNull(), F.lit("action is null"))
        .when(~F.col(action).isin(*FEED_ACTIONS), F.lit("action is not 'view' or 'like'"))
    )


def message_rejection() -> Column:
    """Reason a message row is invalid (null when valid): user_id, then time."""
    return F.when(F.col("user_id").isNull(), F.lit("user_id is null")).when(
        F.col("time").isNull(), F.lit("time is null")
    )


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Fail unless every declared column is present with its declared type."""
    problems = schema_mismatches(df.schema, schema)
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df.select([f.name for f in schema.fields])


def split_valid(df: DataFrame, rejection: Column) -> tuple[DataFrame, DataFrame]:
    """(valid rows with event_date, invalid rows with a reason)."""
    tagged = df.withColumn("_reason", rejection)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason").withColumn("event_date", utc_date("time"))
    invalid = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, invalid


def ingest(df: DataFrame, schema: T.StructType, rejection: Column, target: str, quarantine: str, what: str) -> DataFrame:
    """Check, split and write a raw log; returns the written valid table."""
    raw = check_schema(df, schema, what)
    valid, invalid = split_valid(raw, rejection)
    # Few files per day: rows meet by date, and large days are split again.
    valid.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(target)
    invalid.write.mode("overwrite").parquet(quarantine)
    spark = df.sparkSession
    written = T.StructType(schema.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(written).parquet(target)


def ingest_feed_actions(df: DataFrame, target: str, quarantine: str) -> DataFrame:
    return ingest(df, FEED_SCHEMA, feed_rejection(), target, quarantine, "feed_actions")


def ingest_message_actions(df: DataFrame, target: str, quarantine: str) -> DataFrame:
    return ingest(df, MESSAGE_SCHEMA, message_rejection(), target, quarantine, "message_actions")
