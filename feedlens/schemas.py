"""Declared schemas of the logs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("exp_group", T.IntegerType()),
    ]
)

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("exp_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("treatment_group", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("note", T.StringType()),
    ]
)

CUBE_COUNTERS = [
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_sent",
    "users_received",
]

CUBE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in CUBE_COUNTERS]
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("message_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The six metrics judged by the anomaly alerts, in report order.
ALERT_METRICS = ["users_feed", "users_msg", "likes", "views", "ctr", "messages_sent"]

# The six daily metrics of the full report, in report order.
DAILY_METRICS = ["dau", "dau_msg", "likes", "views", "ctr", "messages"]


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Describe every declared column that is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems
