"""The daily activity cube: per-user feed and message counters, labelled with
user attributes, then summed by OS, by gender and by age.

Message activity is labelled with sender profiles, the distinct
``(user_id, gender, age, os)`` of message rows over all history. Users who
never sent have no profile, and a user with several profiles counts once
per profile; ``profiles`` can be passed explicitly for other coverage.
All joins are equi-joins on per-user aggregates, one row per key per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import count_action, utc_date
from feedlens.schemas import CUBE_COUNTERS

ATTRIBUTES = ["gender", "age", "os"]


def user_profiles(messages: DataFrame) -> DataFrame:
    """Distinct sender attribute combinations; null is an ordinary value."""
    return messages.select("user_id", *ATTRIBUTES).distinct()


def user_feed_activity(feed: DataFrame) -> DataFrame:
    """Views and likes per day, user and attribute combination."""
    return (
        feed.withColumn("event_date", utc_date("time"))
        .groupBy("event_date", "user_id", *ATTRIBUTES)
        .agg(count_action("view").alias("views"), count_action("like").alias("likes"))
    )


def sender_stats(messages: DataFrame) -> DataFrame:
    """Per day and sender: messages with a recipient and distinct recipients."""
    return (
        messages.withColumn("event_date", utc_date("time"))
        .groupBy("event_date", "user_id")
        .agg(F.count("receiver_id").alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent"))
    )


def receiver_stats(messages: DataFrame) -> DataFrame:
    """Per day and recipient: messages received and distinct senders."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .withColumn("event_date", utc_date("time"))
        .groupBy("event_date", "receiver_id")
        .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received"))
    )


def user_message_activity(messages: DataFrame) -> DataFrame:
    """Sent and received counters per day and user, keeping one-sided users."""
    return join_message_stats(sender_stats(messages), receiver_stats(messages))


def join_message_stats(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Sender and receiver statistics side by side per day and user, keeping one-sided users."""
    received = received.withColumnRenamed("event_date", "r_date")
    joined = sent.join(
        received,
        (sent["event_date"] == received["r_date"]) & (sent["user_id"] == received["receiver_id"]),
        "full",
    )
    return joined.select(
        F.coalesce("event_date", "r_date").alias("event_date"),
        F.coalesce("user_id", "receiver_id").alias("user_id"),
        "messages_sent",
        "users_sent",
        "messages_received",
        "users_received",
    )


def attach_profiles(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Label each activity row with every profile of its user (inner)."""
    return activity.join(profiles, "user_id", "inner").select(
        "event_date",
        "user_id",
        *ATTRIBUTES,
        "messages_sent",
        "users_sent",
        "messages_received",
        "users_received",
    )


def profiled_message_activity(messages: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    profiles = user_profiles(messages) if profiles is None else profiles
    return attach_profiles(user_message_activity(messages), profiles)


def user_day_activity(feed_activity: DataFrame, message_activity: DataFrame) -> DataFrame:
    """Feed and message counters per day, user and attributes; absent sides are 0.

    Attributes match null to null, so a user with a missing attribute still
    lines up on both sides.
    """
    keys = ["event_date", "user_id", *ATTRIBUTES]
    m = message_activity.select([F.col(k).alias(f"m_{k}") for k in keys] + [
        "messages_received", "messages_sent", "users_sent", "users_received"
    ])
    f = feed_activity.withColumn("_from_feed", F.lit(True))
    cond = (f["event_date"] == m["m_event_date"]) & (f["user_id"] == m["m_user_id"])
    for a in ATTRIBUTES:
        cond = cond & f[a].eqNullSafe(m[f"m_{a}"])
    joined = f.join(m, cond, "full")
    from_feed = F.col("_from_feed").isNotNull()
    keys_out = [F.when(from_feed, f[k]).otherwise(m[f"m_{k}"]).alias(k) for k in keys]
    counters = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in CUBE_COUNTERS]
    return joined.select(*keys_out, *counters)


def dimension_slices(activity: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """The six counters summed by each dimension on its own, per event date.

    One grouping set per dimension: no cross-products and no grand total.
    The grouping id tells a real null value from the other dimensions' rows.
    """
    dimensions = list(dimensions or ["os", "gender", "age"])
    text = activity.select(
        "event_date", *[F.col(d).cast("string").alias(d) for d in dimensions], *CUBE_COUNTERS
    )
    sets = [[F.col("event_date"), F.col(d)] for d in dimensions]
    grouped = text.groupingSets(sets, "event_date", *dimensions).agg(
        *[F.sum(c).cast("long").alias(c) for c in CUBE_COUNTERS],
        *[F.grouping(d).alias(f"_g_{d}") for d in dimensions],
    )
    label = None
    value = None
    for d in dimensions:
        here = F.col(f"_g_{d}") == 0
        label = F.when(here, F.lit(d)) if label is None else label.when(here, F.lit(d))
        value = F.when(here, F.col(d)) if value is None else value.when(here, F.col(d))
    return grouped.select(
        "event_date", label.alias("dimension"), value.alias("dimension_value"), *CUBE_COUNTERS
    )


def stack_slices(slices: list[DataFrame], event_date=None) -> DataFrame:
    """Union of per-dimension slice tables by column name, optionally stamped with a date.

    ``dimension_slices`` gives the same rows in one pass; this stacks slices
    that were computed on their own.
    """
    stacked = slices[0]
    for other in slices[1:]:
        stacked = stacked.unionByName(other)
    if event_date is not None:
        stacked = stacked.withColumn("event_date", F.lit(event_date).cast("date"))
    return stacked


def daily_cube_rows(feed: DataFrame, messages: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Cube rows for every day present in the given (already filtered) logs.

    ``profiles`` should come from all message history; by default they are
    taken from ``messages`` as given.
    """
    activity = user_day_activity(user_feed_activity(feed), profiled_message_activity(messages, profiles))
    return dimension_slices(activity)
