"""Key-metric tables: per time bucket, per day, per experiment arm.

Every metric is aggregated on its own log before logs are joined, so each
join sees one row per key on each side. Distinct user counts are exact;
Spark plans them as a partial aggregate on (key, user_id) first, so a user
with a large share of the rows collapses map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import (
    count_action,
    floor_time,
    hour_minute,
    safe_ratio,
    utc_date,
)
from feedlens.schemas import DAILY_METRICS


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str], how: str) -> DataFrame:
    """Join on ``keys``; the ``null_safe`` ones match null to null."""
    if not null_safe:
        return left.join(right, keys, how)
    r = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"]) if k in null_safe else (left[k] == r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    merged = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if how in ("full", "outer", "right") else left[k] for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*merged, *rest)


def feed_bucket_metrics(feed: DataFrame, every_seconds: int = 900, by: list[str] | None = None) -> DataFrame:
    """Per bucket: distinct feed users, likes, views and CTR."""
    by = list(by or [])
    return (
        feed.withColumn("ts", floor_time("time", every_seconds))
        .groupBy(*by, "ts")
        .agg(
            F.count_distinct("user_id").alias("users_feed"),
            count_action("like").alias("likes"),
            count_action("view").alias("views"),
        )
        .withColumn("ctr", safe_ratio("likes", "views"))
    )


def message_bucket_metrics(messages: DataFrame, every_seconds: int = 900, by: list[str] | None = None) -> DataFrame:
    """Per bucket: distinct senders and messages with a recipient."""
    by = list(by or [])
    return (
        messages.withColumn("ts", floor_time("time", every_seconds))
        .groupBy(*by, "ts")
        .agg(
            F.count_distinct("user_id").alias("users_msg"),
            F.count("receiver_id").alias("messages_sent"),
        )
    )


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date("ts")).withColumn("hm", hour_minute("ts"))


def interval_feed_metrics(feed: DataFrame, every_seconds: int = 900) -> DataFrame:
    """Feed activity per bucket, with the bucket's UTC date and 'HH:mm' label."""
    return _labelled(feed_bucket_metrics(feed, every_seconds)).select(
        "ts", "date", "hm", "users_feed", "likes", "views", "ctr"
    )


def interval_message_metrics(messages: DataFrame, every_seconds: int = 900) -> DataFrame:
    """Messenger activity per bucket, with the bucket's UTC date and 'HH:mm' label."""
    return _labelled(message_bucket_metrics(messages, every_seconds)).select(
        "ts", "date", "hm", "users_msg", "messages_sent"
    )


def interval_metrics(
    feed: DataFrame, messages: DataFrame, every_seconds: int = 900, by: list[str] | None = None
) -> DataFrame:
    """The six alert metrics per bucket, for buckets present in both logs.

    ``by`` splits every series by columns of both logs (for example ``os``);
    null is its own segment.
    """
    by = list(by or [])
    f = feed_bucket_metrics(feed, every_seconds, by)
    m = message_bucket_metrics(messages, every_seconds, by)
    joined = _null_safe_join(f, m, by + ["ts"], by, "inner")
    return _labelled(joined).select(
        *by, "ts", "date", "hm", "users_feed", "users_msg", "likes", "views", "ctr", "messages_sent"
    )


def daily_feed_metrics(feed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per UTC day: distinct users (any action), likes, views and CTR."""
    by = list(by or [])
    return (
        feed.withColumn("date", utc_date("time"))
        .groupBy(*by, "date")
        .agg(
            F.count_distinct("user_id").alias("dau"),
            count_action("like").alias("likes"),
            count_action("view").alias("views"),
        )
        .withColumn("ctr", safe_ratio("likes", "views"))
        .select(*by, "date", "dau", "likes", "views", "ctr")
    )


def daily_message_metrics(messages: DataFrame) -> DataFrame:
    """Per UTC day: all message rows and distinct senders."""
    return (
        messages.withColumn("date", utc_date("time"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("dau_msg"))
    )


def daily_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed and messenger daily metrics side by side, for days in both logs."""
    return daily_feed_metrics(feed).join(daily_message_metrics(messages), "date", "inner").select(
        "date", "dau", "likes", "views", "ctr", "messages", "dau_msg"
    )


def melt_metrics(wide: DataFrame, ids: list[str], metrics: list[str], name: str = "metric") -> DataFrame:
    """One row per id and metric, the value widened to double (nulls kept)."""
    cast = wide.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(ids, metrics, name, "value")


def daily_metrics_long(daily: DataFrame) -> DataFrame:
    return melt_metrics(daily, ["date"], DAILY_METRICS)


def latest_point(long_df: DataFrame, series: list[str], order_col: str = "date") -> DataFrame:
    """The last row of each series, chosen by ``order_col``, not by storage order.

    A max-by aggregate: one partial row per series and task, so a long series
    never lands whole on one task.
    """
    others = [c for c in long_df.columns if c not in series and c != order_col]
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in others])
    latest = long_df.groupBy(*series).agg(F.max_by(packed, F.col(order_col)).alias("_p"))
    return latest.select(*series, F.col("_p._o").alias(order_col), *[F.col(f"_p.{c}").alias(c) for c in others])
