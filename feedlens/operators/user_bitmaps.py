"""Exact distinct users that can be merged: bitmaps of user ids per time bucket.

Counts of distinct users do not add up from quarters of an hour to days, bitmaps
do. A log is read once, for the finest buckets, and all longer ones are merged
from these. A bitmap covers 32,768 neighbouring ids in 4 KB at most, so the ids of
one bucket are spread over many rows, and no row grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import count_action, floor_time, safe_ratio
from feedlens.session import materialize


def bucket_bitmaps(log: DataFrame, counts: dict[str, Column], every_seconds: int = 900) -> DataFrame:
    """Per time bucket ``ts`` and range of user ids: the bitmap ``users`` and the ``counts``."""
    # Repeats of a user within a bucket are summed first: a bitmap is made of few rows, not of all events.
    per_user = log.groupBy(floor_time("time", every_seconds).alias("ts"), "user_id").agg(*[c.alias(n) for n, c in counts.items()])
    return per_user.groupBy("ts", F.bitmap_bucket_number("user_id").alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"), *[F.sum(n).alias(n) for n in counts]
    )


def merge_buckets(bitmaps: DataFrame, counts: list[str], every_seconds: int, users: str = "users") -> DataFrame:
    """Distinct users and counts per bucket of ``every_seconds``, a multiple of the bitmaps' own."""
    merged = bitmaps.groupBy(floor_time("ts", every_seconds).alias("ts"), "id_range").agg(
        F.bitmap_or_agg("users").alias("users"), *[F.sum(n).alias(n) for n in counts]
    )
    return merged.groupBy("ts").agg(F.sum(F.bitmap_count("users")).alias(users), *[F.sum(n).alias(n) for n in counts])


def metric_rollups(feed: DataFrame, messages: DataFrame, periods: tuple[int, ...] = (900, 3600, 86_400)) -> DataFrame:
    """The key metrics of both logs per bucket of every period, which are multiples of the first.

    Buckets with rows in one log only have nulls for the other's metrics.
    """
    of_feed = {"likes": count_action("like"), "views": count_action("view")}
    of_messages = {"messages_sent": F.count("receiver_id"), "messages": F.count(F.lit(1))}
    seen = materialize(bucket_bitmaps(feed, of_feed, periods[0]), "feed-bitmaps")
    sent = materialize(bucket_bitmaps(messages, of_messages, periods[0]), "message-bitmaps")

    def rollup(seconds: int) -> DataFrame:
        both = merge_buckets(seen, list(of_feed), seconds, "users_feed").join(
            merge_buckets(sent, list(of_messages), seconds, "users_msg"), "ts", "full"
        )
        return both.select(
            F.lit(seconds).alias("every_seconds"), "ts", "users_feed", "likes", "views",
            safe_ratio("likes", "views").alias("ctr"), "users_msg", "messages_sent", "messages",
        )

    return reduce(DataFrame.unionByName, map(rollup, periods))
