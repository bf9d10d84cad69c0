"""Which users moved a metric: every alert broken down by the attributes of its log rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.expressions import count_action, floor_time, safe_ratio
from feedlens.functions.joins import join_small
from feedlens.operators.metrics import melt_metrics
from feedlens.operators.timeseries import detect_anomalies
from feedlens.plans.alerts import metric_series
from feedlens.session import materialize

DIMENSIONS = ("os", "gender", "age", "country", "city", "source")


def _segment_values(log: DataFrame, buckets: DataFrame, counts: dict, users: str, dimensions, every_seconds: int) -> DataFrame:
    """Distinct users and ``counts`` per bucket, dimension and segment, for the given ``buckets`` alone."""
    rows = join_small(log.withColumn("bucket", floor_time("time", every_seconds)), buckets, "bucket", "left_semi")
    # Events are summed per user before each is counted under its six segments.
    per_user = materialize(rows.groupBy("bucket", "user_id", *dimensions).agg(*[c.alias(n) for n, c in counts.items()]), "alert-users")
    sums = [F.sum(n).alias(n) for n in counts]

    def segments(dimension: str) -> DataFrame:
        # Grouping needs a key for the missing value that no text can equal.
        key = F.coalesce(F.concat(F.lit("="), F.col(dimension).cast("string")), F.lit(""))
        members = per_user.groupBy("bucket", key.alias("key"), "user_id").agg(*sums)
        found = members.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias(users), *sums)
        return found.withColumn("dimension", F.lit(dimension))

    # One dimension at a time: a task that grouped all six would hold every user six times.
    return reduce(DataFrame.unionByName, map(segments, dimensions))


def alert_drivers(
    feed: DataFrame, messages: DataFrame, a: float = 3.0, n: int = 5, every_seconds: int = 900, dimensions=DIMENSIONS
) -> DataFrame:
    """Every past alert, per segment: the metric in its bucket and the one before, and the segment's share of the change.

    Segments without rows in either bucket are left out. ``contribution`` is null for
    CTR, whose segments do not add up, and where the whole metric did not move.
    """
    series = metric_series(feed, messages, every_seconds)
    in_order = Window.partitionBy("metric").orderBy("ts")
    judged = detect_anomalies(series, a, n).withColumns(
        {"before": F.lag("ts").over(in_order), "change": F.col("value") - F.lag("value").over(in_order)}
    )
    alerts = materialize(judged.where("is_alert").select("ts", "metric", "before", "change"), "judged-alerts")
    sides = F.array(*[F.struct(F.lit(now).alias("now"), F.col(c).alias("bucket")) for now, c in ((True, "ts"), (False, "before"))])
    sides = alerts.select("ts", "metric", "change", F.explode(sides).alias("side")).select("ts", "metric", "change", "side.*")
    buckets = sides.select("bucket").distinct()

    seen = _segment_values(
        feed, buckets, {"likes": count_action("like"), "views": count_action("view")}, "users_feed", dimensions, every_seconds
    ).withColumn("ctr", safe_ratio("likes", "views"))
    sent = _segment_values(messages, buckets, {"messages_sent": F.count("receiver_id")}, "users_msg", dimensions, every_seconds)
    ids = ["bucket", "dimension", "key"]
    values = melt_metrics(seen, ids, ["users_feed", "likes", "views", "ctr"]).unionByName(
        melt_metrics(sent, ids, ["users_msg", "messages_sent"])
    )

    def side(now: bool):
        value = F.max(F.when(F.col("now") == now, F.col("value")))
        return F.when(F.col("metric") == "ctr", value).otherwise(F.coalesce(value, F.lit(0.0)))

    found = join_small(values, sides, ["bucket", "metric"]).groupBy("ts", "metric", "change", "dimension", "key").agg(
        side(True).alias("value"), side(False).alias("previous")
    )
    moved = F.col("value") - F.col("previous")
    return found.select(
        "ts", "metric", "dimension", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).alias("segment"),
        "value", "previous", (1 - safe_ratio("value", "previous")).alias("diff"),
        F.when(F.col("metric") != "ctr", safe_ratio(moved, F.col("change"))).alias("contribution"),
    )
