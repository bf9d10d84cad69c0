"""Segments of an alert: who counts where, and how they are grouped."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.functions.expressions import count_action
from feedlens.plans.alert_drivers import _segment_values


def test_users_count_once_in_each_of_their_segments(spark, capsys):
    rows = [(1, "iOS", "Rome"), (1, "iOS", "Rome"), (1, "Android", "Rome"), (2, "iOS", None), (None, None, None)]
    log = spark.createDataFrame(rows, "user_id long, os string, city string").select(
        "*", F.lit("like").alias("action"), F.timestamp_seconds(F.lit(1000)).alias("time")
    )
    buckets = spark.range(1).select(F.timestamp_seconds(F.lit(900)).alias("bucket"))
    found = _segment_values(log, buckets, {"likes": count_action("like")}, "users", ["os", "city"], 900)
    assert {tuple(r) for r in found.select("dimension", "key", "users", "likes").collect()} == {
        ("os", "=iOS", 2, 3), ("os", "=Android", 1, 1), ("os", "", 1, 1), ("city", "=Rome", 1, 3), ("city", "", 2, 2),
    }
    # Users are not multiplied by the dimensions before they are grouped.
    found.explain()
    assert "Generate" not in capsys.readouterr().out
