"""Connected components of an edge table, by rounds of DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the smallest node of its component.

    Alternates two steps until nothing changes: every node passes the smallest
    node it knows to its larger neighbours, then to its smaller ones. Edges
    never grow in number, a hub's minimum is aggregated before the shuffle, and
    each round is stored, so lost executors cost one round at most. Returns
    ``node`` and ``component``; nodes without an edge do not appear.
    """
    directed = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(directed, "links")
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        passed_up = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = materialize(passed_up.distinct(), "links")
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        passed_down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = passed_down.where("a <> b").unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        after = materialize(down, "links")
        if _same(links, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links = after


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether both link tables hold the same distinct rows, by count and sums of two hashes."""

    def digest(links: DataFrame):
        one, two = F.xxhash64("a", "b"), F.xxhash64("b", "a", F.lit(1))
        wide = "decimal(38,0)"
        return links.agg(F.count("*"), F.sum(one.cast(wide)), F.sum(two.cast(wide))).first()

    return digest(before) == digest(after)
