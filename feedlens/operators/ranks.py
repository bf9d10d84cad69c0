"""Exact ranks and quantiles without sorting all values in one task.

Values are first collapsed to distinct ones with their counts and cut into
value ranges at approximate quantiles. Every range takes running counts on its
own, and a small table of range totals says how many values lie before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.joins import join_small
from feedlens.session import materialize


def value_ranges(distinct: DataFrame, by: list[str], constant_key: bool = False, ranges: int = 64) -> DataFrame:
    """Add ``range``: which of up to ``ranges`` stretches of its key's values holds ``v``, from 0."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = distinct.groupBy(*by).agg(F.percentile_approx("v", probs, 10_000).alias("_bounds"))
    if constant_key:
        cut = distinct.join(F.broadcast(bounds), by)
    else:
        cut = join_small(distinct, materialize(bounds, "range-bounds"), by)
    below = F.size(F.filter("_bounds", lambda x: x < F.col("v")))
    # A single range has no bounds.
    return cut.withColumn("range", F.when(F.col("_bounds").isNull(), 0).otherwise(below)).drop("_bounds")


def running_counts(distinct: DataFrame, by: list[str], constant_key: bool = False, ranges: int = 64) -> DataFrame:
    """Add ``before``: how many values of the same key are smaller than ``v``.

    ``distinct`` has one row per ``by`` key and value ``v``, seen ``k`` times.
    ``constant_key`` tells that all rows share one key, so that its range
    bounds are a single row.
    """
    return counts_across_ranges(value_ranges(distinct, by, constant_key, ranges), by)


def counts_across_ranges(cut: DataFrame, by: list[str]) -> DataFrame:
    """``running_counts`` of values whose ``range`` is known: larger ranges hold larger values."""
    # Without this, a layout by key alone would satisfy the window, with one task per key.
    cut = cut.repartition(*by, "range")
    earlier = Window.partitionBy(*by, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("_in_range", F.coalesce(F.sum("k").over(earlier), F.lit(0)))
    totals = cut.groupBy(*by, "range").agg(F.sum("k").alias("_total"))
    ranges_before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "range", F.coalesce(F.sum("_total").over(ranges_before), F.lit(0)).alias("_offset"))
    counted = cut.join(offsets, [*by, "range"])
    return counted.withColumn("before", F.col("_offset") + F.col("_in_range")).drop("_offset", "_in_range", "range")


def quantiles(values: DataFrame, probs: dict[str, float]) -> DataFrame:
    """One row with interpolated quantiles of column ``v``: a column for each name in ``probs``.

    ``v`` holds no nulls. Without rows every quantile is null.
    """
    distinct = values.groupBy(F.lit(0).alias("_all"), "v").agg(F.count(F.lit(1)).alias("k"))
    total = distinct.agg(F.sum("k").alias("_n"))
    counted = running_counts(distinct, ["_all"], constant_key=True).crossJoin(F.broadcast(total))

    def value_at(position):
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("k")), F.col("v")))

    ends = []
    for name, p in probs.items():
        position = (F.col("_n") - 1) * F.lit(float(p))
        ends += [
            value_at(F.floor(position)).alias(f"{name}_low"),
            value_at(F.ceil(position)).alias(f"{name}_high"),
            F.max(position - F.floor(position)).alias(f"{name}_part"),
        ]
    found = counted.agg(*ends)
    return found.select(*[
        (F.col(f"{q}_low") + F.col(f"{q}_part") * (F.col(f"{q}_high") - F.col(f"{q}_low"))).alias(q) for q in probs
    ])
