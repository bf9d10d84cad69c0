"""Histogram data: equal-width bin counts, with edges shared by the groups or their own.

Edges are one aggregate row (or one per group), attached to every value by an
equi-join; bins are computed per row and counted with a map-side combine. Empty
bins are produced from the bin numbers, so every group gets every bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.joins import join_small
from feedlens.operators.ranks import quantiles


def _values(df: DataFrame, value: str, group_col: str, shared: bool = True) -> DataFrame:
    """Values ``v`` with their group and ``_k``, the key of the edges that hold for them."""
    v = F.col(value).cast("double")
    key = F.lit(0) if shared else F.col(group_col)
    return df.where(v.isNotNull() & ~F.isnan(v)).select(F.col(group_col), v.alias("v"), key.alias("_k"))


def _histogram(values: DataFrame, edges: DataFrame, group_col: str, shared: bool = True) -> DataFrame:
    """Counts per group and bin; ``edges`` has one row per ``_k``: lo, hi, bins."""
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    # A rounded quotient can miss its bin by one, so it is held against the bin's own edges.
    near = F.floor((F.col("v") - F.col("lo")) / width)
    above = (F.col("v") >= F.col("lo") + (near + 1) * width).cast("int")
    below = (F.col("v") < F.col("lo") + near * width).cast("int")
    placed = values.join(F.broadcast(edges), "_k") if shared else join_small(values, edges, "_k")
    binned = placed.select(
        group_col,
        F.when(F.col("hi") > F.col("lo"), F.least(near + above - below, F.col("bins") - 1))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("count"))
    groups = values.select(group_col, "_k").distinct().join(edges, "_k")
    grid = groups.select(
        group_col, "lo", "hi", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")
    )
    return grid.join(counts, [group_col, "bin"], "left").select(
        group_col,
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def histogram(
    df: DataFrame, value: str, bins: int = 50, group_col: str = "exp_group", shared_edges: bool = True
) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] of all groups, or of each group by itself.

    Bin k covers [lo + k w, lo + (k + 1) w); the last bin also holds the
    maximum. With min equal to max there is one bin holding every value.
    """
    values = _values(df, value, group_col, shared_edges)
    edges = values.groupBy("_k").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "bins", F.when(F.col("hi") > F.col("lo"), F.lit(int(bins))).otherwise(F.lit(1))
    )
    return _histogram(values, edges, group_col, shared_edges)


def histogram_auto(df: DataFrame, value: str, group_col: str = "exp_group") -> DataFrame:
    """The histogram with the number of bins chosen from the data.

    Width is the smaller of ``range / (log2 n + 1)`` (Sturges) and
    ``2 iqr / n^(1/3)`` (Freedman-Diaconis), or the first when the IQR is 0;
    the bin count is ``ceil(range / width)``, at least 1.
    """
    values = _values(df, value, group_col)
    size = values.groupBy("_k").agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = size.crossJoin(F.broadcast(quantiles(values, {"q25": 0.25, "q75": 0.75})))
    rng = F.col("hi") - F.col("lo")
    sturges = rng / (F.log2(F.col("n").cast("double")) + F.lit(1.0))
    iqr = F.col("q75") - F.col("q25")
    fd = F.lit(2.0) * iqr / F.pow(F.col("n").cast("double"), F.lit(1.0 / 3.0))
    h = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.lit(1), F.ceil(rng / h).cast("int"))).otherwise(F.lit(1))
    return _histogram(values, stats.select("_k", "lo", "hi", bins.alias("bins")), group_col)
