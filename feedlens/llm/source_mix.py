"""Mix sources to target weights by hash thresholds.

Every document gets a fixed hash, and a source gives the documents whose hash
lies below its threshold. The threshold comes from histograms of sizes by hash
bucket: the bucket in which the running sum crosses the source's budget is
divided again, level by level, until it holds single documents. Nothing is
sorted, a larger budget takes a superset of a smaller one, and a rerun gives the
same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.functions.joins import join_small
from feedlens.session import materialize

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Each level divides a bucket into 2**LEVEL_BITS; six levels tell 2**60 hashes apart.
LEVEL_BITS = 10
LEVELS = 6


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights dealt to ``source`` in code-point order, starting again after the last; null comes last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")).alias("weight"))


def source_targets(totals: DataFrame, max_repeats: int) -> DataFrame:
    """Share the total size out by weight, with no source above ``max_repeats`` times its own size.

    What a full source cannot take goes to the others by weight, until none is
    above its limit. That leaves every source at the smaller of its limit and
    ``level * weight`` for one common level. The level follows from one pass over
    the sources in the order in which they fill up. Input and result hold one
    row per source.
    """
    limit = F.col("source_size") * float(max_repeats)
    fills = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_first(), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = F.try_divide(
        F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)), F.sum("weight").over(after)
    )
    # The level rises from source to source while they fill up, and falls after: its peak is the common one.
    open_level = F.max("level").over(whole)
    return (
        totals.withColumn("level", level)
        .withColumn("target", F.coalesce(F.least(limit, open_level * F.col("weight")), limit))
        .drop("level")
    )


def _bucket(level: int) -> Column:
    return F.shiftright("hash", 60 - LEVEL_BITS * (level + 1))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash below which documents add up to its budget, give or take half a document."""
    edge = budgets.select("source", F.col("budget").alias("left"))
    for level in range(LEVELS):
        inside = sizes
        if level:
            inside = join_on_source(sizes, edge.select("source", "bucket")).where(_bucket(level - 1) == F.col("bucket"))
        sums = inside.groupBy("source", _bucket(level).alias("part")).agg(F.sum("size").alias("part_size"))
        below = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
        # The boundary is the last bucket that starts below the budget.
        crossed = (
            join_on_source(sums.withColumn("below", below), edge.select("source", "left"))
            .where((F.col("below") < F.col("left")) | (F.col("below") == 0))
            .groupBy("source")
            .agg(F.max(F.struct("part", (F.col("left") - F.col("below")).alias("left"), "part_size")).alias("last"))
        )
        edge = materialize(
            crossed.select("source", "last.left", F.col("last.part").alias("bucket"), "last.part_size"), "mix-boundary"
        )
    # What remains are documents of one hash: take them when that comes nearer to the budget.
    takes = F.when(F.col("left") * 2 >= F.col("part_size"), 1).otherwise(0)
    return edge.select("source", (F.col("bucket") + takes).alias("threshold"))


def join_on_source(left: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source`` with null as a source of its own; ``per_source`` holds one row per source."""
    right = per_source.withColumnRenamed("source", "its_source")
    return join_small(left, right, left["source"].eqNullSafe(right["its_source"]), how).drop("its_source")


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
) -> DataFrame:
    """How often each document enters the mix.

    Sizes are counted in words. A source whose target exceeds its size is taken
    whole as often as it fits, and the rest by threshold; no document is taken
    more than ``max_repeats`` times. Returns one row per input row: ``key``,
    ``size``, ``source_size``, ``target`` and ``copies``. A null or empty text
    has size 0 and may be taken at no cost; rows that share a key share a hash
    and are taken together; a null source is a source; an empty table gives an
    empty result. Other columns are left out.
    """
    # The hash keeps 60 bits, so that it is never negative.
    sizes = materialize(
        docs.select(
            F.col(f"`{key}`").alias("key"),
            F.col(f"`{source}`").alias("source"),
            F.regexp_count(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`")), 4).alias("hash"),
        ),
        "mix-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(join_on_source(totals, cyclic_weights(totals, weights)), max_repeats)
    whole = F.least(F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), F.lit(max_repeats))
    plan = materialize(
        targets.withColumn("whole", whole.cast("long")).withColumn(
            "budget", F.col("target") - F.col("whole") * F.col("source_size")
        ),
        "mix-targets",
    )
    edges = _thresholds(sizes, plan)
    chosen = join_on_source(join_on_source(sizes, plan), edges, "left")
    extra = (F.col("hash") < F.col("threshold")).cast("long")
    return chosen.select(
        F.col("key").alias(key),
        "size",
        "source_size",
        "target",
        F.least(F.col("whole") + F.coalesce(extra, F.lit(0)), F.lit(max_repeats)).alias("copies"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by the weights 5, 2, 1."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
