"""Resampling on the executors: Poisson bootstrap and repeated subsamples.

Poisson bootstrap
    Each unit gets an independent Poisson(1) weight per replicate, used for
    both its likes and its views. Units with the same (likes, views) are
    interchangeable, and the sum of ``m`` independent Poisson(1) weights is
    Poisson(m), so the job collapses units to distinct (likes, views) pairs
    with their multiplicity and draws one Poisson(m) weight per pair and
    replicate. The resampled CTRs have exactly the distribution of the
    per-unit scheme, while the work scales with distinct pairs, not users.
    Each task sums its own pairs into ``replicates`` partial rows per arm
    (a map-side combine), so only those partial sums are shuffled.

Repeated subsamples
    For every replicate and arm, ``size`` distinct units without
    replacement, every subset equally likely. The units of an arm are
    numbered once, each replicate draws ``size`` distinct numbers, and a join
    turns them into units: nothing is drawn beyond what is kept, and nothing ranked.

Tests on subsamples
    A test needs only the mean and variance of the chosen values, and units
    with equal values are interchangeable. So an arm is collapsed to its distinct
    values with their counts, cut into ranges. A multivariate hypergeometric
    draw says how many units each range gives to a replicate, and each range
    adds up the values it gives, so no chosen unit is ever a row.

Draws are seeded from the job seed and the row's own keys, never from task
or partition ids, so the same seed gives the same rows on any cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.expressions import safe_ratio
from feedlens.functions.joins import join_small
from feedlens.operators.hypothesis_tests import welch_from_summaries
from feedlens.operators.ranks import running_counts, value_ranges
from feedlens.session import materialize

def _bootstrap_partials(replicates: int, seed: int, key_cols: list[str]):
    """mapInPandas body: per task, partial weighted sums per key and replicate.

    The body refers only to numpy and pandas, so it runs on executors that
    do not have this package installed.
    """
    mask = (1 << 63) - 1

    def run(batches):
        sums: dict[tuple, list[np.ndarray]] = {}
        rep = np.arange(1, replicates + 1, dtype=np.int32)

        def summed():
            for key, (wl, wv) in sums.items():
                out = {c: np.repeat(np.array([k]), replicates) for c, k in zip(key_cols, key)}
                yield pd.DataFrame(out | {"replicate": rep, "w_likes": wl, "w_views": wv})
            sums.clear()

        for pdf in batches:
            keys = pdf[key_cols].itertuples(index=False, name=None)
            for key, likes, views, m in zip(keys, pdf["likes"], pdf["views"], pdf["m"]):
                # Keys feed the seed, so a pair's draws never depend on its task.
                entropy = [int(p) & mask for p in (seed, *key, int(likes), int(views), 1 << 40)]
                rng = np.random.default_rng(entropy)
                w = rng.poisson(float(m), replicates).astype(np.int64)
                acc = sums.get(key)
                if acc is None:
                    # Rows come sorted by key, so a new key ends the one before.
                    yield from summed()
                    acc = [np.zeros(replicates, np.int64), np.zeros(replicates, np.int64)]
                    sums[key] = acc
                acc[0] += w * int(likes)
                acc[1] += w * int(views)
        yield from summed()

    return run


def poisson_bootstrap(
    units: DataFrame,
    replicates: int = 10_000,
    seed: int = 0,
    by: list[str] | None = None,
    group_col: str = "exp_group",
) -> DataFrame:
    """Resampled pooled CTR per arm (and ``by`` key) and replicate 1..B.

    ``ctr = sum(w * likes) / sum(w * views)``, null when the weighted views are 0.
    Key columns must be integers (arm ids, plan ids).
    """
    by = list(by or [])
    keys = [*by, group_col]
    pairs = units.groupBy(*keys, "likes", "views").agg(F.count(F.lit(1)).alias("m"))
    key_fields = [units.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("replicate", T.IntegerType()),
            T.StructField("w_likes", T.LongType()),
            T.StructField("w_views", T.LongType()),
        ]
    )
    # Pairs are few rows that each expand to `replicates` draws: spread them over every core.
    parts = pairs.sparkSession.sparkContext.defaultParallelism
    spread = pairs.repartition(parts, *keys, "likes", "views").sortWithinPartitions(*keys)
    partial = spread.mapInPandas(_bootstrap_partials(replicates, seed, keys), schema)
    return (
        partial.groupBy(*keys, "replicate")
        .agg(F.sum("w_likes").alias("w_likes"), F.sum("w_views").alias("w_views"))
        .withColumn("ctr", safe_ratio("w_likes", "w_views"))
        .select(*keys, "replicate", "ctr")
    )


def bootstrap_difference(draws: DataFrame, control, treatment, by: list[str] | None = None, group_col: str = "exp_group") -> DataFrame:
    """Treatment minus control CTR per replicate (replicates with a null CTR dropped)."""
    by = list(by or [])
    c = F.col(group_col)
    per_rep = draws.groupBy(*by, "replicate").agg(
        F.max(F.when(c == F.lit(treatment), F.col("ctr"))).alias("_t"),
        F.max(F.when(c == F.lit(control), F.col("ctr"))).alias("_c"),
    )
    return per_rep.withColumn("diff", F.col("_t") - F.col("_c")).where(F.col("diff").isNotNull()).select(
        *by, "replicate", "diff"
    )


def summarize_difference(diffs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Replicates used, mean, 2.5th/97.5th interpolated percentiles, share below zero."""
    by = list(by or [])
    d = F.col("diff")
    agg = [
        F.count(d).alias("replicates"),
        F.avg(d).alias("mean_diff"),
        F.percentile(d, 0.025).alias("p025"),
        F.percentile(d, 0.975).alias("p975"),
        F.avg(F.when(d.isNotNull(), (d < 0).cast("double"))).alias("share_below_zero"),
    ]
    return diffs.groupBy(*by).agg(*agg) if by else diffs.agg(*agg)


# Replicates that are drawn at once, and distinct values that a task holds of an arm.
REPLICATE_BLOCK = 500
RANGE_VALUES = 4000


def _blocks(replicates: int) -> "F.Column":
    """One row for each block of replicates."""
    return F.explode(F.sequence(F.lit(0), F.lit((replicates - 1) // REPLICATE_BLOCK))).alias("_block")


def _spread(work: DataFrame, *keys: str) -> DataFrame:
    """A few rows that stand for much work, dealt over all cores whatever their size."""
    return work.repartition(3 * work.sparkSession.sparkContext.defaultParallelism, *keys)


def _numbers(size: int, replicates: int, seed: int, group_col: str):
    """mapInPandas body: ``size`` different unit numbers per arm and replicate."""

    def run(batches):
        for pdf in batches:
            for arm, n, block in zip(pdf[group_col], pdf["_n"], pdf["_block"]):
                first = int(block) * REPLICATE_BLOCK
                reps = np.arange(first + 1, min(first + REPLICATE_BLOCK, replicates) + 1, dtype=np.int32)
                random = np.random.default_rng([seed, int(arm) & (1 << 63) - 1, int(block), 7])
                numbers = [random.choice(int(n), size, replace=False, shuffle=False) for _ in reps]
                yield pd.DataFrame({group_col: arm, "replicate": np.repeat(reps, size), "_number": np.concatenate(numbers)})

    return run


def subsample_arms(eligible: DataFrame, sizes: DataFrame, size: int, replicates: int, seed: int, value: str = "ctr", group_col: str = "exp_group") -> DataFrame:
    """``size`` distinct rows per replicate and arm.

    ``sizes`` lists the arms with their number of eligible rows ``_n``, at least ``size``.
    """
    # The smallest unit of an arm has number 0.
    numbered = running_counts(eligible.select("*", F.col("user_id").alias("v"), F.lit(1).alias("k")), [group_col])
    units = materialize(numbered.select(group_col, F.col("before").cast("long").alias("_number"), "user_id", value), "numbered-units")
    kind = sizes.schema[group_col].dataType.simpleString()
    blocks = _spread(sizes.select(group_col, "_n", _blocks(replicates)), group_col, "_block")
    drawn = blocks.mapInPandas(_numbers(size, replicates, seed, group_col), f"{group_col} {kind}, replicate int, _number long")
    return join_small(drawn, units, [group_col, "_number"]).select("replicate", group_col, "user_id", value)


def _range_sums(size: int, replicates: int, seed: int, group_col: str):
    """mapInPandas body: what one range of an arm's values adds to the sums of each replicate."""

    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                arm = getattr(row, group_col)
                first = int(row.block) * REPLICATE_BLOCK
                reps = min(REPLICATE_BLOCK, replicates - first)
                keys = [seed, int(arm) & (1 << 63) - 1, int(row.block)]
                # All ranges of an arm draw the same shares, and each takes its own.
                share = np.full(reps, size)
                if len(row.totals) > 1:
                    share = np.random.default_rng([*keys, 21]).multivariate_hypergeometric(row.totals, size, reps)[:, int(row.nth)]
                random = np.random.default_rng([*keys, 22, int(row.nth)])
                taken = np.zeros((reps, len(row.counts)))
                for wanted in np.unique(share):
                    same = share == wanted
                    taken[same] = random.multivariate_hypergeometric(row.counts, wanted, int(same.sum()))
                values = np.asarray(row.values)
                yield pd.DataFrame({
                    group_col: arm, "replicate": np.arange(first + 1, first + reps + 1, dtype=np.int32),
                    "n": share, "one": taken @ values, "two": taken @ values**2,
                })

    return run


def subsample_summaries(eligible: DataFrame, sizes: DataFrame, size: int, replicates: int, seed: int, value: str = "ctr", group_col: str = "exp_group") -> DataFrame:
    """Count, mean and variance of a subsample of ``size`` distinct rows per replicate and arm.

    ``sizes`` lists the arms as in ``subsample_arms``; an arm may have up to a billion rows.
    """
    wanted = join_small(eligible, sizes.select(group_col), group_col, "left_semi")
    distinct = materialize(wanted.groupBy(group_col, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("k")), "distinct-values")
    arms = distinct.groupBy(group_col).agg(F.min("v").alias("least"), F.count(F.lit(1)).alias("values"))
    most = arms.agg(F.max("values")).first()[0] or 1
    # Sums of squares keep their digits when the values start at 0.
    shifted = join_small(distinct, arms.select(group_col, "least"), group_col).withColumn("v", F.col("v") - F.col("least"))
    ranges = value_ranges(shifted, [group_col], ranges=math.ceil(most / RANGE_VALUES)).groupBy(group_col, "range", "least").agg(
        F.sort_array(F.collect_list(F.struct("v", "k"))).alias("pairs"), F.sum("k").alias("total")
    )
    arm = Window.partitionBy(group_col).orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.withColumn("totals", F.collect_list("total").over(arm)).withColumn(
        "nth", F.row_number().over(Window.partitionBy(group_col).orderBy("range")) - 1
    )
    work = ranges.select(group_col, "nth", "totals", F.col("pairs.v").alias("values"), F.col("pairs.k").alias("counts"), _blocks(replicates))
    work = _spread(work.withColumnRenamed("_block", "block"), group_col, "nth", "block")
    kind = eligible.schema[group_col].dataType.simpleString()
    sums = work.mapInPandas(_range_sums(size, replicates, seed, group_col), f"{group_col} {kind}, replicate int, n long, one double, two double")
    whole = sums.groupBy("replicate", group_col).agg(*[F.sum(c).alias(c) for c in ("n", "one", "two")])
    spread = (F.col("two") - F.col("one") * F.col("one") / F.col("n")) / (F.col("n") - 1)
    return join_small(whole, arms, group_col).select(
        "replicate", group_col, "n", (F.col("least") + F.col("one") / F.col("n")).alias("mean"),
        F.when(F.col("n") > 1, F.greatest(spread, F.lit(0.0))).alias("var"),
    )


def _eligible(units: DataFrame, value: str, group_col: str) -> DataFrame:
    return units.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))).select(
        group_col, "user_id", value
    )


def _checked_sizes(units: DataFrame, groups, size: int, value: str, group_col: str):
    """(eligible rows of the arms, their number ``_n`` per arm); fails on a short arm."""
    spark = units.sparkSession
    groups = [int(g) for g in groups]
    eligible = _eligible(units, value, group_col).where(F.col(group_col).isin(groups))
    counts = eligible.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    wanted = spark.createDataFrame([(g,) for g in groups], T.StructType([T.StructField(group_col, T.IntegerType())]))
    n = F.coalesce(F.col("_n"), F.lit(0))
    failure = F.raise_error(
        F.concat(F.lit("arm "), F.col(group_col).cast("string"), F.lit(f" has fewer than {size} eligible units"))
    )
    sizes = wanted.join(counts, group_col, "left").select(group_col, F.when(n >= F.lit(size), n).otherwise(failure.cast("long")).alias("_n"))
    return eligible, materialize(sizes, "arm-sizes")


def repeated_subsample(
    units: DataFrame,
    groups,
    size: int = 500,
    replicates: int = 10_000,
    seed: int = 0,
    value: str = "ctr",
    group_col: str = "exp_group",
) -> DataFrame:
    """``size`` distinct eligible units per replicate and arm, without replacement.

    Eligible units have a non-null ``value``. Fails when an arm has fewer
    than ``size`` eligible units.
    """
    eligible, sizes = _checked_sizes(units, groups, size, value, group_col)
    return subsample_arms(eligible, sizes, size, replicates, seed, value, group_col)


def aa_test_pvalues(
    units: DataFrame,
    a,
    b,
    size: int = 500,
    replicates: int = 10_000,
    seed: int = 0,
    value: str = "ctr",
    group_col: str = "exp_group",
) -> DataFrame:
    """One Welch test per replicate on subsamples as ``repeated_subsample`` draws them.

    The tests follow the same law as ``aa_pvalues(repeated_subsample(...))``, but
    only counts of equal values are drawn, never units.
    """
    eligible, sizes = _checked_sizes(units, [a, b], size, value, group_col)
    stats = subsample_summaries(eligible, sizes, size, replicates, seed, value, group_col)
    sa = stats.where(F.col(group_col) == F.lit(a)).drop(group_col)
    sb = stats.where(F.col(group_col) == F.lit(b)).drop(group_col)
    return welch_from_summaries(sa, sb, ["replicate"]).select("replicate", "t", "df", "pvalue")


def aa_all_pairs(
    units: DataFrame,
    size: int = 500,
    replicates: int = 10_000,
    alpha: float = 0.05,
    seed: int = 0,
    value: str = "ctr",
    group_col: str = "exp_group",
) -> DataFrame:
    """A/A false-positive rate for every pair of arms present in ``units``.

    Each arm is subsampled once per replicate; that draw serves every pair
    the arm belongs to. A pair with an arm of fewer than ``size`` eligible
    units gets ``replicates = 0`` and a null rate.
    """
    eligible = _eligible(units, value, group_col)
    counts = eligible.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.where(F.col("_n") >= size)
    stats = subsample_summaries(eligible, sizes, size, replicates, seed, value, group_col)
    arms = units.select(group_col).distinct().withColumn("_one", F.lit(1))
    pairs = (
        arms.select(F.col(group_col).alias("group_a"), "_one")
        .join(arms.select(F.col(group_col).alias("group_b"), "_one"), "_one")
        .where(F.col("group_a") < F.col("group_b"))
        .drop("_one")
    )
    sa = stats.select("replicate", F.col(group_col).alias("group_a"), F.col("n").alias("n_a"),
                      F.col("mean").alias("mean_a"), F.col("var").alias("var_a"))
    sb = stats.select("replicate", F.col(group_col).alias("group_b"), F.col("n").alias("n_b"),
                      F.col("mean").alias("mean_b"), F.col("var").alias("var_b"))
    per_rep = join_small(sa.join(sb, "replicate").where(F.col("group_a") < F.col("group_b")),
                         pairs, ["group_a", "group_b"], "inner")
    from feedlens.operators.hypothesis_tests import _welch_finish

    tests = _welch_finish(per_rep, ["group_a", "group_b", "replicate"])
    rates_out = false_positive_rate(tests, alpha, by=["group_a", "group_b"])
    out = pairs.join(rates_out, ["group_a", "group_b"], "left")
    return out.select(
        F.col("group_a").cast("int"), F.col("group_b").cast("int"),
        F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"),
        F.when(F.col("replicates") > 0, F.col("rate")).alias("rate"),
    )


def aa_pvalues(subsample: DataFrame, a, b, value: str = "ctr", group_col: str = "exp_group") -> DataFrame:
    """One Welch test per replicate between the two arms' chosen values."""
    v = F.col(value).cast("double")
    stats = subsample.groupBy("replicate", group_col).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var")
    )
    sa = stats.where(F.col(group_col) == F.lit(a)).drop(group_col)
    sb = stats.where(F.col(group_col) == F.lit(b)).drop(group_col)
    return welch_from_summaries(sa, sb, ["replicate"]).select("replicate", "t", "df", "pvalue")


def false_positive_rate(pvalues: DataFrame, alpha: float = 0.05, by: list[str] | None = None) -> DataFrame:
    """Share of non-null p-values at or below ``alpha``."""
    by = list(by or [])
    p = F.col("pvalue")
    agg = [
        F.count(p).alias("replicates"),
        F.lit(float(alpha)).alias("alpha"),
        F.try_divide(F.count_if(p <= F.lit(alpha)).cast("double"), F.count(p).cast("double")).alias("rate"),
    ]
    return pvalues.groupBy(*by).agg(*agg) if by else pvalues.agg(*agg)
