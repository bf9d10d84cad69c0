"""Power of the A/B methods: which of them finds a known lift, and how often.

Experiments are simulated on real users. All six tests of an experiment see
the same halves, so that their shares can be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import safe_ratio
from feedlens.operators.hypothesis_tests import mann_whitney, mann_whitney_from_counts, welch_from_summaries, welch_ttest
from feedlens.operators.lift_simulation import simulate_lifts
from feedlens.plans.experiments import feed_users
from feedlens.session import materialize

EXPERIMENT = ["lift_percent", "replicate"]
METHODS = ("welch", "mann_whitney", "smoothed_welch", "linearized_welch", "bucket_welch", "bucket_mann_whitney")
RANGES = 16


def _sums(name: str, fixed: Column, scaled: Column) -> list[Column]:
    """Sums from which ``_summary`` finds mean and variance of ``fixed + g * scaled`` for any ``g``."""
    users = F.when(fixed.isNotNull(), F.col("users"))
    terms = {"n": F.lit(1), "f": fixed, "s": scaled, "ff": fixed * fixed, "fs": fixed * scaled, "ss": scaled * scaled}
    return [F.sum(users * term.cast("double")).alias(f"{name}_{key}") for key, term in terms.items()]


def _summary(halves: DataFrame, name: str, g: Column) -> DataFrame:
    n, f, s, ff, fs, ss = (F.col(f"{name}_{key}") for key in ("n", "f", "s", "ff", "fs", "ss"))
    squares = ff + 2 * g * fs + g * g * ss
    around = squares - (f + g * s) * (f + g * s) / n
    # What rounding leaves of equal values is no variance.
    var = F.when(n > 1, F.when(around > 1e-12 * squares, around).otherwise(0.0) / (n - 1))
    return halves.select(*EXPERIMENT, "half", n.alias("n"), ((f + g * s) / n).alias("mean"), var.alias("var"))


def simulated_tests(units: DataFrame, lifts: Sequence[int], replicates: int, buckets: int = 50, seed: int = 0, alpha: float = 5.0) -> DataFrame:
    """P-value of every method in every simulated experiment (see ``simulate_lifts``)."""
    drawn = materialize(simulate_lifts(units, lifts, replicates, buckets, seed), "simulated-lifts")
    users = drawn.where("bucket = -1").withColumn("v", safe_ratio("likes", "views"))

    likes, views = F.col("likes").cast("double"), F.col("views").cast("double")
    halves = users.groupBy(*EXPERIMENT, "half").agg(
        safe_ratio(F.sum(likes * F.col("users")), F.sum(views * F.col("users"))).alias("pooled"),
        *_sums("ctr", F.col("v"), F.lit(0.0)),
        *_sums("smoothed", likes / (views + alpha), alpha / (views + alpha)),
        *_sums("linearized", likes, -views),
    )
    control = F.max(F.when(F.col("half") == 0, F.col("pooled"))).alias("control")
    halves = materialize(halves, "simulated-halves")
    halves = halves.join(halves.groupBy(*EXPERIMENT).agg(control), EXPERIMENT)

    def welch(name: str, g: Column) -> DataFrame:
        summary = _summary(halves, name, g)
        return welch_from_summaries(summary.where("half = 0"), summary.where("half = 1"), EXPERIMENT)

    # All experiments share one population, so the same value ranges suit them all.
    bounds = units.agg(F.percentile_approx(safe_ratio("likes", "views"), [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0]
    counts = users.where("v IS NOT NULL").groupBy(*EXPERIMENT, "v").agg(
        F.sum(F.when(F.col("half") == 0, F.col("users")).otherwise(0)).alias("ca"),
        F.sum(F.when(F.col("half") == 1, F.col("users")).otherwise(0)).alias("cb"),
    )
    below = [F.when(F.col("v") > bound, 1).otherwise(0) for bound in bounds or []]
    ranked = mann_whitney_from_counts(counts.withColumn("range", sum(below, F.lit(0))), EXPERIMENT)

    totals = drawn.where("bucket >= 0").groupBy(*EXPERIMENT, "half", "bucket").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    totals = materialize(totals.withColumn("ctr", safe_ratio("likes", "views")), "simulated-buckets")
    tests = {
        "welch": welch("ctr", F.lit(0.0)),
        "mann_whitney": ranked,
        "smoothed_welch": welch("smoothed", F.col("pooled")),
        "linearized_welch": welch("linearized", F.col("control")),
        "bucket_welch": welch_ttest(totals, "ctr", "half", 0, 1, EXPERIMENT),
        # An experiment has only a few buckets to rank.
        "bucket_mann_whitney": mann_whitney(totals, "ctr", "half", 0, 1, EXPERIMENT, ranges=1),
    }
    out = None
    for method, found in tests.items():
        rows = found.select(*EXPERIMENT, F.lit(method).alias("method"), "pvalue")
        out = rows if out is None else out.unionByName(rows)
    return out


def test_method_power(
    feed: DataFrame, start, end, lifts: Sequence[int] = (0, 2, 5), replicates: int = 1_000, buckets: int = 50, seed: int = 0, level: float = 0.05
) -> DataFrame:
    """Per lift and method, the share of simulated experiments with a p-value of at most ``level``.

    With a lift of 0 that is the share of false alarms. ``replicates`` counts the
    experiments whose test gave a p-value; without any, ``power`` is null.
    """
    units = materialize(feed_users(feed, start, end), "power-units")
    pvalues = simulated_tests(units, lifts, replicates, buckets, seed)
    power = pvalues.groupBy("lift_percent", "method").agg(
        F.count("pvalue").alias("replicates"), F.avg((F.col("pvalue") <= level).cast("double")).alias("power")
    )
    grid = feed.sparkSession.createDataFrame([(lift, method) for lift in lifts for method in METHODS], "lift_percent int, method string")
    return grid.join(power, ["lift_percent", "method"], "left").select(
        "lift_percent", "method", F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"), "power"
    )
