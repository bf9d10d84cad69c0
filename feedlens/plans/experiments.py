"""Experiment analyses: A/A calibration, A/B comparison by six methods,
linearization, and all planned experiments in one job.

Every analysis starts from the unit table (one row per arm and user) and
reduces it on the executors to a few rows per comparison. The control arm
is always the first sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.expressions import safe_ratio, split_bits
from feedlens.functions.joins import join_small
from feedlens.operators.distributions import histogram, histogram_auto
from feedlens.operators.experiments import (
    bucket_ctr,
    linearized_likes,
    plan_activity,
    plan_units,
    pooled_ctr,
    smoothed_ctr,
    user_ctr,
)
from feedlens.operators.hypothesis_tests import mann_whitney, welch_from_summaries, welch_ttest
from feedlens.operators.resampling import (
    aa_all_pairs,
    aa_test_pvalues,
    bootstrap_difference,
    false_positive_rate,
    poisson_bootstrap,
    summarize_difference,
)
from feedlens.session import materialize


def _method_row(df: DataFrame, method: str, statistic: str) -> DataFrame:
    return df.select(F.lit(method).alias("method"), F.col(statistic).alias("statistic"), "pvalue")


def bucketed_tests(buckets: DataFrame, a, b, group_col: str = "exp_group") -> DataFrame:
    """Welch and rank-sum tests on bucket CTRs (null bucket CTRs skipped)."""
    w = welch_ttest(buckets, "bucket_ctr", group_col, a, b).select(
        F.lit("welch").alias("test"), "n_a", "n_b", F.col("t").alias("statistic"), "pvalue"
    )
    m = mann_whitney(buckets, "bucket_ctr", group_col, a, b).select(
        F.lit("mann_whitney").alias("test"), "n_a", "n_b", F.col("u").alias("statistic"), "pvalue"
    )
    return w.unionByName(m)


def ab_test_report(
    feed: DataFrame,
    a: int = 1,
    b: int = 2,
    start="2026-03-08",
    end="2026-03-14",
    alpha: float = 5.0,
    replicates: int = 10_000,
    buckets: int = 50,
    seed: int = 0,
) -> DataFrame:
    """One row per method: Welch, Mann-Whitney, smoothed Welch, bootstrap, bucket Welch, bucket Mann-Whitney."""
    units = materialize(user_ctr(feed, start, end, [a, b]), "units")
    welch = _method_row(welch_ttest(units, "ctr", "exp_group", a, b), "welch", "t")
    mw = _method_row(mann_whitney(units, "ctr", "exp_group", a, b), "mann_whitney", "u")
    smoothed = smoothed_ctr(units, alpha)
    sw = _method_row(welch_ttest(smoothed, "smoothed_ctr", "exp_group", a, b), "smoothed_welch", "t")
    diffs = bootstrap_difference(poisson_bootstrap(units, replicates, seed), a, b)
    boot = summarize_difference(diffs).select(
        F.lit("bootstrap").alias("method"),
        F.col("share_below_zero").alias("statistic"),
        F.lit(None).cast("double").alias("pvalue"),
    )
    bt = bucketed_tests(bucket_ctr(units, buckets), a, b).select(
        F.concat(F.lit("bucket_"), F.col("test")).alias("method"), "statistic", "pvalue"
    )
    return welch.unionByName(mw).unionByName(sw).unionByName(boot).unionByName(bt)


def _pairs_frame(spark, pairs) -> DataFrame:
    schema = T.StructType(
        [T.StructField("control_group", T.IntegerType()), T.StructField("treatment_group", T.IntegerType())]
    )
    return spark.createDataFrame([(int(c), int(t)) for c, t in pairs], schema)


def linearization_report(feed: DataFrame, pairs=((0, 3), (1, 2)), start="2026-03-08", end="2026-03-14") -> DataFrame:
    """Welch on CTR next to Welch on linearized likes, per (control, treatment) pair.

    A pair without users has rows with zero counts.
    """
    spark = feed.sparkSession
    pair_df = _pairs_frame(spark, pairs)
    arms = pair_df.select(
        "control_group", "treatment_group",
        F.explode(F.array(F.col("control_group"), F.col("treatment_group"))).alias("exp_group"),
    ).distinct()
    groups = sorted({g for p in pairs for g in p})
    units = user_ctr(feed, start, end, groups)
    paired = join_small(units, arms, "exp_group", "inner")
    lin = linearized_likes(paired, "control_group", by=["control_group", "treatment_group"])
    keys = ["control_group", "treatment_group"]
    role = F.when(F.col("exp_group") == F.col("control_group"), F.lit("control")).otherwise(F.lit("treatment"))
    lin = lin.withColumn("_role", role)
    ctr = welch_ttest(lin, "ctr", "_role", "control", "treatment", by=keys).withColumn("metric", F.lit("ctr"))
    ll = welch_ttest(lin, "linearized_likes", "_role", "control", "treatment", by=keys).withColumn(
        "metric", F.lit("linearized_likes")
    )
    metrics = F.explode(F.array(F.lit("ctr"), F.lit("linearized_likes"))).alias("metric")
    out = pair_df.distinct().select(*keys, metrics).join(ctr.unionByName(ll), [*keys, "metric"], "left")
    return out.select(
        *keys, "metric", F.coalesce("n_a", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_treatment"), "t", "pvalue",
    )


def plan_window_bounds(plans: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The union of all plan windows (one aggregate row), to prune the feed scan."""
    row = plans.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def experiment_scorecard(feed: DataFrame, plans: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Every plan: pooled CTRs and the deterministic tests on its own arms and window."""
    units = materialize(plan_units(feed, plans, plan_window_bounds(plans)), "plan-units")
    by = ["exp_id"]
    pooled = pooled_ctr(units, by, "role").groupBy("exp_id").agg(
        F.max(F.when(F.col("role") == "control", F.col("pooled_ctr"))).alias("control_ctr"),
        F.max(F.when(F.col("role") == "treatment", F.col("pooled_ctr"))).alias("treatment_ctr"),
    )
    smoothed = smoothed_ctr(units, alpha, by, "role")
    g = pooled.select("exp_id", F.col("control_ctr").alias("_gc"))
    lin = join_small(units, g, "exp_id", "left").withColumn(
        "linearized", F.col("likes") - F.col("_gc") * F.col("views")
    )

    def tested(frame, value, method, test):
        if test == "welch":
            r = welch_ttest(frame, value, "role", "control", "treatment", by=by)
            stat = "t"
        else:
            r = mann_whitney(frame, value, "role", "control", "treatment", by=by)
            stat = "u"
        return r.select(
            "exp_id", F.lit(method).alias("method"), F.col("n_a").alias("n_control"),
            F.col("n_b").alias("n_treatment"), F.col(stat).alias("statistic"), "pvalue",
        )

    results = (
        tested(units, "ctr", "welch", "welch")
        .unionByName(tested(units, "ctr", "mann_whitney", "mw"))
        .unionByName(tested(smoothed, "smoothed_ctr", "smoothed_welch", "welch"))
        .unionByName(tested(lin, "linearized", "linearized_welch", "welch"))
    )
    methods = F.array(*[F.lit(m) for m in ("welch", "mann_whitney", "smoothed_welch", "linearized_welch")])
    grid = plans.select("exp_id", F.explode(methods).alias("method"))
    out = grid.join(results, ["exp_id", "method"], "left").join(pooled, "exp_id", "left")
    return out.select(
        "exp_id", "method",
        F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_treatment", F.lit(0)).cast("long").alias("n_treatment"),
        "statistic", "pvalue", "control_ctr", "treatment_ctr",
    )


def plan_bucketed_tests(feed: DataFrame, plans: DataFrame, buckets: int = 50) -> DataFrame:
    """Every plan: Welch and rank-sum tests on the bucket CTRs of its two arms.

    Each plan's units (its own arms over its own window) are hashed into
    ``buckets`` groups per arm, and the two tests compare the control and
    treatment bucket CTRs, all plans in one pass. A plan without units on
    one side gets zero counts and null statistics.
    """
    units = plan_units(feed, plans, plan_window_bounds(plans))
    by = ["exp_id"]
    b = materialize(bucket_ctr(units, buckets, group_col="role", by=by), "plan-buckets")

    def tested(test, frame, stat):
        return frame.select(
            "exp_id", F.lit(test).alias("test"), F.col("n_a").alias("n_control"),
            F.col("n_b").alias("n_treatment"), F.col(stat).alias("statistic"), "pvalue",
        )

    results = tested("welch", welch_ttest(b, "bucket_ctr", "role", "control", "treatment", by=by), "t").unionByName(
        tested("mann_whitney", mann_whitney(b, "bucket_ctr", "role", "control", "treatment", by=by), "u")
    )
    tests = F.array(F.lit("welch"), F.lit("mann_whitney"))
    grid = plans.select("exp_id", F.explode(tests).alias("test"))
    out = grid.join(results, ["exp_id", "test"], "left")
    return out.select(
        "exp_id", "test",
        F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_treatment", F.lit(0)).cast("long").alias("n_treatment"),
        "statistic", "pvalue",
    )


def plan_bootstrap(feed: DataFrame, plans: DataFrame, replicates: int = 10_000, seed: int = 0) -> DataFrame:
    """Poisson bootstrap of treatment minus control pooled CTR for every plan."""
    units = plan_units(feed, plans, plan_window_bounds(plans))
    coded = units.withColumn("arm", F.when(F.col("role") == "control", F.lit(0)).otherwise(F.lit(1)))
    draws = poisson_bootstrap(coded.select("exp_id", "arm", "likes", "views"), replicates, seed, by=["exp_id"], group_col="arm")
    diffs = bootstrap_difference(draws, 0, 1, by=["exp_id"], group_col="arm")
    summary = summarize_difference(diffs, by=["exp_id"])
    out = plans.select("exp_id").join(summary, "exp_id", "left")
    return out.select(
        "exp_id", F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"),
        "mean_diff", "p025", "p975", "share_below_zero",
    )


def aa_test_report(
    feed: DataFrame,
    a: int = 2,
    b: int = 3,
    start="2026-03-01",
    end="2026-03-07",
    size: int = 500,
    replicates: int = 10_000,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Arm sizes, the full-sample Welch test and the A/A false-positive rate."""
    units = user_ctr(feed, start, end, [a, b])
    sizes = units.agg(
        F.count_if(F.col("exp_group") == a).alias("n_a"), F.count_if(F.col("exp_group") == b).alias("n_b")
    )
    full = welch_ttest(units, "ctr", "exp_group", a, b).select("t", "pvalue")
    rate = false_positive_rate(aa_test_pvalues(units, a, b, size, replicates, seed), alpha)
    k = F.lit(0).alias("_k")
    out = sizes.select("*", k).join(full.select("*", k), "_k").join(rate.select("rate", k), "_k")
    return out.select(
        F.col("n_a").cast("long").alias("n_a"), F.col("n_b").cast("long").alias("n_b"), "t", "pvalue",
        F.col("rate").alias("false_positive_rate"),
    )


def aa_calibration_all_pairs(
    feed: DataFrame,
    start="2026-03-01",
    end="2026-03-07",
    size: int = 500,
    replicates: int = 10_000,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """A/A false-positive rate for every pair of arms that has units in the window.

    Each arm is subsampled once per replicate and the same draw serves all
    pairs it is part of; arms with too few eligible units give
    ``replicates = 0`` and a null rate.
    """
    units = user_ctr(feed, start, end)
    return aa_all_pairs(units, size, replicates, alpha, seed)


SEGMENT_DIMENSIONS = ("os", "gender", "age", "country", "city", "source")


def experiment_segment_effects(feed: DataFrame, plans: DataFrame, dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Every plan within every segment of its users: CTR of both arms, Welch and rank-sum tests.

    A unit is a user with the activity of the segment alone, so someone who
    changed phone counts in both systems. Rows without a value form a segment
    of their own. P-values are not corrected for the number of segments.
    """
    activity = plan_activity(feed, plans, plan_window_bounds(plans), by=list(dimensions))
    # Joins and grouping need a key for the missing value that no text can equal.
    labels = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.concat(F.lit("="), F.col(d).cast("string")), F.lit("")).alias("key"))
        for d in dimensions
    ])
    by = ["exp_id", "dimension", "key"]
    units = (
        activity.select("exp_id", "role", "user_id", "likes", "views", F.explode(labels).alias("label"))
        .groupBy("exp_id", "role", "label.dimension", "label.key", "user_id")
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
        .withColumn("ctr", safe_ratio("likes", "views"))
    )
    units = materialize(units, "segment-units")

    def total(column: str, role: str):
        return F.sum(F.when(F.col("role") == role, F.col(column)))

    pooled = units.groupBy(*by).agg(*[
        safe_ratio(total("likes", role), total("views", role)).alias(f"{role}_ctr") for role in ("control", "treatment")
    ])
    welch = welch_ttest(units, "ctr", "role", "control", "treatment", by)
    ranks = mann_whitney(units, "ctr", "role", "control", "treatment", by)
    out = pooled.join(welch.select(*by, "n_a", "n_b", F.col("pvalue").alias("welch_pvalue")), by, "left").join(
        ranks.select(*by, F.col("pvalue").alias("rank_pvalue")), by, "left"
    )
    return out.select(
        "exp_id", "dimension", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).alias("segment"),
        F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"),
        "control_ctr", "treatment_ctr", "welch_pvalue", "rank_pvalue",
    )


def resplit_salt_check(feed: DataFrame, start, end, salts: int = 1000) -> DataFrame:
    """An A/A test of the split of all users into two halves under each salt from 1 to ``salts``.

    The halves are those of ``salted_half(user_id, salt)``, so an experiment that
    splits by a salt chosen here gets the halves that were tested. One hash of a
    user serves 64 salts, and users are summed per salt and half before anything
    is shuffled.
    """
    units = feed_users(feed, start, end)
    parts = feed.sparkSession.sparkContext.defaultParallelism
    words = units.repartition(parts, "user_id").select(
        "user_id", "ctr", F.explode(F.sequence(F.lit(0), F.lit(salts // 64))).alias("word")
    )
    hashed = words.select("ctr", "word", split_bits("user_id", F.col("word")).alias("bits"))
    of_word = F.sequence(F.greatest(F.col("word") * 64, F.lit(1)), F.least(F.col("word") * 64 + 63, F.lit(salts)))
    tried = hashed.select("ctr", "bits", F.explode(of_word).alias("salt"))
    halves = tried.groupBy("salt", F.getbit("bits", F.col("salt") % 64).alias("half")).agg(
        F.count(F.lit(1)).alias("users"), F.count("ctr").alias("n"), F.avg("ctr").alias("mean"), F.var_samp("ctr").alias("var")
    )
    halves = materialize(halves, "salt-halves")
    tests = welch_from_summaries(halves.where("half = 0"), halves.where("half = 1"), ["salt"])
    sizes = halves.groupBy("salt").agg(*[
        F.coalesce(F.sum(F.when(F.col("half") == half, F.col("users"))), F.lit(0)).alias(name)
        for half, name in ((0, "users_a"), (1, "users_b"))
    ])
    return sizes.join(tests, "salt").select("salt", "users_a", "users_b", "t", "pvalue")


def feed_users(feed: DataFrame, start, end) -> DataFrame:
    """Likes, views and CTR per user over [start, end], whatever the arm."""
    return user_ctr(feed.withColumn("exp_group", F.lit(0)), start, end).drop("exp_group")


def ab_chart_histograms(
    feed: DataFrame, a: int, b: int, start, end, alpha: float = 5.0, replicates: int = 10_000, buckets: int = 50, seed: int = 0
) -> DataFrame:
    """Bins behind the charts of an A/B analysis, one row per chart, arm and bin.

    Smoothed and bootstrap CTR have edges per arm, bucket CTR has shared ones. The
    bootstrap difference has no arm, and as many bins as its values call for.
    """
    units = materialize(user_ctr(feed, start, end, [a, b]), "units")
    smoothed = materialize(smoothed_ctr(units, alpha), "smoothed")
    draws = materialize(poisson_bootstrap(units, replicates, seed), "bootstrap")
    difference = materialize(bootstrap_difference(draws, a, b).withColumn("exp_group", F.lit(0)), "difference")
    charts = {
        "smoothed_ctr": histogram(smoothed, "smoothed_ctr", 50, shared_edges=False),
        "bootstrap_ctr": histogram(draws, "ctr", 50, shared_edges=False),
        "bucket_ctr": histogram(bucket_ctr(units, buckets), "bucket_ctr", 20),
        "bootstrap_difference": histogram_auto(difference, "diff").withColumn("exp_group", F.lit(None).cast("int")),
    }
    out = None
    for name, bins in charts.items():
        rows = bins.select(F.lit(name).alias("chart"), "exp_group", "bin", "lower", "upper", "count")
        out = rows if out is None else out.unionByName(rows)
    return out
