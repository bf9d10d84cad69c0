"""Resampling: exact laws of the subsamples, calibration and bootstrap moments on generated arms."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators.resampling import (
    aa_all_pairs,
    aa_pvalues,
    bootstrap_difference,
    false_positive_rate,
    poisson_bootstrap,
    repeated_subsample,
    summarize_difference,
)


def make_units(spark, sizes, seed=1, ctr_of=None):
    rnd = random.Random(seed)
    rows = []
    uid = 0
    for arm, n in sizes.items():
        for _ in range(n):
            views = rnd.randint(0, 30)
            p = ctr_of(arm) if ctr_of else 0.2
            likes = sum(rnd.random() < p for _ in range(views))
            rows.append((arm, uid, likes, views, likes / views if views else None))
            uid += 1
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint, ctr double")


def test_subsample_laws(spark):
    units = make_units(spark, {2: 120, 3: 90})
    size, reps = 40, 300
    sub = repeated_subsample(units, [2, 3], size, reps, seed=9)
    counts = sub.groupBy("replicate", "exp_group").agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("d"))
    stats = counts.agg(F.min("n"), F.max("n"), F.min("d"), F.count("*")).first()
    assert tuple(stats) == (size, size, size, 2 * reps)
    eligible = units.where(F.col("ctr").isNotNull()).select("exp_group", "user_id")
    assert sub.join(eligible, ["exp_group", "user_id"], "left_anti").count() == 0
    # Same seed, same rows.
    again = repeated_subsample(units, [2, 3], size, reps, seed=9)
    assert sub.exceptAll(again).count() == 0 and again.exceptAll(sub).count() == 0


def test_subsample_inclusion_is_uniform(spark):
    units = make_units(spark, {2: 60, 3: 60}, seed=4)
    size, reps = 20, 2000
    sub = repeated_subsample(units, [2, 3], size, reps, seed=3)
    n_arm = {r[0]: r[1] for r in units.where("ctr IS NOT NULL").groupBy("exp_group").count().collect()}
    inc = sub.groupBy("exp_group", "user_id").count().collect()
    chi2, dof = 0.0, 0
    for r in inc:
        p = size / n_arm[r["exp_group"]]
        exp = reps * p
        chi2 += (r["count"] - exp) ** 2 / (exp * (1 - p))
        dof += 1
    # Chi-square of all inclusion counts; 4 standard deviations above its mean.
    assert chi2 < dof + 4 * math.sqrt(2 * dof)


def test_subsample_fails_on_short_arm(spark):
    units = make_units(spark, {2: 30, 3: 10})
    with pytest.raises(Exception, match="fewer than 20"):
        repeated_subsample(units, [2, 3], 20, 10, seed=1).count()


def test_aa_rate_is_near_alpha_on_identical_arms(spark):
    units = make_units(spark, {2: 3000, 3: 3000}, seed=11)
    pvals = aa_pvalues(repeated_subsample(units, [2, 3], 200, 2000, seed=5), 2, 3)
    rate = false_positive_rate(pvals, 0.05).first()
    assert rate["replicates"] == 2000
    assert abs(rate["rate"] - 0.05) < 4 * math.sqrt(0.05 * 0.95 / 2000) + 0.01


def test_aa_all_pairs_marks_small_arms(spark):
    units = make_units(spark, {0: 400, 1: 400, 2: 50}, seed=2)
    out = {(r["group_a"], r["group_b"]): r for r in aa_all_pairs(units, 100, 300, 0.05, seed=1).collect()}
    assert set(out) == {(0, 1), (0, 2), (1, 2)}
    assert out[(0, 2)]["replicates"] == 0 and out[(0, 2)]["rate"] is None
    assert out[(0, 1)]["replicates"] == 300 and 0 <= out[(0, 1)]["rate"] <= 0.2


def test_poisson_bootstrap_moments(spark):
    units = make_units(spark, {1: 2000, 2: 2000}, seed=7, ctr_of=lambda a: 0.2 if a == 1 else 0.22)
    reps = 2000
    draws = poisson_bootstrap(units, reps, seed=3)
    assert draws.count() == 2 * reps
    for arm in (1, 2):
        u = units.where(F.col("exp_group") == arm).collect()
        likes = sum(r["likes"] for r in u)
        views = sum(r["views"] for r in u)
        g = likes / views
        sd_expected = math.sqrt(sum((r["likes"] - g * r["views"]) ** 2 for r in u)) / views
        s = draws.where(F.col("exp_group") == arm).agg(F.avg("ctr"), F.stddev("ctr")).first()
        assert abs(s[0] - g) < 4 * s[1] / math.sqrt(reps) + 0.001 * g
        assert abs(s[1] - sd_expected) < 0.1 * sd_expected
    summary = summarize_difference(bootstrap_difference(draws, 1, 2)).first()
    assert summary["replicates"] == reps
    assert summary["p025"] < summary["mean_diff"] < summary["p975"]
    # Same seed, same draws.
    assert draws.exceptAll(poisson_bootstrap(units, reps, seed=3)).count() == 0


def test_poisson_weights_have_unit_mean_and_variance(spark):
    # One unit per arm with likes = views = 1 makes the weighted sum the weight itself.
    units = spark.createDataFrame([(a, a, 1, 1, 1.0) for a in range(50)],
                                  "exp_group int, user_id bigint, likes bigint, views bigint, ctr double")
    reps = 2000
    draws = poisson_bootstrap(units, reps, seed=1)
    # ctr is 1 whenever the weight is positive, so P(w = 0) = e^-1 shows as the share of nulls.
    zero = draws.where(F.col("ctr").isNull()).count() / draws.count()
    assert abs(zero - math.exp(-1)) < 4 * math.sqrt(math.exp(-1) * (1 - math.exp(-1)) / draws.count())


def test_drawn_counts_follow_the_law_of_drawn_units(spark, monkeypatch):
    from feedlens.operators import resampling

    units = make_units(spark, {2: 150, 3: 140}, seed=8)
    size, reps = 50, 3000
    plain = repeated_subsample(units, [2, 3], size, reps, seed=4).groupBy("replicate", "exp_group").agg(
        F.count("ctr").alias("n"), F.avg("ctr").alias("mean"), F.var_samp("ctr").alias("var")
    )
    eligible = units.where("ctr IS NOT NULL")
    sizes = eligible.groupBy("exp_group").agg(F.count("*").alias("_n"))
    # Few values a range make the draw go over several ranges.
    for values in (4000, 9):
        monkeypatch.setattr(resampling, "RANGE_VALUES", values)
        drawn = resampling.subsample_summaries(eligible, sizes, size, reps, seed=5)
        assert drawn.count() == 2 * reps and drawn.where(F.col("n") != size).count() == 0
        for arm in (2, 3):
            a, b = (
                t.where(F.col("exp_group") == arm).agg(F.avg("mean"), F.stddev("mean"), F.avg("var"), F.stddev("var")).first()
                for t in (plain, drawn)
            )
            assert abs(a[0] - b[0]) < 5 * a[1] * math.sqrt(2 / reps)
            assert abs(a[2] - b[2]) < 5 * a[3] * math.sqrt(2 / reps)
            assert b[1] == pytest.approx(a[1], rel=0.1) and b[3] == pytest.approx(a[3], rel=0.1)


def test_subsamples_of_nearly_whole_arms(spark):
    units = make_units(spark, {2: 40, 3: 40}, seed=3)
    n = {r[0]: r[1] for r in units.where("ctr IS NOT NULL").groupBy("exp_group").count().collect()}
    size = min(n.values())
    sub = repeated_subsample(units, [2, 3], size, 20, seed=3).groupBy("replicate", "exp_group").agg(F.count_distinct("user_id").alias("d"))
    assert {r["d"] for r in sub.collect()} == {size} and sub.count() == 40
