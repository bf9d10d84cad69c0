"""Experiment reports on generated arms, held against figures worked out here."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions.expressions import hash_bucket
from feedlens.operators.distributions import histogram
from feedlens.operators.hypothesis_tests import mann_whitney
from feedlens.operators.ranks import quantiles
from feedlens.plans.experiments import aa_test_report, ab_test_report, linearization_report, plan_bootstrap

DAY = dt.date(2026, 3, 10)


@pytest.fixture(scope="module")
def arms():
    """Views and likes of 700 users in each of two arms, the second a little more active."""
    rnd = np.random.default_rng(5)
    views = {arm: rnd.integers(1, 12, 700) for arm in (1, 2)}
    return {arm: (views[arm], rnd.binomial(views[arm], 0.2 + 0.02 * (arm - 1))) for arm in (1, 2)}


@pytest.fixture(scope="module")
def feed(spark, arms):
    users = [
        (arm, 10_000 * arm + i, int(v), int(k)) for arm, (views, likes) in arms.items() for i, (v, k) in enumerate(zip(views, likes))
    ]
    actions = F.concat(F.array_repeat(F.lit("view"), F.col("v")), F.array_repeat(F.lit("like"), F.col("k")))
    rows = spark.createDataFrame(users, "exp_group int, user_id bigint, v int, k int")
    at = F.lit(dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc))
    return rows.select("exp_group", "user_id", F.explode(actions).alias("action"), at.alias("time")).cache()


def t_of(x, y):
    return (x.mean() - y.mean()) / math.sqrt(x.var(ddof=1) / len(x) + y.var(ddof=1) / len(y))


def u_of(x, y):
    return sum((a > y).sum() + 0.5 * (a == y).sum() for a in x)


def below_zero(arms):
    """Expected mean and spread of the bootstrap difference."""
    pooled = {a: k.sum() / v.sum() for a, (v, k) in arms.items()}
    var = sum(((k - pooled[a] * v) ** 2).sum() / v.sum() ** 2 for a, (v, k) in arms.items())
    return pooled[2] - pooled[1], math.sqrt(var)


def test_ab_report_values(feed, arms):
    got = {r["method"]: r for r in ab_test_report(feed, 1, 2, DAY, DAY, replicates=2000, buckets=20, seed=3).collect()}
    assert len(got) == 6
    ctr = {a: k / v for a, (v, k) in arms.items()}
    smooth = {a: (k + 5 * k.sum() / v.sum()) / (v + 5) for a, (v, k) in arms.items()}
    assert got["welch"]["statistic"] == pytest.approx(t_of(ctr[1], ctr[2]), rel=1e-9)
    assert got["mann_whitney"]["statistic"] == pytest.approx(u_of(ctr[1], ctr[2]))
    assert got["smoothed_welch"]["statistic"] == pytest.approx(t_of(smooth[1], smooth[2]), rel=1e-9)
    mean, sd = below_zero(arms)
    share = 0.5 * math.erfc(mean / sd / math.sqrt(2))
    assert got["bootstrap"]["statistic"] == pytest.approx(share, abs=0.03)
    assert got["bucket_welch"]["pvalue"] is not None and got["bucket_mann_whitney"]["pvalue"] is not None


def test_aa_report_values(feed, arms):
    row = aa_test_report(feed, 1, 1, DAY, DAY, size=100, replicates=200, seed=2).first()
    assert row["n_a"] == row["n_b"] == 700
    row = aa_test_report(feed, 1, 2, DAY, DAY, size=100, replicates=1000, seed=2).first()
    ctr = {a: k / v for a, (v, k) in arms.items()}
    assert row["t"] == pytest.approx(t_of(ctr[1], ctr[2]), rel=1e-9)
    # Samples of 100 users differ by mean/spread ``shift``; the test then rejects this often.
    shift = abs(ctr[1].mean() - ctr[2].mean()) / math.sqrt((ctr[1].var() + ctr[2].var()) / 100)
    thin = math.sqrt(1 - 100 / 700)
    power = sum(0.5 * math.erfc((1.98 + s * shift) / thin / math.sqrt(2)) for s in (1, -1))
    assert row["false_positive_rate"] == pytest.approx(power, abs=0.04)


def test_plan_bootstrap_values(spark, feed, arms):
    plans = spark.createDataFrame(
        [(7, 1, 2, DAY, DAY), (8, 1, 4, DAY, DAY)],
        "exp_id bigint, control_group int, treatment_group int, start_date date, end_date date",
    )
    got = {r["exp_id"]: r for r in plan_bootstrap(feed, plans, 2000, seed=4).collect()}
    mean, sd = below_zero(arms)
    assert got[7]["replicates"] == 2000
    assert got[7]["mean_diff"] == pytest.approx(mean, abs=5 * sd / math.sqrt(2000))
    assert got[7]["p975"] - got[7]["p025"] == pytest.approx(3.92 * sd, rel=0.12)
    assert got[8]["replicates"] == 0 and got[8]["mean_diff"] is None


def test_linearization_keeps_a_pair_without_users(feed):
    rows = linearization_report(feed, [(1, 2), (8, 9)], DAY, DAY).where("control_group = 8").collect()
    assert sorted((r["metric"], r["n_control"], r["n_treatment"], r["t"]) for r in rows) == [
        ("ctr", 0, 0, None), ("linearized_likes", 0, 0, None)
    ]


def test_each_arm_can_have_its_own_edges(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 1.0), (2, 10.0), (2, 20.0), (2, 14.0)], "exp_group int, x double")
    own = histogram(df, "x", 2, shared_edges=False).orderBy("exp_group", "bin").collect()
    assert [tuple(r) for r in own] == [(1, 0, 0.0, 0.5, 1), (1, 1, 0.5, 1.0, 1), (2, 0, 10.0, 15.0, 2), (2, 1, 15.0, 20.0, 1)]


def test_quantiles_interpolate(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert tuple(quantiles(df, {"low": 0.25, "mid": 0.5, "top": 1.0}).first()) == tuple(np.quantile(values, [0.25, 0.5, 1.0]))
    assert tuple(quantiles(df.limit(0), {"mid": 0.5}).first()) == (None,)


def test_rank_test_spreads_one_key_over_ranges(spark):
    df = spark.range(2000).select(F.lit(1).alias("exp_id"), (F.col("id") % 2).cast("int").alias("arm"), F.rand(1).alias("x"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            mann_whitney(df, "x", "arm", 0, 1, by=["exp_id"]).explain(mode="simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "range#" in "".join(x for x in text.getvalue().splitlines() if "REPARTITION_BY_COL" in x)


def test_a_salt_splits_anew(spark):
    ids = spark.range(4000).select(hash_bucket("id", 2).alias("plain"), hash_bucket("id", 2, "spring").alias("salted"))
    sizes = {tuple(r)[:2]: r["count"] for r in ids.groupBy("plain", "salted").count().collect()}
    assert len(sizes) == 4 and all(abs(n - 1000) < 130 for n in sizes.values())
