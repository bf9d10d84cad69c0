"""Simulated lifts: the drawn users, and every test against the same test on single users."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedlens.operators import lift_simulation
from feedlens.operators.experiments import linearized_likes, smoothed_ctr
from feedlens.operators.hypothesis_tests import mann_whitney, welch_ttest
from feedlens.plans import method_power
from tests.test_resampling import make_units

REPLICATES = 60


@pytest.fixture(scope="module")
def units(spark):
    # Some users have no views, and one has far more than the others.
    made = make_units(spark, {0: 400}, seed=6).select("user_id", "likes", "views")
    return made.unionByName(spark.createDataFrame([(9999, 800, 4000)], "user_id long, likes long, views long")).cache()


def test_all_users_are_dealt_and_only_half_one_gains(units, monkeypatch):
    monkeypatch.setattr(lift_simulation, "USERS", 7)
    drawn = lift_simulation.simulate_lifts(units, (0, 50), REPLICATES, 5, seed=2).cache()
    likes, views, users = units.agg(F.sum("likes"), F.sum("views"), F.count("*")).first()
    sums = drawn.groupBy("lift_percent", "replicate", F.col("bucket") >= 0).agg(
        F.sum("users"), F.sum("views"), F.sum("likes"), F.sum(F.col("views") * F.col("users")), F.sum(F.col("likes") * F.col("users"))
    ).collect()
    assert len(sums) == 2 * REPLICATES * 2
    totals = {(r[0], r[1]): (r[4], r[5]) for r in sums if r[2]}
    gains = []
    for lift, replicate, is_bucket, n, *_, weighted_views, weighted_likes in sums:
        assert n == users
        if not is_bucket:
            assert totals[lift, replicate] == (weighted_views, weighted_likes) and weighted_views == views
            gains.append((lift, weighted_likes - likes))
    assert {gain for lift, gain in gains if lift == 0} == {0}
    lifted = [gain for lift, gain in gains if lift == 50]
    mean = sum(lifted) / len(lifted)
    spread = math.sqrt(sum((g - mean) ** 2 for g in lifted) / (len(lifted) - 1))
    assert abs(mean - likes / 4) < 4 * spread / math.sqrt(len(lifted))
    share = drawn.where("bucket = -1 AND half = 1").agg(F.sum("users")).first()[0] / (users * 2 * REPLICATES)
    assert abs(share - 0.5) < 4 * 0.5 / math.sqrt(users * 2 * REPLICATES)


def test_pvalues_equal_the_tests_on_single_users(units):
    keys = ["lift_percent", "replicate"]
    drawn = lift_simulation.simulate_lifts(units, (0, 20), 4, 10, seed=3)
    single = drawn.where("bucket = -1").select(*keys, "half", "likes", "views", F.explode(F.sequence(F.lit(1), "users")).alias("user_id"))
    single = single.withColumn("ctr", F.try_divide("likes", "views")).cache()
    linear = linearized_likes(single.withColumn("control", F.lit(0)), "control", keys, "half")
    expected = {
        "welch": welch_ttest(single, "ctr", "half", 0, 1, keys),
        "mann_whitney": mann_whitney(single, "ctr", "half", 0, 1, keys),
        "smoothed_welch": welch_ttest(smoothed_ctr(single, 5.0, keys, "half"), "smoothed_ctr", "half", 0, 1, keys),
        "linearized_welch": welch_ttest(linear, "linearized_likes", "half", 0, 1, keys),
    }
    found = {(r["method"], r["lift_percent"], r["replicate"]): r["pvalue"] for r in method_power.simulated_tests(units, (0, 20), 4, 10, seed=3).collect()}
    assert len(found) == 6 * 2 * 4
    for method, tests in expected.items():
        for row in tests.collect():
            assert found[method, row["lift_percent"], row["replicate"]] == pytest.approx(row["pvalue"], rel=1e-7), method


def test_large_lifts_are_found_and_absent_ones_are_not(spark):
    # Users alike in activity, seen on one day.
    feed = make_units(spark, {0: 600}, seed=9).where("views > 0").select(
        "exp_group", "user_id", F.lit("2026-03-22 10:00:00").cast("timestamp").alias("time"),
        F.explode(F.concat(F.array_repeat(F.lit("like"), F.col("likes").cast("int")), F.array_repeat(F.lit("view"), F.col("views").cast("int")))).alias("action"),
    )
    rows = method_power.test_method_power(feed, "2026-03-22", "2026-03-22", (0, 60), 200, seed=4).collect()
    power = {(r["lift_percent"], r["method"]): r["power"] for r in rows}
    assert len(power) == 12 and all(r["replicates"] == 200 for r in rows)
    assert power[0, "welch"] < 0.13 and power[0, "mann_whitney"] < 0.13
    assert all(power[60, method] > 0.9 for method in method_power.METHODS)


def test_no_users_give_rows_without_power(spark):
    feed = spark.createDataFrame([], "exp_group int, user_id long, time timestamp, action string")
    rows = method_power.test_method_power(feed, "2026-03-22", "2026-03-22", (0,), 10).collect()
    assert len(rows) == 6 and {(r["replicates"], r["power"]) for r in rows} == {(0, None)}
