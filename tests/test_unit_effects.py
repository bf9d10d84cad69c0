"""Hand-worked cases of adjusted CTR, guardrails, retention, user bitmaps and salted halves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.expressions import salted_half
from feedlens.operators.retention import retention_cohorts
from feedlens.operators.user_bitmaps import metric_rollups
from feedlens.plans.experiments import resplit_salt_check
from feedlens.plans.unit_effects import experiment_cuped, experiment_guardrails

FEED = "user_id long, action string, time timestamp, exp_group int, source string"
MESSAGES = "user_id long, receiver_id long, time timestamp, exp_group int"
PLANS = "exp_id long, control_group int, treatment_group int, start_date date, end_date date"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def plans(spark):
    window = dt.date(2026, 3, 10), dt.date(2026, 3, 12)
    return spark.createDataFrame([(1, 1, 2, *window), (2, 3, 4, *window)], PLANS)


def feed_of(spark, likes: dict[int, int], before: dict[int, int]):
    """Ten views per user in the window and ten before it, with the given likes."""
    rows = []
    for user, liked in likes.items():
        rows += [(user, "view", at(10), 1 + user % 2, "ads")] * 10 + [(user, "like", at(11), 1 + user % 2, "ads")] * liked
    for user, liked in before.items():
        rows += [(user, "view", at(5), 0, "ads")] * 10 + [(user, "like", at(5), 0, "ads")] * liked
    return spark.createDataFrame(rows, FEED)


def test_earlier_ctr_that_explains_everything_leaves_no_variance(spark):
    likes = {2: 1, 3: 2, 4: 3, 5: 6, 6: 5, 7: 4}
    one, none = experiment_cuped(feed_of(spark, likes, likes), plans(spark)).orderBy("exp_id").collect()
    assert (one["n_control"], one["n_treatment"], one["matched"]) == (3, 3, 6)
    assert one["theta"] == pytest.approx(1) and one["variance_ratio"] == pytest.approx(0, abs=1e-12)
    assert one["control_mean"] == pytest.approx(0.35) == one["treatment_mean"]
    assert tuple(none) == (2, 0, 0, 0, *[None] * 6)


def test_without_earlier_rows_ctr_is_not_adjusted(spark):
    one = experiment_cuped(feed_of(spark, {2: 1, 3: 2, 4: 3, 5: 6}, {}), plans(spark)).where("exp_id = 1").first()
    assert (one["matched"], one["theta"], one["variance_ratio"]) == (0, 0.0, 1.0)
    assert (one["control_mean"], one["treatment_mean"]) == (pytest.approx(0.2), pytest.approx(0.4))
    empty = experiment_cuped(feed_of(spark, {2: 1}, {}), plans(spark).limit(0))
    assert empty.count() == 0


def test_guardrails_count_users_of_either_log(spark):
    feed = spark.createDataFrame([(1, "view", at(10), 1, "ads"), (1, "view", at(10), 1, "ads"), (2, "like", at(12), 2, "ads")], FEED)
    sent = spark.createDataFrame([(1, 5, at(11), 1), (3, None, at(10), 1), (2, 5, at(13), 2)], MESSAGES)
    rows = experiment_guardrails(feed, sent, plans(spark)).where("exp_id = 1").collect()
    found = {r["metric"]: (r["n_control"], r["n_treatment"], r["control_mean"], r["treatment_mean"], r["lift"]) for r in rows}
    assert found == {
        "views": (2, 1, 1.0, 0.0, -1.0), "likes": (2, 1, 0.0, 1.0, None),
        "messages_sent": (2, 1, 0.5, 0.0, -1.0), "active_days": (2, 1, 1.5, 1.0, pytest.approx(-1 / 3)),
    }


def test_retention_lists_days_without_anyone(spark):
    seen = [(1, 1, "ads"), (1, 4, "ads"), (1, 4, "ads"), (2, 1, "ads"), (2, 2, "organic")]
    feed = spark.createDataFrame([(user, "view", at(day), 0, source) for user, day, source in seen], FEED)
    rows = retention_cohorts(feed).orderBy("source", "day_number").collect()
    assert [(r["source"], r["day_number"], r["cohort_users"], r["active_users"]) for r in rows] == [
        ("ads", 0, 2, 2), ("ads", 1, 2, 0), ("ads", 2, 2, 0), ("ads", 3, 2, 1),
        ("organic", 0, 1, 1), ("organic", 1, 1, 0), ("organic", 2, 1, 0),
    ]
    assert retention_cohorts(feed.limit(0)).count() == 0


def test_bitmaps_keep_users_apart_whatever_their_id(spark):
    ids = [0, 1, -1, 32_768, 32_769, -32_768, 2**62, -(2**62)]
    feed = spark.createDataFrame([(i, "view", at(1, hour), 0, "ads") for i in ids for hour in (3, 3, 9)], FEED)
    rows = metric_rollups(feed, spark.createDataFrame([], MESSAGES)).orderBy("every_seconds", "ts").collect()
    assert [(r["every_seconds"], r["users_feed"], r["views"], r["users_msg"]) for r in rows] == [
        (900, 8, 16, None), (900, 8, 8, None), (3600, 8, 16, None), (3600, 8, 8, None), (86_400, 8, 24, None),
    ]


def test_an_experiment_gets_the_halves_that_were_tested(spark):
    users = spark.range(500).select(F.col("id").alias("user_id"))
    feed = users.select("user_id", F.lit("view").alias("action"), F.lit(at(10)).alias("time"), F.lit(0).alias("exp_group"))
    tested = {r["salt"]: r["users_a"] for r in resplit_salt_check(feed, "2026-03-10", "2026-03-10", 130).collect()}
    assert sorted(tested) == list(range(1, 131))
    for salt in (1, 63, 64, 127, 130):
        assert tested[salt] == users.where(salted_half("user_id", salt) == 0).count()
