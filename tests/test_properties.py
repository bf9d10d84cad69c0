"""Properties that hold for any input, checked on generated tables.

Each example runs a few small Spark jobs, so example counts are kept low;
several cases are packed into one job through the ``by`` keys where the
operator takes them.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators.cube import dimension_slices
from feedlens.operators.distributions import histogram
from feedlens.operators.experiments import linearized_likes
from feedlens.operators.hypothesis_tests import mann_whitney, welch_ttest
from feedlens.schemas import CUBE_COUNTERS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small_values = st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=25)
cases = st.lists(st.tuples(small_values, small_values), min_size=1, max_size=4)


def _arm_rows(spark, cases):
    rows = [(k, 1, float(x)) for k, (a, _) in enumerate(cases) for x in a]
    rows += [(k, 2, float(x)) for k, (_, b) in enumerate(cases) for x in b]
    return spark.createDataFrame(rows, "case int, g int, v double")


@SETTINGS
@given(cases)
def test_rank_sum_equals_pair_count_and_is_symmetric(spark, cases):
    df = _arm_rows(spark, cases)
    ab = {r["case"]: r for r in mann_whitney(df, "v", "g", 1, 2, by=["case"], ranges=3).collect()}
    ba = {r["case"]: r for r in mann_whitney(df, "v", "g", 2, 1, by=["case"]).collect()}
    for k, (a, b) in enumerate(cases):
        brute = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
        if ab[k]["u"] is None:
            # Undefined only when every value is tied: no spread to rank.
            assert len(set(a) | set(b)) == 1
            continue
        assert ab[k]["u"] == brute
        assert ab[k]["u"] + ba[k]["u"] == len(a) * len(b)
        assert math.isclose(ab[k]["pvalue"], ba[k]["pvalue"], rel_tol=1e-12)


@SETTINGS
@given(cases)
def test_welch_equals_direct_formula_and_ignores_partitioning(spark, cases):
    df = _arm_rows(spark, cases)
    got = {r["case"]: r for r in welch_ttest(df, "v", "g", 1, 2, by=["case"]).collect()}
    spread = {r["case"]: r for r in welch_ttest(df.repartition(7), "v", "g", 1, 2, by=["case"]).collect()}
    for k, (a, b) in enumerate(cases):
        assert got[k]["n_a"] == len(a) and got[k]["n_b"] == len(b)
        xa, xb = np.array(a, float), np.array(b, float)
        defined = len(a) >= 2 and len(b) >= 2 and (xa.var(ddof=1) > 0 or xb.var(ddof=1) > 0)
        if not defined:
            assert got[k]["t"] is None
            continue
        sa, sb = xa.var(ddof=1) / len(a), xb.var(ddof=1) / len(b)
        t = (xa.mean() - xb.mean()) / math.sqrt(sa + sb)
        df_w = (sa + sb) ** 2 / (sa**2 / (len(a) - 1) + sb**2 / (len(b) - 1))
        assert math.isclose(got[k]["t"], t, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[k]["df"], df_w, rel_tol=1e-9)
        assert 0.0 <= got[k]["pvalue"] <= 1.0
        assert math.isclose(spread[k]["pvalue"], got[k]["pvalue"], rel_tol=1e-9, abs_tol=1e-15)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))), min_size=1, max_size=60),
    st.integers(1, 12),
)
def test_histogram_counts_sum_to_values_per_arm(spark, rows, bins):
    df = spark.createDataFrame(rows, "exp_group int, ctr double")
    out = histogram(df, "ctr", bins).collect()
    counted = {}
    for r in out:
        assert 0 <= r["bin"] < bins
        counted[r["exp_group"]] = counted.get(r["exp_group"], 0) + r["count"]
    expected = {}
    for g, v in rows:
        if v is not None:
            expected[g] = expected.get(g, 0) + 1
    assert {g: c for g, c in counted.items() if c} == expected


units_rows = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 20), st.integers(0, 40)), min_size=1, max_size=40
)


@SETTINGS
@given(units_rows)
def test_control_linearized_likes_sum_to_zero(spark, rows):
    data = [(g, i, min(likes, views), views) for i, (g, likes, views) in enumerate(rows)]
    df = spark.createDataFrame(data, "exp_group int, user_id bigint, likes bigint, views bigint")
    out = linearized_likes(df, 0).where(F.col("exp_group") == 0)
    total_views = sum(v for g, _, _, v in data if g == 0)
    total = out.agg(F.sum("linearized_likes").alias("s")).first()["s"]
    if total_views == 0:
        # No control views: the control CTR, and so the metric, is undefined.
        assert total is None
    else:
        assert abs(total) <= 1e-9 * max(1, total_views)


activity_rows = st.lists(
    st.tuples(
        st.sampled_from(["iOS", "Android", None]), st.sampled_from([0, 1, None]), st.integers(14, 60),
        *[st.integers(0, 9) for _ in CUBE_COUNTERS],
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(activity_rows)
def test_every_dimension_has_the_same_totals(spark, rows):
    day = dt.date(2026, 3, 10)
    schema = "os string, gender int, age int, " + ", ".join(f"{c} bigint" for c in CUBE_COUNTERS)
    df = spark.createDataFrame(rows, schema).withColumn("event_date", F.lit(day))
    out = dimension_slices(df).groupBy("dimension").agg(*[F.sum(c).alias(c) for c in CUBE_COUNTERS]).collect()
    expected = [sum(r[3 + i] for r in rows) for i in range(len(CUBE_COUNTERS))]
    assert sorted(r["dimension"] for r in out) == ["age", "gender", "os"]
    for r in out:
        assert [r[c] for c in CUBE_COUNTERS] == expected
