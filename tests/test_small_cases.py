"""Hand-worked cases for the series rules, the tests, the transforms and the cube."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedlens.operators.cube import daily_cube_rows, user_profiles
from feedlens.operators.distributions import histogram, histogram_auto
from feedlens.operators.experiments import linearized_likes, pooled_ctr, smoothed_ctr
from feedlens.operators.hypothesis_tests import mann_whitney, welch_ttest
from feedlens.operators.timeseries import detect_anomalies, iqr_fences, smooth_band, step_change, trailing_baseline
from feedlens.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def series(spark, values, metric="m"):
    rows = [(metric, T0 + dt.timedelta(minutes=15 * i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def by_row(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("ts").collect()]


def test_spike_band_and_single_alert(spark):
    judged = detect_anomalies(series(spark, [10, 12, 11, 13, 12, 11, 12, 40]))
    rows = by_row(judged, "q25", "q75", "up_band", "low_band", "is_alert")
    assert rows[5][:2] == (11.0, 12.0)
    assert rows[4][0] is None
    assert rows[6][2:4] == (15.0, 8.0) and rows[7][2:4] == (15.0, 8.0)
    assert [r[4] for r in rows] == [False] * 7 + [True]
    changes = by_row(step_change(series(spark, [10, 12, 11, 13, 12, 11, 12, 40])), "diff", "direction")
    assert changes[7][0] == pytest.approx(-2.333333, abs=1e-6) and changes[7][1] == "up"
    assert changes[0] == (None, None)


def test_trailing_band_does_not_look_ahead(spark):
    values = [1, 2, 4, 8, 16, 32, 64, 128, 256, 512]
    judged = by_row(detect_anomalies(series(spark, values)), "value", "up_band", "is_alert")
    assert judged[6][1] == pytest.approx(39.0) and judged[6][2]
    centred = by_row(smooth_band(iqr_fences(series(spark, values)), centred=True), "up_centred")
    assert centred[6][0] == pytest.approx(97.5)


def test_flat_series(spark):
    judged = by_row(detect_anomalies(series(spark, [5] * 7 + [6])), "up_band", "low_band", "is_alert")
    assert judged[6] == (5.0, 5.0, False)
    assert judged[7][2]


def test_missing_values_never_alert(spark):
    judged = by_row(detect_anomalies(series(spark, [10, 12, None, 13, 12, 11, 12, 40, None])), "up_band", "is_alert")
    assert not any(r[1] for r in judged[:8] if r[0] is None)
    assert judged[8][1] is False


def test_step_change_zero_previous(spark):
    rows = by_row(step_change(series(spark, [0, 5, 5])), "diff", "direction")
    assert rows[1] == (None, None)
    assert rows[2] == (0.0, "down")


def test_ctr_baseline_is_mean_of_daily_ratios(spark):
    ratios = [1 / 10] * 6 + [80 / 100, 3 / 10]
    rows = [("ctr", dt.date(2026, 3, 1) + dt.timedelta(days=i), v) for i, v in enumerate(ratios)]
    df = spark.createDataFrame(rows, "metric string, date date, value double")
    last = trailing_baseline(df).orderBy(F.col("date").desc()).first()
    assert last["week_avg"] == pytest.approx(0.2)
    assert last["change"] == pytest.approx(0.5)
    assert last["days"] == 7


def test_baseline_skips_missing_days(spark):
    rows = [("dau", dt.date(2026, 3, 1), 10.0), ("dau", dt.date(2026, 3, 9), 20.0)]
    out = trailing_baseline(spark.createDataFrame(rows, "metric string, date date, value double"))
    later = out.where(F.col("date") == dt.date(2026, 3, 9)).first()
    assert later["week_avg"] is None and later["days"] == 0 and later["change"] is None


def arms(spark, a, b, col="v"):
    rows = [(1, float(x)) for x in a] + [(2, float(x)) for x in b]
    return spark.createDataFrame(rows, f"g int, {col} double")


def test_welch_example(spark):
    r = welch_ttest(arms(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "v", "g", 1, 2).first()
    assert r["t"] == pytest.approx(-1.897367, abs=1e-6)
    assert r["df"] == pytest.approx(5.882353, abs=1e-6)
    assert r["pvalue"] == pytest.approx(0.107531, abs=1e-6)


def test_t_tail_closed_forms(spark):
    from feedlens.functions.stats import student_t_two_sided

    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "t double, df double")
    p = [r[0] for r in df.select(student_t_two_sided(F.col("t"), F.col("df"))).collect()]
    assert p[0] == pytest.approx(0.5, abs=1e-12)
    assert p[1] == pytest.approx(1 - 2 / math.sqrt(6), abs=1e-12)


def test_welch_undefined_cases(spark):
    one = welch_ttest(arms(spark, [1], [2, 3]), "v", "g", 1, 2).first()
    assert one["t"] is None and one["pvalue"] is None and one["n_a"] == 1
    flat = welch_ttest(arms(spark, [3, 3], [3, 3]), "v", "g", 1, 2).first()
    assert flat["t"] is None
    empty = welch_ttest(arms(spark, [], [1, 2]), "v", "g", 1, 2).first()
    assert empty["n_a"] == 0 and empty["t"] is None


def test_mann_whitney_example_and_symmetry(spark):
    df = arms(spark, [1, 2, 2, 3], [2, 3, 4, 5])
    r = mann_whitney(df, "v", "g", 1, 2).first()
    assert r["u"] == pytest.approx(2.5)
    assert r["z"] == pytest.approx(1.488351, abs=1e-6)
    assert r["pvalue"] == pytest.approx(0.136658, abs=1e-6)
    other = mann_whitney(df, "v", "g", 2, 1).first()
    assert r["u"] + other["u"] == pytest.approx(16)


def test_mann_whitney_ranges_do_not_change_result(spark):
    import random

    rnd = random.Random(5)
    a = [rnd.randint(0, 30) / 10 for _ in range(300)]
    b = [rnd.randint(0, 35) / 10 for _ in range(280)]
    df = arms(spark, a, b)
    one = mann_whitney(df, "v", "g", 1, 2, ranges=1).first()
    many = mann_whitney(df, "v", "g", 1, 2, ranges=7).first()
    assert one["u"] == many["u"] and one["pvalue"] == pytest.approx(many["pvalue"], rel=1e-12)
    # Brute force: pairs where a wins, plus half the ties.
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert many["u"] == pytest.approx(u)


def test_mann_whitney_empty_arm(spark):
    r = mann_whitney(arms(spark, [], [1, 2, 3]), "v", "g", 1, 2).first()
    assert r["n_a"] == 0 and r["u"] is None and r["pvalue"] is None


def units(spark):
    rows = [(0, 1, 1, 4), (0, 2, 3, 6), (1, 3, 2, 5), (1, 4, 4, 5)]
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint").withColumn(
        "ctr", F.col("likes") / F.col("views")
    )


def test_smoothing_and_linearization(spark):
    u = units(spark)
    pooled = {r["exp_group"]: r["pooled_ctr"] for r in pooled_ctr(u).collect()}
    assert pooled[0] == pytest.approx(0.4) and pooled[1] == pytest.approx(0.6)
    sm = [r["smoothed_ctr"] for r in smoothed_ctr(u).orderBy("user_id").collect()]
    assert sm == pytest.approx([0.333333, 0.454545, 0.5, 0.7], abs=1e-6)
    lin = [r["linearized_likes"] for r in linearized_likes(u, 0).orderBy("user_id").collect()]
    assert lin == pytest.approx([-0.6, 0.6, 0.0, 2.0], abs=1e-12)
    assert sum(lin[:2]) == pytest.approx(0.0, abs=1e-12)


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(5)], "exp_group int, ctr double")
    rows = histogram(df, "ctr", 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 3]
    assert rows[0]["lower"] == 0.0 and rows[1]["upper"] == 4.0
    flat = histogram(spark.createDataFrame([(1, 2.0), (2, 2.0)], "exp_group int, ctr double"), "ctr", 10).collect()
    assert sorted((r["exp_group"], r["bin"], r["count"]) for r in flat) == [(1, 0, 1), (2, 0, 1)]


def test_histogram_auto_counts_sum_to_n(spark):
    import random

    rnd = random.Random(3)
    rows = [(g, rnd.random() ** 2) for g in (1, 2) for _ in range(200)] + [(1, None)]
    df = spark.createDataFrame(rows, "exp_group int, ctr double")
    out = histogram_auto(df, "ctr").collect()
    per_arm = {}
    for r in out:
        per_arm[r["exp_group"]] = per_arm.get(r["exp_group"], 0) + r["count"]
    assert per_arm == {1: 200, 2: 200}
    assert len({r["bin"] for r in out}) == len(out) // 2


def test_cube_small_case(spark):
    day = dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc)
    before = day - dt.timedelta(days=1)
    attrs = {1: (0, 20, "iOS"), 2: (1, 30, "Android"), 3: (1, 20, "iOS"), 4: (0, 30, "Android")}

    def msg(s, r, t):
        g, a, o = attrs[s]
        return (s, r, t, t, g, a, "X", None, o, "organic", 0)

    def feed(u, action):
        g, a, o = attrs[u]
        return (u, 7, action, day, day, g, a, "X", None, o, "organic", 0)

    messages = spark.createDataFrame(
        [msg(1, 2, day), msg(1, 2, day), msg(1, 3, day), msg(2, 1, day), msg(2, 4, day), msg(3, 1, before)],
        MESSAGE_SCHEMA,
    )
    feed_rows = spark.createDataFrame([feed(1, "view"), feed(1, "view"), feed(1, "like"), feed(4, "view")], FEED_SCHEMA)
    today = messages.where(F.col("time") >= dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc))
    cube = daily_cube_rows(feed_rows, today, user_profiles(messages))
    got = {(r["dimension"], r["dimension_value"]): tuple(r[c] for c in (
        "views", "likes", "messages_received", "messages_sent", "users_sent", "users_received"))
        for r in cube.collect()}
    assert got == {
        ("os", "iOS"): (2, 1, 2, 3, 2, 2),
        ("os", "Android"): (1, 0, 2, 2, 2, 1),
        ("gender", "0"): (3, 1, 1, 3, 2, 1),
        ("gender", "1"): (0, 0, 3, 2, 2, 2),
        ("age", "20"): (2, 1, 2, 3, 2, 2),
        ("age", "30"): (1, 0, 2, 2, 2, 1),
    }


def test_cube_null_dimension_is_its_own_group(spark):
    t = dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc)
    feed_rows = spark.createDataFrame(
        [(5, 1, "view", t, t, None, 30, "X", None, "iOS", "ads", 1), (5, 1, "view", t, t, 1, 30, "X", None, "iOS", "ads", 1)],
        FEED_SCHEMA,
    )
    messages = spark.createDataFrame([], MESSAGE_SCHEMA)
    cube = daily_cube_rows(feed_rows, messages, user_profiles(messages))
    gender = {r["dimension_value"]: r["views"] for r in cube.where(F.col("dimension") == "gender").collect()}
    assert gender == {None: 1, "1": 1}
    totals = {d: sum(r["views"] for r in cube.where(F.col("dimension") == d).collect()) for d in ("os", "gender", "age")}
    assert set(totals.values()) == {2}


def test_alert_message_text(spark):
    from feedlens.plans.alerts import alert_messages

    ts = dt.datetime(2026, 3, 20, 14, 15, tzinfo=dt.timezone.utc)
    rows = [
        ("views", ts, 50.0, 200.0, 0.75, 0.75, "down"),
        ("likes", ts, 12.5, 0.0, None, None, None),
        ("ctr", ts, 0.3, 0.2, -0.5, 0.5, "up"),
    ]
    alerts = spark.createDataFrame(
        rows, "metric string, ts timestamp, value double, previous double, diff double, abs_diff double, direction string"
    )
    now = dt.datetime(2026, 3, 20, 14, 31, tzinfo=dt.timezone.utc)
    out = {r["message_key"]: r["body"] for r in alert_messages(alerts, now, "chat:x").collect()}
    assert out["alert|2026-03-20T14:15|views"] == (
        "[DOWN] Metric views at 14:15 UTC\nCurrent value: 50.00\nPrevious bucket: 200.00\nChange: -75.00%"
    )
    assert out["alert|2026-03-20T14:15|likes"].endswith("Current value: 12.50\nPrevious bucket: 0.00\nChange: n/a")
    assert out["alert|2026-03-20T14:15|ctr"].startswith("[UP] Metric ctr at 14:15 UTC")
    assert out["alert|2026-03-20T14:15|ctr"].endswith("Change: +50.00%")


def test_group_ctr_quartiles_slices_and_formats(spark):
    from feedlens.functions.expressions import format_metric
    from feedlens.operators.cube import stack_slices
    from feedlens.operators.experiments import attach_group_ctr
    from feedlens.operators.timeseries import rolling_quartiles

    u = units(spark)
    own = {r["user_id"]: r["group_ctr"] for r in attach_group_ctr(u).collect()}
    assert own == pytest.approx({1: 0.4, 2: 0.4, 3: 0.6, 4: 0.6})
    ctl = {r["user_id"]: r["group_ctr"] for r in attach_group_ctr(u, 0).collect()}
    assert ctl == pytest.approx({1: 0.4, 2: 0.4, 3: 0.4, 4: 0.4})

    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("m", base + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate([5, 1, 4, 2, 3, 9])]
    q = rolling_quartiles(spark.createDataFrame(rows, "metric string, ts timestamp, value double")).orderBy("ts").collect()
    assert all(r["q25"] is None for r in q[:5])
    assert (q[5]["q25"], q[5]["q75"]) == (2.0, 4.0)

    a = spark.createDataFrame([("os", "iOS", 1)], "dimension string, dimension_value string, views bigint")
    b = spark.createDataFrame([("age", "20", 2)], "dimension string, dimension_value string, views bigint")
    stacked = stack_slices([a, b], dt.date(2026, 3, 10)).collect()
    assert sorted((r["dimension"], r["views"], r["event_date"]) for r in stacked) == [
        ("age", 2, dt.date(2026, 3, 10)), ("os", 1, dt.date(2026, 3, 10))]

    df = spark.createDataFrame([(0.05123,), (None,)], "x double")
    texts = [tuple(r) for r in df.select(format_metric("x", 4), format_metric("x", 0), format_metric("x", "percent")).collect()]
    assert texts == [("0.0512", "0", "+5.12%"), ("n/a", "n/a", "n/a")]
