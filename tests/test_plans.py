"""Plan checks: date filters reach the Parquet scan, columns are pruned, joins are equi-joins."""

from __future__ import annotations

import contextlib
import io

from feedlens.operators.cube import user_day_activity, user_feed_activity, profiled_message_activity
from feedlens.operators.experiments import plan_units, user_ctr
from feedlens.plans.alerts import metric_alerts
from feedlens.sources.tables import read_feed, read_messages, read_plans


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_window_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan(user_ctr(read_feed(spark, sf001), "2026-03-08", "2026-03-14"))
    assert "GreaterThanOrEqual(time,2026-03-08" in text and "LessThan(time,2026-03-15" in text
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp,exp_group:int>" in text


def test_alert_lookback_is_pushed_to_the_scan(spark, sf001):
    text = plan(metric_alerts(read_feed(spark, sf001), read_messages(spark, sf001), "2026-03-20T14:31:00+00:00"))
    assert "GreaterThanOrEqual(time,2026-03-19" in text and "LessThan(time,2026-03-20 14:30" in text


def test_cube_joins_are_equi_joins(spark, sf001):
    df = user_day_activity(user_feed_activity(read_feed(spark, sf001)), profiled_message_activity(read_messages(spark, sf001)))
    text = plan(df)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_plan_units_joins_on_arm_and_day(spark, sf001):
    plans = read_plans(spark, sf001)
    text = plan(plan_units(read_feed(spark, sf001), plans))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text
