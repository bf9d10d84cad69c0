"""Logs stored partitioned by UTC date give the same results as flat files,
and date filters prune the partitions outside their range."""

from __future__ import annotations

import contextlib
import io
import os
import shutil

import pytest

from feedlens.functions.expressions import utc_date
from feedlens.plans import jobs
from feedlens.sources.tables import read_feed
from feedlens.streaming import jobs as stream_jobs
from tests.compare import _close, _key, _norm


@pytest.fixture(scope="module")
def partitioned(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("partitioned"))
    for log in ("feed_actions", "message_actions"):
        rows = spark.read.parquet(f"{sf0001}/{log}.parquet").withColumn("event_date", utc_date("time"))
        rows.write.partitionBy("event_date").parquet(f"{folder}/{log}.parquet")
    for table in ("experiment_plans", "activity_cube", "sent_notifications"):
        src = f"{sf0001}/{table}.parquet"
        (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, f"{folder}/{table}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


JOBS = {
    "daily_cube_etl": jobs.daily_cube_etl,
    "full_daily_report": jobs.full_daily_report,
    "metric_alerts": jobs.metric_alerts,
    "experiment_scorecard": jobs.experiment_scorecard,
    "alert_backtest": jobs.alert_backtest,
    "stream_interval_metrics": stream_jobs.stream_interval_metrics,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_partitioned_logs_give_same_rows(spark, sf0001, partitioned, name):
    flat, parted = JOBS[name](spark, sf0001), JOBS[name](spark, partitioned)
    assert flat.columns == parted.columns
    a, b = _rows(flat), _rows(parted)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


def test_date_filter_prunes_partitions(spark, partitioned):
    from feedlens.operators.filters import between_dates

    feed = read_feed(spark, partitioned)
    assert "event_date" in feed.columns
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        between_dates(feed, "2026-03-28", "2026-03-28").explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "event_date#" in plan and "2026-03-28" in plan
