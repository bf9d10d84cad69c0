"""Every deterministic job equals its DuckDB reference statement on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from feedlens.plans import jobs
from feedlens.streaming import jobs as stream_jobs
from feedlens.plans.reference_sql import statements
from tests.compare import assert_same
from tests.conftest import data_root

JOB_FUNCTIONS = {
    "welch_ttest": jobs.welch_ttest_job,
    "stream_interval_metrics": stream_jobs.stream_interval_metrics,
    "stream_alerts": stream_jobs.stream_alerts,
    "stream_ingest_feed": stream_jobs.stream_ingest_feed,
}

# Among a thousand splits some have nearly equal means, whose t is a difference of rounded sums.
ABSOLUTE = {"resplit_salt_check": 1e-9}


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_reference(spark, sf001, name):
    job = JOB_FUNCTIONS.get(name) or getattr(jobs, name)
    assert_same(job(spark, sf001), sf001, statements()[name], abs_tol=ABSOLUTE.get(name, 1e-12))


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_reference_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    job = JOB_FUNCTIONS.get(name) or getattr(jobs, name)
    assert_same(job(spark, odd), odd, statements()[name], abs_tol=ABSOLUTE.get(name, 1e-12))
