"""The cube kept up to date from new rows equals one built from all rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedlens.functions.expressions import utc_timestamp
from feedlens.operators.cube import daily_cube_rows
from feedlens.plans import cube_refresh
from feedlens.plans.cube_etl import cube_backfill_merge
from feedlens.plans.cube_refresh import refresh_cube
from feedlens.schemas import CUBE_COUNTERS
from feedlens.sources.sinks import read_cube_table
from feedlens.sources.tables import read_cube, read_feed, read_messages
from tests.conftest import data_root

BUILT = dt.datetime(2026, 3, 22, 12, tzinfo=dt.timezone.utc)
SLICE = ["event_date", "dimension", "dimension_value"]


def ordered(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*SLICE, *CUBE_COUNTERS).collect()), key=str)


def received_before(log, moment):
    return log.where(F.col("received_at") < utc_timestamp(moment))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_cube_equals_full_backfill(spark, scratch, scale):
    folder = os.path.join(data_root(), scale)
    feed, messages, stored = read_feed(spark, folder), read_messages(spark, folder), read_cube(spark, folder)
    then = [received_before(log, BUILT) for log in (feed, messages)]
    cube_backfill_merge(spark, *then, f"{scratch}/cube", stored)
    full = cube_backfill_merge(spark, feed, messages, f"{scratch}/full", stored)

    found = {tuple(r)[:3]: r for r in refresh_cube(spark, feed, messages, f"{scratch}/cube", BUILT).collect()}
    assert ordered(read_cube_table(spark, f"{scratch}/cube")) == ordered(full)
    old = {row[:3]: row for row in ordered(daily_cube_rows(*then))}
    new = {row[:3]: row for row in ordered(daily_cube_rows(feed, messages))}
    assert set(found) == {key for key, row in new.items() if old.get(key) != row}
    assert all(row["is_new"] == (key not in old) for key, row in found.items())

    assert refresh_cube(spark, feed, messages, f"{scratch}/cube", BUILT).count() == 0
    assert ordered(read_cube_table(spark, f"{scratch}/cube")) == ordered(full)


def test_a_refresh_that_was_broken_off_is_finished_by_the_next(spark, sf0001, scratch, monkeypatch):
    feed, messages = read_feed(spark, sf0001), read_messages(spark, sf0001)
    path = f"{scratch}/cube"
    cube_backfill_merge(spark, received_before(feed, BUILT), received_before(messages, BUILT), path)

    def fail(*args):
        raise RuntimeError("made to fail")

    later = BUILT + dt.timedelta(days=3)
    with monkeypatch.context() as patch:
        patch.setattr(cube_refresh, "replace_slices", fail)
        with pytest.raises(RuntimeError, match="made to fail"):
            refresh_cube(spark, received_before(feed, later), received_before(messages, later), path, BUILT)
    refresh_cube(spark, feed, messages, path, BUILT)
    assert ordered(read_cube_table(spark, path)) == ordered(daily_cube_rows(feed, messages))
