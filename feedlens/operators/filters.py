"""Row filters on the raw ``time`` column, written so Parquet scans can skip data.

Every calendar filter is a half-open range on the raw timestamp, which Spark
pushes down to the Parquet reader, instead of a predicate on a derived date.
When the rows carry ``event_date`` (logs stored partitioned by UTC date), the
matching date range is added too, so whole partitions outside it are never
listed or read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import as_date, as_datetime, floor_time, utc_timestamp


PARTITION_COLUMN = "event_date"


def prune_days(df: DataFrame, first: dt.date, last: dt.date, time_col: str = "time") -> DataFrame:
    """Add the partition range [first, last] when the rows carry ``event_date``.

    ``event_date`` is the UTC date of ``time`` wherever it is stored, so the
    range only repeats a filter on ``time`` in a form the scan can use to
    skip partitions; it never removes a row the time filter keeps.
    """
    if PARTITION_COLUMN in df.columns and time_col == "time":
        return df.where(F.col(PARTITION_COLUMN).between(F.lit(first), F.lit(last)))
    return df


def between_dates(df: DataFrame, start: dt.date | str, end: dt.date | str, time_col: str = "time") -> DataFrame:
    """Rows whose UTC date of ``time_col`` lies in [start, end], both ends included."""
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    rows = prune_days(df, lo, as_date(end), time_col)
    return rows.where((F.col(time_col) >= utc_timestamp(lo)) & (F.col(time_col) < utc_timestamp(hi)))


def trailing_days(df: DataFrame, as_of: dt.date | str, days: int, time_col: str = "time") -> DataFrame:
    """The ``days`` calendar days that end the day before ``as_of``."""
    as_of = as_date(as_of)
    return between_dates(df, as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1), time_col)


def alert_lookback(
    df: DataFrame,
    now: dt.datetime | str,
    every_seconds: int = 900,
    include_open_bucket: bool = False,
    time_col: str = "time",
) -> DataFrame:
    """Rows from 00:00 UTC of the day before ``now`` up to the judged bucket.

    By default only closed buckets are kept: rows before the start of the
    bucket holding ``now``. ``include_open_bucket`` keeps rows up to and
    including ``now`` itself, so the bucket that has just opened is present.
    """
    now = as_datetime(now)
    start = dt.datetime.combine(now.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    df = prune_days(df, start.date(), now.astimezone(dt.timezone.utc).date(), time_col)
    t = F.col(time_col)
    if include_open_bucket:
        return df.where((t >= utc_timestamp(start)) & (t <= utc_timestamp(now)))
    epoch = int(now.timestamp())
    bucket_start = dt.datetime.fromtimestamp(epoch - epoch % every_seconds, dt.timezone.utc)
    return df.where((t >= utc_timestamp(start)) & (t < utc_timestamp(bucket_start)))


def select_groups(df: DataFrame, groups, group_col: str = "exp_group") -> DataFrame:
    """Rows of the given experiment arms."""
    if isinstance(groups, int):
        groups = [groups]
    return df.where(F.col(group_col).isin(list(groups)))
