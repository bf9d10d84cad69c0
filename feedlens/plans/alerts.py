"""Anomaly alerts on the six bucket metrics.

A metric alerts when its latest value lies strictly outside a band built
from the interquartile range of the five buckets before it (fences
``q75 + a*iqr`` and ``q25 - a*iqr``, each smoothed over the last three
rows). The same rule replays over history (backtest), per segment, on
hourly buckets, and for the live check over the lookback window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.expressions import (
    as_datetime,
    format_number,
    format_percent,
    hour_minute,
    utc_minute_label,
)
from feedlens.operators.filters import alert_lookback
from feedlens.operators.metrics import interval_metrics, melt_metrics
from feedlens.operators.timeseries import detect_anomalies, iqr_fences, smooth_band, step_change
from feedlens.schemas import ALERT_METRICS


def metric_series(feed: DataFrame, messages: DataFrame, every_seconds: int = 900, by: list[str] | None = None) -> DataFrame:
    """Long form of the bucket metrics: (by..., ts, metric, value)."""
    by = list(by or [])
    wide = interval_metrics(feed, messages, every_seconds, by)
    return melt_metrics(wide, [*by, "ts"], ALERT_METRICS)


def iqr_band(feed: DataFrame, messages: DataFrame, a: float = 3.0, n: int = 5, every_seconds: int = 900) -> DataFrame:
    series = metric_series(feed, messages, every_seconds)
    return iqr_fences(series, a, n).select("ts", "metric", "value", "q25", "q75", "up", "low")


def alert_backtest(
    feed: DataFrame,
    messages: DataFrame,
    a: float = 3.0,
    n: int = 5,
    every_seconds: int = 900,
    by: list[str] | None = None,
) -> DataFrame:
    """Band and verdict on every bucket of every metric (and segment)."""
    by = list(by or [])
    series = metric_series(feed, messages, every_seconds, by)
    judged = detect_anomalies(series, a, n, by=[*by, "metric"])
    return judged.select(*by, "ts", "metric", "value", "up_band", "low_band", "is_alert")


def step_changes(feed: DataFrame, messages: DataFrame, every_seconds: int = 900) -> DataFrame:
    series = metric_series(feed, messages, every_seconds)
    return step_change(series).select("ts", "metric", "value", "previous", "diff", "abs_diff", "direction")


def lookback_series(
    feed: DataFrame,
    messages: DataFrame,
    now: dt.datetime | str,
    every_seconds: int = 900,
    include_open_bucket: bool = False,
) -> DataFrame:
    """Long-form bucket metrics over the alert lookback ending at ``now``."""
    f = alert_lookback(feed, now, every_seconds, include_open_bucket)
    m = alert_lookback(messages, now, every_seconds, include_open_bucket)
    return metric_series(f, m, every_seconds)


def latest_alerts(series: DataFrame, a: float = 3.0, n: int = 5) -> DataFrame:
    """Metrics whose last bucket in ``series`` is anomalous, with its change."""
    judged = step_change(detect_anomalies(series, a, n))
    last = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    latest = judged.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1)
    return latest.where(F.col("is_alert")).select(
        "ts", "metric", "value", "previous", "diff", "abs_diff", "direction"
    )


def chart_series(series: DataFrame, alerting: DataFrame, a: float = 3.0, n: int = 5) -> DataFrame:
    """``series`` of the metrics in ``alerting`` with the centred band, for charts."""
    kept = series.join(alerting.select("metric"), "metric", "left_semi")
    centred = smooth_band(iqr_fences(kept, a, n), n, centred=True)
    return centred.select(
        "metric", "ts", hour_minute("ts").alias("hm"), "value", "up_centred", "low_centred"
    )


def metric_alerts(
    feed: DataFrame,
    messages: DataFrame,
    now: dt.datetime | str,
    a: float = 3.0,
    n: int = 5,
    every_seconds: int = 900,
    include_open_bucket: bool = False,
) -> DataFrame:
    """Metrics whose last bucket of the lookback is anomalous, with its change.

    Only the last bucket of each metric's series is judged. By default it is
    the last closed bucket; ``include_open_bucket`` judges the bucket holding
    ``now`` with the rows seen so far.
    """
    series = lookback_series(feed, messages, now, every_seconds, include_open_bucket)
    return latest_alerts(series, a, n)


def alert_chart_series(
    feed: DataFrame,
    messages: DataFrame,
    now: dt.datetime | str,
    a: float = 3.0,
    n: int = 5,
    every_seconds: int = 900,
    include_open_bucket: bool = False,
) -> DataFrame:
    """Lookback series with the centred band, for each metric alerting now."""
    series = lookback_series(feed, messages, now, every_seconds, include_open_bucket)
    return chart_series(series, latest_alerts(series, a, n), a, n)


def alert_messages(alerts: DataFrame, now: dt.datetime | str, recipient: str) -> DataFrame:
    """Outbox rows for alerts: key ``alert|yyyy-MM-ddTHH:mm|metric`` and a text body.

    The body names the metric, its bucket, the current and previous values
    and the signed relative change (``value / previous - 1``).
    """
    marker = F.when(F.col("direction") == "up", F.lit("[UP]")).otherwise(F.lit("[DOWN]"))
    # Signed change against the previous bucket, so a drop reads as negative.
    change = F.when(F.col("previous") != 0, F.col("value") / F.col("previous") - F.lit(1.0))
    body = F.concat_ws(
        "\n",
        F.concat(marker, F.lit(" Metric "), F.col("metric"), F.lit(" at "), hour_minute("ts"), F.lit(" UTC")),
        F.concat(F.lit("Current value: "), format_number("value", 2)),
        F.concat(F.lit("Previous bucket: "), format_number("previous", 2)),
        F.concat(F.lit("Change: "), format_percent(change)),
    )
    return alerts.select(
        F.concat(F.lit("alert|"), utc_minute_label("ts"), F.lit("|"), F.col("metric")).alias("message_key"),
        F.lit("alert").alias("kind"),
        F.lit(as_datetime(now)).alias("as_of"),
        F.lit(recipient).alias("recipient"),
        body.alias("body"),
    )
