"""Row-window rules on metric series: step change, IQR bands, anomaly verdicts,
trailing baselines.

A series is ``(by..., metric)`` ordered by ``ts``; neighbours are adjacent
rows, even across gaps in time. Series are per metric (and segment) over
aggregated buckets, so their length grows with the time span, not with the
number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(by: list[str], order: str) -> Window:
    return Window.partitionBy(*by).orderBy(order)


def step_change(series: DataFrame, by: list[str] | None = None, order: str = "ts", value: str = "value") -> DataFrame:
    """Previous value, ``diff = 1 - value/previous``, its size and direction.

    Direction is 'up' when diff < 0, else 'down' (also when unchanged), null
    when diff is null.
    """
    by = list(by or ["metric"])
    w = _window(by, order)
    prev = F.lag(value).over(w)
    out = series.withColumn("previous", prev)
    diff = F.when(F.col("previous") != 0, F.lit(1.0) - F.col(value) / F.col("previous"))
    out = out.withColumn("diff", diff).withColumn("abs_diff", F.abs("diff"))
    direction = F.when(F.col("diff") < 0, F.lit("up")).when(F.col("diff") >= 0, F.lit("down"))
    return out.withColumn("direction", direction)


def rolling_quartiles(
    series: DataFrame, n: int = 5, by: list[str] | None = None, order: str = "ts", value: str = "value"
) -> DataFrame:
    """Interpolated 25th and 75th percentiles (``q25``, ``q75``) of the ``n`` rows before each row.

    Null unless all ``n`` preceding rows exist and are non-null.
    """
    by = list(by or ["metric"])
    frame = _window(by, order).rowsBetween(-n, -1)
    full = F.count(value).over(frame) == n
    q25 = F.when(full, F.percentile(value, 0.25).over(frame))
    q75 = F.when(full, F.percentile(value, 0.75).over(frame))
    return series.withColumn("q25", q25).withColumn("q75", q75)


def iqr_fences(
    series: DataFrame, a: float = 3.0, n: int = 5, by: list[str] | None = None, order: str = "ts", value: str = "value"
) -> DataFrame:
    """Trailing quartiles of the ``n`` rows before each row and the fences.

    q25 and q75 are linearly interpolated percentiles, null unless all ``n``
    preceding rows exist and are non-null; ``up = q75 + a*iqr`` and
    ``low = q25 - a*iqr``.
    """
    out = rolling_quartiles(series, n, by, order, value)
    iqr = F.col("q75") - F.col("q25")
    return out.withColumn("up", F.col("q75") + F.lit(a) * iqr).withColumn("low", F.col("q25") - F.lit(a) * iqr)


def _band(col: str, frame) -> Column:
    return F.when(F.count(col).over(frame) >= 2, F.avg(col).over(frame))


def smooth_band(
    fenced: DataFrame, n: int = 5, centred: bool = False, by: list[str] | None = None, order: str = "ts"
) -> DataFrame:
    """Mean of each fence over the row and the ``n//2`` rows before it.

    ``centred`` also takes the ``n//2`` rows after it, as drawn on charts; it
    looks ahead and never decides an alert. Null unless two values exist.
    """
    by = list(by or ["metric"])
    half = n // 2
    if centred:
        frame = _window(by, order).rowsBetween(-half, half)
        return fenced.withColumn("up_centred", _band("up", frame)).withColumn("low_centred", _band("low", frame))
    frame = _window(by, order).rowsBetween(-half, 0)
    return fenced.withColumn("up_band", _band("up", frame)).withColumn("low_band", _band("low", frame))


def detect_anomalies(
    series: DataFrame, a: float = 3.0, n: int = 5, by: list[str] | None = None, order: str = "ts", value: str = "value"
) -> DataFrame:
    """Verdict on every row: the value lies strictly outside the trailing band.

    A missing value or band is not an alert. Judging every row on the band
    it had when it was the latest replays what a live check would have said.
    """
    fenced = iqr_fences(series, a, n, by, order, value)
    banded = smooth_band(fenced, n, False, by, order)
    outside = (F.col(value) > F.col("up_band")) | (F.col(value) < F.col("low_band"))
    return banded.withColumn("is_alert", F.coalesce(outside, F.lit(False)))


def trailing_baseline(
    series: DataFrame, days: int = 7, by: list[str] | None = None, order: str = "date", value: str = "value"
) -> DataFrame:
    """Mean of the non-null values on the ``days`` calendar days before each row.

    A missing day shortens the average rather than reaching further back.
    ``change = value / week_avg - 1``, null when the mean is null or 0.
    """
    by = list(by or ["metric"])
    frame = Window.partitionBy(*by).orderBy(F.unix_date(F.col(order))).rangeBetween(-days, -1)
    out = series.withColumn("week_avg", F.avg(value).over(frame)).withColumn(
        "days", F.count(value).over(frame).cast("int")
    )
    out = out.withColumn("week_avg", F.when(F.col("days") > 0, F.col("week_avg")))
    change = F.when(F.col("week_avg") != 0, F.col(value) / F.col("week_avg") - F.lit(1.0))
    return out.withColumn("change", change)
