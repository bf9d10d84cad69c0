"""Daily reports: yesterday's key metrics against the week before.

The feed report gives DAU, likes, views and CTR of the report day with the
seven-day series behind its charts. The full report joins feed and
messenger days over the last eight days and compares each metric of the
report day with the mean of the days before it (a mean of daily values,
so the CTR baseline is a mean of daily ratios).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.expressions import (
    MICROS_PER_DAY,
    as_date,
    day_start,
    format_number,
    format_percent,
    safe_ratio,
    utc_date,
)
from feedlens.operators.filters import trailing_days
from feedlens.operators.metrics import daily_feed_metrics, daily_metrics, melt_metrics
from feedlens.operators.timeseries import trailing_baseline
from feedlens.schemas import DAILY_METRICS

FEED_CHART_METRICS = ["dau", "ctr", "likes", "views"]
REPORT_COLUMNS = ["date", "dau", "likes", "views", "ctr", "messages", "dau_msg"]
FULL_CHART_METRICS = ["messages", "ctr", "likes", "views"]


def report_day(as_of) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=1)


def feed_daily_report(feed: DataFrame, as_of) -> DataFrame:
    """One row for the report day D = as_of - 1; none when D has no feed rows."""
    daily = daily_feed_metrics(trailing_days(feed, as_of, 1))
    return daily.select(F.col("date").alias("report_date"), "dau", "likes", "views", "ctr")


def full_report_days(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Days D-7..D with rows in both logs, with the six daily metrics."""
    return daily_metrics(trailing_days(feed, as_of, 8), trailing_days(messages, as_of, 8))


def full_daily_report(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Per metric: the report day's value, the mean of the earlier kept days, the change."""
    return compare_with_week(full_report_days(feed, messages, as_of), as_of)


def compare_with_week(days: DataFrame, as_of) -> DataFrame:
    """The rows of the full report, from its days."""
    d = report_day(as_of)
    long = melt_metrics(days, ["date"], DAILY_METRICS)
    base = trailing_baseline(long, days=7)
    return base.where(F.col("date") == F.lit(d)).select(
        F.col("date").alias("report_date"), "metric", "value", "week_avg", "change"
    )


def full_report_table(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """The full report's daily table, in the CSV column order (without the index)."""
    return full_report_days(feed, messages, as_of).select(*REPORT_COLUMNS)


def daily_baseline_changes(daily: DataFrame, days: int = 7) -> DataFrame:
    """Every day and metric against the mean of the ``days`` calendar days before it."""
    long = melt_metrics(daily, ["date"], DAILY_METRICS)
    return trailing_baseline(long, days=days).select("date", "metric", "value", "week_avg", "days", "change")


def _label(date_col: str = "date"):
    return F.date_format(F.col(date_col), "EEE dd/MM")


def report_chart_series(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Labelled daily points of both reports' charts.

    Chart 'feed': D-6..D with feed rows; chart 'full': D-7..D in both logs,
    with ``mean_line`` the mean of the metric over the chart's days other than D.
    """
    d = report_day(as_of)
    feed_days = daily_feed_metrics(trailing_days(feed, as_of, 7))
    feed_long = melt_metrics(feed_days, ["date"], FEED_CHART_METRICS).select(
        F.lit("feed").alias("chart"), "date", "metric", "value", F.lit(None).cast("double").alias("mean_line")
    )
    full_long = melt_metrics(full_report_days(feed, messages, as_of), ["date"], FULL_CHART_METRICS)
    w = Window.partitionBy("metric")
    mean_line = F.avg(F.when(F.col("date") != F.lit(d), F.col("value"))).over(w)
    full_long = full_long.select(F.lit("full").alias("chart"), "date", "metric", "value", mean_line.alias("mean_line"))
    both = feed_long.unionByName(full_long)
    return both.select("chart", "date", _label().alias("label"), "metric", "value", "mean_line")


def feed_report_message(report: DataFrame, as_of, recipient: str) -> DataFrame:
    """Outbox row of the feed report, keyed ``report|yyyy-MM-dd|feed``."""
    sent_at = day_start(as_date(as_of)) + dt.timedelta(hours=11)
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed report for "), F.date_format("report_date", "dd/MM/yyyy")),
        F.concat(F.lit("DAU: "), format_number("dau", 0)),
        F.concat(F.lit("Likes: "), format_number("likes", 0)),
        F.concat(F.lit("Views: "), format_number("views", 0)),
        F.concat(F.lit("CTR: "), format_number("ctr", 4)),
    )
    return report.select(
        F.concat(F.lit("report|"), F.date_format("report_date", "yyyy-MM-dd"), F.lit("|feed")).alias("message_key"),
        F.lit("report").alias("kind"),
        F.lit(sent_at).alias("as_of"),
        F.lit(recipient).alias("recipient"),
        body.alias("body"),
    )


def full_report_message(report: DataFrame, as_of, recipient: str) -> DataFrame:
    """Outbox row of the full report, keyed ``report|yyyy-MM-dd|full``: one line per metric.

    Built as one aggregate over the (six) report rows; lines are ordered by
    the report's metric order.
    """
    sent_at = day_start(as_date(as_of)) + dt.timedelta(hours=11)
    order = F.array_position(F.array(*[F.lit(m) for m in DAILY_METRICS]), F.col("metric"))
    decimals = F.when(F.col("metric") == "ctr", F.lit(4)).otherwise(F.lit(0))
    value_text = F.when(decimals == 4, format_number("value", 4)).otherwise(format_number("value", 0))
    avg_text = F.when(decimals == 4, format_number("week_avg", 4)).otherwise(format_number("week_avg", 0))
    line = F.concat(
        F.col("metric"), F.lit(": "), value_text, F.lit(" (week avg "), avg_text, F.lit(", change "),
        format_percent("change"), F.lit(")"),
    )
    lines = report.select("report_date", order.alias("_o"), line.alias("_line")).groupBy("report_date").agg(
        F.array_sort(F.collect_list(F.struct("_o", "_line"))).alias("_lines")
    )
    body = F.concat(
        F.lit("Full report for "), F.date_format("report_date", "dd/MM/yyyy"), F.lit("\n"),
        F.array_join(F.transform("_lines", lambda x: x["_line"]), "\n"),
    )
    return lines.select(
        F.concat(F.lit("report|"), F.date_format("report_date", "yyyy-MM-dd"), F.lit("|full")).alias("message_key"),
        F.lit("report").alias("kind"),
        F.lit(sent_at).alias("as_of"),
        F.lit(recipient).alias("recipient"),
        body.alias("body"),
    )


def report_restatement(feed: DataFrame, messages: DataFrame, sent_at_hour: int = 11) -> DataFrame:
    """How far every day's report differs from the figures that count late rows too.

    The report of a day is sent at ``sent_at_hour`` (UTC) of the next one and sees
    the rows received before. It lacks the day when a log had none by then.
    """
    sent = (F.floor(F.unix_micros("time") / F.lit(MICROS_PER_DAY)) + 1) * MICROS_PER_DAY + sent_at_hour * 3_600_000_000
    in_time = F.unix_micros("received_at") < sent
    known = F.col("user_id").isNotNull()

    def per_user(log: DataFrame, counts: dict) -> DataFrame:
        """Counts per day and user, of all rows and of those in time."""
        sums = [F.count_if(c).alias(f"final_{n}") for n, c in counts.items()]
        sums += [F.count_if(c & in_time).alias(f"reported_{n}") for n, c in counts.items()]
        return log.where("time is not null").groupBy(utc_date("time").alias("date"), "user_id").agg(*sums)

    def per_day(users: DataFrame, people: str, counts: list[str]) -> DataFrame:
        return users.groupBy("date").agg(*[
            column
            for when in ("final", "reported")
            for column in [F.count_if(known & (F.col(f"{when}_{counts[0]}") > 0)).alias(f"{when}_{people}")]
            + [F.sum(f"{when}_{c}").alias(f"{when}_{c}") for c in counts]
        ])

    read = per_user(feed, {"rows": F.lit(True), "likes": F.col("action") == "like", "views": F.col("action") == "view"})
    written = per_user(messages, {"messages": F.lit(True)})
    days = per_day(read, "dau", ["rows", "likes", "views"]).join(per_day(written, "dau_msg", ["messages"]), "date")
    complete = (F.col("reported_rows") > 0) & (F.col("reported_messages") > 0)
    for when in ("final", "reported"):
        days = days.withColumn(f"{when}_ctr", safe_ratio(f"{when}_likes", f"{when}_views"))
    pairs = F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.when(complete, F.col(f"reported_{m}").cast("double")).alias("reported"),
            F.col(f"final_{m}").cast("double").alias("final"),
        )
        for m in DAILY_METRICS
    ])
    return days.select("date", F.inline(pairs)).withColumn("restatement", safe_ratio("final", "reported") - 1)
