"""Retention of new feed users by the day and source they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.expressions import safe_ratio, utc_date
from feedlens.session import materialize


def retention_cohorts(feed: DataFrame) -> DataFrame:
    """Per first day, source and day since: the cohort's users and how many were active.

    A user seen with two sources is in one cohort of each. Days on which nobody of
    a cohort came back are listed with zero, up to the last day of the log.
    """
    active = feed.select("source", "user_id", utc_date("time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("source", "user_id"))
    counts = active.withColumn("cohort_date", first).groupBy("cohort_date", "source", F.date_diff("day", "cohort_date").alias("n"))
    counts = materialize(counts.agg(F.count(F.lit(1)).alias("users")), "cohort-days")
    last = counts.agg(F.max(F.date_add("cohort_date", F.col("n")))).first()[0]
    # At most one entry per logged day and cohort.
    cohorts = counts.groupBy("cohort_date", "source").agg(F.map_from_entries(F.collect_list(F.struct("n", "users"))).alias("users"))
    age = F.date_diff(F.lit(last).cast("date"), F.col("cohort_date"))
    days = cohorts.select("*", F.explode(F.sequence(F.lit(0), age)).alias("day_number"))
    return days.select(
        "cohort_date", "source", "day_number",
        F.try_element_at("users", F.lit(0)).alias("cohort_users"),
        F.coalesce(F.try_element_at("users", F.col("day_number")), F.lit(0)).cast("long").alias("active_users"),
    ).withColumn("retention", safe_ratio("active_users", "cohort_users"))
