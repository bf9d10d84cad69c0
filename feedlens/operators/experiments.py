"""Experiment units and the per-user metrics the tests compare.

The unit table has one row per arm and user: likes, views and their ratio
over an analysis window. Arm-level constants (pooled CTR) are aggregates of
that table, attached back by an equi-join on the arm, never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import count_action, hash_bucket, safe_ratio, utc_date
from feedlens.functions.joins import join_small
from feedlens.operators.filters import between_dates, select_groups


def user_ctr(feed: DataFrame, start=None, end=None, groups=None, by: list[str] | None = None) -> DataFrame:
    """Likes, views and CTR per arm and user over [start, end] (UTC dates)."""
    by = list(by or [])
    rows = feed
    if start is not None and end is not None:
        rows = between_dates(rows, start, end)
    if groups is not None:
        rows = select_groups(rows, groups)
    return (
        rows.groupBy(*by, "exp_group", "user_id")
        .agg(count_action("like").alias("likes"), count_action("view").alias("views"))
        .withColumn("ctr", safe_ratio("likes", "views"))
    )


def plan_arms(plans: DataFrame) -> DataFrame:
    """Two rows per plan: its control and treatment arm with the plan's window."""
    arms = F.array(
        F.struct(F.lit("control").alias("role"), F.col("control_group").alias("exp_group")),
        F.struct(F.lit("treatment").alias("role"), F.col("treatment_group").alias("exp_group")),
    )
    return plans.select("exp_id", "start_date", "end_date", F.explode(arms).alias("a")).select(
        "exp_id", "a.role", "a.exp_group", "start_date", "end_date"
    )


def plan_days(plans: DataFrame) -> DataFrame:
    """One row per plan, arm and day of the plan's window."""
    return plan_arms(plans).select(
        "exp_id", "role", "exp_group", F.explode(F.sequence("start_date", "end_date")).alias("day")
    )


def plan_activity(
    feed: DataFrame, plans: DataFrame, window_bounds: tuple[dt.date, dt.date] | None = None, by: list[str] | None = None
) -> DataFrame:
    """Likes and views per plan, role, arm, user and ``by`` columns, each plan over its own window.

    The feed is summed per arm, day and user before it meets the plans' days,
    so overlapping plans copy those sums and not the events.
    ``window_bounds`` (the union of all windows) lets the feed scan skip other days.
    """
    by = list(by or [])
    rows = between_dates(feed, *window_bounds) if window_bounds is not None else feed
    daily = rows.groupBy("exp_group", utc_date("time").alias("day"), "user_id", *by).agg(
        count_action("like").alias("likes"), count_action("view").alias("views")
    )
    return (
        join_small(daily, plan_days(plans), ["exp_group", "day"])
        .groupBy("exp_id", "role", "exp_group", "user_id", *by)
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    )


def plan_units(feed: DataFrame, plans: DataFrame, window_bounds: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Unit tables of every plan at once: each plan's two arms over its own window."""
    return plan_activity(feed, plans, window_bounds).withColumn("ctr", safe_ratio("likes", "views"))


def group_sizes(units: DataFrame, group_col: str = "exp_group") -> DataFrame:
    """Non-null count of each column per arm."""
    cols = [c for c in units.columns if c != group_col]
    return units.groupBy(group_col).agg(*[F.count(c).alias(c) for c in cols])


def pooled_ctr(units: DataFrame, by: list[str] | None = None, group_col: str = "exp_group") -> DataFrame:
    """Total likes over total views per arm: a ratio of sums, not a mean of ratios."""
    by = list(by or [])
    return (
        units.groupBy(*by, group_col)
        .agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
        .withColumn("pooled_ctr", safe_ratio("likes", "views"))
    )


def attach_group_ctr(
    units: DataFrame, group=None, by: list[str] | None = None, group_col: str = "exp_group", name: str = "group_ctr"
) -> DataFrame:
    """Each unit with a pooled CTR as column ``name``: its own arm's, or arm ``group``'s.

    The per-arm table is an aggregate (one row per arm and ``by`` key), joined
    back on the arm (and keys); it is broadcast only when its size is checked.
    """
    by = list(by or [])
    pooled = pooled_ctr(units, by, group_col)
    if group is None:
        g = pooled.select(*by, group_col, F.col("pooled_ctr").alias(name))
        return join_small(units, g, [*by, group_col], "left")
    g = pooled.where(F.col(group_col) == F.lit(group)).select(*by, F.col("pooled_ctr").alias(name))
    if by:
        return join_small(units, g, by, "left")
    return join_small(units.withColumn("_k", F.lit(0)), g.withColumn("_k", F.lit(0)), ["_k"], "left").drop("_k")


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, by: list[str] | None = None, group_col: str = "exp_group") -> DataFrame:
    """``(likes + alpha*g) / (views + alpha)`` with ``g`` the user's own arm's pooled CTR."""
    out = attach_group_ctr(units, by=by, group_col=group_col, name="_g")
    smoothed = (F.col("likes") + F.lit(alpha) * F.col("_g")) / (F.col("views") + F.lit(alpha))
    return out.withColumn("smoothed_ctr", smoothed).drop("_g")


def linearized_likes(
    units: DataFrame, control, by: list[str] | None = None, group_col: str = "exp_group"
) -> DataFrame:
    """``likes - g_c * views`` with ``g_c`` the control arm's pooled CTR, for all arms.

    ``control`` is an arm id, or the name of a column holding each row's
    control arm (for many comparisons at once, keyed by ``by``).
    """
    by = list(by or [])
    if isinstance(control, str):
        pooled = pooled_ctr(units, by, group_col)
        ctl = units.select(*by, F.col(control).alias("_ctl")).distinct()
        g = join_small(
            pooled.withColumnRenamed(group_col, "_ctl"), ctl, [*by, "_ctl"], "inner"
        ).select(*by, "_ctl", F.col("pooled_ctr").alias("_gc"))
        out = join_small(units.withColumn("_ctl", F.col(control)), g, [*by, "_ctl"], "left").drop("_ctl")
    else:
        out = attach_group_ctr(units, control, by, group_col, name="_gc")
    return out.withColumn("linearized_likes", F.col("likes") - F.col("_gc") * F.col("views")).drop("_gc")


def bucket_ctr(units: DataFrame, buckets: int = 50, group_col: str = "exp_group", by: list[str] | None = None) -> DataFrame:
    """Users hashed into ``buckets`` groups per arm, with pooled CTR per bucket.

    The bucket depends on ``user_id`` alone, so it is the same in every arm,
    window and run.
    """
    by = list(by or [])
    return (
        units.withColumn("bucket", hash_bucket("user_id", buckets))
        .groupBy(*by, group_col, "bucket")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
        .withColumn("bucket_ctr", safe_ratio("likes", "views"))
    )
