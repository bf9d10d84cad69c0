"""Effects of planned experiments beyond the plain CTR comparison: CTR adjusted for
what users did before the start, and the metrics an experiment should leave alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import count_action, safe_ratio, utc_date
from feedlens.functions.joins import join_small
from feedlens.operators.experiments import plan_days, plan_units
from feedlens.operators.filters import between_dates
from feedlens.operators.hypothesis_tests import welch_ttest
from feedlens.plans.experiments import plan_window_bounds
from feedlens.session import materialize

GUARDRAIL_METRICS = ["views", "likes", "messages_sent", "active_days"]


def earlier_ctr(feed: DataFrame, plans: DataFrame, bounds: tuple[dt.date, dt.date], days: int = 7) -> DataFrame:
    """Per plan and user, the CTR over the ``days`` days before the plan's start, whatever the arm.

    ``bounds`` are the first and last day of all windows, so that the scan skips other days.
    """
    starts = plans.select(
        "exp_id", F.explode(F.sequence(F.date_sub("start_date", days), F.date_sub("start_date", 1))).alias("day")
    )
    rows = between_dates(feed, bounds[0] - dt.timedelta(days=days), bounds[1])
    daily = rows.groupBy(utc_date("time").alias("day"), "user_id").agg(
        count_action("like").alias("likes"), count_action("view").alias("views")
    )
    return (
        join_small(daily, starts, "day").groupBy("exp_id", "user_id")
        .agg(safe_ratio(F.sum("likes"), F.sum("views")).alias("earlier"))
        .where("earlier is not null")
    )


def experiment_cuped(feed: DataFrame, plans: DataFrame, days: int = 7) -> DataFrame:
    """Every plan tested on CTR less the part that the users' earlier CTR explains.

    The slope ``theta`` comes from both arms together, so the adjustment does not
    favour one. Users without an earlier CTR count as average and keep their CTR.
    ``variance_ratio`` is the variance that the adjustment leaves.
    """
    bounds = plan_window_bounds(plans)
    if bounds is None:
        bounds = (dt.date(1970, 1, 1), dt.date(1970, 1, 1))
    units = plan_units(feed, plans, bounds).where("ctr is not null").select("exp_id", "role", "user_id", "ctr")
    units = materialize(units.join(earlier_ctr(feed, plans, bounds, days), ["exp_id", "user_id"], "left"), "cuped-units")
    varies = F.max("earlier") > F.min("earlier")
    known = F.when(F.col("earlier").isNotNull(), F.col("ctr"))
    slopes = units.groupBy("exp_id").agg(
        F.count("earlier").alias("matched"),
        F.avg("earlier").alias("_mean"),
        F.when(varies, F.covar_pop("earlier", known) / F.var_pop("earlier")).otherwise(F.lit(0.0)).alias("theta"),
    )
    surplus = F.coalesce(F.col("earlier") - F.col("_mean"), F.lit(0.0))
    adjusted = join_small(units, slopes.select("exp_id", "_mean", "theta"), "exp_id").withColumn(
        "adjusted", F.col("ctr") - F.col("theta") * surplus
    )
    spread = adjusted.groupBy("exp_id").agg(safe_ratio(F.var_samp("adjusted"), F.var_samp("ctr")).alias("variance_ratio"))
    tests = welch_ttest(adjusted, "adjusted", "role", "control", "treatment", by=["exp_id"])
    out = plans.select("exp_id").join(slopes, "exp_id", "left").join(tests, "exp_id", "left").join(spread, "exp_id", "left")
    return out.select(
        "exp_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(name)
                    for c, name in (("n_a", "n_control"), ("n_b", "n_treatment"), ("matched", "matched"))],
        "theta", F.col("mean_a").alias("control_mean"), F.col("mean_b").alias("treatment_mean"), "t", "pvalue", "variance_ratio",
    )


def experiment_guardrails(feed: DataFrame, messages: DataFrame, plans: DataFrame) -> DataFrame:
    """Every plan and metric: means per user of both arms, their lift and Welch's test.

    A unit is a user seen in either log in an arm of the plan during its window.
    Both logs are summed per arm, day and user before they meet the plans' days.
    P-values are not corrected for the number of metrics.
    """
    bounds = plan_window_bounds(plans)
    if bounds is not None:
        feed, messages = between_dates(feed, *bounds), between_dates(messages, *bounds)
    keys = ["exp_group", utc_date("time").alias("day"), "user_id"]
    none = F.lit(0).cast("long")
    seen = feed.groupBy(*keys).agg(count_action("view").alias("views"), count_action("like").alias("likes"))
    sent = messages.groupBy(*keys).agg(F.count("receiver_id").alias("messages_sent"))
    counters = GUARDRAIL_METRICS[:3]
    both = seen.withColumn("messages_sent", none).unionByName(sent.withColumns({"views": none, "likes": none}))
    daily = both.groupBy("exp_group", "day", "user_id").agg(*[F.sum(c).alias(c) for c in counters])
    units = join_small(daily, plan_days(plans), ["exp_group", "day"]).groupBy("exp_id", "role", "user_id").agg(
        *[F.sum(c).alias(c) for c in counters], F.count(F.lit(1)).alias("active_days")
    )
    values = units.unpivot(["exp_id", "role"], GUARDRAIL_METRICS, "metric", "value")
    tests = welch_ttest(values, "value", "role", "control", "treatment", by=["exp_id", "metric"])
    grid = plans.select("exp_id", F.explode(F.array(*map(F.lit, GUARDRAIL_METRICS))).alias("metric"))
    return grid.join(tests, ["exp_id", "metric"], "left").select(
        "exp_id", "metric", F.coalesce("n_a", F.lit(0)).cast("long").alias("n_control"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_treatment"),
        F.col("mean_a").alias("control_mean"), F.col("mean_b").alias("treatment_mean"),
        (safe_ratio("mean_b", "mean_a") - 1).alias("lift"), "t", "pvalue",
    )
