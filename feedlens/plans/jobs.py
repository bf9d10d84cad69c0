"""Entry points: every job as a function of ``(spark, data_dir)``.

``data_dir`` holds the tables as Parquet (``feed_actions.parquet``,
``message_actions.parquet``, ``experiment_plans.parquet``,
``activity_cube.parquet``, ``sent_notifications.parquet``). Each function
reads what it needs, applies the job's standard parameters and returns a
DataFrame. Jobs that write (cube, outbox, CSV, ingested logs, streams) keep
their tables in ``folder``, by default a place of their own in the session's
workspace (see ``feedlens.session.workspace``), and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import cube as cube_ops
from feedlens.operators import experiments as exp_ops
from feedlens.operators import metrics as metric_ops
from feedlens.operators import retention, user_bitmaps
from feedlens.operators.distributions import histogram, histogram_auto
from feedlens.operators.hypothesis_tests import mann_whitney, welch_ttest
from feedlens.operators.resampling import (
    aa_pvalues,
    bootstrap_difference,
    false_positive_rate,
    poisson_bootstrap,
    repeated_subsample,
    summarize_difference,
)
from feedlens.plans import alert_drivers as drivers
from feedlens.plans import alerts, cube_etl, experiments, method_power, reports, unit_effects
from feedlens.session import materialize, workspace
from feedlens.sources import ingest, sinks
from feedlens.sources.tables import (
    query_events,
    read_cube,
    read_feed,
    read_messages,
    read_outbox,
    read_plans,
    table_path,
)

# Standard parameters of the scheduled jobs.
AS_OF = dt.date(2026, 3, 29)
NOW = dt.datetime(2026, 3, 20, 14, 31, tzinfo=dt.timezone.utc)
AA_ARMS = (2, 3)
AA_WINDOW = ("2026-03-01", "2026-03-07")
AB_ARMS = (1, 2)
AB_WINDOW = ("2026-03-08", "2026-03-14")
LINEARIZATION_PAIRS = ((0, 3), (1, 2))
RESPLIT_WINDOW = ("2026-03-22", "2026-03-28")
SALTS = 1000
AA_SIZE = 500
REPLICATES = 10_000
BUCKETS = 50
LIFTS = (0, 2, 5)
POWER_REPLICATES = 1_000
SEED = 20260301
RECIPIENT = "chat:analytics-team"


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir), read_messages(spark, data_dir)


def _ab_units(spark: SparkSession, data_dir: str, arms=AB_ARMS, window=AB_WINDOW) -> DataFrame:
    return exp_ops.user_ctr(read_feed(spark, data_dir), *window, groups=list(arms) if arms else None)


def _space(spark: SparkSession, data_dir: str, job: str, folder: str | None) -> str:
    """Where ``job`` keeps its tables: ``folder``, or one place per session and data folder.

    The first run seeds them from the stored tables; later runs carry on from
    what the earlier ones wrote.
    """
    return folder.rstrip("/") if folder else f"{workspace(spark, data_dir)}/{job}"


# Bucket metrics and alerts ---------------------------------------------------


def interval_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed activity per 15-minute bucket over the whole log."""
    return metric_ops.interval_feed_metrics(read_feed(spark, data_dir))


def interval_message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messenger activity per 15-minute bucket over the whole log."""
    return metric_ops.interval_message_metrics(read_messages(spark, data_dir))


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six alert metrics per 15-minute bucket present in both logs."""
    return metric_ops.interval_metrics(*_logs(spark, data_dir))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly rule replayed on every 15-minute bucket of every metric."""
    return alerts.alert_backtest(*_logs(spark, data_dir))


def hourly_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly rule replayed on hourly buckets."""
    return alerts.alert_backtest(*_logs(spark, data_dir), every_seconds=3600)


def segment_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly rule replayed separately for each operating system."""
    out = alerts.alert_backtest(*_logs(spark, data_dir), by=["os"])
    return out.select("os", "ts", "metric", "value", "up_band", "low_band", "is_alert")


def step_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket-to-bucket change of each alert metric."""
    return alerts.step_changes(*_logs(spark, data_dir))


def iqr_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing quartiles and fences of each alert metric on every bucket."""
    return alerts.iqr_band(*_logs(spark, data_dir))


def alert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past alert broken down by the segments that moved the metric."""
    return drivers.alert_drivers(*_logs(spark, data_dir))


def metric_alerts(spark: SparkSession, data_dir: str, now=NOW, folder: str | None = None) -> DataFrame:
    """The live check at ``now``: metrics anomalous in the last closed bucket.

    Alerts are recorded in the outbox (keys already sent are skipped) and
    the chart series of each alerting metric is written beside it.
    """
    # The lookback series (metrics x buckets) is read from the logs once and
    # serves the verdicts, the outbox and the charts.
    series = materialize(alerts.lookback_series(*_logs(spark, data_dir), now), "alert-series")
    found = materialize(alerts.latest_alerts(series), "alerts")
    space = _space(spark, data_dir, "metric_alerts", folder)
    outbox = f"{space}/sent_notifications"
    sinks.ensure_outbox(spark, outbox, read_outbox(spark, data_dir))
    sinks.write_outbox(alerts.alert_messages(found, now, RECIPIENT), outbox)
    alerts.chart_series(series, found).write.mode("overwrite").parquet(f"{space}/alert_chart_series")
    return found


def alert_messages(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Outbox rows the live check at ``now`` would record: key, kind, time, recipient, text."""
    return alerts.alert_messages(alerts.metric_alerts(*_logs(spark, data_dir), now), now, RECIPIENT)


def metric_alerts_open_bucket(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """The live check judging the bucket that has only just opened."""
    return alerts.metric_alerts(*_logs(spark, data_dir), now, include_open_bucket=True)


def alert_chart_series(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Lookback series with the centred band of each metric alerting at ``now``."""
    return alerts.alert_chart_series(*_logs(spark, data_dir), now)


# Cube --------------------------------------------------------------------------


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sender attribute combinations over all message history."""
    return cube_ops.user_profiles(read_messages(spark, data_dir))


def user_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and likes per day, user and attribute combination."""
    return cube_ops.user_feed_activity(read_feed(spark, data_dir))


def sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent and distinct recipients per day and sender."""
    return cube_ops.sender_stats(read_messages(spark, data_dir))


def receiver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received and distinct senders per day and recipient."""
    return cube_ops.receiver_stats(read_messages(spark, data_dir))


def user_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and received counters per day and user, one-sided users kept."""
    return cube_ops.user_message_activity(read_messages(spark, data_dir))


def profiled_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message activity labelled with each matching sender profile."""
    return cube_ops.profiled_message_activity(read_messages(spark, data_dir))


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and message counters per day, user and attributes."""
    feed, messages = _logs(spark, data_dir)
    return cube_ops.user_day_activity(
        cube_ops.user_feed_activity(feed), cube_ops.profiled_message_activity(messages)
    )


def dimension_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube rows of every logged day."""
    feed, messages = _logs(spark, data_dir)
    return cube_ops.daily_cube_rows(feed, messages)


def daily_cube_etl(spark: SparkSession, data_dir: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """Yesterday's cube rows, replacing that day in the workspace cube table."""
    feed, messages = _logs(spark, data_dir)
    target = f"{_space(spark, data_dir, "daily_cube_etl", folder)}/activity_cube"
    return cube_etl.daily_cube_etl(spark, feed, messages, as_of, target, read_cube(spark, data_dir))


def cube_backfill_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every logged day recomputed and merged into the workspace cube table."""
    feed, messages = _logs(spark, data_dir)
    target = f"{_space(spark, data_dir, "cube_backfill_merge", folder)}/activity_cube"
    return cube_etl.cube_backfill_merge(spark, feed, messages, target, read_cube(spark, data_dir))


def cube_missing_days(spark: SparkSession, data_dir: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """Logged days that the workspace cube table lacks, computed and appended."""
    target = f"{_space(spark, data_dir, "cube_missing_days", folder)}/activity_cube"
    return cube_etl.cube_missing_days(spark, *_logs(spark, data_dir), as_of, target, read_cube(spark, data_dir))


def cube_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cube held against the logs, day by day."""
    return cube_etl.cube_audit(*_logs(spark, data_dir), read_cube(spark, data_dir))


# Daily metrics and reports -----------------------------------------------------


def daily_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed key metrics per UTC day."""
    return metric_ops.daily_feed_metrics(read_feed(spark, data_dir))


def daily_message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messenger key metrics per UTC day."""
    return metric_ops.daily_message_metrics(read_messages(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and messenger daily metrics for days in both logs."""
    return metric_ops.daily_metrics(*_logs(spark, data_dir))


def daily_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined daily metrics, one row per day and metric."""
    return metric_ops.daily_metrics_long(metric_ops.daily_metrics(*_logs(spark, data_dir)))


def daily_baseline_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day and metric against the mean of the seven days before."""
    return reports.daily_baseline_changes(metric_ops.daily_metrics(*_logs(spark, data_dir)))


def latest_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent day's value of each daily metric."""
    long = metric_ops.daily_metrics_long(metric_ops.daily_metrics(*_logs(spark, data_dir)))
    return metric_ops.latest_point(long, ["metric"]).select("metric", "date", "value")


def daily_metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed metrics per experiment arm."""
    return metric_ops.daily_feed_metrics(read_feed(spark, data_dir), by=["exp_group"])


def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key metrics per quarter of an hour, hour and day, from one pass over each log."""
    return user_bitmaps.metric_rollups(*_logs(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new feed users active on every later day, per source."""
    return retention.retention_cohorts(read_feed(spark, data_dir))


def feed_daily_report(spark: SparkSession, data_dir: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """Yesterday's feed metrics; records the report message and its chart series."""
    feed, messages = _logs(spark, data_dir)
    report = reports.feed_daily_report(feed, as_of)
    space = _space(spark, data_dir, "feed_daily_report", folder)
    outbox = f"{space}/sent_notifications"
    sinks.ensure_outbox(spark, outbox, read_outbox(spark, data_dir))
    sinks.write_outbox(reports.feed_report_message(report, as_of, RECIPIENT), outbox)
    charts = reports.report_chart_series(feed, messages, as_of).where(F.col("chart") == "feed")
    charts.write.mode("overwrite").parquet(f"{space}/feed_report_chart")
    return report


def full_daily_report(spark: SparkSession, data_dir: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """Yesterday's six metrics against the previous week; exports the CSV and records the message."""
    days = materialize(reports.full_report_days(*_logs(spark, data_dir), as_of), "report-days")
    report = reports.compare_with_week(days, as_of)
    space = _space(spark, data_dir, "full_daily_report", folder)
    sinks.export_csv(days.select(*reports.REPORT_COLUMNS), f"{space}/full_report_csv")
    outbox = f"{space}/sent_notifications"
    sinks.ensure_outbox(spark, outbox, read_outbox(spark, data_dir))
    sinks.write_outbox(reports.full_report_message(report, as_of, RECIPIENT), outbox)
    return report


def full_report_csv(spark: SparkSession, data_dir: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """The full report's daily table, written as one CSV file; returns the file's rows."""
    feed, messages = _logs(spark, data_dir)
    path = f"{_space(spark, data_dir, "full_report_csv", folder)}/full_report_csv"
    sinks.export_csv(reports.full_report_table(feed, messages, as_of), path)
    return read_report_csv(spark, path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = "idx int, date date, dau bigint, likes bigint, views bigint, ctr double, messages bigint, dau_msg bigint"
    return spark.read.option("header", True).schema(schema).csv(path)


def report_chart_series(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Labelled daily points behind both reports' charts."""
    return reports.report_chart_series(*_logs(spark, data_dir), as_of)


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's report as sent against its figures with late rows."""
    return reports.report_restatement(*_logs(spark, data_dir))


def notification_outbox_merge(spark: SparkSession, data_dir: str, as_of=AS_OF, now=NOW, folder: str | None = None) -> DataFrame:
    """The day's full report and the current alerts, appended to the outbox once."""
    feed, messages = _logs(spark, data_dir)
    report = reports.full_daily_report(feed, messages, as_of)
    candidates = reports.full_report_message(report, as_of, RECIPIENT).unionByName(
        alerts.alert_messages(alerts.metric_alerts(feed, messages, now), now, RECIPIENT)
    )
    outbox = f"{_space(spark, data_dir, "notification_outbox_merge", folder)}/sent_notifications"
    sinks.ensure_outbox(spark, outbox, read_outbox(spark, data_dir))
    return sinks.write_outbox(candidates, outbox).select("message_key", "kind")


# Experiments -------------------------------------------------------------------


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment units of all arms over the standard A/B window."""
    return _ab_units(spark, data_dir, arms=None)


def plan_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment units of every planned comparison."""
    plans = read_plans(spark, data_dir)
    return exp_ops.plan_units(read_feed(spark, data_dir), plans, experiments.plan_window_bounds(plans))


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts per arm of the unit table."""
    return exp_ops.group_sizes(_ab_units(spark, data_dir, arms=None).select("exp_group", "user_id", "likes", "views", "ctr"))


def pooled_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled CTR per arm."""
    return exp_ops.pooled_ctr(_ab_units(spark, data_dir, arms=None))


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user CTR shrunk toward the user's own arm's pooled CTR."""
    out = exp_ops.smoothed_ctr(_ab_units(spark, data_dir, arms=None), alpha=5.0)
    return out.select("exp_group", "user_id", "likes", "views", "smoothed_ctr")


def linearized_likes(spark: SparkSession, data_dir: str, control: int = 0, treatment: int = 3) -> DataFrame:
    """Per-user linearized likes for a control and treatment pair."""
    units = _ab_units(spark, data_dir, arms=(control, treatment))
    out = exp_ops.linearized_likes(units, control)
    return out.select("exp_group", "user_id", "likes", "views", "linearized_likes")


def welch_ttest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of user CTR between the A/B arms."""
    a, b = AB_ARMS
    return welch_ttest(_ab_units(spark, data_dir), "ctr", "exp_group", a, b)


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U test of user CTR between the A/B arms."""
    a, b = AB_ARMS
    return mann_whitney(_ab_units(spark, data_dir), "ctr", "exp_group", a, b)


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users hashed into 50 buckets per arm, pooled CTR per bucket."""
    out = exp_ops.bucket_ctr(_ab_units(spark, data_dir), BUCKETS)
    return out.select("exp_group", "bucket", "users", "likes", "views", "bucket_ctr")


def bucketed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch and rank-sum tests on bucket CTRs."""
    a, b = AB_ARMS
    return experiments.bucketed_tests(exp_ops.bucket_ctr(_ab_units(spark, data_dir), BUCKETS), a, b)


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """User CTR per arm in 50 bins with shared edges."""
    return histogram(_ab_units(spark, data_dir), "ctr", 50)


def ctr_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """User CTR per arm with the bin count chosen from the data."""
    return histogram_auto(_ab_units(spark, data_dir), "ctr")


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The A/B test by six methods."""
    a, b = AB_ARMS
    return experiments.ab_test_report(read_feed(spark, data_dir), a, b, *AB_WINDOW, 5.0, REPLICATES, BUCKETS, SEED)


def linearization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch on CTR and on linearized likes for each pair."""
    return experiments.linearization_report(read_feed(spark, data_dir), LINEARIZATION_PAIRS, *AB_WINDOW)


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic tests of every planned experiment."""
    return experiments.experiment_scorecard(read_feed(spark, data_dir), read_plans(spark, data_dir))


def experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planned experiment within each segment of its users."""
    return experiments.experiment_segment_effects(read_feed(spark, data_dir), read_plans(spark, data_dir))


def experiment_cuped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planned experiment tested on CTR adjusted for the users' earlier CTR."""
    return unit_effects.experiment_cuped(read_feed(spark, data_dir), read_plans(spark, data_dir))


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every planned experiment changed in views, likes, messages and active days."""
    return unit_effects.experiment_guardrails(*_logs(spark, data_dir), read_plans(spark, data_dir))


def resplit_salt_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/A tests of 1,000 new splits of last week's users."""
    return experiments.resplit_salt_check(read_feed(spark, data_dir), *RESPLIT_WINDOW, SALTS)


def test_method_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each A/B method finds a lift of 0, 2 and 5 percent among last week's users."""
    return method_power.test_method_power(read_feed(spark, data_dir), *RESPLIT_WINDOW, LIFTS, POWER_REPLICATES, BUCKETS, SEED)


def ab_chart_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the A/B arms: smoothed, bootstrap and bucket CTR, and the bootstrap difference."""
    a, b = AB_ARMS
    return experiments.ab_chart_histograms(read_feed(spark, data_dir), a, b, *AB_WINDOW, 5.0, REPLICATES, BUCKETS, SEED)


def plan_bucketed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket Welch and rank-sum tests of every planned experiment."""
    return experiments.plan_bucketed_tests(read_feed(spark, data_dir), read_plans(spark, data_dir), BUCKETS)


def plan_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap of treatment minus control CTR for every planned experiment."""
    return experiments.plan_bootstrap(read_feed(spark, data_dir), read_plans(spark, data_dir), REPLICATES, SEED)


def poisson_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled pooled CTR per arm and replicate for the A/B arms."""
    return poisson_bootstrap(_ab_units(spark, data_dir), REPLICATES, SEED)


def bootstrap_difference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment minus control bootstrap CTR, summarised."""
    a, b = AB_ARMS
    draws = poisson_bootstrap(_ab_units(spark, data_dir), REPLICATES, SEED)
    return summarize_difference(bootstrap_difference(draws, a, b))


def _aa_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ab_units(spark, data_dir, arms=AA_ARMS, window=AA_WINDOW)


def repeated_subsample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 users per A/A arm and replicate, without replacement."""
    return repeated_subsample(_aa_units(spark, data_dir), AA_ARMS, AA_SIZE, REPLICATES, SEED)


def aa_pvalues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Welch test per A/A replicate, on the users of ``repeated_subsample``."""
    a, b = AA_ARMS
    return aa_pvalues(repeated_subsample_job(spark, data_dir), a, b)


def false_positive_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of A/A replicates that reject at 0.05."""
    return false_positive_rate(aa_pvalues_job(spark, data_dir), 0.05)


def aa_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm sizes, full-sample Welch test and A/A false-positive rate."""
    a, b = AA_ARMS
    return experiments.aa_test_report(read_feed(spark, data_dir), a, b, *AA_WINDOW, AA_SIZE, REPLICATES, 0.05, SEED)


def aa_calibration_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/A false-positive rate for every pair of arms."""
    return experiments.aa_calibration_all_pairs(read_feed(spark, data_dir), *AA_WINDOW, AA_SIZE, REPLICATES, 0.05, SEED)


# Ingestion and ad-hoc SQL --------------------------------------------------------


def ingest_feed_actions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Validated feed log written partitioned by event date."""
    space = _space(spark, data_dir, "ingest_feed_actions", folder)
    raw = spark.read.parquet(table_path(data_dir, "feed_actions"))
    return ingest.ingest_feed_actions(raw, f"{space}/feed_log", f"{space}/feed_quarantine")


def ingest_message_actions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Validated message log written partitioned by event date."""
    space = _space(spark, data_dir, "ingest_message_actions", folder)
    raw = spark.read.parquet(table_path(data_dir, "message_actions"))
    return ingest.ingest_message_actions(raw, f"{space}/message_log", f"{space}/message_quarantine")


# Do people who write more also like more? Feed activity by how much users write.
CHATTINESS_SQL = """
WITH writers AS (
    SELECT user_id, count(*) AS sent FROM {message_actions} GROUP BY user_id
), readers AS (
    SELECT user_id, count_if(action = 'view') AS seen, count_if(action = 'like') AS liked
    FROM {feed_actions} GROUP BY user_id
)
SELECT CASE WHEN sent IS NULL THEN 'silent' WHEN sent < 10 THEN 'occasional' ELSE 'chatty' END AS habit,
       count(*) AS readers,
       sum(seen) AS views_seen,
       sum(liked) / nullif(sum(seen), 0) AS like_rate
FROM readers LEFT JOIN writers USING (user_id)
GROUP BY habit
"""


def sql_over_logs(spark: SparkSession, data_dir: str, sql: str = CHATTINESS_SQL) -> DataFrame:
    """Run an analyst's SQL over the two logs, bound by name at call time."""
    feed, messages = _logs(spark, data_dir)
    return query_events(spark, sql, feed_actions=feed, message_actions=messages)
