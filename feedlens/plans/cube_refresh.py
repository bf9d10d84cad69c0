"""Keep the stored daily cube up to date from new log rows alone.

Late rows change days that were built long ago, and a new sender profile changes
every day on which that user wrote or got messages. The refresh works out by how
much the rows received since the last build move each slice, and rewrites the
slices that moved. Only days and users that new rows touch are summed again.

Every refresh first stores the changed slices with their new values, then writes them
into the cube, and last marks them as written. One that was broken off is
finished by the next, which cannot count a row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.expressions import utc_date, utc_timestamp
from feedlens.functions.joins import join_small
from feedlens.operators.cube import (
    ATTRIBUTES,
    CUBE_COUNTERS,
    attach_profiles,
    dimension_slices,
    join_message_stats,
    receiver_stats,
    sender_stats,
    user_feed_activity,
    user_profiles,
)
from feedlens.operators.filters import between_dates
from feedlens.session import complete_parts, materialize
from feedlens.sources.sinks import read_cube_table, write_cube

SLICE = ["event_date", "dimension", "dimension_value"]


def _days_of(log: DataFrame, user: str) -> DataFrame:
    return log.where(F.col(user).isNotNull()).select(utc_date("time").alias("event_date"), F.col(user).alias("user_id"))


def _message_counters(messages: DataFrame, touched: DataFrame) -> DataFrame:
    """Sent and received counters of the ``touched`` days and users."""
    dated = messages.withColumn("event_date", utc_date("time"))
    sent = join_small(dated, touched, ["event_date", "user_id"], "left_semi")
    received = join_small(dated, touched.withColumnRenamed("user_id", "receiver_id"), ["event_date", "receiver_id"], "left_semi")
    return join_message_stats(sender_stats(sent), receiver_stats(received))


def message_changes(messages: DataFrame, since: dt.datetime) -> DataFrame:
    """By how much messages received from ``since`` on move the labelled counters, per day, user and profile."""
    before = messages.where(F.col("received_at") < utc_timestamp(since))
    fresh = messages.where(F.col("received_at") >= utc_timestamp(since))
    senders = materialize(user_profiles(fresh), "fresh-profiles")
    known = user_profiles(join_small(before, senders.select("user_id").distinct(), "user_id", "left_semi"))
    newcomers = materialize(senders.subtract(known).select("user_id").distinct(), "newcomers")
    touched = _days_of(fresh, "user_id").unionByName(_days_of(fresh, "receiver_id"))
    for user in ("user_id", "receiver_id"):
        theirs = join_small(messages, newcomers.withColumnRenamed("user_id", user), user, "left_semi")
        touched = touched.unionByName(_days_of(theirs, user))
    touched = materialize(touched.distinct(), "touched-days")
    users = touched.select("user_id").distinct()

    def labelled(log: DataFrame, sign: int) -> DataFrame:
        profiles = user_profiles(join_small(log, users, "user_id", "left_semi"))
        rows = attach_profiles(_message_counters(log, touched), profiles)
        counters = [(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in CUBE_COUNTERS if c in rows.columns]
        return rows.select("event_date", "user_id", *ATTRIBUTES, *counters)

    return labelled(messages, 1).unionByName(labelled(before, -1))


def first_logged_days(feed: DataFrame, messages: DataFrame, since: dt.datetime) -> DataFrame:
    """Days that have log rows, all of them received from ``since`` on. Reads the days of new rows only."""
    late = F.col("received_at") >= utc_timestamp(since)

    def dated(log: DataFrame) -> DataFrame:
        return log.select(utc_date("time").alias("event_date"), late.alias("late"))

    fresh = dated(feed.where(late)).unionByName(dated(messages.where(late)))
    span = fresh.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).first()
    if span["first"] is None:
        return fresh.select("event_date").limit(0)
    feed, messages = (between_dates(log, span["first"], span["last"]) for log in (feed, messages))
    days = dated(feed).unionByName(dated(messages)).groupBy("event_date").agg(F.every("late").alias("late"))
    return days.where("late").select("event_date")


def changed_slices(feed: DataFrame, messages: DataFrame, stored: DataFrame, since: dt.datetime) -> DataFrame:
    """Slices that rows received from ``since`` on changed, with their new counters.

    ``stored`` is the cube as built from all rows received before. ``is_new`` marks
    slices it lacks, ``first_rows`` those of days that had no log row until then.
    """
    first_days = materialize(first_logged_days(feed, messages, since), "first-days")
    late = F.col("received_at") >= utc_timestamp(since)
    moved = user_feed_activity(feed.where(late)).unionByName(message_changes(messages, since), allowMissingColumns=True)
    moved = dimension_slices(moved.na.fill(0, CUBE_COUNTERS)).withColumn("kept", F.lit(0))
    kept = join_small(stored, first_days, "event_date", "left_anti").select(*SLICE, *CUBE_COUNTERS, F.lit(1).alias("kept"))
    changes = F.count_if((F.col("kept") == 0) & (F.greatest(*[F.abs(c) for c in CUBE_COUNTERS]) > 0))
    # Grouping matches a missing value with a missing one, which an equi-join would not.
    sums = kept.unionByName(moved).groupBy(*SLICE).agg(
        *[F.sum(c).alias(c) for c in CUBE_COUNTERS], F.max("kept").alias("kept"), changes.alias("changes")
    )
    changed = sums.where("kept = 0 or changes > 0").select(*SLICE, *CUBE_COUNTERS, (F.col("kept") == 0).alias("is_new"))
    return join_small(changed, first_days.withColumn("first_rows", F.lit(True)), "event_date", "left").na.fill({"first_rows": False})


def replace_slices(spark: SparkSession, target: str, changed: DataFrame) -> None:
    """Write the ``changed`` slices into the cube table; days with their first rows lose what was stored for them."""
    days = changed.groupBy("event_date").agg(F.max("first_rows").alias("first_rows"))
    kept = join_small(read_cube_table(spark, target), days, "event_date").where(~F.col("first_rows")).alias("kept")
    same = [F.col(f"kept.{c}").eqNullSafe(F.col(f"changed.{c}")) for c in SLICE]
    kept = kept.join(changed.alias("changed"), same, "left_anti")
    rows = kept.select(*SLICE, *CUBE_COUNTERS).unionByName(changed.select(*SLICE, *CUBE_COUNTERS))
    # Stored first, since the write replaces the days that it reads.
    write_cube(materialize(rows, "refreshed-days"), target)


def refresh_cube(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str, built_at: dt.datetime
) -> DataFrame:
    """Bring the cube table at ``target`` up to date and return the slices that changed.

    The table holds what rows received before ``built_at`` gave; later calls carry
    on from the latest row of the one before, so rows must reach the logs in the
    order of ``received_at``. A call without new rows changes nothing.
    """
    journal = f"{target.rstrip('/')}-refreshes"
    parts = complete_parts(spark, f"{journal}/until")
    since = built_at
    if parts:
        since = dt.datetime.fromisoformat(spark.read.parquet(f"{journal}/until/part={parts[-1]}").first()["until"])
        if parts[-1] not in complete_parts(spark, f"{journal}/written"):
            _finish(spark, target, journal, parts[-1])
    latest = feed.select("received_at").unionByName(messages.select("received_at")).agg(F.max(F.unix_micros("received_at"))).first()[0]
    number = parts[-1] + 1 if parts else 0
    slices = f"{journal}/slices/part={number}"
    changed_slices(feed, messages, read_cube_table(spark, target), since).write.mode("overwrite").parquet(slices)
    if latest is not None:
        after = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest + 1)
        since = max(since, after)
    # The slices count once this is written; until then the next call replaces them.
    until = spark.range(1).select(F.lit(since.isoformat()).alias("until")).coalesce(1)
    until.write.mode("overwrite").parquet(f"{journal}/until/part={number}")
    _finish(spark, target, journal, number)
    return spark.read.parquet(slices).select(*SLICE, *CUBE_COUNTERS, "is_new")


def _finish(spark: SparkSession, target: str, journal: str, number: int) -> None:
    replace_slices(spark, target, spark.read.parquet(f"{journal}/slices/part={number}"))
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{journal}/written/part={number}")
