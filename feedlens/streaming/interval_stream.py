"""The six alert metrics on 15-minute buckets, computed from the logs as streams.

Both logs are tagged and unioned into one stream. A row is eligible when it
reached the log within ``lateness`` of its event time. Files may arrive in any
order, so buckets are closed only when the available input is read: those that
ended more than ``lateness`` before the latest event are final then.

Every micro-batch stores its counts per bucket and user. A closing adds them to
the counts of the open buckets it took over, and leaves the open ones for the
next closing. So a run reads new counts and open buckets, however long the stream
has been going. What a closing covers is written down first: one that was cut off
is done again with the same input and gives the same rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.expressions import floor_time, safe_ratio, utc_date
from feedlens.functions.joins import join_small
from feedlens.session import complete_parts

FLAGS = ("is_like", "is_view", "has_receiver")


def read_log_stream(
    spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None, glob: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet folder (or file) read as a stream of new files, under the declared schema."""
    # By default files older than a week are skipped, however late they are added.
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(source)


def tagged_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs in one shape: log tag, times, user and per-row flags."""
    f = feed.select(
        F.lit("feed").alias("log"), "time", "received_at", "user_id",
        (F.col("action") == "like").cast("int").alias("is_like"),
        (F.col("action") == "view").cast("int").alias("is_view"),
        F.lit(0).alias("has_receiver"),
    )
    m = messages.select(
        F.lit("msg").alias("log"), "time", "received_at", "user_id",
        F.lit(0).alias("is_like"), F.lit(0).alias("is_view"),
        F.col("receiver_id").isNotNull().cast("int").alias("has_receiver"),
    )
    return f.unionByName(m)


def bucket_metrics(per_user: DataFrame) -> DataFrame:
    """The six metrics per bucket, and the rows of each log, from counts per bucket, log and user."""
    is_feed, known = F.col("log") == "feed", F.col("user_id").isNotNull()
    users = per_user.groupBy("ts", "log", "user_id").agg(*[F.sum(c).alias(c) for c in ("rows", *FLAGS)]).where("rows > 0")
    return users.groupBy("ts").agg(
        F.count_if(is_feed & known).alias("users_feed"),
        F.count_if(~is_feed & known).alias("users_msg"),
        F.sum("is_like").alias("likes"),
        F.sum("is_view").alias("views"),
        safe_ratio(F.sum("is_like"), F.sum("is_view")).alias("ctr"),
        F.sum("has_receiver").alias("messages_sent"),
        F.count_if(is_feed).alias("feed_rows"),
        F.count_if(~is_feed).alias("msg_rows"),
    )


class Closing(NamedTuple):
    """What a closing covers: micro-batches up to ``through``, and events up to ``latest`` (microseconds)."""

    number: int = 0
    through: int = -1
    latest: int | None = None


class BucketCounts:
    """The counts of open buckets, and the final buckets made from them.

    ``folder`` holds the state; ``final`` is the table of final buckets. Parts of
    both are named after the closing that wrote them.
    """

    def __init__(self, folder: str, final: str, lateness_seconds: int = 900, every_seconds: int = 900):
        self.folder = folder.rstrip("/")
        self.final = final.rstrip("/")
        self.lateness = lateness_seconds
        self.every = every_seconds

    def _part(self, table: str, number: int) -> str:
        return f"{self.folder}/{table}/closing={number}"

    def last_closing(self, spark: SparkSession, before: int | None = None) -> Closing:
        """The latest closing that was written down, or the latest one ``before`` a number."""
        numbers = [n for n in complete_parts(spark, f"{self.folder}/closings") if before is None or n < before]
        if not numbers:
            return Closing()
        row = spark.read.parquet(self._part("closings", numbers[-1])).first()
        return Closing(numbers[-1], row["through"], row["latest"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch, as the function of ``foreachBatch``; a replay replaces what it stored."""
        last = self.last_closing(batch.sparkSession)
        if batch_id <= last.through:
            return
        late_by = F.unix_micros("received_at") - F.unix_micros("time")
        fits = late_by <= self.lateness * 1_000_000
        counted = batch.where("time is not null").groupBy(floor_time("time", self.every).alias("ts"), "log", "user_id").agg(
            F.count_if(fits).alias("rows"),
            *[F.sum(F.when(fits, F.col(c)).otherwise(0)).alias(c) for c in FLAGS],
            F.count_if(~fits).alias("late_rows"),
            *[F.sum(F.when(~fits, F.col(c)).otherwise(0)).alias(f"late_{c}") for c in FLAGS],
            F.max(F.unix_micros("time")).alias("latest"),
        )
        counted.write.mode("overwrite").parquet(f"{self._part('counts', last.number + 1)}/batch_id={batch_id}")

    def close(self, spark: SparkSession) -> Closing:
        """Close the buckets that have become final; returns the last closing, which may be an earlier one."""
        self.resume(spark)
        last = self.last_closing(spark)
        counts = self._part("counts", last.number + 1)
        if not complete_parts(spark, counts):
            return last
        end = spark.read.parquet(counts).agg(F.max("batch_id").alias("through"), F.max("latest").alias("latest")).first()
        if end["latest"] is None:
            return last
        closing = Closing(last.number + 1, end["through"], max(end["latest"], last.latest or end["latest"]))
        row = spark.createDataFrame([closing[1:]], "through long, latest long").coalesce(1)
        row.write.mode("overwrite").parquet(self._part("closings", closing.number))
        self.resume(spark)
        return closing

    def resume(self, spark: SparkSession) -> None:
        """Carry out the last closing, unless that was done."""
        last = self.last_closing(spark)
        if last.number and last.number not in complete_parts(spark, f"{self.folder}/open"):
            self.carry_out(spark, last)

    def _ended(self, latest: int | None):
        """Whether a bucket is closed when ``latest`` is the last event seen."""
        if latest is None:
            return F.lit(False)
        return F.unix_micros("ts") + (self.every + self.lateness) * 1_000_000 <= F.lit(latest)

    def carry_out(self, spark: SparkSession, closing: Closing) -> None:
        """Write the final buckets of a closing, the rows that came after theirs was closed, and what stays open."""
        before = self.last_closing(spark, closing.number)
        new = spark.read.parquet(self._part("counts", closing.number)).drop("batch_id", "latest")
        missed = new.where(self._ended(before.latest) & (F.col("rows") > 0))
        missed.write.mode("overwrite").parquet(self._part("missed", closing.number))
        counts = new.where(~self._ended(before.latest))
        if before.number:
            counts = counts.unionByName(spark.read.parquet(self._part("open", before.number)))
        buckets = bucket_metrics(counts.where(self._ended(closing.latest))).where("feed_rows > 0 and msg_rows > 0")
        rows = buckets.select("ts", "users_feed", "users_msg", "likes", "views", "ctr", "messages_sent")
        rows.write.mode("overwrite").parquet(f"{self.final}/closing={closing.number}")
        sums = [F.sum(c).alias(c) for c in new.columns if c not in ("ts", "log", "user_id")]
        still_open = counts.where(~self._ended(closing.latest)).groupBy("ts", "log", "user_id").agg(*sums)
        # Written last, as it tells that the closing is done.
        still_open.write.mode("overwrite").parquet(self._part("open", closing.number))


class CorrectedCounts(BucketCounts):
    """Bucket counts that also correct the buckets in which late rows happened.

    Late rows are kept in the table ``late``. All counts are filed by day, so a
    correction reads the days of new rows only. A bucket's last correction counts.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        late = F.unix_micros("received_at") - F.unix_micros("time") > self.lateness * 1_000_000
        batch.where(late).write.mode("overwrite").parquet(f"{self.folder}/late/batch_id={batch_id}")
        super().__call__(batch, batch_id)

    def carry_out(self, spark: SparkSession, closing: Closing) -> None:
        filed = f"{self.folder}/by_day"
        new = spark.read.parquet(self._part("counts", closing.number)).drop("batch_id", "latest")
        by_day = new.withColumn("day", utc_date("ts")).withColumn("closing", F.lit(closing.number))
        days = [row["day"] for row in by_day.select("day").distinct().collect()]
        by_day.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "closing").parquet(filed)
        touched = spark.read.option("basePath", filed).parquet(*[f"{filed}/day={day}" for day in days])
        # A closing that is carried out again must not see later ones.
        # Joined by a shuffle on ``ts``, all users of a bucket would meet in one task.
        counts = join_small(touched.where(F.col("closing") <= closing.number), new.select("ts").distinct(), "ts", "left_semi")
        whole = [(F.col(c) + F.col(f"late_{c}")).alias(c) for c in ("rows", *FLAGS)]
        late = [F.sum(F.when(F.col("log") == log, F.col("late_rows")).otherwise(0)).alias(name) for log, name in (("feed", "late_feed"), ("msg", "late_messages"))]
        corrected = counts.groupBy("ts").agg(*late).where("late_feed + late_messages > 0").join(
            bucket_metrics(counts.select("ts", "log", "user_id", *whole)), "ts"
        )
        corrected.drop("feed_rows", "msg_rows").write.mode("overwrite").parquet(self._part("corrections", closing.number))
        super().carry_out(spark, closing)

    def corrections(self, spark: SparkSession) -> DataFrame | None:
        """The last correction of every bucket that had late rows."""
        if not complete_parts(spark, f"{self.folder}/corrections"):
            return None
        every = spark.read.parquet(f"{self.folder}/corrections")
        columns = [c for c in every.columns if c not in ("ts", "closing")]
        return every.groupBy("ts").agg(F.max_by(F.struct(*columns), "closing").alias("last")).select("ts", "last.*")


class ClosingQuery:
    """A running stream whose buckets are closed once its available input is read."""

    def __init__(self, query, finish):
        self.query = query
        self._finish = finish
        self._stopped = False

    def stop(self) -> None:
        """Stop between micro-batches; buckets stay open, as there may be input left for them."""
        self._stopped = True
        self.query.stop()

    def awaitTermination(self) -> None:
        self.query.awaitTermination()
        if not self._stopped:
            self._finish()
