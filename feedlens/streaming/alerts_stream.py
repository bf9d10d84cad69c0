"""Judge each final bucket once, and record alerts exactly once.

Every closing of the bucket stream is judged as a whole: its buckets join the last
``n + n//2`` judged ones of each metric (all a verdict can depend on), the batch
rule is applied, and the verdicts of the new buckets are kept. That tail is stored
for the next closing, so the rows read per run stay constant as the stream ages.

The tail is written last. A closing without one has not been judged to the end, and
the next run makes up for it: it rewrites the same verdicts, and the outbox skips
the keys it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.expressions import utc_minute_label
from feedlens.operators.metrics import melt_metrics
from feedlens.operators.timeseries import detect_anomalies, step_change
from feedlens.plans.alerts import alert_messages
from feedlens.schemas import ALERT_METRICS
from feedlens.session import complete_parts
from feedlens.sources.sinks import ensure_outbox, read_outbox_table, write_outbox

VERDICT = "ts timestamp, metric string, value double, up_band double, low_band double, is_alert boolean"


class AlertJudge:
    """Judges the closings in the table ``final``; its own tables are in ``store``."""

    def __init__(
        self, store: str, final: str, outbox: str, recipient: str, a: float = 3.0, n: int = 5, seed_outbox: DataFrame | None = None
    ):
        self.buckets = f"{store.rstrip('/')}/judged_buckets"
        self.tails = f"{store.rstrip('/')}/series_tail"
        self.final = final.rstrip("/")
        self.outbox = outbox
        self.recipient = recipient
        self.a = a
        self.n = n
        self.seed_outbox = seed_outbox

    def catch_up(self, spark: SparkSession) -> None:
        """Judge every closing that has no verdicts yet, in their order."""
        done = complete_parts(spark, self.tails)
        for number in complete_parts(spark, self.final):
            if not done or number > done[-1]:
                self.judge(spark, number)

    def judge(self, spark: SparkSession, number: int) -> None:
        """Judge the buckets of one closing and record its alerts."""
        new = melt_metrics(spark.read.parquet(f"{self.final}/closing={number}"), ["ts"], ALERT_METRICS).withColumn("_new", F.lit(True))
        series = new
        earlier = [n for n in complete_parts(spark, self.tails) if n < number]
        if earlier:
            tail = spark.read.parquet(f"{self.tails}/closing={earlier[-1]}")
            series = new.unionByName(tail.withColumn("_new", F.lit(False)))
        changes = ["previous", "diff", "abs_diff", "direction"]
        judged = step_change(detect_anomalies(series, self.a, self.n)).where("_new")
        part = f"{self.buckets}/closing={number}"
        judged.select("ts", "metric", "value", "up_band", "low_band", "is_alert", *changes).write.mode("overwrite").parquet(part)
        ensure_outbox(spark, self.outbox, self.seed_outbox)
        found = spark.read.parquet(part).where("is_alert")
        write_outbox(alert_messages(found, dt.datetime.now(dt.timezone.utc), self.recipient), self.outbox)
        latest = Window.partitionBy("metric").orderBy(F.col("ts").desc())
        tail = series.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= self.n + self.n // 2)
        tail.select("ts", "metric", "value").write.mode("overwrite").parquet(f"{self.tails}/closing={number}")


def read_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """Every judged bucket of every metric, with its band and verdict."""
    path = f"{store.rstrip('/')}/judged_buckets"
    if not complete_parts(spark, path):
        return spark.createDataFrame([], VERDICT)
    return spark.read.parquet(path).select(*[c.split()[0] for c in VERDICT.split(", ")])


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    return read_verdicts(spark, store).where("is_alert").drop("is_alert")


def recorded_verdicts(spark: SparkSession, store: str, outbox: str) -> DataFrame:
    """Every verdict with the key an alert for it has, and how often the outbox holds that key."""
    keyed = read_verdicts(spark, store).withColumn("message_key", F.concat_ws("|", F.lit("alert"), utc_minute_label("ts"), "metric"))
    sent = read_outbox_table(spark, outbox).groupBy("message_key").agg(F.count(F.lit(1)).alias("outbox_rows"))
    return keyed.join(sent, "message_key", "left").select(*keyed.columns, F.coalesce("outbox_rows", F.lit(0)).alias("outbox_rows"))
