"""Request monitoring: counts per window and city that late rows correct.

A row counts as a prediction when its request is scored, which the request's earliest
row decides.  That row may arrive after its retries, so a micro-batch can change windows
that were written long ago.  Each micro-batch therefore

1. stores its rows (narrow, sorted by request_id) and looks up the stored rows of its
   requests;
2. turns them into changes of the window counts: its own rows in full, and for requests
   whose decision it overturns one prediction more or less per stored row;
3. writes every window that time has passed and that it closed or changed anew.

Counts are sums of changes, so the result does not depend on the order of the rows or on
how the stream is cut.  Everything is written per epoch with overwrite: a micro-batch that
Spark replays after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbor.operators.scoring import arrival_order, current_models, latency_buckets, request_city
from harbor.streaming.requests import read_epochs, with_ids_of
from harbor.streaming.runner import run_foreach_batch

ROW_SCHEMA = ("request_id long, received_at timestamp, ts timestamp, city string, window_start timestamp, "
              "window_city string, has_model boolean, epoch long")
COUNTS = ["requests", "predictions", "latency_le_1s", "latency_le_5s", "latency_le_60s", "latency_gt_60s"]
_COUNT_FIELDS = ", ".join(f"{c} long" for c in COUNTS)
CHANGE_SCHEMA = f"window_start timestamp, window_city string, {_COUNT_FIELDS}, day date, epoch long"
WINDOW_SCHEMA = f"window_start timestamp, window_city string, {_COUNT_FIELDS}, epoch long"
PROGRESS_SCHEMA = "newest timestamp, epoch long"


def monitored_rows(requests: DataFrame, models: DataFrame, window: str) -> DataFrame:
    """Request rows with their window, city and whether that city has a current model."""
    cities = current_models(models).select(F.col("city").alias("model_city"))
    city = request_city("city")
    return (requests.withColumn("model_city", city)
            .join(cities.withColumn("found", F.lit(True)), "model_city", "left")
            .select("request_id", "received_at", "ts", "city",
                    F.window("received_at", window)["start"].alias("window_start"),
                    F.coalesce(city, F.lit("unknown")).alias("window_city"),
                    F.coalesce("found", F.lit(False)).alias("has_model")))


def _row_counts(predictions: Column) -> list[Column]:
    latency = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return [F.count(F.lit(1)).alias("requests"), predictions.alias("predictions"), *latency_buckets(latency)]


def monitoring_counts(requests: DataFrame, models: DataFrame, window: str = "1 hour") -> DataFrame:
    """Per window of received_at and city: requests, predictions and latency buckets (batch)."""
    rows = monitored_rows(requests, models, window)
    decided = rows.groupBy("request_id").agg(F.min_by("has_model", arrival_order()).alias("scored"))
    return (rows.join(decided, "request_id").groupBy("window_start", F.col("window_city").alias("city"))
            .agg(*_row_counts(F.count_if("scored"))))


class RequestMonitor:
    """Keeps the monitoring windows of a request stream below ``folder``.

    A window is written once a row has been received ``lateness`` after its end.
    """

    def __init__(self, spark: SparkSession, models: DataFrame, folder: str, window: str = "1 hour",
                 lateness: str = "10 minutes"):
        self.spark = spark
        self.models = models
        self.folder = folder.rstrip("/")
        self.window = window
        self.lateness = lateness

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_epochs(self.spark, f"{self.folder}/{name}", schema)

    def _passed(self, epoch: int | None = None):
        """The time up to which windows have passed, before ``epoch`` or by now."""
        rows = self._read("progress", PROGRESS_SCHEMA)
        if epoch is not None:
            rows = rows.where(F.col("epoch") < epoch)
        return rows.agg(F.max("newest") - F.expr(f"INTERVAL {self.lateness}")).first()[0]

    def _has_passed(self, time) -> Column:
        end = F.col("window_start") + F.expr(f"INTERVAL {self.window}")
        return F.coalesce(end <= F.lit(time).cast("timestamp"), F.lit(False))

    def _changes(self, batch: DataFrame, epoch: int) -> DataFrame:
        """What the stored rows of ``epoch`` change in the counts of each window."""
        stored = self._read("rows", ROW_SCHEMA).where(F.col("epoch") < epoch)
        rows = (batch.withColumn("new", F.lit(True))
                .unionByName(with_ids_of(stored, batch).withColumn("new", F.lit(False))))
        order = arrival_order()
        decided = rows.groupBy("request_id").agg(
            F.min_by("has_model", order).cast("long").alias("after"),
            F.min_by("has_model", F.when(~F.col("new"), order)).cast("long").alias("before"))
        rows = rows.join(decided, "request_id")
        key = ["window_start", "window_city"]
        own = rows.where("new").groupBy(*key).agg(*_row_counts(F.sum("after")))
        overturned = rows.where("not new and after <> before").groupBy(*key).agg(
            *[(F.sum(F.col("after") - F.col("before")) if c == "predictions" else F.lit(0).cast("long")).alias(c)
              for c in COUNTS])
        return self._summed(own.unionByName(overturned)).withColumn("day", F.to_date("window_start"))

    @staticmethod
    def _summed(changes: DataFrame) -> DataFrame:
        return changes.groupBy("window_start", "window_city").agg(*[F.sum(c).alias(c) for c in COUNTS])

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows_path = f"{self.folder}/rows/epoch={epoch}"
        (monitored_rows(batch, self.models, self.window).sort("request_id")
         .write.mode("overwrite").parquet(rows_path))
        rows = self._read("rows", ROW_SCHEMA).where(F.col("epoch") == epoch)
        (self._changes(rows, epoch).withColumn("epoch", F.lit(epoch).cast("long"))
         .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "epoch").parquet(f"{self.folder}/changes"))
        rows.agg(F.max("received_at").alias("newest")).write.mode("overwrite").parquet(
            f"{self.folder}/progress/epoch={epoch}")
        (self._windows_to_write(epoch).write.mode("overwrite")
         .parquet(f"{self.folder}/windows/epoch={epoch}"))

    def _windows_to_write(self, epoch: int) -> DataFrame:
        """Counts of the passed windows that ``epoch`` closed or changed.  Only the days of
        changed windows and those since the last closed one are read."""
        before, now = self._passed(epoch), self._passed()
        changes = self._read("changes", CHANGE_SCHEMA).where(F.col("epoch") <= epoch)
        changed = changes.where(F.col("epoch") == epoch).select("day", "window_start", "window_city")
        if before is None:
            wanted = changes
        else:
            since = F.to_date(F.lit(before).cast("timestamp") - F.expr(f"INTERVAL {self.window}"))
            open_then = changes.where((F.col("day") >= since) & ~self._has_passed(before))
            late = (changes.where(self._has_passed(before))
                    .join(changed.distinct(), ["day", "window_start", "window_city"], "left_semi"))
            wanted = open_then.unionByName(late.select(open_then.columns))
        return self._summed(wanted.where(self._has_passed(now)))

    def windows(self) -> DataFrame:
        """The windows written so far, each as last corrected."""
        rows = self._read("windows", WINDOW_SCHEMA)
        return rows.groupBy("window_start", F.col("window_city").alias("city")).agg(
            F.max_by(F.struct(*COUNTS), "epoch").alias("c")).select("window_start", "city", "c.*")

    def open_windows(self) -> DataFrame:
        """Counts so far of the windows that time has not passed yet."""
        changes = self._read("changes", CHANGE_SCHEMA).where(~self._has_passed(self._passed()))
        return self._summed(changes).withColumnRenamed("window_city", "city")

    def run(self, stream: DataFrame, processing_time: str | None = None):
        return run_foreach_batch(stream, self.handle, self.folder + "/checkpoint",
                                 "request_monitoring", processing_time)
