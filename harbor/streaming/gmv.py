"""City-day GMV totals kept current from merchant reports read as a stream.

Reports come in any order and a merchant may correct a day long after it
was first reported.  Each micro-batch:

1. reduces its rows to the latest report per (merchant_id, ds) and writes
   them to the report store, partitioned by month of ``ds`` and epoch (a
   replayed epoch overwrites exactly its own partitions);
2. recomputes the totals of the months it touched from the report store —
   latest report per merchant and day over all epochs, summed per city and
   day — reading only those months (dynamic partition pruning on the
   semi-join with the touched months);
3. overwrites the totals of those months only (dynamic partition overwrite).

Month partitions keep the file count per micro-batch small (a day of
reports is a small file) while a correction still rereads one month only.

The totals table is therefore current after every micro-batch, a late
correction replaces the earlier value, and a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from harbor.functions.columns import norm_key
from harbor.streaming.runner import run_foreach_batch

REPORT_SCHEMA = ("merchant_id long, ds date, city string, gmv double, reported_at timestamp, "
                 "ok boolean, month date, epoch long")
TOTALS_SCHEMA = "city string, ds date, gmv double, merchants long, month date"


def _clean_gmv(gmv: Column) -> Column:
    return F.coalesce(F.when(~F.isnan(gmv), gmv), F.lit(0.0))


def latest_per_merchant_day(reports: DataFrame) -> DataFrame:
    """One row per (merchant_id, ds): latest reported_at, ties to a valid then larger gmv.

    Input columns: merchant_id, ds, city (normalised), gmv (null/NaN as 0),
    ok (gmv was a number), reported_at.
    """
    order = F.struct("reported_at", "ok", "gmv")
    best = reports.groupBy("merchant_id", "ds").agg(
        F.max_by(F.struct("city", "gmv", "reported_at", "ok"), order).alias("b"))
    return best.select("merchant_id", "ds", "b.city", "b.gmv", "b.reported_at", "b.ok")


def prepare_reports(raw: DataFrame) -> DataFrame:
    """Normalised city, cleaned gmv; rows without a city left out."""
    return (raw.select("merchant_id", "ds", norm_key("city").alias("city"),
                       _clean_gmv(F.col("gmv")).alias("gmv"),
                       (F.col("gmv").isNotNull() & ~F.isnan("gmv")).alias("ok"), "reported_at")
            .where(F.col("city").isNotNull()))


def city_day_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("city", "ds").agg(
        F.sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("merchants"))


class CityGmvStream:
    """Maintains ``totals/`` (city, ds, gmv, merchants) below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def reports(self) -> DataFrame:
        try:
            return self.spark.read.schema(REPORT_SCHEMA).parquet(self.folder + "/reports")
        except AnalysisException:
            return self.spark.createDataFrame([], REPORT_SCHEMA)

    def totals(self) -> DataFrame:
        try:
            t = self.spark.read.schema(TOTALS_SCHEMA).parquet(self.folder + "/totals")
        except AnalysisException:
            t = self.spark.createDataFrame([], TOTALS_SCHEMA)
        return t.select("city", "ds", "gmv", "merchants")

    def handle(self, batch: DataFrame, epoch: int) -> None:
        month = F.trunc("ds", "month")
        latest = latest_per_merchant_day(prepare_reports(batch)).withColumn("month", month).persist()
        (latest.withColumn("epoch", F.lit(epoch).cast("long"))
         .hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "epoch")
         .parquet(self.folder + "/reports"))
        touched = latest.select("month").distinct()
        stored = self.reports().join(touched, "month", "left_semi").drop("epoch", "month")
        totals = city_day_totals(latest_per_merchant_day(stored)).withColumn("month", month)
        (totals.hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month")
         .parquet(self.folder + "/totals"))
        latest.unpersist()

    def run(self, stream: DataFrame, processing_time: str | None = None):
        return run_foreach_batch(stream, self.handle, self.folder + "/checkpoint",
                                 "city_gmv_stream", processing_time)
