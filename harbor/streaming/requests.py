"""Forecast requests scored from a stream, each request once.

Each micro-batch decides its requests as batch scoring does, drops those that an
earlier micro-batch decided, and appends the others to two sinks, scored and rejected.
Outputs are written per epoch with overwrite, so a micro-batch that Spark replays after
a failure rewrites its own files and nothing is scored twice.  Files are sorted by
request_id: looking up earlier decisions reads only those that hold the batch's range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from harbor.operators.scoring import decided_requests, split_decisions
from harbor.streaming.runner import run_foreach_batch

SCORED_SCHEMA = ("request_id long, ts timestamp, city string, predicted_gmv double, "
                 "model_version string, confidence_interval struct<lower:double,upper:double>, "
                 "epoch long")
REJECTED_SCHEMA = "request_id long, city string, reason string, epoch long"


def read_epochs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A table written per epoch; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def with_ids_of(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows whose request_id occurs in ``batch``.  The range of ids is pushed down
    to the files, which skips most of them where ids grow with time."""
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    return (rows.where(F.col("request_id").between(F.lit(low), F.lit(high)))
            .join(batch.select("request_id"), "request_id", "left_semi"))


class RequestScoringStream:
    """Scores a request stream into ``scored/`` and ``rejected/`` below ``folder``."""

    def __init__(self, spark: SparkSession, models: DataFrame, folder: str):
        self.spark = spark
        self.models = models
        self.folder = folder.rstrip("/")

    def scored(self) -> DataFrame:
        return read_epochs(self.spark, self.folder + "/scored", SCORED_SCHEMA).drop("epoch")

    def rejected(self) -> DataFrame:
        return read_epochs(self.spark, self.folder + "/rejected", REJECTED_SCHEMA).drop("epoch")

    def handle(self, batch: DataFrame, epoch: int) -> None:
        decided = decided_requests(batch, self.models).persist()
        sinks = {"scored": SCORED_SCHEMA, "rejected": REJECTED_SCHEMA}
        known = [with_ids_of(read_epochs(self.spark, f"{self.folder}/{name}", schema)
                             .where(F.col("epoch") < epoch).select("request_id"), decided)
                 for name, schema in sinks.items()]
        new = decided.join(known[0].union(known[1]), "request_id", "left_anti")
        for name, rows in zip(sinks, split_decisions(new)):
            rows.sort("request_id").write.mode("overwrite").parquet(f"{self.folder}/{name}/epoch={epoch}")
        decided.unpersist()

    def run(self, stream: DataFrame, processing_time: str | None = None):
        return run_foreach_batch(stream, self.handle, self.folder + "/checkpoint",
                                 "request_scoring_stream", processing_time)
