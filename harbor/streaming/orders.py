"""Core orders kept current from staged orders read as a stream.

Staged rows arrive in ``ingested_at`` order, but a micro-batch may end in
the middle of a load batch.  Every micro-batch is first landed as it came
(``landing/epoch=N``, rewritten whole if Spark hands the epoch over again).
Load batches older than the newest one seen so far are then complete and
are applied to the ``CoreOrderStore`` with the batch upsert rule; the store
logs each applied batch, so a replay never applies one twice.  The newest
batch waits until a later one shows up, or until ``flush`` is called once
the source is known to be drained.  Rows arriving for a batch no newer than
the last applied one are kept aside in ``late/`` rather than silently merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from harbor.operators.orders import STAGING_COLUMNS, CoreOrderStore, fold_core_rows
from harbor.session import run_dir
from harbor.sources.tables import SCHEMAS
from harbor.streaming.runner import run_foreach_batch


class CoreOrderStream:
    """Applies a stream of staged orders to a core order store."""

    def __init__(self, spark: SparkSession, store: CoreOrderStore, folder: str,
                 batch_col: str = "ingested_at"):
        self.spark = spark
        self.store = store
        self.folder = folder.rstrip("/")
        self.batch_col = batch_col

    @property
    def quarantine(self) -> str:
        return self.folder + "/quarantine"

    def landed(self) -> DataFrame:
        schema = T.StructType(SCHEMAS["staging_orders"].fields + [T.StructField("epoch", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.folder + "/landing")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _last_applied(self):
        return self.store.log().agg(F.max("batch")).first()[0]

    def _open_rows(self) -> DataFrame:
        """Landed rows of batches newer than the newest applied one."""
        last = self._last_applied()
        rows = self.landed()
        return rows.where(F.col(self.batch_col) > F.lit(last)) if last is not None else rows

    def handle(self, batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*STAGING_COLUMNS)
        last = self._last_applied()
        if last is not None:
            (rows.where(F.col(self.batch_col) <= F.lit(last)).write.mode("overwrite")
             .parquet(f"{self.folder}/late/epoch={epoch}"))
        rows.write.mode("overwrite").parquet(f"{self.folder}/landing/epoch={epoch}")
        pending = self._open_rows()
        newest = pending.agg(F.max(self.batch_col)).first()[0]
        if newest is not None:
            self.store.apply(pending.where(F.col(self.batch_col) < F.lit(newest)).drop("epoch"),
                             batch_col=self.batch_col, quarantine_path=self.quarantine)

    def flush(self) -> int:
        """Apply the batches still open: call once the source has been read to its end."""
        return self.store.apply(self._open_rows().drop("epoch"), batch_col=self.batch_col,
                                quarantine_path=self.quarantine)

    def current(self) -> DataFrame:
        """The core orders with the rows that have arrived of the batch still open.

        That batch isn't committed: the next run completes it."""
        ahead = CoreOrderStore(self.spark, run_dir(self.spark, "open-orders"))
        if not ahead.apply(self._open_rows().drop("epoch"), batch_col=self.batch_col):
            return self.store.current()
        return fold_core_rows(self.store.committed_rows().unionByName(ahead.committed_rows()))

    def run(self, stream: DataFrame, processing_time: str | None = None,
            source_complete: bool = False):
        """Run the stream; with ``source_complete`` the batches left open are committed at the end."""
        query = run_foreach_batch(stream, self.handle, self.folder + "/checkpoint",
                                  "core_orders_stream", processing_time)
        if source_complete and not processing_time:
            self.flush()
        return query
