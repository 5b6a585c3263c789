"""Running a micro-batch stream to the end of what has arrived.

Jobs here start a Structured Streaming query with a checkpoint folder of
their own and, by default, the available-now trigger: every file present
when the query starts is read in one or more micro-batches and the query
stops.  Run again later with the same checkpoint, it reads only files that
arrived since; a query stopped half way resumes from its last committed
micro-batch.  A long-running deployment passes a processing-time trigger
instead and keeps the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def run_foreach_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                      checkpoint: str, name: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start ``handle(batch, epoch)`` over the stream; wait for the end when available-now.

    ``handle`` must be idempotent per epoch: after a failure the last
    micro-batch is handed over again with the same epoch number.
    """
    writer = (stream.writeStream.queryName(name).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    query = with_trigger(writer, processing_time).start()
    if not processing_time:
        query.awaitTermination()
    return query
