"""Apply a stream to an incremental table in micro-batches.

Spark checkpoints the files it has read and replays any batch that was interrupted. All updates are
idempotent and independent of batch order and boundaries, so no rows are lost or duplicated.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airloom.operators.frames import create_empty_df
from airloom.sources.scratch import scratch_scope
from airloom.sources.tables import AppendOnlyLog, Table


class IncrementalTable(Protocol):
    """A persisted table that can be updated from a batch of new rows."""

    table: Table | AppendOnlyLog

    def update(self, batch: DataFrame, /) -> object:
        """Apply a batch, creating the table if it does not exist."""


def start_stream(
    stream: DataFrame, sink: IncrementalTable, interval: str | None = None
) -> StreamingQuery:
    """Start updating `sink` at a trigger `interval` (e.g. "1 minute"), or with `availableNow`."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            sink.update(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{sink.table.path}/_progress")
        .trigger(**trigger)
        .start()
    )


def process_available(stream: DataFrame, sink: IncrementalTable) -> DataFrame:
    """Process all input that arrived since the last run and return the table's contents."""
    start_stream(stream, sink).awaitTermination()
    if not sink.table.exists():
        with scratch_scope(stream.sparkSession):
            sink.update(create_empty_df(stream.sparkSession, stream.schema))
    return sink.table.read()
