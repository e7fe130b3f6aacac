"""Running streaming queries to the end of the available input.

Every streaming job here writes with a checkpoint, so stopping a query and
starting it again with the same checkpoint continues where it left off: the
source offsets of each micro-batch are logged before it runs and the sink
commits a batch once, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``; by default process what is available now and stop."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; raises if the query failed."""
    query = start(writer, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_parquet(stream: DataFrame, path: str, partition_by: list[str] | None = None) -> DataStreamWriter:
    """An append-mode Parquet sink: its log of committed batches makes replays exactly-once."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer
