"""Streaming forms of the batch jobs, with exactly-once outputs.

* :func:`stream_parsed` validates a stream of lines into a typed table and a
  quarantine table.
* :func:`stream_routed` writes each route of a routed stream to its own folder.
* :func:`stream_window_updates` keeps windowed aggregates current: every
  micro-batch appends the windows it changed (update mode) to a change table,
  and :func:`current_windows` reads the latest version of every window.  All
  windows are available, also the last open ones, and a restart resumes from
  the checkpoint's state store.

``foreachBatch`` writers put each micro-batch in its own ``batch_id``
partition and skip a batch whose partition is already there, so a batch
replayed after a failure is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlab.operators import records
from streamlab.operators.records import LineFormat
from streamlab.sinks.upsert import latest_per_key
from streamlab.streaming.batches import write_batch
from streamlab.streaming.runner import append_parquet, start


def stream_parsed(
    lines: DataFrame,
    fmt: LineFormat,
    typed_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    keep: tuple[str, ...] = ("seq",),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Valid rows to ``typed_dir`` and rejected lines with their error to ``quarantine_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = records.parse_lines(batch, fmt, keep=keep).persist()
        try:
            write_batch(parsed.where(F.col("error").isNull()).select(*keep, *fmt.names), typed_dir, batch_id)
            write_batch(parsed.where(F.col("error").isNotNull()).select(*keep, "line", "error"), quarantine_dir, batch_id)
        finally:
            parsed.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def stream_routed(rows: DataFrame, out_dir: str, checkpoint: str, route_col: str = "route", trigger: dict | None = None) -> StreamingQuery:
    """Each route lands in ``out_dir/<route_col>=<route>``; the file sink commits each batch once."""
    return start(append_parquet(rows, out_dir, [route_col]), checkpoint, trigger)


def stream_window_updates(aggregated: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the windows each micro-batch changed to the change table ``table_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    return start(aggregated.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def current_windows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The latest version of every window in a change table."""
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    return latest_per_key(changes, keys, "batch_id", values)
