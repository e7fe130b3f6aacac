"""Windowed counts over a topic whose partitions do not keep pace with each other.

Messages are in time order within a partition only.  A window is over once
every partition has passed its end: the slowest one sets the watermark, so no
message is dropped because its partition lags.  Each micro-batch keeps the time
every partition has reached (one row per partition) and the counts of the
windows still open; counts of closed windows are written and forgotten.

A partition that is first seen when the others are far ahead may add to
windows already written.  Its counts are written beside them, and
:func:`counts_so_far` adds them up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.streaming.batches import last_batch, remove_folder, write_batch
from streamlab.streaming.runner import start
from streamlab.streaming.windows import windowed


def _part(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def stream_partitioned_counts(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    rows_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    window: str,
    time_col: str = "broker_ts",
    partition_col: str = "partition_id",
    trigger: dict | None = None,
):
    """Count the rows that ``rows_of`` makes of the messages, per ``keys`` and window of ``time_col``.

    ``rows_of`` must keep ``time_col``.  Messages without a time count nowhere.
    """
    base = out_dir.rstrip("/")
    closed_dir, open_dir, reached_dir = (f"{base}/{part}" for part in ("closed", "open", "reached"))
    group, snapshots = [*keys, "window_start", "window_end"], []

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached = batch.select(partition_col, time_col)
        counts = windowed(rows_of(batch), keys, time_col, window, [F.count(F.lit(1)).alias("count")])
        if batch_id:
            reached = reached.unionByName(spark.read.schema(reached.schema).parquet(_part(reached_dir, batch_id - 1)))
            counts = counts.unionByName(spark.read.schema(counts.schema).parquet(_part(open_dir, batch_id - 1)))
            counts = counts.groupBy(*group).agg(F.sum("count").alias("count"))
        per_partition = reached.groupBy(partition_col).agg(F.max(time_col).alias(time_col))
        write_batch(per_partition.coalesce(1), reached_dir, batch_id)
        slowest = spark.read.schema(reached.schema).parquet(_part(reached_dir, batch_id)).agg(F.min(time_col)).first()[0]
        counts = counts.persist()
        try:
            over = F.lit(False) if slowest is None else F.col("window_end") <= F.lit(slowest)
            write_batch(counts.where(over), closed_dir, batch_id)
            if write_batch(counts.where(~over), open_dir, batch_id):
                snapshots.append(batch_id)
        finally:
            counts.unpersist()
        # A replay of this batch needs the snapshot before it; older ones are done with.
        while len(snapshots) > 2:
            remove_folder(spark, _part(open_dir, snapshots.pop(0)))

    return start(messages.writeStream.foreachBatch(process), checkpoint, trigger)


def closed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of the windows that every partition has passed."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/closed").drop("batch_id")


def counts_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counts of all windows, as they are after the last batch."""
    closed, open_dir = closed_counts(spark, out_dir), f"{out_dir.rstrip('/')}/open"
    still_open = spark.read.parquet(_part(open_dir, last_batch(spark, open_dir)))
    group = [c for c in closed.columns if c != "count"]
    return closed.unionByName(still_open).groupBy(*group).agg(F.sum("count").alias("count"))
