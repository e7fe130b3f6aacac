"""Tailing growing files and rotated logs into a table with saved byte offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlab.sources import rotated, tail
from streamlab.streaming.runner import append_parquet, run_to_end, start


def tail_stream(spark: SparkSession, folder: str, max_bytes_per_partition: int | None = None) -> DataFrame:
    """Complete lines appended to the files of ``folder`` since the stream's saved offsets."""
    tail.register(spark)
    reader = spark.readStream.format("tail_files").option("path", folder)
    if max_bytes_per_partition:
        reader = reader.option("maxBytesPerPartition", str(max_bytes_per_partition))
    return reader.load()


def tail_to_table(spark: SparkSession, folder: str, table_dir: str, checkpoint: str, max_bytes_per_partition: int | None = None) -> None:
    """Append the lines completed since the last run to ``table_dir`` and stop."""
    run_to_end(append_parquet(tail_stream(spark, folder, max_bytes_per_partition), table_dir), checkpoint)


def follow_rotated_logs(
    spark: SparkSession, folder: str, table_dir: str, checkpoint: str, trigger: dict | None = None, max_bytes_per_partition: int | None = None
):
    """Append the complete lines of the logs in ``folder`` to ``table_dir`` while the logs grow and are rotated.

    By default the query ends after what is there now; ``trigger`` can keep it running.
    """
    rotated.register(spark)
    reader = spark.readStream.format("rotated_logs").option("path", folder)
    if max_bytes_per_partition:
        reader = reader.option("maxBytesPerPartition", str(max_bytes_per_partition))
    return start(append_parquet(reader.load(), table_dir), checkpoint, trigger)
