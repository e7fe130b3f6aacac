"""Writing tagged or routed rows: one folder per tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_tag(df: DataFrame, tag: str | None, col: str = "tag") -> DataFrame:
    """Label every row with ``tag`` (null when no label is given)."""
    return df.withColumn(col, F.lit(tag).cast("string"))


def write_tagged(df: DataFrame, path: str, tag_col: str = "tag", mode: str = "append") -> None:
    """Batch write partitioned by ``tag_col``: each tag lands in ``path/tag_col=<tag>``."""
    df.write.mode(mode).partitionBy(tag_col).parquet(path)


def stream_tagged(df: DataFrame, path: str, checkpoint: str, tag_col: str = "tag", trigger: dict | None = None):
    """Streaming write partitioned by ``tag_col``; the checkpoint makes restarts exactly-once for the file sink."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(tag_col)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
