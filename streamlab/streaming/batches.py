"""Tables made of micro-batches: each batch has a folder of its own that appears whole or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """A Hadoop path and the file system it lies on."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_folder(df: DataFrame, path: str) -> bool:
    """Write ``df`` as the folder ``path`` unless it is there; whether it was written.

    Each attempt writes a folder of its own beside it that readers of the table
    do not see, then renames it.  A replayed batch that finds its folder adds
    nothing.
    """
    spark, root = df.sparkSession, path.rsplit("/", 1)[0]
    target, files = _files(spark, path)
    if files.exists(target):
        return False
    attempt, _ = _files(spark, f"{root}/_attempts/{uuid.uuid4().hex}")
    df.write.parquet(attempt.toString())
    files.mkdirs(target.getParent())
    if not files.rename(attempt, target):
        raise OSError(f"could not move {attempt.toString()} to {target.toString()}")
    return True


def write_batch(df: DataFrame, path: str, batch_id: int) -> bool:
    """Write ``df`` as partition ``batch_id=<id>`` of ``path`` unless that batch is already there."""
    return write_folder(df, f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run and no longer needs."""
    target, files = _files(spark, path)
    files.delete(target, True)


def numbered_folders(spark: SparkSession, path: str, name: str = "batch_id") -> list[int]:
    """The numbers of the folders ``<name>=<number>`` in ``path``, in order; none if there is no such path."""
    target, files = _files(spark, path)
    if not files.exists(target):
        return []
    found = [status.getPath().getName() for status in files.listStatus(target)]
    return sorted(int(f.split("=")[1]) for f in found if f.startswith(f"{name}="))


def last_batch(spark: SparkSession, path: str) -> int:
    """The last batch in ``path``; an error if there is none."""
    return numbered_folders(spark, path)[-1]
