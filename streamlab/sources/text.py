"""Plain text and number-range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files at ``path``; lines end at ``\\n`` only."""
    return spark.read.format("text").option("lineSep", "\n").load(path)


def sequence_scan(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """The integers ``first`` to ``last``, both included, as ``id``."""
    return spark.range(first, last + 1, numPartitions=partitions)
