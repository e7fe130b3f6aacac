"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same table as a stream of its files: what a running job has not read yet comes with its next batch."""
    # Streams take a table that is a single file only by a pattern.
    return spark.readStream.schema(read_table(spark, data_dir, name).schema).parquet(table_path(data_dir, f"{{{name}}}"))
