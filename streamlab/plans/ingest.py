"""Ingestion jobs: landing folders, log folders and topics into tables.

Each job reads from a location, writes to a table and keeps its progress in a
checkpoint folder, so it can be stopped and started again at any time and
every input row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlab.streaming import ingest, tailing, topics


def resumable_line_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str) -> DataFrame:
    """Append the lines landed so far to ``table_dir`` and return the whole table."""
    ingest.ingest_lines(spark, landing_dir, table_dir, checkpoint)
    return spark.read.parquet(table_dir).select("line")


def log_file_ingest(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Load every log file of ``folder`` into ``table_dir``: ``file_name, line``."""
    ingest.ingest_log_folder(spark, folder, table_dir)
    return spark.read.parquet(table_dir).select("file_name", "line")


def topic_to_table_ingest(spark: SparkSession, topic_folder: str, table_dir: str, checkpoint: str) -> DataFrame:
    """Land the available topic messages in ``table_dir`` and return the whole table."""
    topics.ingest_topic(topics.read_topic_folder(spark, topic_folder), table_dir, checkpoint)
    return spark.read.parquet(table_dir).select("partition_id", "msg_offset", "broker_ts", "msg_key", "value")


def topic_relay(spark: SparkSession, topic_folder: str, out_folder: str, checkpoint: str) -> DataFrame:
    """Relay the available message values to the output topic folder and return what it holds."""
    topics.relay(topics.read_topic_folder(spark, topic_folder), out_folder, checkpoint)
    return spark.read.parquet(out_folder).selectExpr("CAST(value AS STRING) AS value")


def file_tailing(spark: SparkSession, folder: str, table_dir: str, checkpoint: str, max_bytes_per_partition: int | None = None) -> DataFrame:
    """Append lines completed since the last run to ``table_dir`` and return the whole table."""
    tailing.tail_to_table(spark, folder, table_dir, checkpoint, max_bytes_per_partition)
    return spark.read.parquet(table_dir).select("file_index", "byte_offset", "line")
