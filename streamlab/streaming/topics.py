"""Topic ingestion and relay.

A topic message arrives in Kafka's row layout: ``key`` and ``value`` as
bytes, ``topic``, ``partition``, ``offset`` and ``timestamp`` (broker time).
Jobs take that layout from either source:

* :func:`read_kafka` - a Kafka topic through Spark's Kafka connector (the
  ``spark-sql-kafka`` package must be on the classpath);
* :func:`read_topic_folder` - a folder of Parquet files in the same layout,
  for replays and tests.

* :func:`topic_records` decodes messages into ``partition_id, msg_offset,
  broker_ts, msg_key, value``; :func:`ingest_topic` appends them to a table.
* :func:`relay_values` keeps only the value, without a key, and
  :func:`write_kafka` / :func:`write_topic_folder` send it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamlab.streaming.runner import append_parquet, run_to_end, start

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A stream of ``topic`` starting at ``starting`` offsets (``latest`` or ``earliest``)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def read_topic_folder(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Kafka-layout Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(KAFKA_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def topic_records(messages: DataFrame) -> DataFrame:
    """Messages decoded as UTF-8; null keys and values stay null."""
    return messages.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def ingest_topic(messages: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append every available message to ``table_dir``, resuming from ``checkpoint``."""
    run_to_end(append_parquet(topic_records(messages), table_dir), checkpoint)


def relay_values(messages: DataFrame) -> DataFrame:
    """Kafka rows for the output topic: the value unchanged, no key; null values are not relayed."""
    return messages.where(F.col("value").isNotNull()).select(F.lit(None).cast("binary").alias("key"), F.col("value"))


def write_kafka(relayed: DataFrame, servers: str, topic: str) -> DataStreamWriter:
    """A Kafka sink for the relayed rows (at least once; the checkpoint bounds replays to one batch)."""
    return relayed.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)


def write_topic_folder(relayed: DataFrame, folder: str) -> DataStreamWriter:
    """A Parquet sink in Kafka's value layout, committed exactly once per batch."""
    return append_parquet(relayed, folder)


def relay(messages: DataFrame, sink_folder: str, checkpoint: str) -> None:
    """Relay every available value to the folder topic and stop."""
    run_to_end(write_topic_folder(relay_values(messages), sink_folder), checkpoint)


def relay_kafka(spark: SparkSession, servers: str, source_topic: str, target_topic: str, checkpoint: str, interval: str = "5 seconds"):
    """Run the live relay between two Kafka topics, committing progress every ``interval``.

    Reads from the latest offsets on first start and from the checkpoint after
    that; returns the running query.
    """
    relayed = relay_values(read_kafka(spark, servers, source_topic, "latest"))
    return start(write_kafka(relayed, servers, target_topic), checkpoint, {"processingTime": interval})


def ingest_topic_live(messages: DataFrame, table_dir: str, checkpoint: str, interval: str = "5 seconds"):
    """Run topic ingestion continuously, one micro-batch every ``interval``; returns the running query."""
    return start(append_parquet(topic_records(messages), table_dir), checkpoint, {"processingTime": interval})
