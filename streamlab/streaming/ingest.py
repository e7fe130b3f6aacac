"""Resumable ingestion of landed files into tables.

* :func:`line_files_stream` reads a landing folder of text files as a stream,
  one row per line, picking up new files as they land.
* :func:`ingest_lines` appends those lines to a Parquet table; with the same
  checkpoint it resumes after a stop or a failure without loss or repeats.
* :func:`read_log_folder` reads a folder of log files in one batch, each line
  with the name of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.streaming.runner import append_parquet, run_to_end


def line_files_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files landing in ``landing_dir`` (split at ``\\n`` only)."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir).withColumnRenamed("value", "line")


def ingest_lines(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Append every line that has landed so far to ``table_dir``, then stop."""
    run_to_end(append_parquet(line_files_stream(spark, landing_dir, files_per_trigger), table_dir), checkpoint)


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line`` for every line of every text file in ``folder``.

    Logs that were copied in parts lie in one folder ``file_name=<name>`` each.
    """
    lines = spark.read.format("text").option("lineSep", "\n").load(folder)
    name = "file_name" if "file_name" in lines.columns else "_metadata.file_name"
    return lines.select(F.col(name).cast("string").alias("file_name"), F.col("value").alias("line"))


def ingest_log_folder(spark: SparkSession, folder: str, table_dir: str) -> None:
    """Write the lines of a log folder to a new table ``table_dir``."""
    read_log_folder(spark, folder).write.mode("errorifexists").parquet(table_dir)
