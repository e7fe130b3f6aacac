"""Jobs over files that grow by appended chunks (``tail_chunks``).

* :func:`tail_offsets` - per file, the byte offset up to which lines are
  complete (what the tailing stream has saved after reading everything) and
  the bytes still waiting for a newline.
* :func:`lines_from_chunks` - every complete line with its byte offset, as a
  batch job over the chunk table; the streaming form follows real files with
  :func:`streamlab.streaming.tailing.tail_to_table`.
* :func:`hourly_levels` - application log lines per hour and level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.fields import as_long, field, split_fields
from streamlab.operators.aggregates import count_by_key
from streamlab.operators.files import committed_offsets, complete_lines
from streamlab.sources.tables import read_table


def tail_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grown file, the bytes up to its last newline and the bytes still waiting for one."""
    return committed_offsets(read_table(spark, data_dir, "tail_chunks"))


def lines_from_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete line of the grown files with its byte offset."""
    return complete_lines(read_table(spark, data_dir, "tail_chunks"))


def hourly_levels(lines: DataFrame) -> DataFrame:
    """``hour_start_ms, level, lines`` of log lines ``time_ms|level|message|n``.

    Other lines are skipped, and so is a time whose hour began before the smallest 64-bit number.
    """
    parts = split_fields("line", "|")
    read = lines.where(F.size(parts) >= 4).select(as_long(field(parts, 0)).alias("time_ms"), field(parts, 1).alias("level"))
    hour = F.try_subtract(F.col("time_ms"), F.pmod("time_ms", F.lit(3_600_000)))
    return count_by_key(read.select(hour.alias("hour_start_ms"), "level").where("hour_start_ms is not null"), ["hour_start_ms", "level"], "lines")
