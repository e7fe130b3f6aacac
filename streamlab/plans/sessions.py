"""Purchases put in order over all of time: shopping sessions and a stream without re-sent lines.

A few users make a large part of all purchases.  Their sessions are found in
ranges of event time on many tasks; those at the ends of a range are then
joined with their neighbours in other ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from streamlab.functions.time import behind
from streamlab.operators import records
from streamlab.operators.scans import CHUNK, with_chunks
from streamlab.plans.formats import SPEND
from streamlab.session import new_run_dir
from streamlab.sources.tables import read_table, stream_table
from streamlab.streaming.batches import write_batch
from streamlab.streaming.runner import start

GAP_MS = 10_000


def sessions(rows: DataFrame, key: str, gap_ms: int = GAP_MS) -> DataFrame:
    """``key, first_time_ms, last_time_ms, purchases, spend``: rows of a key at most ``gap_ms`` apart belong together.

    Rows move once, to find the sessions inside each range of time.  Only a
    key's first and last session of a range can go on in another range; these
    few meet per key, while the others stay spread over the ranges.
    """
    # The part below one millisecond lets ranges also divide a moment that has very many rows.
    place = F.col("time_ms").cast("double") + F.pmod(F.xxhash64("seq"), F.lit(1024)) / 1024
    ranged = with_chunks(rows.withColumn("place", place), "place").select(key, CHUNK, "time_ms", "spend")

    inside = Window.partitionBy(key, CHUNK).orderBy("time_ms")
    before, after = F.lag("time_ms").over(inside), F.lead("time_ms").over(inside)
    near = ranged.withColumns({"before": before, "outer": before.isNull() | after.isNull()})
    parts = near.withColumn("first_time_ms", _session_start("time_ms", inside, gap_ms)).groupBy(key, CHUNK, "first_time_ms").agg(
        F.max("time_ms").alias("last_time_ms"), F.count(F.lit(1)).alias("purchases"), F.sum("spend").alias("spend"), F.bool_or("outer").alias("outer")
    )

    parts = parts.select(key, F.when(~F.col("outer"), F.col(CHUNK)).alias("within"), "first_time_ms", "last_time_ms", "purchases", "spend")
    across = Window.partitionBy(key, "within").orderBy("first_time_ms")
    near = parts.withColumn("before", F.max("last_time_ms").over(across.rowsBetween(Window.unboundedPreceding, -1)))
    joined = near.withColumn("first_time_ms", _session_start("first_time_ms", across, gap_ms)).groupBy(key, "within", "first_time_ms").agg(
        F.max("last_time_ms").alias("last_time_ms"), F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend")
    )
    return joined.drop("within")


def _session_start(time_col: str, order: WindowSpec, gap_ms: int) -> Column:
    """Where the session of a row began, given the latest time ``before`` it."""
    begins = F.col("before").isNull() | (F.col("before") < behind(time_col, gap_ms))
    return F.max(F.when(begins, F.col(time_col))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def user_spend_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping sessions per user in event time, over all valid purchases."""
    return sessions(records.valid_records(read_table(spark, data_dir, "spend_lines"), SPEND), "user_id")


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Of rows with equal ``text`` the one with the smallest ``seq``."""
    first = rows.groupBy("text").agg(F.min_by(F.struct("seq", *SPEND.names), "seq").alias("first"))
    return first.select("text", "first.*")


def stream_purchases_once(lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Write the purchases of each micro-batch once; :func:`purchases_so_far` merges the batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = records.valid_records(batch.withColumn("text", F.col("line")), SPEND, keep=("seq", "text"))
        write_batch(first_arrivals(valid), table_dir, batch_id)

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def purchases_so_far(spark: SparkSession, table_dir: str) -> DataFrame:
    return first_arrivals(spark.read.parquet(table_dir)).select("seq", *SPEND.names)


def purchases_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid purchase at its first arrival, however often its line was sent."""
    folder = new_run_dir(spark, "purchases-once")
    stream_purchases_once(stream_table(spark, data_dir, "spend_lines"), f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return purchases_so_far(spark, f"{folder}/table")


_VALID_SQL = r"""
WITH parts AS (
  SELECT seq, line, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS f FROM spend_lines
),
valid AS (
  SELECT seq, line, TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS DOUBLE) AS spend, TRY_CAST(f[3] AS BIGINT) AS time_ms
  FROM parts
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
)
"""

USER_SPEND_SESSIONS_SQL = _VALID_SQL + """
, marked AS (
  SELECT *, CASE WHEN time_ms::HUGEINT - lag(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms) <= 10000 THEN 0 ELSE 1 END AS begins FROM valid
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY time_ms ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms, count(*) AS purchases, sum(spend) AS spend
FROM numbered GROUP BY user_id, session
"""

PURCHASES_ONCE_SQL = _VALID_SQL + """
SELECT min(seq) AS seq, any_value(user_id) AS user_id, any_value(spend) AS spend, any_value(time_ms) AS time_ms FROM valid GROUP BY line
"""
