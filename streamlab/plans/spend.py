"""Purchase jobs over ``spend_lines`` (``user_id,spend,time_ms`` lines in arrival order).

* :func:`spend_line_parse` validates lines into typed rows with a reason for each reject.
* :func:`user_spend_10s` sums spend per user and 10 s event-time window, with a 2 s
  watermark: a row whose window had closed when it arrived is dropped.
* :func:`late_spend_rows` lists exactly the rows that job drops.
* :func:`user_spend_10s_backfill` recomputes the windows over every valid row.
* :func:`user_spend_daily`, :func:`user_spend_hourly_top5` and :func:`user_mean_spend_30s`
  report per day, per hour and per 30 s of arrival time.
* :func:`running_user_spend` gives every purchase the user's running total.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.time import millis_to_ts, utc_day
from streamlab.operators import records
from streamlab.operators.aggregates import top_k_per_group
from streamlab.operators.scans import order_cuts, running_total, with_chunks
from streamlab.operators.windows import aggregate_windows, split_late, with_window
from streamlab.plans.formats import SPEND, SPEND_AMOUNT
from streamlab.sinks.upsert import latest_per_key
from streamlab.sources.tables import read_table
from streamlab.streaming import windows as stream_windows
from streamlab.streaming.jobs import stream_window_updates
from streamlab.streaming.ordered import last_by, late_rows, stream_ordered_windows, sum_of
from streamlab.streaming.runner import append_parquet, start
from streamlab.streaming.running import stream_running_totals

WATERMARK_DELAY_MS = 2000
WINDOW = "10 seconds"


def spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchases: ``seq, user_id, spend, time_ms``."""
    return records.valid_records(read_table(spark, data_dir, "spend_lines"), SPEND)


def _late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "spend_lines")
    rows = records.valid_records(lines, SPEND)
    return split_late(rows, WINDOW, WATERMARK_DELAY_MS, cuts=order_cuts(lines, "seq"))


def spend_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line typed, or null fields with the first failed check in ``error``."""
    parsed = records.parse_lines(read_table(spark, data_dir, "spend_lines"), SPEND)
    return parsed.select("seq", "user_id", "spend", "time_ms", "error")


def _window_spend(rows: DataFrame) -> DataFrame:
    return aggregate_windows(
        rows,
        ["user_id"],
        [F.sum("spend").alias("spend"), F.max_by("time_ms", "seq").alias("last_time_ms")],
    )


def user_spend_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per user and 10 s window, without the rows that arrived after their window closed.

    ``last_time_ms`` is the event time of the last-arrived kept row, which need
    not be the largest event time of the window.
    """
    return _window_spend(_late_split(spark, data_dir).where(~F.col("late")))


def late_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases :func:`user_spend_10s` drops, with the watermark each one missed."""
    return _late_split(spark, data_dir).where(F.col("late")).select("seq", "user_id", "spend", "time_ms", "watermark_ms")


def user_spend_10s_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per user and 10 s window over all valid rows, late ones included."""
    rows = with_window(spend_rows(spark, data_dir), millis_to_ts("time_ms"), WINDOW)
    return _window_spend(rows)


def write_backfill(result: DataFrame, table_dir: str, run_id: str) -> None:
    """Add a recomputation of windows to the result table as run ``run_id``.

    Each run lands in its own folder ``run=<run_id>`` (partitioned by UTC day
    of ``window_start``), so nothing already in the table is deleted;
    :func:`current_spend_windows` reads, per window, the row of the latest run,
    which replaces the rows earlier runs wrote for the same window.  Run ids
    must sort in the order the runs were made (a timestamp, for instance).
    """
    (
        result.withColumn("day", utc_day(F.unix_millis("window_start")))
        .repartition("day")
        .write.mode("errorifexists")
        .partitionBy("day")
        .parquet(f"{table_dir.rstrip('/')}/run={run_id}")
    )


def current_spend_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The result table as of its latest run for every window."""

    runs = spark.read.option("basePath", table_dir).parquet(f"{table_dir.rstrip('/')}/run=*")
    runs = runs.withColumn("run", F.col("run").cast("string"))
    latest = latest_per_key(runs, ["user_id", "window_start"], "run", ["window_end", "spend", "last_time_ms"])
    return latest.select("user_id", "window_start", "window_end", "spend", "last_time_ms")


def user_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day of the event time: spend, purchases and the last-arrived event time."""
    rows = spend_rows(spark, data_dir).withColumn("day", utc_day("time_ms"))
    return rows.groupBy("user_id", "day").agg(
        F.sum("spend").alias("spend"),
        F.count(F.lit(1)).alias("purchases"),
        F.max_by("time_ms", "seq").alias("last_time_ms"),
    )


def user_spend_hourly_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the largest spend in each event-time hour, refunds included."""
    rows = with_window(spend_rows(spark, data_dir), millis_to_ts("time_ms"), "1 hour")
    per_user = rows.groupBy(F.col("window.start").alias("window_start"), "user_id").agg(F.sum("spend").alias("spend"))
    ranked = top_k_per_group(per_user, ["window_start"], [F.desc("spend"), F.asc("user_id")], 5)
    return ranked.select("window_start", "rank", "user_id", "spend")


def user_mean_spend_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend per user in 30 s windows of arrival time; nothing is late."""
    lines = read_table(spark, data_dir, "spend_lines")
    rows = records.valid_records(lines, SPEND_AMOUNT, keep=("seq", "arrival_ts"))
    windowed = with_window(rows, "arrival_ts", "30 seconds")
    return aggregate_windows(windowed, ["user_id"], [F.avg("spend").alias("mean_spend")])


def running_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid purchase with its user's total spend so far in arrival order."""
    lines = read_table(spark, data_dir, "spend_lines")
    rows = with_chunks(records.valid_records(lines, SPEND), "seq", cuts=order_cuts(lines, "seq"))
    totals = running_total(rows, ["user_id"], ["seq"], F.col("spend"), "running_spend")
    return totals.select("seq", "user_id", "spend", "running_spend")


# Valid purchases in DuckDB: the same checks as SPEND.
SPEND_ROWS_SQL = r"""
WITH parts AS (
  SELECT seq, arrival_ts, string_split(line, ',') AS f FROM spend_lines
),
spend_rows AS (
  SELECT seq, arrival_ts,
         CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' \t') AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') THEN TRY_CAST(trim(f[2], ' \t') AS DOUBLE) END AS spend,
         CASE WHEN regexp_full_match(f[3], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[3], ' \t') AS BIGINT) END AS time_ms,
         len(f) AS n_fields
  FROM parts
)
"""

SPEND_LINE_PARSE_SQL = SPEND_ROWS_SQL + r"""
SELECT seq,
       CASE WHEN err IS NULL THEN user_id END AS user_id,
       CASE WHEN err IS NULL THEN spend END AS spend,
       CASE WHEN err IS NULL THEN time_ms END AS time_ms,
       err AS error
FROM (
  SELECT *, CASE WHEN n_fields < 3 THEN 'fields' WHEN user_id IS NULL THEN 'user_id'
                 WHEN spend IS NULL THEN 'spend' WHEN time_ms IS NULL THEN 'time_ms' END AS err
  FROM spend_rows
)
"""

_VALID_SPEND = """
valid AS (
  SELECT seq, user_id, spend, time_ms FROM spend_rows
  WHERE n_fields >= 3 AND user_id IS NOT NULL AND spend IS NOT NULL AND time_ms IS NOT NULL
)
"""

_STAMPED_10S = _VALID_SPEND + """,
stamped AS (
  SELECT *, time_ms - ((time_ms % 10000) + 10000) % 10000 AS start_ms,
         max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms
  FROM valid
)
"""

USER_SPEND_10S_SQL = SPEND_ROWS_SQL + "," + _STAMPED_10S + """
SELECT user_id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 10000) * 1000) AS window_end,
       sum(spend) AS spend, arg_max(time_ms, seq) AS last_time_ms
FROM stamped
WHERE watermark_ms IS NULL OR start_ms + 10000 - 1 > watermark_ms
GROUP BY user_id, start_ms
"""

LATE_SPEND_ROWS_SQL = SPEND_ROWS_SQL + "," + _STAMPED_10S + """
SELECT seq, user_id, spend, time_ms, watermark_ms
FROM stamped
WHERE start_ms + 10000 - 1 <= watermark_ms
"""

USER_SPEND_10S_BACKFILL_SQL = SPEND_ROWS_SQL + "," + _STAMPED_10S + """
SELECT user_id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 10000) * 1000) AS window_end,
       sum(spend) AS spend, arg_max(time_ms, seq) AS last_time_ms
FROM stamped
GROUP BY user_id, start_ms
"""

USER_SPEND_DAILY_SQL = SPEND_ROWS_SQL + "," + _VALID_SPEND + """
SELECT user_id, CAST(make_timestamp(time_ms * 1000) AS DATE) AS day, sum(spend) AS spend,
       count(*) AS purchases, arg_max(time_ms, seq) AS last_time_ms
FROM valid
GROUP BY 1, 2
"""

USER_SPEND_HOURLY_TOP5_SQL = SPEND_ROWS_SQL + "," + _VALID_SPEND + """,
per_user AS (
  SELECT time_ms - ((time_ms % 3600000) + 3600000) % 3600000 AS start_ms, user_id, sum(spend) AS spend
  FROM valid GROUP BY 1, 2
)
SELECT make_timestamp(start_ms * 1000) AS window_start, CAST(rank AS INTEGER) AS rank, user_id, spend
FROM (SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY spend DESC, user_id) AS rank FROM per_user)
WHERE rank <= 5
"""

USER_MEAN_SPEND_30S_SQL = SPEND_ROWS_SQL + r"""
SELECT user_id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
       avg(spend) AS mean_spend
FROM (
  SELECT user_id, spend, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 30000000 AS start_us
  FROM spend_rows WHERE n_fields >= 2 AND user_id IS NOT NULL AND spend IS NOT NULL
)
GROUP BY user_id, start_us
"""

RUNNING_USER_SPEND_SQL = SPEND_ROWS_SQL + "," + _VALID_SPEND + """
SELECT seq, user_id, spend,
       sum(spend) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_spend
FROM valid
"""


def stream_user_spend_10s(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: spend per user and 10 s window on Spark's watermark, appended once per closed window."""

    return start(append_parquet(stream_windows.spend_windows(lines, SPEND), out_dir), checkpoint, trigger)


def stream_running_user_spend(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form of :func:`running_user_spend`: one row per valid purchase; read with ``running_rows``."""
    rows = records.valid_records(lines, SPEND).select("seq", "user_id", "spend")
    return stream_running_totals(rows, out_dir, checkpoint, "user_id", ["seq"], F.col("spend"), "running_spend", trigger=trigger)


def stream_user_mean_spend_30s(lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form of :func:`user_mean_spend_30s`: window means kept current in a change table."""

    rows = records.valid_records(lines, SPEND_AMOUNT, keep=("seq", "arrival_ts"))
    agg = stream_windows.windowed(rows, ["user_id"], "arrival_ts", "30 seconds", [F.avg("spend").alias("mean_spend")])
    return stream_window_updates(agg, table_dir, checkpoint, trigger)


def stream_user_spend_10s_exact(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form with the per-row 2 s watermark: results equal :func:`user_spend_10s` on the same rows.

    Every window is emitted once, when it closes.  Read the windows with
    :func:`~streamlab.streaming.ordered.windows_so_far` and the dropped rows with
    :func:`late_spend_rows_so_far`.
    """

    rows = records.valid_records(lines, SPEND)
    return stream_ordered_windows(
        rows, out_dir, checkpoint, ["user_id"], WINDOW, WATERMARK_DELAY_MS,
        [sum_of("spend", "spend"), last_by("time_ms", "seq", "last_time_ms")],
        late_cols=["seq", "user_id", "spend", "time_ms"], trigger=trigger,
    )


def late_spend_rows_so_far(spark: SparkSession, out_dir: str) -> DataFrame:

    return late_rows(spark, out_dir, "seq long, user_id int, spend double, time_ms long, watermark_ms long")
