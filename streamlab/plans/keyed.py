"""Device reading jobs over ``keyed_lines`` (``key,item,time_ms`` in arrival order).

* :func:`keyed_line_parse` types the lines and quarantines bad ones.
* :func:`keyed_count_60s` counts readings per key and 60 s event-time window
  with a 2 s out-of-order allowance.
* :func:`ascending_sum_3min` sums event times per key and 3-minute window for a
  stream assumed to be in order, dropping rows behind the latest time.
* :func:`watermark_3s_stamp` stamps each reading with the 3 s watermark it met.
* :func:`silent_devices` finds devices that sent nothing for more than six hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlab.functions.time import behind, millis_to_ts
from streamlab.operators import records
from streamlab.operators.scans import order_cuts
from streamlab.operators.windows import aggregate_windows, is_late, stamp_watermark, window_end_ms, with_window
from streamlab.operators.aggregates import div_toward_zero
from streamlab.plans.formats import KEYED
from streamlab.sources.tables import read_table
from streamlab.streaming import windows as stream_windows
from streamlab.streaming.jobs import stream_window_updates
from streamlab.streaming.ordered import count_rows, stream_ordered_stamps, stream_ordered_windows, sum_of
from streamlab.streaming.runner import append_parquet, start


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_records(read_table(spark, data_dir, "keyed_lines"), KEYED)


def _stamped(spark: SparkSession, data_dir: str, delay_ms: int, out_col: str = "watermark_ms") -> DataFrame:
    lines = read_table(spark, data_dir, "keyed_lines")
    rows = records.valid_records(lines, KEYED)
    return stamp_watermark(rows, "time_ms", delay_ms, out_col=out_col, cuts=order_cuts(lines, "seq"))


def keyed_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading line typed, or null fields with the first failed check in ``error``."""
    parsed = records.parse_lines(read_table(spark, data_dir, "keyed_lines"), KEYED)
    return parsed.select("seq", "key", "item", "time_ms", "error")


def keyed_count_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept readings per key and 60 s window; a reading whose window closed before it arrived is dropped."""
    stamped = _stamped(spark, data_dir, 2000)
    windowed = with_window(stamped, millis_to_ts("time_ms"), "60 seconds")
    kept = windowed.where(~is_late())
    return aggregate_windows(kept, ["key"], [F.count(F.lit(1)).alias("row_count")])


def ascending_sum_3min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of event times per key and 3-minute window under an in-order (zero delay) watermark.

    A reading is dropped when its window ends at or before the largest event
    time seen before it.
    """
    stamped = _stamped(spark, data_dir, 0, "max_before")
    windowed = with_window(stamped, millis_to_ts("time_ms"), "3 minutes")
    behind = F.coalesce(window_end_ms() <= F.col("max_before"), F.lit(False))
    return aggregate_windows(windowed.where(~behind), ["key"], [F.sum("time_ms").alias("time_sum")])


def _stamp_columns(stamped: DataFrame) -> DataFrame:
    return stamped.select(
        "seq",
        "key",
        millis_to_ts("time_ms").alias("event_ts"),
        "watermark_ms",
        F.coalesce(F.col("time_ms") <= F.col("watermark_ms"), F.lit(False)).alias("is_late"),
    )


def watermark_3s_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading with its event time, the 3 s watermark it met and whether it is behind it."""
    return _stamp_columns(_stamped(spark, data_dir, 3000))


def stream_watermark_3s_stamp(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: stamped readings land in ``out_dir/rows``, equal to :func:`watermark_3s_stamp`."""
    rows = records.valid_records(lines, KEYED)
    return stream_ordered_stamps(rows, out_dir, checkpoint, 3000, _stamp_columns, trigger=trigger)


SILENCE_MS = 6 * 3_600_000


def activity(rows: DataFrame) -> DataFrame:
    """First and last time of each key in every span of six hours.

    No two times in a span are more than six hours apart, so these rows tell
    all silences.  There are at most four per key and day, and a hot key is
    reduced before the shuffle.
    """
    span = div_toward_zero(F.col("time_ms"), F.lit(SILENCE_MS)) - F.when(F.col("time_ms") % SILENCE_MS < 0, 1).otherwise(0)
    return rows.groupBy("key", span.alias("span")).agg(F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms"))


def silences(active: DataFrame) -> DataFrame:
    """Silences of more than six hours in :func:`activity`; one that lasts to the latest time of all keys has no end."""
    latest = active.agg(F.max("last_ms")).first()[0]
    until = F.lead("first_ms").over(Window.partitionBy("key").orderBy("span"))
    ends = active.select("key", F.col("last_ms").alias("silent_from_ms"), until.alias("silent_until_ms"))
    now = F.coalesce("silent_until_ms", F.lit(latest).cast("long"))
    return ends.where(behind(now, SILENCE_MS) > F.col("silent_from_ms"))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that sent no reading for more than six hours, with the silence's begin and end."""
    return silences(activity(keyed_rows(spark, data_dir)))


def stream_activity(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep :func:`activity` current in a change table, from which silences can be told while they last.

    A reading may come late by any time and end a silence afterwards, so no
    span is ever closed.
    """
    return stream_window_updates(activity(records.valid_records(lines, KEYED)), out_dir, checkpoint, trigger)


KEYED_ROWS_SQL = r"""
WITH parts AS (
  SELECT seq, string_split(line, ',') AS f FROM keyed_lines
),
keyed_rows AS (
  SELECT seq, f[1] AS key, f[2] AS item,
         CASE WHEN regexp_full_match(f[3], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[3], ' \t') AS BIGINT) END AS time_ms,
         len(f) AS n_fields
  FROM parts
),
valid AS (
  SELECT seq, key, item, time_ms,
         max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM keyed_rows WHERE n_fields >= 3 AND time_ms IS NOT NULL
)
"""

KEYED_LINE_PARSE_SQL = KEYED_ROWS_SQL + """
SELECT seq,
       CASE WHEN err IS NULL THEN key END AS key,
       CASE WHEN err IS NULL THEN item END AS item,
       CASE WHEN err IS NULL THEN time_ms END AS time_ms,
       err AS error
FROM (SELECT *, CASE WHEN n_fields < 3 THEN 'fields' WHEN time_ms IS NULL THEN 'time_ms' END AS err FROM keyed_rows)
"""

KEYED_COUNT_60S_SQL = KEYED_ROWS_SQL + """
SELECT key, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       count(*) AS row_count
FROM (SELECT *, time_ms - ((time_ms % 60000) + 60000) % 60000 AS start_ms FROM valid)
WHERE max_before IS NULL OR start_ms + 60000 - 1 > max_before - 2000
GROUP BY key, start_ms
"""

ASCENDING_SUM_3MIN_SQL = KEYED_ROWS_SQL + """
SELECT key, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 180000) * 1000) AS window_end,
       CAST(sum(time_ms) AS BIGINT) AS time_sum
FROM (SELECT *, time_ms - ((time_ms % 180000) + 180000) % 180000 AS start_ms FROM valid)
WHERE max_before IS NULL OR start_ms + 180000 > max_before
GROUP BY key, start_ms
"""

WATERMARK_3S_STAMP_SQL = KEYED_ROWS_SQL + """
SELECT seq, key, make_timestamp(time_ms * 1000) AS event_ts, max_before - 3000 AS watermark_ms,
       coalesce(time_ms <= max_before - 3000, false) AS is_late
FROM valid
"""

SILENT_DEVICES_SQL = KEYED_ROWS_SQL + """,
following AS (
  SELECT key, time_ms, lead(time_ms) OVER (PARTITION BY key ORDER BY time_ms) AS next_ms, max(time_ms) OVER () AS latest FROM valid
)
SELECT key, time_ms AS silent_from_ms, next_ms AS silent_until_ms
FROM following WHERE coalesce(next_ms, latest)::HUGEINT - time_ms::HUGEINT > 21600000
"""


def stream_keyed_count_60s(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: readings per key and 60 s window on Spark's 2 s watermark, appended once closed."""

    rows = stream_windows.event_time(records.valid_records(lines, KEYED), delay="2 seconds")
    agg = stream_windows.windowed(rows, ["key"], "event_ts", "60 seconds", [F.count(F.lit(1)).alias("row_count")])
    return start(append_parquet(agg, out_dir), checkpoint, trigger)


def stream_ascending_sum_3min(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: event-time sums per key and 3-minute window, assuming in-order events (no delay)."""

    rows = stream_windows.event_time(records.valid_records(lines, KEYED), delay="0 seconds")
    agg = stream_windows.windowed(rows, ["key"], "event_ts", "3 minutes", [F.sum("time_ms").alias("time_sum")])
    return start(append_parquet(agg, out_dir), checkpoint, trigger)


def stream_keyed_count_60s_exact(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form with the per-row 2 s watermark; each window is emitted once."""

    rows = records.valid_records(lines, KEYED)
    return stream_ordered_windows(rows, out_dir, checkpoint, ["key"], "60 seconds", 2000, [count_rows("row_count")], trigger=trigger)


def stream_ascending_sum_3min_exact(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form of the in-order rule (a row is dropped when its window ended at or before the largest earlier time)."""

    rows = records.valid_records(lines, KEYED)
    return stream_ordered_windows(
        rows, out_dir, checkpoint, ["key"], "3 minutes", 0, [sum_of("time_ms", "time_sum")], early_ms=0, trigger=trigger
    )
