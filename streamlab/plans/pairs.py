"""Integer sample jobs over ``pair_lines`` (``key,value``; the time is the arrival time).

* :func:`pair_line_parse` types the lines and quarantines bad ones.
* :func:`sliding_int_mean` averages values per key by integer division over
  100 ms windows sliding every 50 ms of arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.operators import records
from streamlab.operators.aggregates import div_toward_zero, integer_mean
from streamlab.operators.panes import sliding_sums
from streamlab.plans.formats import PAIR
from streamlab.sources.tables import read_table
from streamlab.streaming import windows as stream_windows
from streamlab.streaming.jobs import stream_window_updates


def pair_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair line typed, with its arrival time, or null fields with the first failed check."""
    parsed = records.parse_lines(read_table(spark, data_dir, "pair_lines"), PAIR, keep=("seq", "arrival_ts"))
    return parsed.select("seq", "arrival_ts", "key", "value", "error")


def sliding_int_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean of values per key and sliding 100 ms window; rows are summed once per 50 ms."""
    rows = records.valid_records(read_table(spark, data_dir, "pair_lines"), PAIR, keep=("seq", "arrival_ts"))
    sums = sliding_sums(rows, ["key"], "arrival_ts", 100_000, 50_000, {"total": F.col("value")})
    return sums.select("key", "window_start", "window_end", div_toward_zero(F.col("total"), F.col("n")).cast("double").alias("int_mean"))


PAIR_ROWS_SQL = r"""
WITH parts AS (
  SELECT seq, arrival_ts, string_split(line, ',') AS f FROM pair_lines
),
pair_rows AS (
  SELECT seq, arrival_ts,
         CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' \t') AS INTEGER) END AS key,
         CASE WHEN regexp_full_match(f[2], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[2], ' \t') AS INTEGER) END AS value,
         len(f) AS n_fields
  FROM parts
)
"""

PAIR_LINE_PARSE_SQL = PAIR_ROWS_SQL + """
SELECT seq, arrival_ts,
       CASE WHEN err IS NULL THEN key END AS key,
       CASE WHEN err IS NULL THEN value END AS value,
       err AS error
FROM (SELECT *, CASE WHEN n_fields < 2 THEN 'fields' WHEN key IS NULL THEN 'key'
                     WHEN value IS NULL THEN 'value' END AS err FROM pair_rows)
"""

SLIDING_INT_MEAN_SQL = PAIR_ROWS_SQL + """,
valid AS (
  SELECT key, value, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 50000 AS last_start
  FROM pair_rows WHERE n_fields >= 2 AND key IS NOT NULL AND value IS NOT NULL
),
windowed AS (
  SELECT key, value, last_start AS start_us FROM valid
  UNION ALL
  SELECT key, value, last_start - 50000 AS start_us FROM valid
)
SELECT key, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 100000) AS window_end,
       CAST(CAST(trunc(sum(value)::HUGEINT / count(*)) AS BIGINT) AS DOUBLE) AS int_mean
FROM windowed
GROUP BY key, start_us
"""


def stream_sliding_int_mean(lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: sliding integer means kept current in a change table."""

    rows = records.valid_records(lines, PAIR, keep=("seq", "arrival_ts"))
    agg = stream_windows.windowed(rows, ["key"], "arrival_ts", "100 milliseconds", [integer_mean("value").alias("int_mean")], slide="50 milliseconds")
    return stream_window_updates(agg, table_dir, checkpoint, trigger)
