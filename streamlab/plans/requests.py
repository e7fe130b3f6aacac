"""API request jobs over ``request_lines`` (``interface_id,latency_ms,time_ms``).

* :func:`request_line_parse` types the lines and quarantines bad ones.
* :func:`slow_request_alerts` splits requests into a main output and an alert
  output for requests slower than 500 ms.
* :func:`interface_latency_1min` counts requests and averages latency per
  interface and minute of event time.
* :func:`slow_request_storms` finds interfaces with more than 5 slow requests
  in a 5-minute window.
* :func:`peak_hour_load` finds the busiest hour of each interface.
* :func:`latency_percentiles` answers daily percentiles from summaries stored per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.time import MAX_DAY_MS, MIN_TS_MS, millis_to_ts, utc_day
from streamlab.operators import records
from streamlab.operators.aggregates import having
from streamlab.operators.panes import fullest_span
from streamlab.operators.routing import threshold_alerts
from streamlab.operators.summaries import merged_quantiles, quantile_summaries
from streamlab.operators.windows import aggregate_windows, with_window
from streamlab.plans.formats import REQUEST
from streamlab.session import new_run_dir
from streamlab.sources.tables import read_table
from streamlab.streaming.jobs import stream_routed

SLOW_MS = 500
HOUR_MS = 3_600_000


def request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests: ``seq, interface_id, latency_ms, time_ms``."""
    return records.valid_records(read_table(spark, data_dir, "request_lines"), REQUEST)


def request_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request line typed, or null fields with the first failed check in ``error``."""
    parsed = records.parse_lines(read_table(spark, data_dir, "request_lines"), REQUEST)
    return parsed.select("seq", "interface_id", "latency_ms", "time_ms", "error")


def with_alerts(rows: DataFrame, threshold_ms: int = SLOW_MS) -> DataFrame:
    """Requests with ``route`` (``'alert'`` above the threshold, else ``'main'``) and the alert text."""
    return threshold_alerts(rows, "latency_ms", threshold_ms, "interface_id")


def slow_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request with its route and, for slow ones, ``'Time out for <interface>'``."""
    return with_alerts(request_rows(spark, data_dir)).select(
        "seq", "interface_id", "latency_ms", "time_ms", "route", "alert"
    )


def interface_latency_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and mean latency per interface and one-minute event-time window."""
    rows = with_window(request_rows(spark, data_dir), millis_to_ts("time_ms"), "1 minute")
    return aggregate_windows(
        rows,
        ["interface_id"],
        [F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("mean_latency")],
    )


def slow_request_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interfaces with more than 5 requests slower than 500 ms in a 5-minute window."""
    slow = request_rows(spark, data_dir).where(F.col("latency_ms") > SLOW_MS)
    rows = with_window(slow, millis_to_ts("time_ms"), "5 minutes")
    counted = aggregate_windows(rows, ["interface_id"], [F.count(F.lit(1)).alias("slow_count")])
    return having(counted, "slow_count", 5)


def peak_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of each interface, beginning at any millisecond, to size capacity and rate limits."""
    peaks = fullest_span(request_rows(spark, data_dir), "interface_id", "time_ms", HOUR_MS)
    return peaks.select("interface_id", F.col("start").alias("peak_start_ms"), F.col("n").alias("requests"))


def store_latency_summaries(requests: DataFrame, path: str) -> None:
    """Write one small latency summary per interface and minute; times outside the years 1 to 9999 have no day and are left out."""
    minute = F.col("time_ms") - F.pmod("time_ms", F.lit(60_000))
    dated = requests.where(F.col("time_ms").between(MIN_TS_MS, MAX_DAY_MS))
    summaries = quantile_summaries(dated, ["interface_id", minute.alias("minute_ms")], "latency_ms")
    summaries.write.mode("errorifexists").parquet(path)


def daily_percentiles(summaries: DataFrame) -> DataFrame:
    """Requests and latency percentiles per interface and UTC day from stored summaries."""
    found = merged_quantiles(summaries, ["interface_id", utc_day("minute_ms").alias("day")], {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return found.select("interface_id", "day", F.col("n").alias("requests"), *[F.col(p).cast("int").alias(p) for p in ("p50", "p95", "p99")])


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily median, 95th and 99th percentile latency of each interface, from summaries instead of the requests."""
    path = f"{new_run_dir(spark, 'latency')}/summaries"
    store_latency_summaries(request_rows(spark, data_dir), path)
    return daily_percentiles(spark.read.parquet(path))


REQUEST_ROWS_SQL = r"""
WITH parts AS (
  SELECT seq, string_split(line, ',') AS f FROM request_lines
),
request_rows AS (
  SELECT seq, f[1] AS interface_id,
         CASE WHEN regexp_full_match(f[2], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[2], ' \t') AS INTEGER) END AS latency_ms,
         CASE WHEN regexp_full_match(f[3], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[3], ' \t') AS BIGINT) END AS time_ms,
         len(f) AS n_fields
  FROM parts
),
valid AS (
  SELECT seq, interface_id, latency_ms, time_ms FROM request_rows
  WHERE n_fields >= 3 AND latency_ms IS NOT NULL AND time_ms IS NOT NULL
)
"""

REQUEST_LINE_PARSE_SQL = REQUEST_ROWS_SQL + """
SELECT seq,
       CASE WHEN err IS NULL THEN interface_id END AS interface_id,
       CASE WHEN err IS NULL THEN latency_ms END AS latency_ms,
       CASE WHEN err IS NULL THEN time_ms END AS time_ms,
       err AS error
FROM (SELECT *, CASE WHEN n_fields < 3 THEN 'fields' WHEN latency_ms IS NULL THEN 'latency_ms'
                     WHEN time_ms IS NULL THEN 'time_ms' END AS err FROM request_rows)
"""

SLOW_REQUEST_ALERTS_SQL = REQUEST_ROWS_SQL + """
SELECT seq, interface_id, latency_ms, time_ms,
       CASE WHEN latency_ms > 500 THEN 'alert' ELSE 'main' END AS route,
       CASE WHEN latency_ms > 500 THEN 'Time out for ' || interface_id END AS alert
FROM valid
"""

INTERFACE_LATENCY_1MIN_SQL = REQUEST_ROWS_SQL + """
SELECT interface_id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       count(*) AS requests, avg(latency_ms) AS mean_latency
FROM (SELECT *, time_ms - ((time_ms % 60000) + 60000) % 60000 AS start_ms FROM valid)
GROUP BY interface_id, start_ms
"""

SLOW_REQUEST_STORMS_SQL = REQUEST_ROWS_SQL + """
SELECT interface_id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 300000) * 1000) AS window_end,
       count(*) AS slow_count
FROM (SELECT *, time_ms - ((time_ms % 300000) + 300000) % 300000 AS start_ms FROM valid WHERE latency_ms > 500)
GROUP BY interface_id, start_ms
HAVING count(*) > 5
"""


PEAK_HOUR_LOAD_SQL = REQUEST_ROWS_SQL + """
SELECT interface_id, arg_min(time_ms, (-n, time_ms)) AS peak_start_ms, max(n) AS requests
FROM (
  SELECT interface_id, time_ms,
         count(*) OVER (PARTITION BY interface_id ORDER BY time_ms RANGE BETWEEN CURRENT ROW AND 3599999 FOLLOWING) AS n
  FROM valid
)
GROUP BY interface_id
"""


def stream_slow_request_alerts(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: alert rows land in ``route=alert`` and main rows in ``route=main`` under ``out_dir``."""

    rows = with_alerts(records.valid_records(lines, REQUEST))
    return stream_routed(rows.select("seq", "interface_id", "latency_ms", "time_ms", "route", "alert"), out_dir, checkpoint, trigger=trigger)
