"""Tracking jobs over ``track_lines`` (``terminal,url,time_ms``).

* :func:`track_line_parse` types the lines and quarantines bad ones.
* :func:`route_by_terminal` sends each hit to the ``web``, ``mobile`` or ``cs``
  output by exact terminal match, everything else to ``main``.
* :func:`top_urls_per_route` ranks the five most visited URLs of each route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.operators import records
from streamlab.operators.aggregates import count_by_key, top_k_per_group
from streamlab.operators.routing import route_by_value
from streamlab.plans.formats import TRACK
from streamlab.sources.tables import read_table
from streamlab.streaming.jobs import stream_routed

# The terminals that have their own output; matching is exact (case and spaces count).
ROUTES = ["web", "mobile", "cs"]


def track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_records(read_table(spark, data_dir, "track_lines"), TRACK)


def track_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracking line typed, or null fields with the first failed check in ``error``."""
    parsed = records.parse_lines(read_table(spark, data_dir, "track_lines"), TRACK)
    return parsed.select("seq", "terminal", "url", "time_ms", "error")


def route_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid hit with its route."""
    return route_by_value(track_rows(spark, data_dir), "terminal", ROUTES).select(
        "seq", "terminal", "url", "time_ms", "route"
    )


def top_urls_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five URLs with most hits per route; ties by URL in code-point order."""
    routed = route_by_value(track_rows(spark, data_dir), "terminal", ROUTES)
    hits = count_by_key(routed, ["route", "url"], "hits")
    ranked = top_k_per_group(hits, ["route"], [F.desc("hits"), F.asc("url")], 5)
    return ranked.select("route", "rank", "url", "hits")


TRACK_ROWS_SQL = r"""
WITH parts AS (
  SELECT seq, string_split(line, ',') AS f FROM track_lines
),
track_rows AS (
  SELECT seq, f[1] AS terminal, f[2] AS url,
         CASE WHEN regexp_full_match(f[3], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[3], ' \t') AS BIGINT) END AS time_ms,
         len(f) AS n_fields
  FROM parts
),
valid AS (
  SELECT seq, terminal, url, time_ms,
         CASE WHEN terminal IN ('web', 'mobile', 'cs') THEN terminal ELSE 'main' END AS route
  FROM track_rows WHERE n_fields >= 3 AND time_ms IS NOT NULL
)
"""

TRACK_LINE_PARSE_SQL = TRACK_ROWS_SQL + """
SELECT seq,
       CASE WHEN err IS NULL THEN terminal END AS terminal,
       CASE WHEN err IS NULL THEN url END AS url,
       CASE WHEN err IS NULL THEN time_ms END AS time_ms,
       err AS error
FROM (SELECT *, CASE WHEN n_fields < 3 THEN 'fields' WHEN time_ms IS NULL THEN 'time_ms' END AS err FROM track_rows)
"""

ROUTE_BY_TERMINAL_SQL = TRACK_ROWS_SQL + """
SELECT seq, terminal, url, time_ms, route FROM valid
"""

TOP_URLS_PER_ROUTE_SQL = TRACK_ROWS_SQL + """
SELECT route, CAST(rank AS INTEGER) AS rank, url, hits
FROM (
  SELECT route, url, hits, row_number() OVER (PARTITION BY route ORDER BY hits DESC, url) AS rank
  FROM (SELECT route, url, count(*) AS hits FROM valid GROUP BY 1, 2)
)
WHERE rank <= 5
"""


def stream_route_by_terminal(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: every route in its own folder ``route=<route>`` under ``out_dir``."""

    rows = route_by_value(records.valid_records(lines, TRACK), "terminal", ROUTES)
    return stream_routed(rows.select("seq", "terminal", "url", "time_ms", "route"), out_dir, checkpoint, trigger=trigger)
