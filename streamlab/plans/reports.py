"""Data-quality report over the landed line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.operators.records import parse_lines
from streamlab.plans.formats import TABLE_FORMATS
from streamlab.sources.tables import read_table


def line_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table and outcome (``'valid'`` or the first failed check of its parse job).

    The six tables' outcomes are unioned (a narrow step) and counted in one
    aggregate, whose partial step runs in every scan task before a single
    small shuffle.
    """
    parts = [
        parse_lines(read_table(spark, data_dir, name), fmt, keep=()).select(
            F.lit(name).alias("table_name"), F.coalesce(F.col("error"), F.lit("valid")).alias("outcome")
        )
        for name, fmt in TABLE_FORMATS.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def _outcomes_sql(parse_sql: str, table: str) -> str:
    return f"SELECT '{table}' AS table_name, coalesce(error, 'valid') AS outcome, count(*) AS rows FROM ({parse_sql}) GROUP BY 2"


def line_reject_report_sql() -> str:
    """The report as one DuckDB statement, from the parse statements of the six jobs."""
    from streamlab.plans import keyed, pairs, people, requests, spend, tracking

    parses = {
        "spend_lines": spend.SPEND_LINE_PARSE_SQL,
        "request_lines": requests.REQUEST_LINE_PARSE_SQL,
        "track_lines": tracking.TRACK_LINE_PARSE_SQL,
        "person_lines": people.PERSON_LINE_PARSE_SQL,
        "pair_lines": pairs.PAIR_LINE_PARSE_SQL,
        "keyed_lines": keyed.KEYED_LINE_PARSE_SQL,
    }
    return "\nUNION ALL\n".join(_outcomes_sql(sql, t) for t, sql in parses.items())
