"""Routing a table into several outputs in one pass.

A stream that fans out into side outputs becomes one ``route`` column: every
row gets exactly one route, and a single write partitioned by ``route`` lands
each route in its own folder.  A null never matches a route, so rows with
missing values stay in the main output and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = "main"


def route_by_value(df: DataFrame, col: str, routes: list[str], out_col: str = "route") -> DataFrame:
    """``out_col`` is the value of ``col`` when it equals one of ``routes`` exactly, else ``'main'``."""
    value = F.col(col)
    return df.withColumn(out_col, F.when(value.isin(*routes), value).otherwise(F.lit(MAIN)))


def threshold_alerts(
    df: DataFrame,
    value_col: str,
    threshold: float,
    subject_col: str,
    message_prefix: str = "Time out for ",
) -> DataFrame:
    """Add ``route`` (``'alert'`` when ``value_col`` is strictly above ``threshold``, else ``'main'``)
    and ``alert`` (the prefix followed by ``subject_col`` on alert rows, null otherwise)."""
    slow = F.coalesce(F.col(value_col) > F.lit(threshold), F.lit(False))
    return df.withColumn("route", F.when(slow, F.lit("alert")).otherwise(F.lit(MAIN))).withColumn(
        "alert", F.when(slow, F.concat(F.lit(message_prefix), F.col(subject_col)))
    )
