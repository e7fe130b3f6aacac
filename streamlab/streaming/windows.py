"""Streaming forms of the windowed jobs, on Spark's event-time watermark.

The batch jobs in :mod:`streamlab.plans` reproduce a per-row watermark
exactly.  A live stream uses Spark's own: the watermark is the largest event
time seen minus the delay, advanced between micro-batches, and a window is
emitted once (append mode) when the watermark passes its end.  Rows that
arrive in the same micro-batch as the row that closes their window are still
counted, and the last open windows are emitted only when later data moves the
watermark on.

Processing-time windows take an arrival-time column (the landing time or the
broker time).  Without one, :func:`arrival_now` stamps rows with the
micro-batch clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlab.functions.time import millis_to_ts
from streamlab.operators import records
from streamlab.operators.aggregates import having
from streamlab.operators.records import LineFormat


def event_time(df: DataFrame, ms_col: str = "time_ms", out_col: str = "event_ts", delay: str = "2 seconds") -> DataFrame:
    """Declare ``ms_col`` (epoch milliseconds) as event time with a watermark ``delay`` behind."""
    return df.withColumn(out_col, millis_to_ts(F.col(ms_col))).withWatermark(out_col, delay)


def arrival_now(df: DataFrame, out_col: str = "arrival_ts") -> DataFrame:
    """Stamp rows with the processing time of their micro-batch."""
    return df.withColumn(out_col, F.current_timestamp())


def windowed(df: DataFrame, keys: list[str], ts_col: str, size: str, aggs: list[Column], slide: str | None = None) -> DataFrame:
    """Aggregates per key and window of ``ts_col``, with ``window_start`` and ``window_end``."""
    w = F.window(ts_col, size) if slide is None else F.window(ts_col, size, slide)
    grouped = df.groupBy(*keys, w.alias("window")).agg(*aggs)
    names = [c for c in grouped.columns if c not in (*keys, "window")]
    return grouped.select(*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *names)


def spend_windows(lines: DataFrame, fmt: LineFormat, size: str = "10 seconds", delay: str = "2 seconds") -> DataFrame:
    """Spend per user and event-time window of a stream of purchase lines.

    ``last_time_ms`` is the time of the row with the largest ``seq`` (the
    last to arrive), which Spark keeps as a ``max_by`` buffer in state.
    """
    rows = event_time(records.valid_records(lines, fmt), delay=delay)
    return windowed(rows, ["user_id"], "event_ts", size, [F.sum("spend").alias("spend"), F.max_by("time_ms", "seq").alias("last_time_ms")])


def hot_words(tokens: DataFrame, ts_col: str, size: str = "5 seconds", above: int = 5, delay: str = "0 seconds") -> DataFrame:
    """Words seen more than ``above`` times per window of ``ts_col`` (append mode needs the watermark)."""
    stamped = tokens.withWatermark(ts_col, delay)
    return having(windowed(stamped, ["word"], ts_col, size, [F.count(F.lit(1)).alias("count")]), "count", above)
