"""Event-time and processing-time windows, watermarks and late rows.

Batch jobs reproduce the per-row watermark of a stream exactly: the
watermark a row meets is the largest event time among the rows that arrived
before it, minus the allowed delay.  That is a running maximum in arrival
order, computed with the parallel two-level scan of
:mod:`streamlab.operators.scans`.  The streaming form of the same jobs uses
Spark's ``withWatermark`` (see :mod:`streamlab.streaming.windows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlab.functions.time import behind, millis_to_ts
from streamlab.operators.scans import CHUNK, prefix_max_before, with_chunks


def stamp_watermark(
    df: DataFrame,
    time_col: str = "time_ms",
    delay_ms: int = 2000,
    order_col: str = "seq",
    out_col: str = "watermark_ms",
    chunks: int | None = None,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``time_col`` among earlier rows (by ``order_col``) minus ``delay_ms``.

    Null for the first row, which meets no watermark.  ``cuts`` of the order
    column may be taken from the raw input (see :func:`streamlab.operators.scans.order_cuts`).
    """
    chunked = with_chunks(df, order_col, chunks, cuts)
    stamped = prefix_max_before(chunked, [order_col], time_col, "_max_before")
    return stamped.withColumn(out_col, behind("_max_before", delay_ms)).drop("_max_before", CHUNK)


def with_window(df: DataFrame, ts: Column | str, size: str, slide: str | None = None, out_col: str = "window") -> DataFrame:
    """Add the epoch-aligned window struct ``(start, end)`` of each row.

    With ``slide`` a row lands in ``size / slide`` windows, one row each.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    w = F.window(ts_col, size) if slide is None else F.window(ts_col, size, slide)
    return df.withColumn(out_col, w)


def window_end_ms(window_col: str = "window") -> Column:
    return F.unix_millis(F.col(f"{window_col}.end"))


def is_late(window_col: str = "window", watermark_col: str = "watermark_ms") -> Column:
    """A row is late when its window's last millisecond is at or below its watermark.

    Rows without a watermark (the first row) are never late.
    """
    return F.coalesce(window_end_ms(window_col) - F.lit(1) <= F.col(watermark_col), F.lit(False))


def split_late(
    df: DataFrame,
    size: str,
    delay_ms: int,
    time_col: str = "time_ms",
    order_col: str = "seq",
    cuts: list[float] | None = None,
) -> DataFrame:
    """Rows with their event-time window, watermark and ``late`` flag."""
    stamped = stamp_watermark(df, time_col, delay_ms, order_col, cuts=cuts)
    windowed = with_window(stamped, millis_to_ts(F.col(time_col)), size)
    return windowed.withColumn("late", is_late())


def window_columns(window_col: str = "window") -> list[Column]:
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]


def aggregate_windows(df: DataFrame, keys: list[str], aggs: list[Column], window_col: str = "window") -> DataFrame:
    """One row per key and window: keys, ``window_start``, ``window_end`` and the aggregates."""
    grouped = df.groupBy(*keys, window_col).agg(*aggs)
    names = [a for a in grouped.columns if a not in (*keys, window_col)]
    return grouped.select(*keys, *window_columns(window_col), *names)
