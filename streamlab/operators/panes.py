"""Sliding windows without a copy of each row per window.

A window of an hour that slides by a second covers every row 3,600 times.
Instead of copying rows, :func:`sliding_sums` adds them up once per pane (the
time between two window starts), notes where a pane enters and leaves the
windows, and keeps a running sum over those notes.  :func:`fullest_span` lets a
window begin anywhere: a row is copied once, to the pane before its own.

Both shuffle one row per key and pane, or per key and millisecond, from each
task, so the size of a key's part depends on the time it spans, not on how
many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlab.operators.aggregates import div_toward_zero


def sliding_sums(df: DataFrame, keys: list[str], ts_col: str, size_us: int, slide_us: int, sums: dict[str, Column]) -> DataFrame:
    """Whole-number ``sums`` and the row count ``n`` per key and sliding window that holds a row.

    Windows are epoch-aligned, ``[window_start, window_end)``; ``size_us`` must
    be a multiple of ``slide_us`` (microseconds).  Rows without a time are in
    no window.  Only whole numbers are allowed, since a pane is added when it
    enters and subtracted when it leaves, which rounding would not undo.
    """
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    micros = F.unix_micros(ts_col)
    pane = div_toward_zero(micros - F.pmod(micros, F.lit(slide_us)), F.lit(slide_us))
    names = [*sums, "n"]
    panes = df.where(F.col(ts_col).isNotNull()).groupBy(*keys, pane.alias("_pane")).agg(
        *[F.sum(value.cast("long")).alias(name) for name, value in sums.items()], F.count(F.lit(1)).alias("n")
    )
    # Windows are known by the pane they start with.
    enters = F.struct((F.col("_pane") - (size_us // slide_us - 1)).alias("_from"), *names)
    leaves = F.struct((F.col("_pane") + 1).alias("_from"), *[(-F.col(name)).alias(name) for name in names])
    changes = panes.select(*keys, F.inline(F.array(enters, leaves))).groupBy(*keys, "_from").agg(*[F.sum(name).alias(name) for name in names])
    along = Window.partitionBy(*keys).orderBy("_from")
    held = changes.select(
        *keys, F.lead("_from").over(along).alias("_until"), "_from",
        *[F.sum(name).over(along.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name in names],
    )
    starts = F.explode(F.sequence(F.col("_from"), F.col("_until") - 1)).alias("_start")
    windows = held.where(F.col("n") > 0).select(*keys, starts, *names)
    start = F.col("_start") * slide_us
    return windows.select(*keys, F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + size_us).alias("window_end"), *names)


def fullest_span(df: DataFrame, key: str, time_col: str, size: int) -> DataFrame:
    """``key, start, n`` per key: the largest number of rows in ``[start, start + size)``, wherever it begins.

    ``start`` is the smallest time of a row from which on a span holds that
    many.  Times are whole numbers; any 64-bit value will do.
    """
    counts = df.groupBy(key, F.col(time_col).alias("start")).agg(F.count(F.lit(1)).alias("n"))
    parts = counts.withColumn("pane", div_toward_zero(F.col("start"), F.lit(size)))
    inside = F.col("start") - F.col("pane") * size
    own = F.struct("pane", inside.alias("at"), F.lit(True).alias("own"))
    before = F.struct((F.col("pane") - 1).alias("pane"), (inside + size).alias("at"), F.lit(False).alias("own"))
    placed = parts.select(key, "start", "n", F.inline(F.array(own, before)))
    span = Window.partitionBy(key, "pane").orderBy("at").rangeBetween(0, size - 1)
    totals = placed.withColumn("total", F.sum("n").over(span)).where("own")
    # The complement falls as the time rises, so of equally full spans the first one is the largest.
    best = totals.groupBy(key).agg(F.max(F.struct("total", F.bitwise_not("start").alias("first"))).alias("best"))
    return best.select(key, F.bitwise_not("best.first").alias("start"), F.col("best.total").alias("n"))
