"""Ordered scans (running totals, running maxima) that stay parallel.

A running value in arrival order is a prefix scan.  Written as one window
ordered over the whole table, Spark would move every row into a single task;
partitioned by a hot key, one task would hold a third of the data.  Both
scans here are two-level instead:

1. Cut the order into ``chunks``: consecutive ranges of a monotone column,
   at approximate quantiles so that each holds about as many rows.
2. Reduce each (key, chunk) to one value and scan those small per-chunk
   values across chunks.
3. Scan inside each (key, chunk) with a window partitioned by both, so a hot
   key is spread over many tasks, and combine with the carry from step 2.

The per-chunk table has at most ``chunks`` rows per key, so for a global scan
(no key) it is bounded by the chunk count and broadcast; with keys it is
joined on (key, chunk) by an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def default_chunks(df: DataFrame) -> int:
    """Chunk count: four per shuffle partition, so each task gets a few ranges."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    parts = int(setting) if str(setting).isdigit() else 200
    return max(4 * parts, 8)


def order_cuts(df: DataFrame, order_col: str, chunks: int | None = None) -> list[float]:
    """Cut points splitting ``order_col`` into ``chunks`` ranges of about equal row counts.

    One ``percentile_approx`` aggregate over the order column alone: its
    memory is bounded by the accuracy, and only the ``chunks - 1`` cut points
    (a number fixed by the caller) come back to the driver.  Equal row counts
    keep the chunks even when arrivals come in bursts.
    """
    n = chunks or default_chunks(df)
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, max(10_000, 20 * n))).first()
    cuts = row[0] or []
    return sorted(set(float(c) for c in cuts))


def with_chunks(df: DataFrame, order_col: str, chunks: int | None = None, cuts: list[float] | None = None) -> DataFrame:
    """Add ``_chunk``: the index of the ordered range of ``order_col`` each row falls in.

    ``cuts`` (from :func:`order_cuts`) may come from a superset of the rows,
    such as the raw table before parsing, which is cheaper to scan; without
    them they are computed from ``df``.  The chunk never decreases along the
    order, and there are at most ``len(cuts) + 1`` chunks.
    """
    splits = cuts if cuts is not None else order_cuts(df, order_col, chunks)
    if not splits:
        return df.withColumn(CHUNK, F.lit(0).cast("bigint"))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")], inputCol="_order_value", outputCol="_bucket", handleInvalid="keep"
    )
    staged = df.withColumn("_order_value", F.col(order_col).cast("double"))
    return bucketizer.transform(staged).withColumn(CHUNK, F.col("_bucket").cast("bigint")).drop("_order_value", "_bucket")


def prefix_max_before(df: DataFrame, order_cols: list[str], value_col: str, out_col: str, chunk_col: str = CHUNK) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows strictly earlier in ``order_cols``.

    Null for the first row.  ``df`` must carry ``chunk_col``, a column that
    does not decrease along ``order_cols`` (see :func:`with_chunks`).
    """
    order = [F.col(c) for c in order_cols]
    inner = Window.partitionBy(chunk_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_inner", F.max(value_col).over(inner))
    # A partial aggregate: each task ships one row per chunk it saw.
    per_chunk = df.groupBy(chunk_col).agg(F.max(value_col).alias("_chunk_max"))
    # At most `chunks` rows: a window without partition over it is one small task.
    carry = per_chunk.select(
        chunk_col,
        F.max("_chunk_max").over(Window.orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = scanned.join(F.broadcast(carry), chunk_col, "left")
    return joined.withColumn(out_col, F.greatest(F.col("_carry"), F.col("_inner"))).drop("_carry", "_inner")


def running_totals(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    values: dict[str, Column | None],
    chunk_col: str = CHUNK,
) -> DataFrame:
    """Add one column per entry of ``values``: per key, the sum of that value over rows up to and
    including this one.

    A value of None counts rows; null values add nothing.  ``df`` must carry
    ``chunk_col`` that does not decrease along ``order_cols``.  All sums share
    one window pass, one partial aggregate and one join.

    The per-chunk totals come from a partial aggregate of the input, so that
    side ships one row per (key, chunk) and task, not the rows themselves.
    """
    base = df
    names = list(values)
    for i, (out, value) in enumerate(values.items()):
        v = F.lit(1).cast("bigint") if value is None else F.coalesce(value, F.lit(0).cast(df.select(value).schema[0].dataType))
        base = base.withColumn(f"_v{i}", v)
    part = [*keys, chunk_col]
    inner = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = base
    for i in range(len(names)):
        scanned = scanned.withColumn(f"_inner{i}", F.sum(f"_v{i}").over(inner))
    per_chunk = base.groupBy(*part).agg(*[F.sum(f"_v{i}").alias(f"_chunk{i}") for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*part, *[F.sum(f"_chunk{i}").over(before).alias(f"_carry{i}") for i in range(len(names))])
    joined = scanned.join(carry, part, "left")
    for i, out in enumerate(names):
        zero = F.lit(0).cast(joined.schema[f"_inner{i}"].dataType)
        joined = joined.withColumn(out, F.coalesce(F.col(f"_carry{i}"), zero) + F.col(f"_inner{i}"))
    return joined.drop(*[c for i in range(len(names)) for c in (f"_v{i}", f"_inner{i}", f"_carry{i}")])


def running_total(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    value: Column | None,
    out_col: str,
    chunk_col: str = CHUNK,
) -> DataFrame:
    """Add ``out_col``: per key, the sum of ``value`` over rows up to and including this one
    (a row count when ``value`` is None); see :func:`running_totals`."""
    return running_totals(df, keys, order_cols, {out_col: value}, chunk_col)
