"""Keyed aggregates, rankings and user-defined mergeable aggregates.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key is reduced inside each task before the shuffle.  Per-group rankings
use ``row_number() <= k``, which Spark plans with a partial
``WindowGroupLimit`` before the exchange: at most ``k`` rows per group leave
each task, however large the group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: list[str], out_col: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def having(df: DataFrame, col: str, above: int) -> DataFrame:
    """Aggregated rows whose ``col`` is strictly above ``above``."""
    return df.where(F.col(col) > F.lit(above))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a per-task top-k and one merge, no full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in ``rank_col``.

    ``order`` must break ties, or equal rows may swap ranks between runs.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def integer_mean(value: str | Column) -> Column:
    """Sum divided by count with truncation toward zero, as a double (1 and 2 give 1.0)."""
    v = F.col(value) if isinstance(value, str) else value
    return div_toward_zero(F.sum(v.cast("bigint")), F.count(v)).cast("double")


def div_toward_zero(num: Column, den: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``): -7 div 2 is -3."""
    return F.call_function("div", num, den)


@dataclass(frozen=True)
class MergeableAggregate:
    """A user-defined aggregate: named partial buffers and a finishing expression.

    ``buffers`` maps a buffer name to its aggregate ``Column`` (for example a
    sum and a count); ``finish`` combines the buffer columns into the result.
    Spark merges the buffers of partial aggregates itself, on batch and
    streaming input, so no accumulator code runs in Python.
    """

    buffers: dict[str, Callable[[], Column]]
    finish: Callable[[dict[str, Column]], Column]

    def apply(self, grouped_df: DataFrame, keys: list[Column | str], out_col: str) -> DataFrame:
        aggs = [make().alias(name) for name, make in self.buffers.items()]
        agg = grouped_df.groupBy(*keys).agg(*aggs)
        result = self.finish({name: F.col(name) for name in self.buffers})
        kept = [c for c in agg.columns if c not in self.buffers]
        return agg.select(*kept, result.alias(out_col))


def mean_aggregate(value: str) -> MergeableAggregate:
    """Floating-point mean as a sum and a count."""
    return MergeableAggregate(
        {"_sum": lambda: F.sum(F.col(value).cast("double")), "_count": lambda: F.count(F.col(value))},
        lambda b: b["_sum"] / b["_count"],
    )


def integer_mean_aggregate(value: str) -> MergeableAggregate:
    """Mean by integer division of the 64-bit sum by the count, widened to double."""
    return MergeableAggregate(
        {"_sum": lambda: F.sum(F.col(value).cast("bigint")), "_count": lambda: F.count(F.col(value))},
        lambda b: div_toward_zero(b["_sum"], b["_count"]).cast("double"),
    )
