"""Small stored summaries that answer for long times without the rows they came from.

A quantile or a number of distinct values can't be added up from smaller
parts, but sketches of them can: they are merged like sums.  Store one per
minute or day, drop the rows, and merge what a question asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy of a quantile sketch: ranks are off by about 2.3 / k**0.9, that is 0.2% of the rows.
QUANTILE_K = 2000
# A sketch of distinct values has 2**15 registers: the usual error is 0.6% and its size at most 32 kB.
DISTINCT_LOG = 15


def quantile_summaries(df: DataFrame, groups: list[Column | str], value: str) -> DataFrame:
    """One row per group: the number of rows ``n`` and a quantile ``sketch`` of whole-number ``value``."""
    return df.groupBy(*groups).agg(F.count(value).alias("n"), F.kll_sketch_agg_bigint(F.col(value).cast("long"), QUANTILE_K).alias("sketch"))


def merged_quantiles(summaries: DataFrame, groups: list[Column | str], quantiles: dict[str, float]) -> DataFrame:
    """One row per group of summaries: ``n`` and a value that occurs for each of the named ``quantiles``."""
    merged = summaries.groupBy(*groups).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", QUANTILE_K).alias("_merged"))
    found = [F.kll_sketch_get_quantile_bigint("_merged", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merged.select(*[c for c in merged.columns if c != "_merged"], *found)


def distinct_summaries(df: DataFrame, groups: list[Column | str], value: str) -> DataFrame:
    """One row per group with a ``sketch`` of the distinct values."""
    return df.groupBy(*groups).agg(F.hll_sketch_agg(value, DISTINCT_LOG).alias("sketch"))


def trailing_distinct(daily: DataFrame, days: int, name: str) -> DataFrame:
    """``day, <name>``: distinct values on each day of ``daily`` and the ``days - 1`` before it, from one sketch per day."""
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_later")
    spread = daily.select(reach, F.col("day").alias("_day"), "sketch").select(F.date_add("_day", F.col("_later")).alias("day"), "sketch")
    within = spread.join(daily.select("day"), "day", "left_semi")
    return within.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name))
