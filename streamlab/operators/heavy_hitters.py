"""Most frequent items with bounded memory.

``approx_top_k`` keeps a frequent-items sketch per task (a fixed number of
counters, whatever the data size) and merges the sketches in the final
aggregate.  Its estimates carry an error that grows with the total, so the
sketch only nominates candidates: a second pass counts those few candidates
exactly (a broadcast semi-join against a list whose size is fixed by
``candidates``) and the top ``k`` are ranked on exact counts.

Where no item stands out from a long tail, an overflowing sketch names few
items or none.  One item of each hash bucket is therefore counted as well, so
there are always enough to fill the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_candidates(df: DataFrame, item_col: str, candidates: int, max_tracked: int) -> DataFrame:
    """At most ``candidates`` items the sketch estimates to be the most frequent, and as many spread over all items."""
    sketch = df.agg(
        F.expr(f"approx_top_k(`{item_col}`, {int(candidates)}, {int(max_tracked)})").alias("_top")
    )
    frequent = sketch.select(F.explode("_top").alias("_c")).select(F.col("_c.item").alias(item_col))
    bucket = F.pmod(F.xxhash64(item_col), F.lit(int(candidates)))
    spread = df.groupBy(bucket.alias("_bucket")).agg(F.min(item_col).alias(item_col)).drop("_bucket")
    return frequent.unionByName(spread).distinct()


def approx_top_items(
    df: DataFrame,
    item_col: str,
    k: int = 5,
    count_col: str = "count",
    candidates: int = 100,
    max_tracked: int = 10000,
) -> DataFrame:
    """The ``k`` most frequent non-null items of ``item_col`` with their counts.

    Memory per task is bounded by ``max_tracked`` sketch counters and twice
    ``candidates`` recounted items.  Ties are broken by item.
    """
    items = df.select(item_col).where(F.col(item_col).isNotNull())
    nominated = sketch_candidates(items, item_col, max(candidates, k), max_tracked)
    exact = items.join(F.broadcast(nominated), item_col, "left_semi")
    counts = exact.groupBy(item_col).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.desc(count_col), F.asc(item_col)).limit(k)
