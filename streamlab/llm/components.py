"""Connected components of a large undirected graph, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlab.llm.common import checkpointed


def _to_smallest(edges: DataFrame, down: bool) -> DataFrame:
    """Tie every node's neighbours to the smallest of them (the node included).

    ``edges`` holds ``a > b``.  With ``down`` the smaller neighbours move,
    otherwise the larger ones.  Each node contributes one value to the join,
    so a node with very many neighbours can be split over tasks.
    """
    if down:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    else:
        sides = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
    least = sides.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = sides if down else sides.where(F.col("other") > F.col("node"))
    tied = moved.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if down:
        tied = tied.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return tied.where(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a``, ``b``): the smallest node it can reach.

    Larger neighbours, then smaller ones, are tied to each node's smallest
    neighbour until nothing moves.  Every component is then a star around its
    root; this takes a number of steps logarithmic in its size.  Only a count and
    a checksum of each step reach the driver.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current, before = checkpointed(current), None
    while True:
        state = tuple(current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            break
        before = state
        current = checkpointed(_to_smallest(_to_smallest(current, down=False), down=True))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
