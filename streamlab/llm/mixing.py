"""Mix sources to target weights by systematic sampling, with DataFrame functions only.

Each document of a source is expected ``target / source size`` times.  The
expected copies are summed along the source, one random offset is added, and
a document is emitted once per whole number its interval crosses.  Documents
are summed in order of size, so every size is drawn in its due share and the
words taken stay close to the target.

The running sum is split: documents fall into ordered chunks (a size class
and a hash bucket), each chunk is summed on its own and starts from the total
of the chunks before it.  A source with most of the rows is thus spread over
many tasks.  Sums are whole numbers of ``1 / UNIT`` copies: they are exact, so
neither the partitioning nor a retried task changes the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlab.llm.common import WORD, checkpointed, documents, text_or_empty

UNIT = 1 << 24
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
# Parts of each size class that are summed on their own. It belongs to the result, so no setting of the session may change it.
PARTS = 256


def word_count(text_col: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD + "+")).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target``: what each source contributes, in words.

    ``sizes`` has one row per source (``source, source_size``), so its
    windows over all rows see only that small table.  Sources ordered by code
    point, null last, weigh 5, 2, 1, 5, ...; together they get ``share`` of
    all words.  No target exceeds ``most`` times its source: what is over goes
    to the others by weight.  That settles where sources are taken in order of
    ``size / weight``: the first ones are full, the others share the rest.
    """
    ranked = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(ranked) - 1) % len(WEIGHTS) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, onwards = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = caps.withColumn("level", left / F.sum("weight").over(onwards))
    # The level rises while sources are full and falls after the first one with room, whose level holds for the rest.
    settled = F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(settled, F.lit(float("inf"))) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 42) -> DataFrame:
    """One row per document: ``id, source, size, source_size, target, copies``.

    ``copies`` (0, 1 or 2) is how often the mix takes the document.  Null
    texts have size 0, null sources form one source.  Equal rows are told
    apart only by position, so which of them is taken does not matter.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    rows = checkpointed(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(UNIT))
    targets = checkpointed(source_targets(sizes).withColumn("step", F.round(rate * UNIT).cast("long")).withColumn("offset", offset))

    chunk = F.struct(
        F.floor(F.log2(F.col("size") + 1) * 8).alias("size_class"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(PARTS)).alias("bucket"),
    )
    chunked = rows.withColumn("chunk", chunk)
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunked.groupBy("source", "chunk").agg(F.count(F.lit(1)).alias("n"))
    carry = carry.select(F.col("source").alias("c_source"), F.col("chunk").alias("c_chunk"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    shares = targets.select(F.col("source").alias("t_source"), "source_size", "target", "step", "offset")
    carry = carry.join(shares, F.col("c_source").eqNullSafe(F.col("t_source"))).drop("t_source")
    inside = Window.partitionBy("source", "chunk").orderBy("size", "id")
    placed = chunked.withColumn("place", F.row_number().over(inside))
    placed = placed.join(carry, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("chunk") == F.col("c_chunk")))
    end = (F.col("earlier") + F.col("place")) * F.col("step") + F.col("offset")
    copies = F.floor(end / UNIT) - F.floor((end - F.col("step")) / UNIT)
    return placed.select("id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return with_copies(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
