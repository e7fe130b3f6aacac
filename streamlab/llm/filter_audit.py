"""How quality filters interact: what each removes, alone and after others, in every order of applying them.

A filter's worth depends on its place: what an earlier filter removed, a later
one can't.  Each text is measured once (:mod:`streamlab.llm.byte_scan`), which
gives the set of filters it fails.  All orders are then answered from the
number of documents for each such set, so their cost doesn't grow with the
corpus.  Text never leaves its task: a digest stands for it where copies are
looked for, and copies are counted before they are shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.byte_scan import byte_kinds, scan, text_blocks
from streamlab.llm.common import checkpointed, documents, utf8
from streamlab.sources.tables import read_table

SYMBOLS = b"#$%&*|"
COUNTS = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]
# What a text fails by itself. Copies of another document's text fail the last filter.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_symbols > 0",
}
COPY_FILTER = "E"


def measured(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of every document with the counts of its text, its ``digest`` and its length ``n_bytes``.

    A null text counts as empty: all its counts are 0.
    """
    picked = docs.select(*columns, utf8(text_col).alias("_scanned_text"))
    kinds = byte_kinds(SYMBOLS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            counts = [scan(data, offsets, kinds) for data, offsets in text_blocks(texts)]
            totals = [pa.array(np.concatenate([c[name] for c in counts] or [np.empty(0)]).astype(np.int64)) for name in COUNTS]
            digests = pa.array([hashlib.sha256(t.as_buffer()).digest() for t in texts], pa.binary())
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            names = [*batch.schema.names[:-1], *COUNTS, "digest", "n_bytes"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *totals, digests, sizes], names)

    zero = F.lit(0).cast("long")
    schema = picked.select(*columns, *[zero.alias(n) for n in COUNTS], F.lit(b"").alias("digest"), zero.alias("n_bytes")).schema
    return picked.mapInArrow(run, schema)


def failure_sets(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """``part, failed, n, n_good, n_toxic``: documents of a part for each set of filters they fail (one bit each).

    Of equal texts the row with the smallest id passes the copy filter; rows
    without an id come after all others.  A document is good or toxic if any of
    its labels says so, and neither without one.  Only one row for each distinct
    text, counted before the shuffle, looks for copies.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    named = docs.select("doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), "text")
    failed = sum((F.expr(f"CAST({rule} AS INT)") * (1 << k) for k, rule in enumerate(TEXT_FILTERS.values())), F.lit(0))
    rows = measured(named, ["doc_id", "part"]).select("doc_id", "part", "digest", "n_bytes", failed.alias("failed"))
    marked = checkpointed(rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "failed", "good", "toxic"))
    originals = marked.groupBy("digest", "n_bytes").agg(first.alias("first")).select("first.*")
    copy = 1 << len(TEXT_FILTERS)

    def counted(df: DataFrame, bit: int, sign: int) -> DataFrame:
        found = df.groupBy("part", (F.col("failed") + bit).alias("failed")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic")
        )
        return found.select("part", "failed", *[(F.col(c) * sign).alias(c) for c in ("n", "n_good", "n_toxic")])

    # Copies are all rows but the originals.
    each = counted(marked, copy, 1).unionByName(counted(originals, copy, -1)).unionByName(counted(originals, 0, 1))
    return each.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "n_good", "n_toxic")])


def all_steps(names: str) -> Column:
    """An array with every step of every order: ``filter_order, step``, its filter's ``bit`` and those ``before`` it."""
    steps = [
        {"filter_order": "".join(order), "step": k + 1, "bit": 1 << names.index(order[k]), "before": sum(1 << names.index(f) for f in order[:k])}
        for order in permutations(names)
        for k in range(len(names))
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")


def interactions(sets: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters ``names`` and step, from the documents for each set of failed filters.

    Counts at a step: ``kept`` after it, ``removed`` by it (``good_lost`` and
    ``toxic_lost`` among them), ``redundant`` ones that an earlier filter had
    removed, ``unique_fails`` of documents that fail this filter only.
    ``shapley`` is what the filter removes over all orders together: a document
    failing k filters falls to each of them in one of k orders.
    """
    orders = 1
    for k in range(2, len(names) + 1):
        orders *= k
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "n_good", "n_toxic")).alias("sets"))
    rows = parts.select("part", "sets", F.inline(all_steps(names)))

    def total(chosen: Column | None, what: str = "n", share: bool = False) -> Column:
        def value(s: Column) -> Column:
            n = s[what] * orders / F.bit_count(s["failed"]) if share else s[what]
            return n.cast("long")

        picked = F.filter("sets", chosen)
        return F.aggregate(picked, F.lit(0).cast("long"), lambda sum_, s: sum_ + value(s))

    bit, before = F.col("bit"), F.col("before")
    zero = F.lit(0)

    def fails(s: Column) -> Column:
        return s["failed"].bitwiseAND(bit) != zero

    def gone(s: Column) -> Column:
        return s["failed"].bitwiseAND(before) != zero

    return rows.select(
        "part", "filter_order", "step",
        total(lambda s: ~gone(s) & ~fails(s)).alias("kept"),
        total(lambda s: ~gone(s) & fails(s)).alias("removed"),
        total(lambda s: gone(s) & fails(s)).alias("redundant"),
        total(lambda s: s["failed"] == bit).alias("unique_fails"),
        total(lambda s: ~gone(s) & fails(s), "n_good").alias("good_lost"),
        total(lambda s: ~gone(s) & fails(s), "n_toxic").alias("toxic_lost"),
        total(fails, share=True).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source of the documents, in all 120 orders."""
    sets = failure_sets(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return interactions(sets, "".join([*TEXT_FILTERS, COPY_FILTER]))
