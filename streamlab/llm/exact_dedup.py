"""Exact duplicate groups by a tree merge of sorted digest runs.

Every partition turns its texts into one sorted run of digests, with the
largest document id seen for each.  Runs then meet in binomial rounds: in
round r the runs of ``FAN_IN`` neighbouring nodes are exchanged and merged
into one, so after log(partitions) rounds a digest is held once.  Within a
node the run is sliced by the leading digest byte, hence no task ever holds a
whole run, and a digest with millions of copies reaches a merge at most
``FAN_IN`` times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import checkpointed, documents, utf8

FAN_IN = 8
DIGESTS = "id long, digest binary, n_bytes long, node long"
RUN = "node long, digest binary, n_bytes long, keep_id long, group_size long"


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.lower() changes A-Z only
        texts = [t.lower() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                pa.array([len(t) for t in texts], pa.int64()),
                batch.column(2),
            ],
            ["id", "digest", "n_bytes", "node"],
        )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse equal neighbours of rows sorted by (node, digest, length, id descending, nulls last)."""
    schema = pa.schema([("node", pa.int64()), ("digest", pa.binary()), ("n_bytes", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for key, same in groupby(rows, key=itemgetter(0, 1, 2)):
        first = next(same)
        out.append((*key, first[3], first[4] + sum(row[4] for row in same)))
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, digest, n_bytes, node``: SHA-256 of each text with A-Z lower-cased, and the partition it came from."""
    rows = docs.select(F.col(id_col).cast("long"), utf8(text_col), F.spark_partition_id().cast("long"))
    return rows.mapInArrow(_digest_batches, DIGESTS)


def merge_runs(digests: DataFrame, nodes: int) -> DataFrame:
    """One row per distinct text: ``digest, n_bytes, keep_id`` (the largest id, null if all are) and ``group_size``.

    Texts count as equal when both the digest and the length agree, at every level.
    """
    order = ["node", "digest", "n_bytes", F.desc_nulls_last("keep_id")]
    runs = digests.select("node", "digest", "n_bytes", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merge_batches, RUN)
    while nodes > 1:
        nodes = -(-nodes // FAN_IN)
        runs = (
            runs.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("long"))
            .repartition("node", F.substring("digest", 1, 2))
            .sortWithinPartitions(*order)
            .mapInArrow(_merge_batches, RUN)
        )
    return runs.drop("node")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``id``: its text's ``digest``, the ``keep_id`` that stays, ``group_size`` and ``kept``.

    A null text counts as empty, so null and empty texts form one group.
    Rows repeating a document id with an equal text are one document: each
    counts in ``group_size`` and shares ``kept``.  A group without any id
    keeps none (``keep_id`` null, ``kept`` false).
    """
    digests = checkpointed(text_digests(docs, id_col, text_col))
    groups = merge_runs(digests, max(digests.rdd.getNumPartitions(), 2))
    rows = digests.select("id", "digest", "n_bytes").join(groups, ["digest", "n_bytes"])
    return rows.select("id", "digest", "keep_id", "group_size", F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all documents stay after exact deduplication, ignoring A-Z case."""
    found = duplicate_groups(documents(spark, data_dir))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
