"""Document fingerprints: bottom-k sketches of word shingle hashes.

A fingerprint holds the ``K`` smallest distinct hashes of a text's five-word
shingles.  Sketches of parts merge into the sketch of the whole, and two of
them estimate resemblance, containment and the number of distinct shingles.
Texts with at most ``K`` distinct shingles are compared exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import documents, text_or_empty
from streamlab.operators.scans import CHUNK, order_cuts, with_chunks

K = 128
SHINGLE_WORDS = 5
SPACE = float(1 << 32)
# Odd 64-bit numbers that set the places of a shingle's words apart.
PLACES = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(SHINGLE_WORDS)], np.uint64)


def sketch(text: str, k: int = K) -> np.ndarray:
    """The ``k`` smallest distinct 32-bit shingle hashes, ascending; a text of 1 to 4 words is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint32)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed += hashes[i : i + n] * PLACES[i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= PLACES[0]
    small = (mixed >> np.uint64(32)).astype(np.uint32)
    if n > 8 * k:  # keep what can be among the smallest before sorting
        enough = np.unique(np.partition(small, 4 * k)[: 4 * k])
        if len(enough) >= k:
            return enough[:k]
    return np.unique(small)[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k]


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * SPACE / (float(a[k - 1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of common shingles among all of either text; 1 for two texts without words."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    return float(np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both))


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 for a text without words."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, common / distinct_shingles(a, k))


def pack(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u4").tobytes()).decode()


def unpack(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``chunk, ahead, id, text`` where every document's successor stands in its own chunk.

    Documents are ordered by descending id (null first) and cut into chunks of
    about equal row counts.  The first document of a chunk is copied behind the
    last one of the chunk before (``ahead``), and the very first one behind
    the very last.  Only those first ids, one for each chunk, reach the driver.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    cuts = order_cuts(rows, "id")
    chunked = with_chunks(rows, "id", cuts=cuts) if cuts else rows.withColumn(CHUNK, F.lit(0).cast("long"))
    firsts = chunked.groupBy(CHUNK).agg(F.max("id").alias("first")).orderBy(F.desc(CHUNK)).collect()
    chunked = chunked.withColumn("ahead", F.lit(False))
    if not firsts:
        return chunked.select(F.col(CHUNK).alias("chunk"), "ahead", "id", "text")
    before = {r["first"]: firsts[i - 1][CHUNK] for i, r in enumerate(firsts)}
    table = docs.sparkSession.createDataFrame(list(before.items()), "first long, target long")
    copies = chunked.join(F.broadcast(table), F.col("id").eqNullSafe(F.col("first")))
    # A first id held by several rows is copied once: any successor text of that id will do for the row before it.
    copies = copies.groupBy("target", "id").agg(F.min("text").alias("text"))
    copies = copies.select(F.col("target").alias("chunk"), F.lit(True).alias("ahead"), "id", "text")
    return chunked.select(F.col(CHUNK).alias("chunk"), "ahead", "id", "text").unionByName(copies)


def _edited_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    last = None  # id, text and sketch of the row that waits for its successor
    for batch in batches:
        for ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = sketch(text)
            if last is not None:
                before_id, before, sketched = last
                half = len(before) // 2
                edited = before[: len(before) - half] + text[:half]
                changed = sketch(edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                out.append((before_id, len(before), digest, pack(sketched), pack(changed), resemblance(sketched, changed), resemblance(sketched, own)))
                if len(out) == 2000:
                    yield _edited_batch(out)
                    out = []
            last = None if ahead else (doc_id, text, own)
    if out:
        yield _edited_batch(out)


EDITED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _edited_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDITED)], schema=EDITED)


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text with its second half overwritten by the next document's start.

    ``near_edited`` and ``near_next`` compare a document's fingerprint with
    the edited text's and with the next document's.  Null counts as empty.
    """
    rows = with_next(docs, id_col, text_col).repartition("chunk").sortWithinPartitions(F.desc("chunk"), "ahead", F.desc_nulls_first("id"), "text")
    return rows.select("ahead", "id", "text").mapInArrow(_edited_batches, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit."""
    return edit_sensitivity(documents(spark, data_dir))
