"""Near-duplicate groups by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints within ``d`` bits agree closely in at least one of any
partitions of the bits: with thresholds t_i that sum to d - m + 1 over m
partitions, one partition differs in at most t_i bits (-1 leaves it out).

1. Correlated bits are grouped into partitions, from moments over all
   fingerprints, so that the other partitions tell fingerprints apart.
2. Dynamic programming picks the thresholds with the fewest expected
   candidates and probes, from the collisions counted in every partition.
3. Fingerprints meet under their partition values, probed up to the threshold,
   and candidates are verified by their exact bit distance.

Where more than ``CROWDED`` fingerprints meet, listing pairs would grow with
the square of the group.  These fingerprints meet instead under every value
within half the distance: all that meet there are linked, at most 65 of them,
and every linked pair does meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import checkpointed, documents, utf8
from streamlab.llm.components import components

BITS = 64
WORDS = 3
DISTANCE = 2
CROWDED = 64
PARTITION_COUNTS = (2, 3)


def fingerprint(text: bytes, width: int = WORDS) -> int:
    """SimHash over the XXH64 (seed 42) of word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased.  A bit is set if it is set in more than half of the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t) for t in batch.column(1).to_pylist()], np.uint64).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["id", "fp"])


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fp`` (the 64 bits as a signed long) of every whole text; null counts as empty."""
    return docs.select(F.col(id_col).cast("long"), utf8(text_col)).mapInArrow(_fingerprint_batches, "id long, fp long")


def _bit_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = np.zeros((BITS, BITS))
    for batch in batches:
        values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        both += bits.T @ bits
    i, j = np.triu_indices(BITS)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(both[i, j])], ["i", "j", "n"])


def correlated_groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of about equal size, each grown from the bits most correlated with it."""
    left, groups = set(range(BITS)), []
    strength = np.abs(correlation - np.diag(np.diag(correlation)))
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (strength[b, list(left)].max(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (strength[b, group].mean(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(candidates: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds t_i >= -1 with sum(t_i + 1) = distance + 1 and the least total cost.

    ``candidates[i][t + 1]`` is the cost of threshold ``t`` in partition ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in candidates:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for spend in range(distance + 2 - used):
                option = (cost + costs[spend], [*chosen, spend - 1])
                step[used + spend] = min(step.get(used + spend, option), option)
        best = step
    return best[distance + 1]


def _word(bits: Iterable[int]) -> int:
    """A signed 64-bit word with the given bits set."""
    word = sum(1 << b for b in bits)
    return word - (1 << BITS) if word >> (BITS - 1) else word


def _masks(group: list[int], flips: int) -> list[int]:
    """Signed 64-bit words with up to ``flips`` bits of the group set."""
    return [_word(chosen) for n in range(flips + 1) for chosen in combinations(group, n)]


def plan_search(fps: DataFrame, distance: int) -> tuple[list[list[int]], list[int]]:
    """The bit partitions and thresholds for distinct fingerprints ``fp``, from counts over all of them."""
    moments = fps.mapInArrow(_bit_moments, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS, BITS))
    for i, j, n in moments:
        both[i, j] = both[j, i] = n
    total = max(fps.count(), 1)
    share = np.diag(both) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = (both / total - np.outer(share, share)) / np.outer(spread, spread)
    layouts = [correlated_groups(correlation, m) for m in PARTITION_COUNTS]
    flat = [group for groups in layouts for group in groups]
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), _masked(F.col("fp"), g).alias("value")) for k, g in enumerate(flat)]))
    sizes = fps.select(keys.alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    pairs = {r[0]: float(r[1]) for r in sizes.groupBy("key.part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).collect()}
    # Letting a bit differ adds the pairs that agree in all the others, by how often that bit differs.
    differs = 2 * share * (1 - share) / np.maximum(share**2 + (1 - share) ** 2, 1e-12)
    plans = []
    for groups in layouts:
        costs = []
        for group in groups:
            exact, row, ways = pairs.get(flat.index(group), 0.0) + 1.0, [0.0], 1.0
            for t in range(distance + 1):
                ways += differs[group].sum() ** t / max(t, 1) if t else 0.0
                row.append(exact * ways + total * sum(comb(len(group), n) for n in range(t + 1)))
            costs.append(row)
        plans.append((*allocate(costs, distance), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    return groups, thresholds


def _masked(fp: Column, group: list[int]) -> Column:
    return fp.bitwiseAND(F.lit(_word(group)))


def _xor_each(value: Column, words: list[int]) -> Column:
    return F.transform(F.array(*map(F.lit, words)), lambda w: value.bitwiseXOR(w))


def links(fps: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect exactly the distinct fingerprints ``fp`` within reach of ``distance``-bit steps.

    Every edge is a true link.  Of a crowd only the edges to its smallest
    members are returned; they connect the same fingerprints.
    """
    groups, thresholds = plan_search(fps, distance)

    def probed(part: int, group: list[int], threshold: int) -> Column:
        own = _masked(F.col("fp"), group)
        probes = _xor_each(own, _masks(group, threshold))
        return F.transform(probes, lambda v: F.struct(F.lit(part).alias("part"), v.alias("value"), (v == own).alias("own")))

    entries = [probed(k, g, t) for k, (g, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    keyed = fps.select("fp", F.explode(F.concat(*entries)).alias("e")).select("fp", "e.part", "e.value", "e.own")
    met = keyed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("any")).where("n > 1 and any").drop("any")
    keyed = checkpointed(keyed.join(met, ["part", "value"]))

    few = keyed.where(F.col("n") <= CROWDED).groupBy("part", "value").agg(F.collect_list(F.struct("fp", "own")).alias("all"))
    few = few.select("all", F.explode(F.filter("all", lambda x: x["own"])).alias("one"))
    near = few.select(
        F.col("one.fp").alias("a"),
        F.explode(F.filter("all", lambda x: (x["fp"] != F.col("one.fp")) & (F.bit_count(x["fp"].bitwiseXOR(F.col("one.fp"))) <= distance))).alias("other"),
    ).select("a", F.col("other.fp").alias("b"))

    # Meeting points: each fingerprint with up to distance // 2 bits changed.
    crowd = keyed.where(F.col("n") > CROWDED).select("fp").distinct()
    points = crowd.select("fp", F.explode(_xor_each(F.col("fp"), _masks(list(range(BITS)), distance // 2))).alias("point"))
    stars = points.groupBy("point").agg(F.collect_list("fp").alias("all")).where(F.size("all") > 1)
    stars = stars.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a != b")
    return near.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, distance: int = DISTANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fp, component_id``: documents whose fingerprints are linked by steps of at most ``distance`` bits.

    ``component_id`` is the smallest id in the group, the document's own if it
    has no near duplicate, and null if no document of the group has an id.
    ``distance`` is even.  Texts without words share fingerprint 0.
    """
    if distance % 2:
        raise ValueError("distance must be even: crowded groups meet at half of it")
    rows = checkpointed(text_fingerprints(docs, id_col, text_col))
    nodes = checkpointed(rows.groupBy("fp").agg(F.min("id").alias("least")))
    roots = components(links(nodes.select("fp"), distance)).select(F.col("node").alias("fp"), "root")
    rooted = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select("id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
