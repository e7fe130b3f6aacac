"""Remove lines that repeat across documents, also with one character changed.

A line goes only if it equals a line that stays or is one edit from it, so
lines that a chain of edits connects are not taken for one.  Numerals tell
lines apart: a changed digit is another reading or date, not a typing variant.

Lines within one edit of each other are found by a segment-partition join: of
a line cut into two segments, one edit leaves a segment whole.  Every line
indexes its two segments and probes the places where a partner of its own or
one character more could have them, so lines meet only if a segment, its side
and the partner's length agree.  What meets is verified with a banded
bit-parallel edit distance.

Where more than ``CROWDED`` distinct lines share a segment, comparing them in
pairs would grow with the square of their number.  Each of these lines instead
lists itself with every single character blanked or left out, and lines meet
at equal entries: that is linear in the crowd and misses no pair.

Only digests are shuffled to find repeats; texts follow for lines that met.
Tasks know those from a filter of fixed size, which lets few others pass, but
none of them stay behind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import checkpointed, documents, text_or_empty
from streamlab.llm.spans import let

# Shorter lines repeat by chance and stay.
MIN_WORDS, MIN_CHARS = 5, 20
# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese and Khmer letters, and Chinese and Japanese characters.
LETTERS = re.compile("[\u0e00-\u109f\u1780-\u17ff]")
CHARACTERS = re.compile("[\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9d\U00020000-\U0003ffff]")
CROWDED = 64
# Lines whose text a task remembers to have sent already.
REMEMBERED = 200_000
# Size of the filter of lines that met: 2**24 bits are 2 MB.
FILTER_BITS = 24
BLANK = "\0"
# Rounds that keep the first line of the corpus among near ones; later rounds go by a hash, which ends long chains soon.
ORDERED_ROUNDS = 4


def within_band(a: str, b: str, limit: int) -> bool:
    """Whether at most ``limit`` edits turn ``a`` into ``b``.

    Bit-parallel over a band of ``2 * limit + 1`` diagonals: bit ``d`` of
    ``reach[e]`` says that the cell on diagonal ``d - limit`` is reached with
    ``e`` edits.
    """
    head = len(commonprefix([a, b]))
    a, b = a[head:], b[head:]
    if abs(len(a) - len(b)) > limit:
        return False
    width = 2 * limit + 1
    full = (1 << width) - 1
    # Row 0: dropping j leading characters of b costs j edits.
    reach = [sum(1 << (limit + j) for j in range(e + 1)) & full for e in range(limit + 1)]
    for i, char in enumerate(a):
        same = sum(1 << d for d in range(width) if 0 <= i + d - limit < len(b) and b[i + d - limit] == char)
        before, below = reach, 0
        reach = []
        for e in range(limit + 1):
            now = before[e] & same
            if e:  # change both, leave out the character of a, or take one more of b
                now |= before[e - 1] | before[e - 1] >> 1 | below << 1 | below
            below = now & full
            reach.append(below)
        if not reach[limit]:
            return False
    end = len(b) - len(a) + limit
    return bool(reach[limit] >> end & 1)


def eligible(line: str) -> bool:
    """Whether a line is long enough to be removed: by words, or by characters where no spaces divide words.

    A Chinese or Japanese character says as much as two letters.
    """
    if len(line) >= MIN_CHARS and len(line.split(None, MIN_WORDS - 1)) == MIN_WORDS:
        return True
    return not line.isascii() and len(LETTERS.findall(line)) + 2 * len(CHARACTERS.findall(line)) >= MIN_CHARS


def digest(text: str, seed: int = 0) -> bytes:
    return xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"), seed)


def numerals(line: str) -> str:
    return "".join(filter(str.isnumeric, line))


def document_key(id_col: str, text_col: str) -> Column:
    """A digest of id and text; rows that repeat both are one document."""
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("-")), text_or_empty(text_col)).cast("binary")))


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def segment_keys(line: str) -> Iterator[tuple[int, bool]]:
    """Hashes under which a line is found (True) and seeks partners of its own length or one character more (False).

    The first segment has half the characters, rounded down.  Lines with other numerals have other keys.
    """
    numbers = numerals(line)

    def key(length: int, side: int, segment: str) -> int:
        found = f"{numbers}{BLANK}{segment}".encode("utf-8", "surrogatepass")
        return xxhash.xxh3_64_intdigest(found, (2 * length + side) & 0xFFFFFFFF) - (1 << 63)

    n = len(line)
    half = n // 2
    yield key(n, 0, line[:half]), True
    yield key(n, 1, line[half:]), True
    # A line one character longer keeps its first segment, or its second one, which ends where this line ends.
    longer = (n + 1) // 2
    yield key(n + 1, 0, line[:longer]), False
    yield key(n + 1, 1, line[n - (n + 1 - longer) :]), False


def line_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, doc, place, line`` (digests of the document and the line) for each line that may be removed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, owners, texts = (c.to_pylist() for c in batch.columns)
            rows = [(i, doc, k, digest(x)) for i, doc, t in zip(ids, owners, texts) for k, x in enumerate(t.split("\n")) if eligible(x)]
            yield _batch(rows, {"id": pa.int64(), "doc": pa.binary(), "place": pa.int32(), "line": pa.binary()})

    rows = docs.select(F.col(id_col).cast("long"), document_key(id_col, text_col), text_or_empty(text_col))
    return rows.mapInArrow(run, "id long, doc binary, place int, line binary")


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[bytes, str]]]:
    """Digest and text of the lines of each batch, without those this task has just sent."""
    seen: set[bytes] = set()
    for batch in batches:
        found = []
        for text in batch.column(0).to_pylist():
            for line in filter(eligible, text.split("\n")):
                own = digest(line)
                if own not in seen:
                    seen.add(own)
                    found.append((own, line))
        if len(seen) > REMEMBERED:
            seen.clear()
        yield found


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in _distinct_lines(batches):
        rows = [(key, own, line) for line, text in lines for key, own in segment_keys(text)]
        yield _batch(rows, {"key": pa.int64(), "own": pa.bool_(), "line": pa.binary()})


def filter_of(lines: DataFrame) -> bytes:
    """A bit for the first ``FILTER_BITS`` bits of each digest in ``lines``; only whole 64-bit words reach the driver."""
    place = F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("long")
    place = F.shiftright(place, 32 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    words = lines.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.astype("<i8").tobytes()


def line_texts(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``line, text`` of the distinct lines whose digest is in ``needed``."""
    bits = filter_of(needed)

    def wanted(line: bytes) -> int:
        place = int.from_bytes(line[:4], "big") >> (32 - FILTER_BITS)
        return bits[place >> 3] >> (place & 7) & 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _distinct_lines(batches):
            yield _batch([x for x in lines if wanted(x[0])], {"line": pa.binary(), "text": pa.string()})

    found = texts.mapInArrow(run, "line binary, text string")
    return found.join(needed, "line", "left_semi").groupBy("line").agg(F.first("text").alias("text"))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, text, other = batch.columns
        texts = zip(text.to_pylist(), other.to_pylist())
        near = pa.array([numerals(x) == numerals(y) and within_band(x, y, 1) for x, y in texts], pa.bool_())
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(near)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each line as it is, with one character left out, and with one blanked (those meet only each other).

    All include the numerals of the whole line, so only lines with the same ones meet.
    """
    for batch in batches:
        for line, text in zip(*(c.to_pylist() for c in batch.columns)):
            start = numerals(text) + BLANK
            points = {digest(start + text[:i] + text[i + 1 :]): "shorter" for i in range(len(text))} | {digest(start + text): "whole"}
            points |= {digest(start + text[:i] + BLANK + text[i + 1 :], 1): "blanked" for i in range(len(text))}
            yield _batch([(line, *p) for p in points.items()], {"line": pa.binary(), "point": pa.binary(), "form": pa.string()})


def near_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Links ``a, b, clique`` between digests of distinct lines one edit apart.

    Every such pair is linked, or has a common ``clique``: all lines linked
    under one are one edit from each other.
    """
    texts = docs.select(text_or_empty(text_col))
    keys = texts.mapInArrow(_key_batches, "key long, own boolean, line binary").distinct()
    met = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("any")).where("n > 1 and any").select("key", "n")
    keyed = checkpointed(keys.join(met, "key"))

    few = keyed.where(F.col("n") <= CROWDED).groupBy("key").agg(F.collect_list(F.struct("line", "own")).alias("all"))
    few = few.select("all", F.explode(F.filter("all", lambda x: x["own"])).alias("one"))
    # Two lines of one length both index the segment; a shorter one only seeks it.
    pairs = few.select(
        F.col("one.line").alias("a"),
        F.explode(F.filter("all", lambda x: ~x["own"] | (x["line"] > F.col("one.line")))).alias("other"),
    )
    pairs = checkpointed(pairs.select("a", F.col("other.line").alias("b")).where("a != b").distinct())
    crowd = keyed.where(F.col("n") > CROWDED).select("line").distinct()

    needed = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).union(crowd).distinct()
    known = checkpointed(line_texts(texts, checkpointed(needed)))
    other = known.select(F.col("line").alias("b"), F.col("text").alias("other"))
    near = pairs.join(known.withColumnRenamed("line", "a"), "a").join(other, "b").select("a", "b", "text", "other")
    near = near.mapInArrow(_verified, "a binary, b binary").withColumn("clique", F.lit(None).cast("binary"))

    points = known.join(crowd, "line", "left_semi").select("line", "text").mapInArrow(_variants, "line binary, point binary, form string")
    # All that meet at a blanked entry are one change apart; at others only the line that is the entry is near the rest.
    centre = F.min(F.when(F.col("form") != "shorter", F.col("line"))).alias("b")
    stars = points.join(points.groupBy("point").agg(centre), "point").where("b is not null and line != b")
    return near.union(stars.select("line", "b", F.when(F.col("form") == "blanked", F.col("point")))).distinct()


def standing_lines(links: DataFrame, lines: DataFrame) -> DataFrame:
    """``line, kept`` for each line that goes: it is one edit from ``kept``, which stays.

    ``links`` are those of :func:`near_lines`, ``lines`` has ``line`` and
    ``first``, its first place.  In each round, a line that comes first in all
    its groups (pairs and cliques) stays, and the others of these groups go.
    """
    group = F.coalesce("clique", F.concat("a", "b"))
    members = links.select(group.alias("group"), F.explode(F.array("a", "b")).alias("line")).distinct()
    left = checkpointed(members.join(lines.select("line", "first"), "line"))
    gone, turn = [], 0
    while not left.isEmpty():
        rank = F.col("first") if turn < ORDERED_ROUNDS else F.xxhash64(F.lit(turn), "line")
        ranked = left.withColumn("rank", F.struct(rank.alias("by"), "line"))
        ranked = ranked.join(ranked.groupBy("group").agg(F.min("rank").alias("least")), "group")
        stays = ranked.groupBy("line").agg(F.min(F.col("line") == F.col("least.line")).alias("stays")).where("stays").select("line")
        stays = checkpointed(stays)
        groups = left.join(stays, "line").select("group", F.col("line").alias("kept"))
        goes = checkpointed(left.join(groups, "group").where("line != kept").groupBy("line").agg(F.min("kept").alias("kept")))
        gone.append(goes)
        settled = stays.union(goes.select("line"))
        left, turn = checkpointed(left.join(settled, "line", "left_anti")), turn + 1
    return reduce(DataFrame.union, gone, lines.select("line", F.col("line").alias("kept")).limit(0))


def repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, dropped, kept_in`` for each document with repeated lines.

    ``doc`` is its :func:`document_key`, ``dropped`` has the places of lines
    that stay elsewhere, and ``kept_in`` the ids of the documents where they
    do.  Of equal lines the first one stays, by id and place (a null id comes
    first); of near ones too, but for long chains of them.
    """
    rows = checkpointed(line_rows(docs, id_col, text_col))
    lines = rows.groupBy("line").agg(F.min(F.struct("id", "doc", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    lines = checkpointed(lines)
    gone = standing_lines(near_lines(docs, text_col), lines)
    near = gone.join(lines.select(F.col("line").alias("kept"), "first"), "kept").select("line", "first")
    repeated = lines.where("n > 1").join(gone, "line", "left_anti").select("line", "first").union(near)
    again = rows.join(repeated, "line").where((F.col("doc") != F.col("first.doc")) | (F.col("place") != F.col("first.place")))
    return again.groupBy("doc").agg(F.collect_set("place").alias("dropped"), F.collect_set("first.id").alias("kept_in"))


def with_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of a document), ``text`` without repeated lines, ``dropped`` and ``kept_in``.

    Every document is returned once; a null text counts as empty.  The text of
    a document without repeats is unchanged.
    """
    found = repeats(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), text_or_empty(text_col).alias("whole"), document_key(id_col, text_col).alias("doc"))

    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(let(F.split("whole", "\n", -1), rest))
    return rows.join(found, "doc", "left").select("row", text.alias("text"), "dropped", "kept_in")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, in their own columns, with each repeated line kept once in the corpus.

    A document of which nothing is left was a copy and goes.
    """
    found = with_repeats(docs, id_col, text_col).where(F.col("dropped").isNull() | F.col("text").rlike(r"\S"))
    changed = F.when(F.col("dropped").isNull(), F.col("row")[text_col]).otherwise(F.col("text"))
    return found.select(*[(changed if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated lines, with the places of those lines and the documents that keep them."""
    found = with_repeats(documents(spark, data_dir))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_sort(F.coalesce("dropped", F.array().cast("array<int>"))).alias("dropped"),
        F.array_sort(F.coalesce("kept_in", F.array().cast("array<bigint>"))).alias("kept_in"),
        "text",
    )
