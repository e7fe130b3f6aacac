"""Byte scan and filter interactions against plain Python over small, made-up texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from streamlab.llm import byte_scan, filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def scanned(texts: list[str]) -> list[tuple[int, ...]]:
    kinds, found = byte_scan.byte_kinds(filter_audit.SYMBOLS), []
    for data, offsets in byte_scan.text_blocks(pa.array([t.encode() for t in texts], pa.binary())):
        counts = byte_scan.scan(data, offsets, kinds)
        found += list(zip(*(counts[c].tolist() for c in filter_audit.COUNTS)))
    return found


def random_text(rng: random.Random) -> str:
    return "".join(rng.choice("aAbZ é漢😀\t\n\x0b\x0c\r |#$\x00\x1f  ") for _ in range(rng.randrange(60)))


def test_scan_equals_plain_counts():
    rng = random.Random(5)
    texts = ["", "a", " ", "word", "a a", *[random_text(rng) for _ in range(500)], "", "end"]
    assert scanned(texts) == [plain_counts(t) for t in texts]
    assert scanned([]) == [] and scanned([""]) == [(0, 0, 0, 0, 0)]


def test_long_texts_are_scanned_in_parts(monkeypatch):
    monkeypatch.setattr(byte_scan, "BLOCK", 50)
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["ab", "abc", "漢字", "B"]) + str(rng.randrange(30)) for _ in range(400)), "x" * 300, "", "y y"]
    assert scanned(texts) == [plain_counts(t) for t in texts]


def test_equal_hashes_do_not_merge_words(monkeypatch):
    monkeypatch.setattr(byte_scan, "_hashes", lambda data, starts, lengths, owner: np.zeros(len(starts), np.uint64))
    assert scanned(["aa bb aa cc", "aa"]) == [plain_counts("aa bb aa cc"), plain_counts("aa")]


def audited_by_hand(docs: list[tuple], labels: dict) -> dict:
    """The definition, document by document and order by order."""
    fails = {}
    for i, text, source in docs:
        text = text or ""
        words, distinct, capitals, chars, symbols = plain_counts(text)
        tests = {"A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * chars, "D": symbols > 0,
                 "E": any(j < i and (t or "") == text for j, t, _ in docs)}
        fails[i] = {f for f, failed in tests.items() if failed}
    out = {}
    for part in {s or "" for _, _, s in docs}:
        own = [i for i, _, s in docs if (s or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                failing = {i for i in own if f in fails[i]}
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left - gone), len(gone), len(failing - gone), sum(fails[i] == {f} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone), f,
                ]
                left -= gone
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return {k: tuple(v) for k, v in out.items()}


def test_interactions_equal_every_order_done_by_hand(spark):
    rng = random.Random(7)
    pool = ["", "one two", "LOUD WORDS", " ".join(f"w{k}" for k in range(60)), " ".join(f"w{k % 9}" for k in range(60)),
            " ".join(f"W{k}" for k in range(60)), " ".join(f"w{k} |" for k in range(60)), "a | b"]
    docs = [(i, rng.choice([*pool, None]), rng.choice(["web", "books", "", None])) for i in range(80)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 80, 2)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, part int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    sets = filter_audit.failure_sets(table.repartition(5), marks)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.interactions(sets, "ABCDE").collect()}
    assert got == audited_by_hand(docs, labels)


def test_empty_tables_and_missing_ids(spark):
    schema, label_schema = "doc_id long, text string, source string", "doc_id long, quality int, toxic int"
    marks = spark.createDataFrame([], label_schema)
    assert filter_audit.interactions(filter_audit.failure_sets(spark.createDataFrame([], schema), marks), "ABCDE").count() == 0
    rows = spark.createDataFrame([(None, "same", "s"), (None, "same", "s"), (3, "same", "s")], schema)
    sets = {r["failed"]: r["n"] for r in filter_audit.failure_sets(rows, marks).collect() if r["n"]}
    assert sets == {0b00001: 1, 0b10001: 2}
