"""Corpus operators against brute force and exact round trips, on small rows made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamlab.llm import exact_dedup, license_scan, line_dedup, mixing, pii, secret_scan, simhash

SCHEMA = "doc_id long, text string, source string, line string, id long, n_chars int"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", 7, 0) for i, t in texts], SCHEMA)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_banded_distance_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(4000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(9)))
        b = "".join(rng.choice("ab") for _ in range(rng.randrange(9)))
        for limit in (0, 1, 2, 3):
            assert line_dedup.within_band(a, b, limit) == (edits(a, b) <= limit), (a, b, limit)


@pytest.mark.parametrize("crowded", [64, 2])
def test_near_lines_connect_what_brute_force_connects(spark, monkeypatch, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    rng = random.Random(5)
    lines = {"one two three four five six", "seven eight nine ten eleven"}
    while len(lines) < 60:
        base = rng.choice(sorted(lines))
        i = rng.randrange(len(base))
        lines.add(rng.choice([base[:i] + "q" + base[i + 1 :], base[:i] + base[i + 1 :], base[:i] + "z" + base[i:]]))
    lines = sorted(filter(line_dedup.eligible, lines))
    docs = frame(spark, list(enumerate(lines)) + [(None, None), (3, "")])
    got = {(bytes(r.a), bytes(r.b)) for r in line_dedup.near_lines(docs).collect()}
    name = {line_dedup.digest(x): x for x in lines}
    assert all(edits(name[a], name[b]) == 1 for a, b in got)

    def groups(links):
        root = {x: x for x in lines}
        for a, b in links:
            old, new = root[a], root[b]
            root = {k: new if v == old else v for k, v in root.items()}
        return {frozenset(x for x in lines if root[x] == r) for r in root.values()}

    assert groups((name[a], name[b]) for a, b in got) == groups((a, b) for a in lines for b in lines if a < b and edits(a, b) == 1)


def test_repeated_lines_stay_once(spark):
    line = "this long line stands in more than one document"
    docs = frame(spark, [(1, f"first\n{line}\nend"), (2, line), (3, f"{line}!\nown words"), (4, None), (5, ""), (6, "first\nend")])
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: f"first\n{line}\nend", 3: "own words", 4: None, 5: "", 6: "first\nend"}
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("line", ["本网站的所有内容未经许可不得转载", "このサイトの内容を無断で転載することを禁じます", "ห้ามคัดลอกเนื้อหาในเว็บไซต์นี้โดยไม่ได้รับอนุญาต"])
def test_repeated_lines_without_spaces_stay_once(spark, line):
    docs = frame(spark, [(1, f"{line}\nfirst"), (2, f"second\n{line}"), (3, "谢谢"), (4, "谢谢")])
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == {1: f"{line}\nfirst", 2: "second", 3: "谢谢", 4: "谢谢"}


def test_numbered_lines_stay(spark):
    lines = [f"Reading {i:03d} of sensor A at noon" for i in range(300)]
    got = line_dedup.without_repeated_lines(frame(spark, [(1, "\n".join(lines[:150])), (2, "\n".join(lines[150:]))])).collect()
    assert sorted(x for r in got for x in r.text.split("\n")) == lines


@pytest.mark.parametrize("crowded", [64, 2])
def test_lines_go_only_if_one_edit_from_a_line_that_stays(spark, monkeypatch, crowded):
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    # Each line is one edit from the next: a chain, with a crowd of variants of its first line.
    start = "one two three four five six seven eight"
    lines = ["x" * i + start[i:] for i in range(19)] + [start[:-1] + c for c in "abcdefg"]
    docs = frame(spark, list(enumerate(dict.fromkeys(lines))))
    stay = {r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    for line in filter(line_dedup.eligible, lines):
        near = [x for x in stay if x != line and edits(x, line) == 1]
        assert (line in stay) != bool(near), line


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = frame(spark, [(1, "A b"), (2, "a B"), (3, "É"), (4, "é"), (5, None), (6, ""), (6, "")])
    got = {(r.id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 3, False), (6, 6, 3, True)}


@pytest.mark.parametrize("crowded", [64, 2])
def test_simhash_links_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(9)
    values = [rng.getrandbits(63) for _ in range(5)]
    while len(values) < 80:
        values.append(rng.choice(values) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    values = sorted(set(values))
    got = simhash.components(simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"))).collect()
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert {v: v for v in values} | {r.node: r.root for r in got} == root


def test_licenses_are_found_when_reworded_and_repeated():
    scanner = license_scan.LicenseScanner()
    mit = license_scan.TEMPLATES[2][1]
    text = f"Some words.\nLICENSED!! under### CC BY-NC 4.0.\n{mit}\nmore\n{mit.replace('free of charge', 'gratis')}"
    found = scanner.scan(text)
    assert [f[0] for f in found] == ["CC-BY-NC-4.0", "MIT", "MIT"]
    assert text[found[0][2] : found[0][3]] == "LICENSED!! under### CC BY-NC 4.0"
    assert not scanner.scan("the work is under a general version of the public") and not scanner.scan("")


@pytest.mark.parametrize("text, names", [
    ("Licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
    ("Licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
    ("Licensed under the BSD License", []),
    ("Licensed under the BSD 3-Clause License", ["BSD-3-Clause"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", ["MPL-2.0"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
     "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    (license_scan.BSD_2 + " Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    (license_scan.BSD_2, ["BSD-2-Clause"]),
])
def test_licenses_are_told_apart(text, names):
    assert [f[0] for f in license_scan.LicenseScanner().scan(text)] == names


def test_personal_data_gets_linked_valid_pseudonyms(spark):
    # Numbers and addresses are made up for this test; the second card number fails its checksum.
    text = "card 4111 1111-1111 1111, not 4111111111111112, call +1 (202) 555-0143 from 10.0.0.1 on 2024-02-29, not 2023-02-29; a.b@mail.example.com"
    docs = frame(spark, [(1, text), (2, "again 4111 1111-1111 1111"), (3, None), (4, ""), (4, "no data")])
    rows = pii.pseudonymised(docs).collect()
    first, second = (next(r for r in rows if r.id == i) for i in (1, 2))
    assert [text[f.start : f.end] for f in first.found] == [
        "4111 1111-1111 1111", "+1 (202) 555-0143", "10.0.0.1", "2024-02-29", "a.b@mail.example.com",
    ]
    card = re.search(r"card (\d{4} \d{4}-\d{4} \d{4}),", first.text)[1]
    assert second.text == f"again {card}" and card != "4111 1111-1111 1111"
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert "not 4111111111111112" in first.text and "not 2023-02-29" in first.text and "10.0.0.1" not in first.text
    assert sorted(r.text for r in rows if r.id in (3, 4)) == ["", "", "no data"]


# Card and phone numbers are made up for these tests.
@pytest.mark.parametrize("text, found", [
    ("4111 1111 1111 1111 12/25", ["4111 1111 1111 1111"]),
    ("4111111111111111 123", ["4111111111111111"]),
    ("12 4111111111111111", ["4111111111111111"]),
    ("7 4111-1111-1111-1111 5555 5555 5555 4444 99", ["4111-1111-1111-1111", "5555 5555 5555 4444"]),
    ("4111111111111111 2024-02-29", ["4111111111111111", "2024-02-29"]),
    ("4111 1111 1111 1111 020 7946 0958", ["4111 1111 1111 1111", "020 7946 0958"]),
    ("555-123-4567 or (555) 123-4567", ["555-123-4567", "(555) 123-4567"]),
    ("+44 20 7946 0958, +33 6 12 34 56 78 12", ["+44 20 7946 0958", "+33 6 12 34 56 78"]),
    ("06 12 34 56 78; (030) 123 4567; 612 34 56 78", ["06 12 34 56 78", "(030) 123 4567", "612 34 56 78"]),
    ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16, 01.02.2024 10:30, 1700000000, 1990 1991 1992 1993 1994", []),
])
def test_numbers_are_found_beside_others(spark, text, found):
    row = pii.pseudonymised(frame(spark, [(1, text)])).first()
    assert [text[f.start : f.end] for f in row.found] == found
    assert len(row.text) == len(text) and all(x not in row.text for x in found)


def test_the_permutation_meets_every_value_once(spark):
    n = spark.range(35).select(pii.permuted(F.col("id"), F.lit(5).cast("long"), F.lit(7).cast("long"), "k", "x").alias("v"))
    assert sorted(r.v for r in n.collect()) == list(range(35))


def test_secrets_by_form_equal_the_patterns(spark):
    # Credentials are made up for this test.
    texts = [
        'é Password = "abcdefghijkl" token=short', "token=secret: abcdefghijklmn", "xAKIAABCDEFGHIJKLMN0 AKIA12", "deadbeefdeadbeef0 feed", "", None,
    ]
    patterns = [(re.compile(secret_scan.ASSIGN.replace("(?i:", "(?:"), re.I | re.A), 2, 12), (re.compile("AKIA[A-Z0-9]+"), 0, 18), (re.compile("[0-9a-f]+"), 0, 16)]
    got = {r.id: sorted((s.start, s["rank"], s.end) for s in r.base) for r in secret_scan.secrets(frame(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert got[i] == sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(patterns) for m in p.finditer(text or "") if len(m[g]) >= n)


def test_random_tokens_are_told_from_ordinary_ones(spark):
    rng, n = random.Random(1), 500
    symbols = secret_scan.ENCODINGS[5][2]
    drawn = ["".join(rng.choices(symbols, k=40)) + "a1" for _ in range(n)]
    plain = [f"Thequickbrownfoxjumpsoverthelazydog{i:07d}" for i in range(n)]
    rows = secret_scan.secrets(frame(spark, list(enumerate(drawn + plain)))).collect()
    hits = {r.id for r in rows if r.added}
    right = sum(i < n for i in hits)
    assert right >= 0.8 * n and len(hits) - right <= secret_scan.FALSE_SHARE * len(hits)


def test_mixing_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randrange(40)) for i in range(3000)]
    got = mixing.with_copies(spark.createDataFrame([*rows, (None, "a", None)], "doc_id long, source string, text string")).toPandas()
    assert len(got) == 3001 and got["copies"].between(0, 2).all()
    for _, part in got.groupby("source", dropna=False):
        assert abs((part["copies"] * part["size"]).sum() / part["target"].iloc[0] - 1) < 0.02


@pytest.mark.parametrize("stage, operator", [("drop_near_duplicates", "near_duplicates"), ("mix_sources", "with_copies")])
def test_stages_keep_the_right_rows_when_files_are_split_otherwise(spark, tmp_path, monkeypatch, stage, operator):
    # Every second text is a copy of the one before it.
    words = [" ".join(random.Random(i // 2).choices("abcdefghijklmnopqrstuvwxyz", k=40)) for i in range(64)]
    frame(spark, list(enumerate(words))).repartition(16, "doc_id").write.parquet(str(tmp_path / "docs"))
    split = "spark.sql.files.openCostInBytes"
    found = {}

    def resplit(*args, **kwargs):
        found["rows"] = original(*args, **kwargs).localCheckpoint()
        spark.conf.set(split, "1")
        return found["rows"]

    original = getattr(corpus_pipeline, operator)
    monkeypatch.setattr(corpus_pipeline, operator, resplit)
    spark.conf.set(split, str(1 << 30))
    try:
        got = [r.text for r in getattr(corpus_pipeline, stage)(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()]
    finally:
        spark.conf.unset(split)
    if stage == "drop_near_duplicates":
        assert sorted(got) == sorted(set(words))
    else:
        assert len(got) == found["rows"].agg(F.sum("copies")).first()[0]
