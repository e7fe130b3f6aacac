"""Find license texts and notices in documents by patience alignment.

Words that occur once in a text and once in a template are anchors.  The
longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way, where more words are unique.  The share of a
template's words that are aligned is its coverage.  Reworded, re-wrapped or
decorated licenses thus keep a high coverage, which a search for fixed phrases
would miss.  The words that tell a license apart, such as its name and version,
must all be there, side by side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import documents, text_or_empty

COVERAGE = 0.8

# License notices and texts by SPDX name, as their publishers word them.
TEXTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    (
        "BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
)
BSD_2 = TEXTS[-1][1]
GNU = (("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"), ("AGPL", "GNU Affero General Public License"))
GNU_TITLES = (
    ("GPL-2.0", "GNU General Public License Version 2", "June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3", "19 November 2007"),
)
GNU_VERSIONS = (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3"))
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _names() -> Iterator[tuple[str, str]]:
    """SPDX names, and how notices name these licenses."""
    yield from (
        ("MIT", "MIT"), ("ISC", "ISC"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0"),
        ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("MPL-2.0", "MPL 2.0"),
        ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-2-Clause", "2-Clause BSD"), ("BSD-3-Clause", "BSD 3-Clause"), ("BSD-3-Clause", "3-Clause BSD"),
    )
    full = dict(GNU)
    for short, version in GNU_VERSIONS:
        spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        for name in (f"{full[short]} version {version}", f"{full[short]} v{version}", f"{short} version {version}", f"{short} v{version}", f"{short}v{version}", f"{short} {version}"):
            yield spdx, name
    for code, words in CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            spdx = f"CC-{code}-{version}"
            yield from ((spdx, f"CC {code} {version}"), (spdx, f"Creative Commons {words} {version}"))
            yield spdx, f"Creative Commons {words.replace('ShareAlike', 'Share Alike')} {version}"


def _templates() -> Iterator[tuple[str, ...]]:
    """SPDX name, text, and the phrases that must be found, of each notice and text."""
    for name, text in TEXTS:
        yield (name, text, "MIT") if len(text) < 40 else (name, text)
    for spdx, name in dict.fromkeys(_names()):
        for start in ("Licensed under the", "Licensed under", "Released under the", "Released under", "under the terms of the"):
            yield spdx, f"{start} {name}", name, "under"
    for short, version in GNU_VERSIONS:
        name = dict(GNU)[short]
        spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        yield f"{spdx}-or-later", f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
            by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""", name, f"version {version}", "later version"
    for spdx, title, date in GNU_TITLES:
        yield spdx, f"""{title}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim
            copies of this license document, but changing it is not allowed.""", title
    yield "Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution", "Apache License Version 2.0"
    yield "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2.0"
    yield "MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates,
        contributes to the creation of, or owns Covered Software.""", "Mozilla Public License Version 2.0"
    yield "ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""", "with or without fee"
    yield "BSD-3-Clause", f"""{BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""", "endorse or promote products"
    for code, words in CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            name = f"Creative Commons {words} {version}"
            yield f"CC-{code}-{version}", f"This work is licensed under a {name} International License", name


TEMPLATES = tuple(_templates())
WORD = re.compile(r"[^\W_]+")
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for i, value in enumerate(values):
        at = bisect_left(tops, value)
        before.append(piles[at - 1] if at else -1)
        if at == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[at], piles[at] = value, i
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising in both: anchors, and what aligns in the gaps between them."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: i for i, w in enumerate(template[b:b_end], b) if theirs[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:a_end], a) if ours[w] == 1 and w in place]
        kept = [anchors[i] for i in longest_rising([p[1] for p in anchors])]
        if kept:
            pairs += kept
            edges = [(a - 1, b - 1), *kept, (a_end, b_end)]
            todo += [(i + 1, j, p + 1, q) for (i, p), (j, q) in zip(edges, edges[1:])]
    return sorted(pairs)


class LicenseScanner:
    """Templates as words, and the search for them in a text."""

    def __init__(self, templates: tuple[tuple[str, ...], ...] = TEMPLATES, coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates = []
        for name, text, *phrases in templates:
            words, telling = words_of(text), [words_of(p) for p in phrases]
            places = [next(range(i, i + len(p)) for i in range(len(words)) if words[i : i + len(p)] == p) for p in telling]
            self.templates.append((name, words, set(words), {w for p in telling for w in p}, places))

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``license, coverage, start, end`` in code points of each license found; of overlapping ones that with most words."""
        words = words_of(text)
        distinct = set(words)
        found = []
        for name, template, vocabulary, needed, telling in self.templates:
            if not needed <= distinct:
                continue
            spare = (1 - self.coverage) * len(template)
            # Each word that is not aligned hides one distinct word at most.
            if len(vocabulary & distinct) >= len(vocabulary) - spare:
                found += [(share, len(template), name, a, b) for share, a, b in self._places(words, template, vocabulary, spare, telling)]
        if not found:
            return []
        # Lower-casing may change the number of characters, so places come from the text itself.
        places = [m.span() for m in WORD.finditer(text)]
        if len(places) != len(words):
            places = [m.span() for m in WORD.finditer("".join(c if len(c.lower()) == 1 else "i" for c in text))]
        kept: list[tuple[str, float, int, int]] = []
        for share, _, name, a, b in sorted(found, key=lambda f: (-round(f[0] * f[1]), -f[0], f[3], f[2])):
            start, end = places[min(a, len(places) - 1)][0], places[min(b, len(places) - 1)][1]
            if all(end <= s or e <= start for _, _, s, e in kept):
                kept.append((name, share, start, end))
        return sorted(kept, key=lambda k: k[2])

    def _places(
        self, words: list[str], template: list[str], vocabulary: set[str], spare: float, telling: list[range]
    ) -> Iterator[tuple[float, int, int]]:
        """Coverage, first and last word of each place where a template is covered.

        Windows are half as long again as the template and overlap, so each
        copy lies whole in one that holds little else.
        """
        size = len(template)
        length, stride = size + size // 2 + 2, max(size // 4, 1)
        known = [0]
        for w in words:
            known.append(known[-1] + (w in vocabulary))
        for start in range(0, max(len(words) - length + stride, 1), stride):
            end = min(start + length, len(words))
            if known[end] - known[start] < size - spare:
                continue
            pairs = align(words[start:end], template)
            at = {b: a for a, b in pairs}
            told = all(p[0] in at and all(at.get(b) == at[p[0]] + b - p[0] for b in p) for p in telling)
            if told and len(pairs) >= size - spare:
                yield len(pairs) / size, start + pairs[0][0], start + pairs[-1][0]


def licenses(docs: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, found`` for every document: ``license, coverage, start, end`` of each license in the whole text.

    Places count code points, end exclusive.  Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(coverage=coverage)
        names = ("license", "coverage", "start", "end")
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(names, f)) for f in scanner.scan(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "found"])

    return docs.select(F.col(id_col).cast("long"), text_or_empty(text_col)).mapInArrow(run, f"id long, found {FOUND}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each of all documents states, and where."""
    found = licenses(documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.array_distinct(F.transform("found", lambda f: f["license"])).alias("licenses"), "found")
