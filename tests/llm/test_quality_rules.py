"""Line-first quality rules against plain Python over small, made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from streamlab.llm.quality_rules import cleaned

PROSE = "The river rises in the hills and runs past three old mills before it meets the sea."
MORE = "In spring the water stands high, and the ferry can't land at the lower steps."
FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rng = random.Random(4)

    def text() -> str:
        return "".join(rng.choice(["a", "b", "é漢", "#", "<"]) + rng.choice([" ", " ", "", "\n", "\t", "\x0b", "  "]) for _ in range(rng.randrange(80)))

    texts = [None, "", " \n\t", "a b c d e", "a a a a a a", PROSE, *[text() for _ in range(400)]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = {r["id"]: tuple(r[f] for f in FIELDS) for r in cleaned(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_lines_are_judged_before_documents(spark):
    menu, shout, note = "Home | News | Shop | About", "BUY!! IT!! NOW!! TODAY!!", "All rights reserved."
    cases = {
        1: (PROSE + "\n" + menu + "\n" + MORE + "\n" + note, True, PROSE + "\n" + MORE, (0, 1, 1)),
        2: (PROSE + "\n" + "\n".join([menu] * 4), False, PROSE, (0, 4, 0)),
        3: ("\n".join([PROSE, shout]), True, PROSE, (1, 0, 0)),
        4: ("one two three.", False, "one two three.", (0, 0, 0)),
        5: ("the same five words again " * 6 + "end.", False, "the same five words again " * 6 + "end.", (0, 0, 0)),
        6: ("他在河边走了很久。\n" * 2 + PROSE, True, "他在河边走了很久。\n" * 2 + PROSE, (0, 0, 0)),
    }
    docs = spark.createDataFrame([(i, c[0]) for i, c in cases.items()], "doc_id long, text string")
    got = {r["id"]: (r["kept"], r["cleaned"], (r["removed"]["punctuation"], r["removed"]["navigation"], r["removed"]["boilerplate"])) for r in cleaned(docs).collect()}
    assert got == {i: c[1:] for i, c in cases.items()}


def test_missing_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(None, None), (1, None), (1, "")], "doc_id long, text string")
    assert {(r["n_words"], r["base_failed"], r["kept"], r["cleaned"], r["lost"]) for r in cleaned(docs).collect()} == {(0, True, False, "", 0.0)}
    assert cleaned(docs.limit(0)).count() == 0


def test_long_text(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i % 40_000}" for i in range(60_000)) + ".")], "doc_id long, text string")
    row = cleaned(docs).first()
    # The last word carries the full stop, so the runs that end with it occur once.
    assert (row["n_words"], row["n_repeat_words"]) == (60_000, 2 * 19_999)
