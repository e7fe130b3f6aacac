"""Line-first quality rules: clean texts line by line, then reject those that lose too much, with DataFrame functions only.

Web text mixes prose with menus, shouting and legal notes.  Judging a document
as a whole either keeps those lines or loses the prose around them, so every
line is judged first: by its punctuation, as navigation, as boilerplate.  Lines
that fail go; a document goes only if too large a part of it did, if it has
too few words, or if it repeats itself.

All of this is arrays inside one row, so no text is shuffled and a source or
text of any size is one task's work only for its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import WORD, documents, text_or_empty
from streamlab.llm.spans import let

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# What prose lines end with: sentence marks of several scripts, or a bracket or quote closed after one.
ENDINGS = list(".!?…:;。！？：；।؟۔\"'”’»)]）」』")
# Marks written twice or more, as in "NOW!!" or "best$$$"; an ellipsis is not among them.
DOUBLED = r"[!?#$%&*+=~^_@]{2,}"
# Marks that stand alone between the entries of a menu.
SEPARATOR = r"[|/\\>›»•·–—*+~-](?!\S)(?<!\S.)"
# Notes about the site instead of its content. They are short lines: a paragraph that mentions one is prose.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|we use cookies|"
    r"enable javascript|click here|sign (?:in|up)|log ?in|subscribe (?:now|to)|share (?:this|on)|skip to (?:main )?content|"
    r"read more|back to top|powered by|lorem ipsum)\b"
)

NOTE_CHARS = 200

LEAST_WORDS = 10
RUN = 5
MOST_REPEATED = 20  # per cent of the words
MOST_MARKED = 0.1  # doubled marks, or separators, for each word of a line
MOST_LOST = 0.3  # of the characters in lines


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column, run: int = RUN) -> Column:
    """How many of ``words`` lie in a run of ``run`` words that occurs twice or more, its first place included.

    Hashes of the runs tell most texts to have no repeat.  In the others they
    are sorted, so that equal runs become neighbours, which are then compared
    word by word.
    """
    def run_at(i: Column) -> Column:
        return F.slice(words, i, run)

    def repeats(ordered: Column) -> Column:
        def met(entry: Column, k: Column) -> Column:
            def same(other: Column) -> Column:
                return F.when(other["hash"] == entry["hash"], run_at(other["at"]) == run_at(entry["at"])).otherwise(F.lit(False))

            return F.when(same(F.get(ordered, k - 1)) | same(F.get(ordered, k + 1)), entry["at"])

        return F.sort_array(F.array_compact(F.transform(ordered, met)))

    def cover(state: Column, at: Column) -> Column:
        end = at + run
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(at, state["end"])).alias("n"))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), (i + 1).alias("at"))))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        total = F.aggregate(let(placed, repeats), start, cover, lambda s: s["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(total)

    starts = F.sequence(F.lit(1), F.size(words) - (run - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k - 1) for k in range(run)]))
    return F.when(F.size(words) <= run, F.lit(0)).otherwise(let(hashes, covered)).cast("long")


def failed_rule(line: Column) -> Column:
    """The first rule that a line with words breaks: ``punctuation``, ``navigation`` or ``boilerplate``; null if none."""
    ending = F.right(F.rtrim(line, F.lit(" \t\x0b\x0c\r")), F.lit(1))

    def crowded(pattern: str) -> Column:
        # Few lines have any match, so only those are counted.
        many = F.regexp_count(line, F.lit(pattern)) > MOST_MARKED * F.regexp_count(line, F.lit(WORD + "+"))
        return F.when(F.regexp_like(line, F.lit(pattern)), many).otherwise(F.lit(False))

    return (
        F.when(crowded(SEPARATOR), F.lit("navigation"))
        .when(~ending.isin(ENDINGS) | crowded(DOUBLED), F.lit("punctuation"))
        .when(F.length(line) > NOTE_CHARS, F.lit(None))
        .when(F.regexp_like(line, F.lit(BOILERPLATE)), F.lit("boilerplate"))
    )


def cleaned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_lost: float = MOST_LOST) -> DataFrame:
    """One row per document: ``id``, its counts, the ``cleaned`` text and whether it is ``kept``.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (see
    :func:`repeated_words`).  ``lost`` is the share of characters in lines that
    broke a rule, and ``removed`` how many lines broke each.  ``base_failed``
    texts are too short or repeat themselves.  A null text counts as empty: it
    has no words and is not kept.  Repeated rows each get the same answer.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(WORD))))
    judged = F.transform("lines", lambda x: F.struct(x.alias("line"), F.length(x).alias("size"), failed_rule(x).alias("rule")))
    counted = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        judged.alias("judged"),
    )

    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])

    gone = F.filter("judged", lambda x: x["rule"].isNotNull())
    stayed = F.filter("judged", lambda x: x["rule"].isNull())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    lost = F.when(F.size("judged") > 0, size(gone) / size(F.col("judged"))).otherwise(F.lit(0.0))

    def broken(rule: str) -> Column:
        return F.size(F.filter("judged", lambda x: x["rule"] == rule)).alias(rule)

    return counted.select(
        *[c for c in counted.columns if c != "judged"],
        F.array_join(F.transform(stayed, lambda x: x["line"]), "\n").alias("cleaned"),
        F.struct(*map(broken, ["punctuation", "navigation", "boilerplate"])).alias("removed"), lost.alias("lost"), failed.alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return cleaned(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )
