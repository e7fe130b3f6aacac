"""Find secrets in texts by known forms and by randomness tests, with DataFrame functions only.

Assignments to names like ``password``, access key ids and long hexadecimal
runs are found by their form.  Other long tokens count as secrets if they look
random: their encoding is inferred, and three tests ask whether its symbols are
used evenly (chi-squared), change sides as often as chance has it (runs) and
follow each other independently (serial correlation).

Random tokens have evenly spread p-values; those of ordinary tokens crowd
near 0, less so the shorter they are.  For each encoding and length class, the
p-values of all tokens of the corpus therefore set the smallest threshold that
keeps the estimated share of ordinary tokens among those found below
``FALSE_SHARE``.  Every class starts from what is known of such tokens in
general, so a secret that is alone in its class is found like one of many; what
the corpus itself shows soon outweighs that.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import checkpointed, documents, text_or_empty
from streamlab.llm.spans import SPANS, let, pieces, placed

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
ASSIGN_CHARS, ACCESS_CHARS, HEX_CHARS = 12, 18, 16
# Tokens to test: 20 or more characters with both letters and digits.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

DIGITS, UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Name, pattern and symbols in order of value; the first that fits is taken.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", DIGITS + "abcdef"),
    ("upper hex", "^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", "^[A-Z2-7]+$", UPPER + "234567"),
    ("base36", "^[0-9a-z]+$", DIGITS + UPPER.lower()),
    ("upper base36", "^[0-9A-Z]+$", DIGITS + UPPER),
    ("base62", "^[0-9A-Za-z]+$", DIGITS + UPPER + UPPER.lower()),
    ("base64", "", UPPER + UPPER.lower() + DIGITS + "+/"),
)
FALSE_SHARE, BINS = 0.05, 100
# Each class begins with this many random tokens, and with a quarter as many ordinary ones.
PRIOR_RANDOM = 40
# Ordinary tokens of 20 to 22 characters can look random: of ten file names with digits, so many had a p-value from each bin on.
SHORT_CLASS, SHORT_ORDINARY = 8, {1: 2.1, 5: 0.7, 10: 0.6, 20: 0.3, 30: 0.5}
KINDS = ("assign", "access", "hex", "random")
FOUND = "array<struct<start:int,rank:int,end:int>>"


def two_sided(z: Column) -> Column:
    """Chance of a standard normal value at least this far from 0 (logistic approximation, within 0.0003)."""
    far = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(1.5976 * far + 0.07056 * far * far * far))


def encoding_of(token: Column) -> Column:
    """Position in :data:`ENCODINGS` of the narrowest encoding that has all symbols of a token."""
    chosen = F.lit(len(ENCODINGS) - 1)
    for i, (_, pattern, _) in reversed(list(enumerate(ENCODINGS[:-1]))):
        chosen = F.when(token.rlike(pattern), i).otherwise(chosen)
    return chosen


def randomness(token: Column, encoding: Column) -> Column:
    """Combined p-value of the three tests that the symbols of a token are random: low for ordinary text."""
    alphabet = F.element_at(F.array(*[F.lit(a) for _, _, a in ENCODINGS]), encoding + 1)
    plain = F.translate(token, "-_", "+/")
    codes = F.transform(F.regexp_extract_all(plain, F.lit("."), F.lit(0)), lambda c: F.position(c, alphabet) - 1)

    def tested(codes: Column) -> Column:
        n, m = F.size(codes).cast("double"), F.length(alphabet).cast("double")
        squares = F.aggregate(
            F.array_distinct(codes), F.lit(0.0), lambda total, k: total + F.pow(F.size(F.filter(codes, lambda c: c == k)), F.lit(2.0))
        )
        uniform = (squares * m / n - n - (m - 1)) / F.sqrt(2 * (m - 1) * (n - 1) / n)

        middle, spread = (m - 1) / 2, (m * m - 1) / 12
        fields = ("before", "high", "changes", "product")
        start = F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, (-1.0, 0.0, 0.0, 0.0))])

        def step(s: Column, code: Column) -> Column:
            c, first = code.cast("double"), s["before"] < 0
            changed = ~first & ((c > middle) != (s["before"] > middle))
            return F.struct(
                c.alias("before"),
                (s["high"] + (c > middle).cast("double")).alias("high"),
                (s["changes"] + changed.cast("double")).alias("changes"),
                (s["product"] + F.when(first, 0.0).otherwise((c - middle) * (s["before"] - middle))).alias("product"),
            )

        def combined(s: Column) -> Column:
            expected = 2 * s["high"] * (n - s["high"]) / n + 1
            variance = (expected - 1) * (expected - 2) / (n - 1)
            runs = F.when(variance > 0, two_sided((s["changes"] + 1 - expected) / F.sqrt(variance))).otherwise(0.0)
            serial = two_sided(s["product"] / (spread * F.sqrt(n - 1)))
            # Fisher's method for three tests.
            log = -sum((F.log(F.greatest(p, F.lit(1e-12))) for p in (two_sided(uniform), runs, serial)), F.lit(0.0))
            return let(log, lambda x: F.exp(-x) * (1 + x + x * x / 2))

        return F.aggregate(codes, start, step, combined)

    return let(codes, tested)


def thresholds(counts: Iterable[tuple[int, int, int, int]], false_share: float = FALSE_SHARE) -> dict[tuple[int, int], float]:
    """Smallest accepted p-value for each encoding and length class, from ``encoding, size_class, bin, n``.

    Twice the tokens with a p-value above one half estimate the random ones.
    A class where no threshold up to 0.3 is clean enough yields none.
    """
    bins: dict[tuple[int, int], list[float]] = defaultdict(lambda: [PRIOR_RANDOM / BINS] * BINS)
    for encoding, size_class, at, n in counts:
        if size_class <= SHORT_CLASS and (encoding, size_class) not in bins:
            for ordinary, expected in SHORT_ORDINARY.items():
                bins[encoding, size_class][ordinary] += expected
        bins[encoding, size_class][at] += n
    found = {}
    for group, n in bins.items():
        random = 2 * sum(n[BINS // 2 :])
        for t in range(1, 3 * BINS // 10 + 1):
            accepted = sum(n[t:])
            if accepted and 1 - random * (1 - t / BINS) / accepted <= false_share:
                found[group] = t / BINS
                break
    return found


def _spans(text: Column, pattern: str) -> Column:
    return placed(pieces(text, pattern))


def _ranked(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ","
    )


def secrets(docs: DataFrame, false_share: float = FALSE_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, base, added`` per document: spans (``start, rank, end``) found by form and by randomness.

    ``rank`` is the position in :data:`KINDS`.  Places count code points, end
    exclusive.  A random token that overlaps a span found by form is not
    reported again.  Null texts count as empty; repeated rows stay apart.
    """
    text = text_or_empty(text_col)
    assigned = F.filter(_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGN_CHARS)
    access = F.filter(_spans(text, ACCESS), lambda s: F.length(s["value"]) >= ACCESS_CHARS)
    # A run shorter than this fails whole, so asking for the length at once finds the same runs.
    hexes = _spans(text, f"[0-9a-f]{{{HEX_CHARS},}}")
    tokens = F.filter(_spans(text, TOKEN), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.concat(_ranked(assigned, 0), _ranked(access, 1), _ranked(hexes, 2)).cast(FOUND).alias("base"),
        tokens.cast(SPANS).alias("tokens"),
    )

    def scored(span: Column) -> Column:
        return let(
            encoding_of(span["value"]),
            lambda e: F.struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                e.alias("encoding"),
                F.floor(F.log2(F.length(span["value"])) * 2).cast("int").alias("size_class"),
                randomness(span["value"], e).alias("p"),
            ),
        )

    rows = checkpointed(rows.select("id", "base", F.transform("tokens", scored).alias("tokens")))
    at = F.least(F.floor(F.col("t.p") * BINS), F.lit(BINS - 1)).cast("int")
    # At most one row for each encoding, length class and bin.
    counts = rows.select(F.explode("tokens").alias("t")).groupBy("t.encoding", "t.size_class", at.alias("bin")).count().collect()
    least = thresholds(map(tuple, counts), false_share)

    def accepted(token: Column) -> Column:
        known = F.lit(False)
        for (encoding, size_class), p in least.items():
            known |= (token["encoding"] == encoding) & (token["size_class"] == size_class) & (token["p"] >= p)
        return known & ~F.exists("base", lambda b: (b["start"] < token["end"]) & (token["start"] < b["end"]))

    return rows.select("id", "base", _ranked(F.filter("tokens", accepted), 3).cast(FOUND).alias("added"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by form, a digest of their places, and the places of all."""
    found = secrets(documents(spark, data_dir))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.concat("base", "added")).alias("spans")
    )
