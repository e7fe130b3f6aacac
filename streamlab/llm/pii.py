"""Replace personal data by format-preserving pseudonyms, with DataFrame functions only.

Card numbers, phone numbers, network addresses and dates are validated and
permuted by a keyed Feistel network within their own format: a card number
stays a valid card number with the same separators, a date stays a date.  Mail
addresses have no numeric format and get a keyed digest as their name.  The
same value has the same pseudonym in every document, so records stay linked,
and whoever holds the key can undo the permutation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import documents, text_or_empty
from streamlab.llm.spans import let, pieces, placed

KINDS = ("email", "phone", "card", "address", "date")
ROUNDS = 8
DEFAULT_KEY = "streamlab"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# International numbers: country code, area, three and four digits; then by the fixed length of some countries; then any.
GAP = r"[ ./()-]{0,3}"
FIXED = ((10, "1|7|20|30|44|52|63|90|91|92"), (9, "27|31|33|34|40|41|48|61|351|380|420|421"), (8, "45|47|65|852"))
ABROAD = "|".join((
    r"[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3}[ -]?[0-9]{4}(?![0-9])",
    *(rf"(?:{codes})(?: ?\(0\))?(?:{GAP}[0-9]){{{n}}}(?![0-9])" for n, codes in FIXED),
    rf"[0-9](?:{GAP}[0-9]){{7,14}}(?![0-9])",
))
# National numbers need separators: 3-3-4 digits (North America), 3-2-2-2 (Spain), pairs or an area code after a zero (Europe).
AMERICAN = r"(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
EUROPEAN = r"[6-9][0-9]{2}(?: [0-9]{2}){3}|0[1-9](?:[ .-][0-9]{2}){4}|(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}(?: ?/ ?|[ -]))[0-9]{3,4}[ -]?[0-9]{3,4}"
PHONE = rf"(?<![0-9+])\+(?:{ABROAD})|(?<![0-9+(]|[0-9][.-])(?:{AMERICAN}|{EUROPEAN})(?![0-9]|[.-][0-9])"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[0-9])"
DATE = r"(?<![0-9-])(?:1[89]|2[01])[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"
# Digits with single separators, up to the next date or phone number: a card number may have other numbers beside it.
DIGIT_RUN = rf"(?<![0-9])[0-9](?:[0-9]|[ -](?!{DATE}|{AMERICAN}(?![0-9]))[0-9]){{12,}}+"
CARD_DIGITS, CARD_GROUPS = (13, 19), 5
# All but mail addresses start with a digit, a plus sign or a bracket, which rules out most places at once.
NUMBERS = f"(?=[0-9+(])(?:{'|'.join((PHONE, ADDRESS, DATE, DIGIT_RUN))})"
PARTS = "array<struct<gap:string,value:string>>"

# The calendar repeats after 400 years of 146,097 = 189 * 773 days.
FIRST_DAY, CALENDAR = "1800-01-01", (189, 773)


def permuted(value: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below ``high * low``: a Feistel network over quotient and remainder."""
    def mixed(half: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), high, low, turn, half), 256)
        return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")

    def turn(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(((a + mixed(b, i)) % high).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + mixed(a, i)) % low).alias("b"))
        )

    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda h: h["a"] * low + h["b"])


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number; valid numbers have a multiple of ten."""
    numbers = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another number of as many digits."""
    size = F.length(digits)
    low = F.rpad(F.lit("1"), F.floor(size / 2).cast("int") + 1, F.lit("0")).cast("long")
    high = F.rpad(F.lit("1"), (size - F.floor(size / 2)).cast("int") + 1, F.lit("0")).cast("long")
    return F.lpad(permuted(digits.cast("long"), high, low, key, kind).cast("string"), size, F.lit("0"))


def _in_layout(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    def at(i: Column) -> Column:
        own = F.substr(value, i, F.lit(1))
        return F.when(own.rlike("[0-9]"), F.substr(digits, F.length(digits_of(F.substr(value, F.lit(1), i))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), at), "")


def kind_of(value: Column) -> Column:
    """The kind of a match, or null if it fails validation (a card number's checksum, a day that does not exist)."""
    size = F.length(digits_of(value))
    return (
        F.when(value.contains("@"), "email")
        .when(value.startswith("+"), "phone")
        .when(value.rlike(f"^{ADDRESS}$"), "address")
        .when(value.rlike(f"^{DATE}$"), F.when(F.try_to_date(value, "yyyy-MM-dd").isNotNull(), F.lit("date")))
        .when(size.between(8, CARD_DIGITS[0] - 1), "phone")
        .when(size.between(*CARD_DIGITS) & (luhn_sum(digits_of(value)) % 10 == 0), "card")
    )


def card_at_start(text: Column) -> Column:
    """The longest valid card number that ``text`` starts with and that ends with a group of digits, or null."""
    least, most = CARD_DIGITS
    sizes = [F.regexp_extract(text, f"^[2-6](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(most, least - 1, -1)]
    return F.get(F.filter(F.array(*sizes), lambda c: (c != "") & (luhn_sum(digits_of(c)) % 10 == 0)), F.lit(0))


def cards_apart(part: Column) -> Column:
    """A run of digits that is no card number as a whole, as parts: the card numbers within it, and what is left.

    Within a run, a card number has up to ``CARD_GROUPS`` groups and starts
    like those of the large issuers; otherwise tables of numbers would have many.
    """
    run = part["value"]

    def split(groups: Column) -> Column:
        starts = F.transform(
            groups,
            lambda g, i: F.struct(F.length(g).alias("size"), card_at_start(F.array_join(F.slice(groups, i + 1, CARD_GROUPS), "")).alias("card")),
        )

        def step(s: Column, group: Column) -> Column:
            hit = group["card"].isNotNull() & (s["at"] >= s["done"])
            found = F.struct(F.substr(run, s["done"] + 1, s["at"] - s["done"]).alias("gap"), group["card"].alias("value"))
            return F.struct(
                (s["at"] + group["size"]).alias("at"),
                F.when(hit, s["at"] + F.length(group["card"])).otherwise(s["done"]).alias("done"),
                F.when(hit, F.concat(s["found"], F.array(found))).otherwise(s["found"]).alias("found"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("done"), F.array().cast(PARTS).alias("found"))
        last = lambda s: F.concat(s["found"], F.array(F.struct(F.substr(run, s["done"] + 1).alias("gap"), F.lit(None).cast("string").alias("value"))))
        return F.aggregate(starts, start, step, last)

    def rescanned(p: Column) -> Column:
        """Phone numbers in what is left; an empty value stands between a gap and what follows."""
        inner = F.transform(pieces(p["gap"], PHONE), lambda q: F.struct(q["gap"].alias("gap"), F.coalesce(q["value"], F.lit("")).alias("value")))
        return F.concat(inner, F.array(F.struct(F.lit("").alias("gap"), F.coalesce(p["value"], F.lit("")).alias("value"))))

    before = F.array(F.struct(part["gap"].alias("gap"), F.lit("").alias("value")))
    return F.concat(before, F.flatten(F.transform(let(F.regexp_extract_all(run, F.lit("[0-9]+[ -]?"), F.lit(0)), split), rescanned)))


def pseudonym(value: Column, kind: Column, key: str) -> Column:
    """What stands for a value; the value itself where ``kind`` is null."""
    def card(digits: Column) -> Column:
        body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    def phone(digits: Column) -> Column:
        # The country code and the digits beside it stay; the last seven name the subscriber.
        keep = F.length(digits) - 7
        return F.concat(F.substr(digits, F.lit(1), keep), _permuted_digits(F.substr(digits, keep + 1, F.lit(7)), key, "phone"))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
    half = F.lit(1 << 16).cast("long")
    address = let(
        permuted(number, half, half, key, "address"),
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)) for s in (24, 16, 8, 0)]),
    )
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    high, low = (F.lit(n).cast("long") for n in CALENDAR)
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day, high, low, key, "date").cast("int")).cast("string")
    email = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16), F.lit("@example.invalid"))
    return (
        F.when(kind == "email", email)
        .when(kind == "phone", let(digits_of(value), lambda d: _in_layout(value, phone(d))))
        .when(kind == "card", let(digits_of(value), lambda d: let(card(d), lambda new: _in_layout(value, new))))
        .when(kind == "address", address)
        .when(kind == "date", date)
        .otherwise(value)
    )


def pseudonymised(docs: DataFrame, key: str = DEFAULT_KEY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, found`` per document: the text with pseudonyms, and ``kind, start, end`` of what they replace.

    Places count code points of the original text, end exclusive.  A null text
    counts as empty.  Rows repeating an id are treated one by one.
    """
    text = text_or_empty(text_col)
    parts = F.when(text.contains("@"), pieces(text, f"{EMAIL}|{NUMBERS}")).otherwise(pieces(text, NUMBERS))
    parts = docs.select(F.col(id_col).alias("id"), parts.cast(PARTS).alias("parts"))
    is_run = lambda p: p["value"].rlike("^[0-9 -]+$") & (F.length(digits_of(p["value"])) >= CARD_DIGITS[0]) & kind_of(p["value"]).isNull()
    apart = F.flatten(F.transform("parts", lambda p: F.when(is_run(p), cards_apart(p)).otherwise(F.array(p))))
    parts = parts.select("id", F.when(F.exists("parts", is_run), apart).otherwise(F.col("parts")).alias("parts"))

    def renamed(part: Column) -> Column:
        new = let(kind_of(part["value"]), lambda kind: pseudonym(part["value"], kind, key))
        return F.concat(part["gap"], F.when(part["value"].isNull(), F.lit("")).otherwise(new))

    spans = F.transform(placed(F.col("parts")), lambda s: F.struct(kind_of(s["value"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return parts.select(
        "id",
        F.array_join(F.transform("parts", renamed), "").alias("text"),
        F.filter(spans, lambda s: s["kind"].isNotNull()).alias("found"),
    )


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data, and how much of each kind they held."""
    found = pseudonymised(documents(spark, data_dir))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, "found", "text")
