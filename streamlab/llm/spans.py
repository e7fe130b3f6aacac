"""Places of pattern matches in whole texts, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 100
SPANS = "array<struct<start:int,end:int,value:string>>"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, for use inside higher-order functions."""
    return F.element_at(F.transform(F.array(value), then), 1)


def pieces(text: Column, pattern: str) -> Column:
    """The text as ``gap, value`` pairs: what precedes a match, and the match (null after the last one).

    The pattern must not match the empty string.
    """
    return F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )


def placed(parts: Column) -> Column:
    """``start, end, value`` of every match in :func:`pieces`, in code points, end exclusive.

    Appending to an array copies it, so matches are placed in blocks, which
    are then moved to where they begin: the time grows with their number.
    """
    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        return let(
            F.struct(start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value")),
            lambda span: F.struct(span["end"].alias("at"), F.concat(state["found"], F.array(span)).alias("found")),
        )

    def block(matches: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
        return F.aggregate(matches, start, step)

    def begins(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(
            blocks, start, lambda s, b: F.struct((s["at"] + b["at"]).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")), lambda s: s["all"]
        )

    def moved(blocks: Column) -> Column:
        def shifted(b: Column, by: Column) -> Column:
            return F.transform(b["found"], lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value")))

        return F.flatten(F.zip_with(blocks, begins(blocks), shifted))

    def in_blocks(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(BLOCK))
        return let(F.transform(firsts, lambda k: block(F.slice(matches, k, BLOCK))), moved)

    def chosen(matches: Column) -> Column:
        return F.when(F.size(matches) <= BLOCK, block(matches)["found"]).otherwise(in_blocks(matches))

    return let(F.filter(parts, lambda p: p["value"].isNotNull()), chosen)
