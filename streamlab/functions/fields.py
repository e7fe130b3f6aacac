"""Column expressions that turn a delimited text line into typed fields.

Every helper here returns a ``Column`` built from Spark built-ins, so the
parsing of a line stays inside whole-stage code generation and never enters
Python.  The rules follow plain ``String.split`` semantics of delimited
records without quoting: every separator splits, empty pieces count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional spaces or tabs around a number.
_PAD = r"[ \t]*"
# A whole-number literal with an optional sign.
INTEGER_PATTERN = r"[+-]?[0-9]+"
# A decimal literal with optional sign, fraction and exponent ("1", "-2.5", ".5", "1e3").
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",", limit: int = -1) -> Column:
    """Pieces of ``line`` between separators, trailing empty pieces included.

    With ``limit`` the line is split at its first ``limit - 1`` separators
    only and the rest stays in the last piece: the earlier pieces are the same
    as in a full split, and a line has fewer than ``n <= limit`` pieces
    exactly when the full split has.
    """
    return F.split(_col(line), _regex_literal(sep), limit)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def field(parts: Column, index: int) -> Column:
    """Piece ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(parts, index)


def trim_pad(c: Column) -> Column:
    """Remove spaces and tabs from both ends."""
    return F.btrim(c, F.lit(" \t"))


# Characters U+0000 to U+0020: what a plain ``String.trim`` removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def trim_control(c: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends.

    ``F.trim`` only strips the space character, so tabs and other control
    characters would survive it.
    """
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def _full_match(c: Column, pattern: str, padded: bool) -> Column:
    pad = _PAD if padded else ""
    return c.rlike("^" + pad + pattern + pad + r"\z")


def as_int(c: Column, padded: bool = True) -> Column:
    """The text as a 32-bit integer, or null when it is not one (``'4.5'`` and overflow give null)."""
    return F.when(_full_match(c, INTEGER_PATTERN, padded), trim_pad(c).try_cast("int"))


def as_long(c: Column, padded: bool = True) -> Column:
    """The text as a 64-bit integer, or null when it is not one."""
    return F.when(_full_match(c, INTEGER_PATTERN, padded), trim_pad(c).try_cast("bigint"))


def as_double(c: Column, padded: bool = True) -> Column:
    """The text as a double when it is a decimal literal, else null (``'N/A'`` or ``'3ms'`` give null)."""
    return F.when(_full_match(c, DECIMAL_PATTERN, padded), trim_pad(c).try_cast("double"))


def as_float(c: Column, padded: bool = True) -> Column:
    """The text as a 32-bit float when it is a decimal literal, else null."""
    return F.when(_full_match(c, DECIMAL_PATTERN, padded), trim_pad(c).try_cast("float"))


def text_before(line: Column | str, sep: str = ",") -> Column:
    """The text before the first ``sep``, or the whole text when there is none."""
    return F.substring_index(_col(line), sep, 1)
