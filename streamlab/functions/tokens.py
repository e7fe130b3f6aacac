"""Tokenizers as column expressions.

Both follow the rules of a regex ``split`` that drops trailing empty pieces:
empty pieces between separators and at the start stay, empty pieces at the
end go, the empty string gives one empty token and a string of separators
only gives no token at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters of the ``\s`` class: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_dropping_trailing(text: Column, sep_regex: str) -> Column:
    stripped = F.regexp_replace(text, sep_regex + r"+\z", "")
    only_separators = (stripped == F.lit("")) & (text != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, sep_regex, -1)
    )


def split_at_spaces(text: Column | str) -> Column:
    """Pieces of ``text`` between single space characters.

    ``'a  b  '`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``,
    ``''`` gives ``['']`` and ``'  '`` gives ``[]``.  Tabs stay inside pieces.
    """
    return _split_dropping_trailing(_col(text), " ")


def lower_words(text: Column | str) -> Column:
    """Lower-cased pieces of ``text`` between single spaces (empty pieces kept)."""
    return split_at_spaces(F.lower(_col(text)))


def nonempty(tokens: Column) -> Column:
    """The tokens of an array that are not empty."""
    return F.filter(tokens, lambda t: t != F.lit(""))


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-cased tokens of ``text`` split at each whitespace character."""
    return _split_dropping_trailing(F.lower(_col(text)), WHITESPACE_CLASS)
