"""Typed ingestion of delimited lines, with a reason for every rejected line.

A :class:`LineFormat` lists the fields of a record by position and type.  The
checks run in field order; the first failing one names the error, so each
line gets exactly one outcome.  Parsing is built-in expressions in narrow
steps (a split, then a one-row generator of typed fields): it adds no shuffle
and works on batch and streaming input alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlab.functions import fields as fx

# Field kinds and the expression that turns text into each.
_KINDS = {
    "text": None,
    "int": fx.as_int,
    "long": fx.as_long,
    "double": fx.as_double,
    "float": fx.as_float,
}


@dataclass(frozen=True)
class Field:
    """One positional field of a delimited line."""

    name: str
    index: int
    kind: str = "text"

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown field kind {self.kind!r}")


@dataclass(frozen=True)
class LineFormat:
    """How to read a line into typed fields.

    ``min_fields`` lines shorter than this fail with error ``'fields'``.
    ``trim`` is ``"none"`` (text kept as written, numbers may be padded by
    spaces or tabs) or ``"control"`` (every field loses U+0000..U+0020 at
    both ends before it is checked).
    """

    fields: tuple[Field, ...]
    min_fields: int
    sep: str = ","
    trim: str = "none"

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def _typed_fields(parts: Column, fmt: LineFormat) -> list[tuple[Field, Column]]:
    out = []
    for f in fmt.fields:
        raw = fx.field(parts, f.index)
        if fmt.trim == "control":
            raw = fx.trim_control(raw)
        conv = _KINDS[f.kind]
        value = raw if conv is None else conv(raw, padded=fmt.trim == "none")
        out.append((f, value))
    return out


def parse_lines(df: DataFrame, fmt: LineFormat, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Every input row with its typed fields and ``error``.

    ``error`` is null for a valid line, ``'fields'`` for a short line, or the
    name of the first field that does not hold its type.  Typed fields are
    null on invalid rows.  Columns in ``keep`` are carried through.

    The line is split once, and the typed fields come out of a one-row
    ``inline`` generator.  Catalyst can neither copy a generator's output
    expressions into later projections nor push a filter on them below it,
    so every regular expression runs once per field and row, however often
    later steps (filters, window bounds) refer to the field.
    """
    # Fields after the last one used never matter, so the split stops there.
    limit = max([f.index for f in fmt.fields] + [fmt.min_fields - 1]) + 2
    parts = fx.split_fields(F.col(line_col), fmt.sep, limit)
    split = df.select(*[F.col(k) for k in keep], F.col(line_col).alias("_line"), parts.alias("_parts"))
    typed = _typed_fields(F.col("_parts"), fmt)
    record = F.struct(*[value.alias(f.name) for f, value in typed], F.size("_parts").alias("_n"))
    staged = split.select(*[F.col(k) for k in keep], "_line", F.inline(F.array(record)))
    error = F.when(F.col("_n") < fmt.min_fields, F.lit("fields"))
    for f in fmt.fields:
        if f.kind != "text":
            error = error.when(F.col(f.name).isNull(), F.lit(f.name))
    checked = staged.withColumn("error", error)
    valid = F.col("error").isNull()
    return checked.select(
        *[F.col(k) for k in keep],
        *[F.when(valid, F.col(f.name)).alias(f.name) for f in fmt.fields],
        F.col("error"),
        F.col("_line").alias(line_col),
    )


def valid_records(df: DataFrame, fmt: LineFormat, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Only the lines that pass every check, as typed rows (no ``error`` or line column)."""
    parsed = parse_lines(df, fmt, line_col, keep)
    return parsed.where(F.col("error").isNull()).select(*keep, *fmt.names)


def rejected_records(df: DataFrame, fmt: LineFormat, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The quarantine: lines that fail a check, with the raw line and the error."""
    parsed = parse_lines(df, fmt, line_col, keep)
    return parsed.where(F.col("error").isNotNull()).select(*keep, line_col, "error")


def write_parsed(
    parsed: DataFrame,
    typed_path: str,
    quarantine_path: str,
    names: list[str],
    keep: tuple[str, ...] = ("seq",),
    line_col: str = "line",
    mode: str = "errorifexists",
) -> None:
    """Write valid rows to a typed table and invalid rows, with line and error, to a quarantine table.

    The parsed frame is persisted once so the input is read a single time for
    both outputs.  By default both tables must not exist yet; ``mode="append"``
    adds to them.
    """
    parsed = parsed.persist()
    try:
        parsed.where(F.col("error").isNull()).select(*keep, *names).write.mode(mode).parquet(typed_path)
        parsed.where(F.col("error").isNotNull()).select(*keep, line_col, "error").write.mode(mode).parquet(quarantine_path)
    finally:
        parsed.unpersist()
