"""What the corpus operators share: reading documents, cutting lineage, word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.session import state_root
from streamlab.sources.tables import read_table

# A word is a maximal run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation."""
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def text_or_empty(col: str = "text") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def utf8(col: str = "text") -> Column:
    """The text as UTF-8 bytes (null counts as empty): Python tasks then need no decoding."""
    return text_or_empty(col).cast("binary")
