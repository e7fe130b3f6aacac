"""Lines and byte offsets of files that grow by appended chunks.

A file is the UTF-8 bytes of its chunks in chunk order.  This module turns a
table of chunks into the complete lines of every file with their byte
offsets, and into the offset up to which each file holds complete lines; it
is the batch counterpart of the streaming tail source in
:mod:`streamlab.sources.tail`.

Everything is a DataFrame job: the byte offset of a piece of text is a
running sum of byte lengths per file, and the line it belongs to is a running
count of newlines per file; both come from one two-level scan of
:mod:`streamlab.operators.scans`, so one very large file is still spread over
many tasks.  Only the pieces of a single line are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlab.operators.scans import CHUNK, running_totals, with_chunks


def line_segments(chunks: DataFrame, file_col: str = "file_index", order_col: str = "chunk_id", text_col: str = "chunk") -> DataFrame:
    """Pieces of chunks between newlines, placed in their file.

    Columns: ``seg_start`` (the piece's byte offset in its file), ``text``,
    ``ends_line`` (the piece is followed by a newline) and ``line_no`` (the
    number of newlines before the piece in its file, so all pieces of a line
    share it).  Both numbers are running sums per file in chunk and piece
    order, computed in one two-level scan.
    """
    chunked = with_chunks(chunks, order_col)
    split = F.split(F.col(text_col), "\n", -1)
    pieces = chunked.select(
        file_col, order_col, CHUNK,
        F.posexplode(split).alias("pos", "text"),
        (F.size(split) - 1).alias("_newlines"),
    )
    pieces = pieces.withColumn("ends_line", F.col("pos") < F.col("_newlines"))
    # The empty piece after a chunk's final newline holds no bytes.
    pieces = pieces.where(F.col("ends_line") | (F.col("text") != F.lit("")))
    nbytes = F.octet_length("text").cast("bigint") + F.col("ends_line").cast("bigint")
    pieces = pieces.withColumn("_nbytes", nbytes)
    summed = running_totals(
        pieces, [file_col], [order_col, "pos"],
        {"_end": F.col("_nbytes"), "_closed": F.col("ends_line").cast("bigint")},
    )
    return summed.select(
        file_col, order_col, "pos",
        (F.col("_end") - F.col("_nbytes")).alias("seg_start"),
        "text", "ends_line",
        (F.col("_closed") - F.col("ends_line").cast("bigint")).alias("line_no"),
    )


def complete_lines(chunks: DataFrame, file_col: str = "file_index", order_col: str = "chunk_id", text_col: str = "chunk") -> DataFrame:
    """Every complete line: ``file_index, byte_offset, line``.

    ``line`` has neither its newline nor a carriage return right before it.
    Text after a file's last newline is not a line yet.  Only the pieces of
    one line are gathered together.
    """
    segs = line_segments(chunks, file_col, order_col, text_col)
    # Text after a file's last newline may grow without bound: drop it before gathering lines.
    closed = segs.groupBy(file_col).agg(F.sum(F.col("ends_line").cast("bigint")).alias("_lines"))
    segs = segs.join(closed, file_col).where(F.col("line_no") < F.col("_lines"))
    lines = segs.groupBy(file_col, "line_no").agg(
        F.min("seg_start").alias("byte_offset"),
        F.max(F.col("ends_line").cast("int")).alias("_complete"),
        F.array_sort(F.collect_list(F.struct("seg_start", "text"))).alias("_parts"),
    )
    text = F.array_join(F.transform("_parts", lambda p: p["text"]), "")
    return lines.where(F.col("_complete") == 1).select(
        F.col(file_col).cast("int").alias(file_col),
        F.col("byte_offset").cast("bigint"),
        F.regexp_replace(text, "\r\\z", "").alias("line"),
    )


def committed_offsets(chunks: DataFrame, file_col: str = "file_index", order_col: str = "chunk_id", text_col: str = "chunk") -> DataFrame:
    """Per file: ``committed_offset`` (bytes up to its last newline) and ``pending_bytes`` after it.

    The pending bytes are those after the last newline of the last chunk
    holding one, plus every later chunk; no line needs to be assembled.  The
    per-file table of last newline chunks has one row per file.
    """
    sized = chunks.select(
        file_col, order_col,
        F.octet_length(text_col).cast("bigint").alias("_bytes"),
        F.when(F.instr(text_col, "\n") > 0, F.octet_length(F.substring_index(text_col, "\n", -1))).cast("bigint").alias("_tail"),
    )
    last = sized.where(F.col("_tail").isNotNull()).groupBy(file_col).agg(
        F.max_by("_tail", order_col).alias("_last_tail"), F.max(order_col).alias("_last_chunk")
    )
    joined = sized.join(last, file_col, "left")
    after_last = F.when(F.col("_last_chunk").isNull() | (F.col(order_col) > F.col("_last_chunk")), F.col("_bytes")).otherwise(F.lit(0))
    per_file = joined.groupBy(file_col).agg(
        F.sum("_bytes").alias("_size"),
        (F.sum(after_last) + F.coalesce(F.max("_last_tail"), F.lit(0))).alias("_pending"),
    )
    return per_file.select(
        F.col(file_col).cast("int").alias(file_col),
        (F.col("_size") - F.col("_pending")).cast("bigint").alias("committed_offset"),
        F.col("_pending").cast("bigint").alias("pending_bytes"),
    )
