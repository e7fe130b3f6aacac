"""SentencePiece encoding and decoding through a table of distinct chunks.

Where no piece has a whitespace marker after another character, a merge never
crosses from one marked word into the next.  A text then splits into chunks (a
run of markers and the characters up to the next run) whose ids are the same
wherever they stand.  Every task segments each distinct chunk once with the
library, keeps its ids and text, and joins them by position.  A model whose
pieces do cross markers is applied to whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.llm.common import documents, text_or_empty

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Distinct chunks a task remembers before it starts its table anew.
TABLE_SIZE = 300_000
# Texts whose ids and decoded text a task holds at once.
PART_ROWS = 500
ENCODED = "id long, ids array<int>, decoded string"


class ChunkTable(dict):
    """Chunk -> its ids (32-bit, as bytes); ``decoded`` has the text they decode to, marker included."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.processor = processor
        self.decoded: dict[str, str] = {}
        self.anchor = processor.encode("a")
        self.anchor_text = processor.decode(self.anchor)

    def __missing__(self, chunk: str) -> bytes:
        # The library puts a marker before every text: it stands for the chunk's own first one.
        ids = self.processor.encode(chunk[1:]) if len(chunk) > 1 else [self.processor.piece_to_id(MARK)]
        # Decoding drops a marker at the start only, so decode behind another piece.
        self.decoded[chunk] = self.processor.decode(self.anchor + ids)[len(self.anchor_text):]
        self[chunk] = found = np.array(ids, np.int32).tobytes()
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids and decoded text of a whole text."""
        if not text:
            return b"", ""
        if len(self) > TABLE_SIZE:
            self.clear()
            self.decoded.clear()
        words = text.replace(MARK, " ").split(" ")
        if "" in words:  # runs of spaces, or one at either end
            chunks = re.findall(" +[^ ]*", " " + " ".join(words))
        else:
            chunks = [" " + w for w in words]
        ids = b"".join(map(self.__getitem__, chunks))
        return ids, "".join(map(self.decoded.__getitem__, chunks))[1:]


def splits_at_markers(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether chunks can be segmented alone: no piece crosses into a marker, and texts are taken as they are."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    plain = processor.normalize(" a  Ａ ") == f"{MARK}{MARK}a{MARK}{MARK}Ａ{MARK}"
    return plain and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids`` (no begin or end ids) and ``decoded`` of every whole text; null counts as empty.

    The model is read where the job is built and travels with the tasks, so
    executors need no copy of the file.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        table = ChunkTable(processor)

        def whole(text: str) -> tuple[bytes, str]:
            ids = processor.encode(text)
            return np.array(ids, np.int32).tobytes(), processor.decode(ids)

        encode = table.encode if splits_at_markers(processor) else whole
        parts = (batch.slice(at, PART_ROWS) for batch in batches for at in range(0, batch.num_rows, PART_ROWS))
        for batch in parts:
            found = [encode(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids for ids, _ in found), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array([t for _, t in found], pa.string())], ["id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long"), text_or_empty(text_col)).mapInArrow(run, ENCODED)


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and round trip for every document; the model defaults to ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_texts(documents(spark, data_dir), model_path).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
