"""Encoding against the library itself, and fingerprints against exact shingle sets, on texts made up for these tests."""

from __future__ import annotations

import os

import pytest

from streamlab.llm import fingerprints, pieces

TEXTS = ["Hello  world ", " a", "", None, "é\n\tü 漢字 🙂", "▁x ▁", "word " * 3000, "a", "a"]


def test_encoding_equals_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in pieces.encode_texts(docs, path).collect():
        ids = processor.encode(TEXTS[r.id] or "")
        assert (r.ids, r.decoded) == (ids, processor.decode(ids)), TEXTS[r.id]


def test_each_text_is_edited_with_its_successor(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, after = text or "", TEXTS[i - 1] or ""
        edited = own[: len(own) - len(own) // 2] + after[: len(own) // 2]
        assert got[i].n_chars == len(own)
        assert got[i].fingerprint == fingerprints.pack(fingerprints.sketch(own))
        assert got[i].edited_fingerprint == fingerprints.pack(fingerprints.sketch(edited))
    assert got[8].near_next == 1.0
