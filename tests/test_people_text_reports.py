"""Profile, sentence and report jobs."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from conftest import assert_matches_sql
from streamlab.plans import people, reports, sentences
from streamlab.sources.tables import read_table


@pytest.mark.parametrize("name", ["person_line_parse", "person_sql_upsert", "names_with_count"])
def test_people_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(people, name)(spark, sf001), getattr(people, name.upper() + "_SQL"), sf001, ["person_lines"])


def test_hash_values_use_shortest_float_text(spark):
    # Profile lines made up for the test, with seq as arrival order.
    rows = [(1, "Ines,41,woman,165.5"), (2, "周舟,33,man,171.0"), (3, "Ines,42,woman,165.5"), (4, "Ines,43,woman,166"), (5, "Ines,x,woman,170")]
    lines = spark.createDataFrame(rows, "seq long, line string")
    table = people.hash_entries(people.person_table(lines), "name", people.PERSON_VALUES)
    got = {r.field: r.value for r in table.collect()}
    assert got == {"Ines": "43:woman:166.0", "周舟": "33:man:171.0"}


def test_names_report_rows_processed(spark, sf0001, caplog):
    with caplog.at_level("INFO", logger=people.__name__):
        names = people.names_with_count(spark, sf0001)
    lines = read_table(spark, sf0001, "person_lines").count()
    assert names.count() == lines and f"{lines} profile lines processed" in caplog.text


def test_sentence_tokens_match_sql(spark, sf001):
    assert_matches_sql(sentences.sentence_tokens(spark, sf001), sentences.SENTENCE_TOKENS_SQL, sf001, ["sentences"], ["doc_id"])


def _murmur3(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 (x86, 32 bits) as a signed number, from its published definition."""
    def rotate(x, r):
        return (x << r | x >> (32 - r)) & 0xFFFFFFFF

    def mixed(block):
        return rotate(int.from_bytes(block, "little") * 0xCC9E2D51 & 0xFFFFFFFF, 15) * 0x1B873593 & 0xFFFFFFFF

    h, whole = seed, len(data) // 4 * 4
    for i in range(0, whole, 4):
        h = (rotate(h ^ mixed(data[i : i + 4]), 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= mixed(data[whole:]) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        h = (h ^ h >> shift) * factor & 0xFFFFFFFF
    return h - (h >> 31 << 32)


def test_hashed_features_equal_their_definition(spark):
    # Sentences made up for the test; "lamp" is in all of them, so its bucket weighs 0.
    texts = ["The lamp by the door flickers", "Nobody paid for a lamp", "lamp"]
    docs = spark.createDataFrame([(i, 0.0, t) for i, t in enumerate(texts)], "doc_id long, label double, sentence string")
    from streamlab.operators import text

    tokens = text.tokenize(docs).select("doc_id", "tokens")
    counts = [Counter(_murmur3(w.encode()) % text.NUM_BUCKETS for w in t.lower().split()) for t in texts]
    got = text.hashed_term_counts(tokens).collect()
    assert {(r.doc_id, r.bucket): r.tf for r in got} == {(i, b): n for i, c in enumerate(counts) for b, n in c.items()}
    model = text.fit_idf(tokens)
    idf = {r.bucket: r.idf for r in text.idf_table(spark, model).collect()}
    for b in range(text.NUM_BUCKETS):
        assert abs(idf[b] - math.log(4 / (1 + sum(b in c for c in counts)))) < 1e-12
    weights = {(r.doc_id, r.bucket): r.w for r in text.vector_rows(text.tfidf_vectors(tokens, model), ["doc_id"], "tfidf", "w").collect()}
    assert set(weights) == {(i, b) for i, c in enumerate(counts) for b in c}
    assert weights[2, _murmur3(b"lamp") % text.NUM_BUCKETS] == 0.0


def test_tfidf_is_tf_times_idf(spark, sf0001):
    tf = sentences.hashed_term_counts(spark, sf0001).toPandas()
    idf = sentences.idf_weights(spark, sf0001).toPandas()
    w = sentences.tfidf_features(spark, sf0001).toPandas()
    merged = w.merge(tf, on=["doc_id", "bucket"]).merge(idf, on="bucket")
    assert len(merged) == len(w) == len(tf)
    assert ((merged.weight - merged.tf * merged.idf).abs() < 1e-9).all()
    assert sorted(idf.bucket) == list(range(20))


def test_classifier_learns_labels(spark, sf001):
    pred = sentences.tfidf_label_classifier(spark, sf001).toPandas()
    labels = read_table(spark, sf001, "sentences").toPandas()
    merged = pred.merge(labels, on="doc_id")
    assert len(pred) == labels.sentence.notna().sum()
    assert ((merged.prediction == 1.0) == (merged.probability > 0.5)).all()
    train = merged[merged.label.notna()]
    assert (train.prediction == train.label).mean() >= 0.75
    same = merged.groupby("sentence").prediction.nunique()
    assert (same == 1).all()


def test_reject_report_matches_sql(spark, sf001):
    tables = ["spend_lines", "request_lines", "track_lines", "person_lines", "pair_lines", "keyed_lines"]
    assert_matches_sql(reports.line_reject_report(spark, sf001), reports.line_reject_report_sql(), sf001, tables, ["table_name", "outcome"])


def test_saved_weights_and_model_score_new_documents(spark, sf0001, tmp_path):
    idf_path, model_path = str(tmp_path / "idf"), str(tmp_path / "model")
    sentences.save_idf(spark, sf0001, idf_path)
    pred = sentences.tfidf_label_classifier(spark, sf0001, model_path)
    docs = read_table(spark, sf0001, "sentences")
    # Weighting the same documents with the saved weights gives the fitted rows again.
    again = sentences.weight_documents(docs, idf_path).toPandas().sort_values(["doc_id", "bucket"]).reset_index(drop=True)
    fitted = sentences.tfidf_features(spark, sf0001).toPandas().sort_values(["doc_id", "bucket"]).reset_index(drop=True)
    assert (again.doc_id == fitted.doc_id).all() and ((again.weight - fitted.weight).abs() < 1e-12).all()
    scored = sentences.score_sentences(docs, model_path).toPandas().set_index("doc_id")
    first = pred.toPandas().set_index("doc_id")
    assert (scored.loc[first.index].prediction == first.prediction).all()
