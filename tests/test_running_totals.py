"""Running totals of a stream with one key in most rows, with a batch that failed half-way. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamlab.streaming import running


def _land(spark, folder, rows):
    spark.createDataFrame(rows, "seq long, word string, n long").write.mode("append").parquet(folder)


def test_hot_key_over_restarts_and_a_failed_batch(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    rows = [(i, "hot" if rng.random() < 0.9 else rng.choice(["a", "b", None]), rng.choice([1, 2, None])) for i in range(600)]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema("seq long, word string, n long").parquet(landing)
        running.stream_running_totals(stream, out, ck, "word", ["seq"], F.col("n"), "total").awaitTermination()

    _land(spark, landing, rows[:200])
    run()
    _land(spark, landing, rows[200:450])
    whole = running.KeyedTable.__call__
    monkeypatch.setattr(running.KeyedTable, "__call__", lambda *_: (_ for _ in ()).throw(OSError("stopped after the rows, before the totals")))
    with pytest.raises(Exception, match="stopped after the rows"):
        run()
    monkeypatch.setattr(running.KeyedTable, "__call__", whole)
    run()
    _land(spark, landing, rows[450:])
    run()

    totals, want = {}, {}
    for seq, word, n in rows:
        totals[word] = totals.get(word, 0) + (n or 0)
        want[seq] = totals[word]
    got = running.running_rows(spark, out).collect()
    assert len(got) == len(rows)
    assert {r.seq: r.total for r in got if r.word is not None} == {seq: want[seq] for seq, word, _ in rows if word is not None}


def test_hot_key_is_spread_over_ranges(spark, tmp_path):
    """No range of the order holds more than a small part of a key that has every row."""
    from streamlab.operators.scans import CHUNK, with_chunks

    rows = spark.range(4000).selectExpr("id AS seq", "'hot' AS word")
    sizes = [r["count"] for r in with_chunks(rows, "seq").groupBy("word", CHUNK).count().collect()]
    assert len(sizes) >= 16 and max(sizes) < 4000 / 8
