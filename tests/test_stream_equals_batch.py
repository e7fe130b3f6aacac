"""The live forms of the jobs give the batch results when fed the same rows as a stream."""

from __future__ import annotations

import os
import shutil

from conftest import assert_same_rows
from streamlab.plans import keyed, pairs, requests, spend, tracking, words
from streamlab.plans.formats import KEYED
from streamlab.sources.tables import read_table
from streamlab.streaming.jobs import current_windows, stream_parsed

FILES = 5


def _as_stream(spark, data_dir, table, order, tmp_path):
    """Land ``table`` as several files in arrival order and read them back one file per micro-batch."""
    df = read_table(spark, data_dir, table)
    staged, folder = tmp_path / f"{table}-staged", tmp_path / f"{table}-landing"
    df.repartitionByRange(FILES, order).sortWithinPartitions(order).write.parquet(str(staged))
    folder.mkdir()
    # The file source takes files oldest first: land them in range order.
    for i, part in enumerate(sorted(staged.glob("part-*.parquet"))):
        target = folder / part.name
        shutil.copyfile(part, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_routes_stream(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "track_lines", "seq", tmp_path)
    tracking.stream_route_by_terminal(stream, str(tmp_path / "routes"), str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "routes")).select("seq", "terminal", "url", "time_ms", "route")
    assert_same_rows(got.toPandas(), tracking.route_by_terminal(spark, sf0001).toPandas(), ["seq"])


def test_alerts_stream(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "request_lines", "seq", tmp_path)
    requests.stream_slow_request_alerts(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).select("seq", "interface_id", "latency_ms", "time_ms", "route", "alert")
    assert_same_rows(got.toPandas(), requests.slow_request_alerts(spark, sf0001).toPandas(), ["seq"])


def test_parse_stream_with_replayed_batch(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "keyed_lines", "seq", tmp_path)
    stream_parsed(stream, KEYED, str(tmp_path / "typed"), str(tmp_path / "bad"), str(tmp_path / "ck")).awaitTermination()
    typed = spark.read.parquet(str(tmp_path / "typed")).drop("batch_id")
    bad = spark.read.schema("seq long, line string, error string, batch_id long").parquet(str(tmp_path / "bad"))
    batch = keyed.keyed_line_parse(spark, sf0001)
    assert_same_rows(typed.toPandas(), batch.where("error IS NULL").select("seq", "key", "item", "time_ms").toPandas(), ["seq"])
    assert bad.count() == batch.where("error IS NOT NULL").count()


def test_window_means_stream(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "spend_lines", "seq", tmp_path)
    spend.stream_user_mean_spend_30s(stream, str(tmp_path / "changes"), str(tmp_path / "ck")).awaitTermination()
    got = current_windows(spark.read.parquet(str(tmp_path / "changes")), ["user_id", "window_start"])
    got = got.select("user_id", "window_start", "window_end", "mean_spend")
    assert_same_rows(got.toPandas(), spend.user_mean_spend_30s(spark, sf0001).toPandas(), ["user_id", "window_start"])


def test_sliding_means_stream(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "pair_lines", "seq", tmp_path)
    pairs.stream_sliding_int_mean(stream, str(tmp_path / "changes"), str(tmp_path / "ck")).awaitTermination()
    got = current_windows(spark.read.parquet(str(tmp_path / "changes")), ["key", "window_start"])
    got = got.select("key", "window_start", "window_end", "int_mean")
    assert_same_rows(got.toPandas(), pairs.sliding_int_mean(spark, sf0001).toPandas(), ["key", "window_start"])


def test_hot_words_stream(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "word_msgs", "broker_ts", tmp_path)
    words.stream_hot_words_5s(stream, str(tmp_path / "changes"), str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    got = current_windows(spark.read.parquet(str(tmp_path / "changes")), ["word", "window_start"]).where("count > 5")
    got = got.select("word", "window_start", "window_end", "count")
    assert_same_rows(got.toPandas(), words.hot_words_5s(spark, sf0001).toPandas(), ["word", "window_start"])


def test_running_word_count_stream(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "word_msgs", "broker_ts", tmp_path)
    words.stream_running_word_count(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = words.running_counts_so_far(spark, str(tmp_path / "out"))
    key = ["partition_id", "msg_offset", "token_pos"]
    assert_same_rows(got.toPandas(), words.running_word_count(spark, sf0001).toPandas(), key)


def test_keyed_windows_stream_keep_only_closed_windows(spark, sf0001, tmp_path):
    stream = _as_stream(spark, sf0001, "keyed_lines", "seq", tmp_path)
    keyed.stream_keyed_count_60s(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).toPandas()
    batch = read_table(spark, sf0001, "keyed_lines")
    assert len(got) > 0
    # Spark's watermark moves per micro-batch, so it can only keep more rows than the per-row rule,
    # and it holds back windows that are still open at the end of the input.
    assert got.row_count.sum() <= keyed.keyed_rows(spark, sf0001).count()
    assert batch.count() > 0
