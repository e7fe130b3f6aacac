"""Live per-row watermark jobs equal their batch forms, also across restarts."""

from __future__ import annotations

import os
import shutil

from conftest import assert_same_rows
from streamlab.operators.windows import with_window
from streamlab.plans import keyed, spend
from streamlab.sources.tables import read_table
from streamlab.streaming import ordered
from streamlab.streaming.ordered import emitted_windows, windows_so_far


def _land(spark, data_dir, table, tmp_path, files=6):
    df = read_table(spark, data_dir, table)
    staged = tmp_path / f"{table}-staged"
    df.repartitionByRange(files, "seq").sortWithinPartitions("seq").write.parquet(str(staged))
    parts = sorted(staged.glob("part-*.parquet"))
    return df.schema, parts


def _drop(parts, folder, start, stop):
    folder.mkdir(exist_ok=True)
    for i, part in enumerate(parts[start:stop], start=start):
        target = folder / part.name
        shutil.copyfile(part, target)
        # The file source takes files oldest first: land them in arrival order.
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_spend_windows_stream_with_restart(spark, sf0001, tmp_path):
    schema, parts = _land(spark, sf0001, "spend_lines", tmp_path)
    landing, out, ck = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ck")
    for start, stop in [(0, 2), (2, 3), (3, len(parts))]:
        _drop(parts, landing, start, stop)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
        spend.stream_user_spend_10s_exact(stream, out, ck).awaitTermination()
    assert_same_rows(windows_so_far(spark, out).toPandas(), spend.user_spend_10s(spark, sf0001).toPandas(), ["user_id", "window_start"])
    assert_same_rows(spend.late_spend_rows_so_far(spark, out).toPandas(), spend.late_spend_rows(spark, sf0001).toPandas(), ["seq"])


def test_keyed_streams(spark, sf0001, tmp_path):
    schema, parts = _land(spark, sf0001, "keyed_lines", tmp_path)
    landing = tmp_path / "landing"
    _drop(parts, landing, 0, len(parts))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
    keyed.stream_keyed_count_60s_exact(stream, str(tmp_path / "c"), str(tmp_path / "ck1")).awaitTermination()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
    keyed.stream_ascending_sum_3min_exact(stream, str(tmp_path / "s"), str(tmp_path / "ck2")).awaitTermination()
    assert_same_rows(windows_so_far(spark, str(tmp_path / "c")).toPandas(), keyed.keyed_count_60s(spark, sf0001).toPandas(), ["key", "window_start"])
    assert_same_rows(windows_so_far(spark, str(tmp_path / "s")).toPandas(), keyed.ascending_sum_3min(spark, sf0001).toPandas(), ["key", "window_start"])


def test_watermark_stamps_stream(spark, sf0001, tmp_path):
    schema, parts = _land(spark, sf0001, "keyed_lines", tmp_path)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for start, stop in [(0, 3), (3, len(parts))]:
        _drop(parts, landing, start, stop)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
        keyed.stream_watermark_3s_stamp(stream, out, str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(f"{out}/rows").drop("batch_id")
    assert_same_rows(got.toPandas(), keyed.watermark_3s_stamp(spark, sf0001).toPandas(), ["seq"])


SPEND = "seq long, arrival_ts timestamp, line string"


def _batches(spark, folder, groups):
    """Files of made-up purchases ``(user, spend, time)``, taken one per micro-batch."""
    seq = 0
    for i, group in enumerate(groups):
        rows = [(seq + k, None, f"{user},{spent},{time}") for k, (user, spent, time) in enumerate(group)]
        seq += len(rows)
        spark.createDataFrame(rows, SPEND).coalesce(1).write.parquet(str(folder / f"g{i}"))
        for part in (folder / f"g{i}").glob("part-*"):
            os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
    return spark.readStream.schema(SPEND).option("maxFilesPerTrigger", 1).parquet(f"{folder}/g*")


def test_each_window_is_emitted_once_and_leaves_the_state(spark, tmp_path):
    groups = [
        [(1, 5, 1_000), (1, 1, 11_000), (2, 2, 12_100)],  # the watermark is 10,100: the first window is over
        [(1, 7, 2_000), (1, 3, 13_000)],  # late for the first window
        [(3, 1, 40_000)],
        [(3, 1, 41_000)],
    ]
    out = str(tmp_path / "out")
    spend.stream_user_spend_10s_exact(_batches(spark, tmp_path, groups), out, str(tmp_path / "ck")).awaitTermination()
    closed = spark.read.parquet(f"{out}/closed").selectExpr("batch_id", "user_id", "unix_millis(window_start) AS start", "spend")
    assert sorted(map(tuple, closed.collect())) == [(0, 1, 0, 5.0), (2, 1, 10_000, 4.0), (2, 2, 10_000, 2.0)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/open/batch_id=3").select("user_id", "spend").collect()] == [(3, 2.0)]
    assert len(list((tmp_path / "out" / "open").glob("batch_id=*"))) == 2
    assert emitted_windows(spark, out).count() == 3 and windows_so_far(spark, out).count() == 4


def test_smallest_and_largest_times(spark, tmp_path):
    least, most = -(2**63), 2**63 - 1
    groups = [[(1, 1, least)], [(1, 2, least), (1, 3, 5_000)], [(1, 4, most), (1, 5, 5_500)], [(1, 6, 6_000)]]
    stream = _batches(spark, tmp_path, groups)
    spend.stream_user_spend_10s_exact(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    lines = spark.read.schema(SPEND).parquet(f"{tmp_path}/g*")
    lines.write.parquet(str(tmp_path / "t" / "spend_lines.parquet"))
    batch = spend.user_spend_10s(spark, str(tmp_path / "t"))
    assert [r.spend for r in batch.collect()] == [3.0]
    assert_same_rows(windows_so_far(spark, str(tmp_path / "out")).toPandas(), batch.toPandas())


def test_each_line_is_read_once(spark, tmp_path):
    groups = [[(u, 1, 1_000 * u) for u in range(50)], [(u, 1, 40_000 + u) for u in range(30)]]
    query = spend.stream_user_spend_10s_exact(_batches(spark, tmp_path, groups), str(tmp_path / "out"), str(tmp_path / "ck"))
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 80


def test_window_bounds_take_no_room_in_the_cache(spark, tmp_path, monkeypatch):
    kept = []

    def watched(df, *args):
        kept.append(df.storageLevel.useMemory)
        return with_window(df, *args)

    monkeypatch.setattr(ordered, "with_window", watched)
    stream = _batches(spark, tmp_path, [[(1, 5, 1_000), (1, 1, 30_000), (1, 1, 2_000)]])
    spend.stream_user_spend_10s_exact(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert kept == [True]
    assert windows_so_far(spark, str(tmp_path / "out")).count() == 2


def test_bad_and_repeated_lines(spark, tmp_path):
    groups = [[("x", 1, 90_000), (1, "", 1)], [(1, 5, 1_000), (1, 5, 1_000), ("", 1, 2)], [(2, 1, 30_000), (1, 5, 1_000), (1, 5, 1_000)]]
    out = str(tmp_path / "out")
    spend.stream_user_spend_10s_exact(_batches(spark, tmp_path, groups), out, str(tmp_path / "ck")).awaitTermination()
    assert sorted((r.user_id, r.spend, r.last_time_ms) for r in windows_so_far(spark, out).collect()) == [(1, 10.0, 1_000), (2, 1.0, 30_000)]
    late = spend.late_spend_rows_so_far(spark, out).select("seq", "watermark_ms").collect()
    assert sorted(map(tuple, late)) == [(6, 28_000), (7, 28_000)]
