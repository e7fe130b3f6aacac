"""Landing-folder and topic ingestion continue after restarts without loss or repeats."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from streamlab.plans import ingest


def test_line_ingest_resumes(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Lines made up for the test, including an empty line and a repeated one.
    batches = [["1,2.5,1000", "", "1,2.5,1000"], ["x"], ["2,3,2000", "3,4,3000"]]
    expected = []
    for i, lines in enumerate(batches):
        (landing / f"{i}.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
        expected += lines
        df = ingest.resumable_line_ingest(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "ck"))
        assert sorted(r.line for r in df.collect()) == sorted(expected)
    # A restart with nothing new adds nothing.
    df = ingest.resumable_line_ingest(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "ck"))
    assert df.count() == len(expected)


def test_topic_ingest_and_relay(spark, tmp_path):
    topic = tmp_path / "topic"
    rows = [(b"k", b"Hello  World", "t", 0, 0, 0), (None, None, "t", 0, 1, 0), (None, b"", "t", 1, 0, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, ts long")
    df = df.withColumn("timestamp", F.timestamp_seconds("ts")).withColumn("timestampType", F.lit(0)).drop("ts")
    df.write.parquet(str(tmp_path / "staged"))
    topic.mkdir()
    for f in (tmp_path / "staged").glob("part-*.parquet"):
        shutil.copy(f, topic / f.name)
    table = ingest.topic_to_table_ingest(spark, str(topic), str(tmp_path / "t"), str(tmp_path / "ck"))
    got = sorted((r.partition_id, r.msg_offset, r.msg_key, r.value) for r in table.collect())
    assert got == [(0, 0, "k", "Hello  World"), (0, 1, None, None), (1, 0, None, "")]
    relayed = ingest.topic_relay(spark, str(topic), str(tmp_path / "out"), str(tmp_path / "ck2"))
    assert sorted(r.value for r in relayed.collect()) == ["", "Hello  World"]


def test_batch_writer_replays_a_failed_batch_once(spark, tmp_path):
    from streamlab.streaming.batches import write_batch

    src = tmp_path / "src"
    spark.createDataFrame([(i, f"line {i}") for i in range(10)], "seq long, line string").repartition(2).write.parquet(str(src))
    failed = {"done": False}

    def flaky(batch, batch_id):
        write_batch(batch.where("seq % 2 = 0"), str(tmp_path / "even"), batch_id)
        if not failed["done"]:
            failed["done"] = True
            raise RuntimeError("stopped between two outputs")
        write_batch(batch.where("seq % 2 = 1"), str(tmp_path / "odd"), batch_id)

    def run():
        stream = spark.readStream.schema("seq long, line string").parquet(str(src))
        q = stream.writeStream.foreachBatch(flaky).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
        try:
            q.awaitTermination()
        except Exception:
            pass
        return q

    first = run()
    assert first.exception() is not None
    run()
    even = sorted(r.seq for r in spark.read.parquet(str(tmp_path / "even")).collect())
    odd = sorted(r.seq for r in spark.read.parquet(str(tmp_path / "odd")).collect())
    assert even == [0, 2, 4, 6, 8] and odd == [1, 3, 5, 7, 9]
