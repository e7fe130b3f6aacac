"""Streaming forms: watermarks, windows and generated vectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamlab.operators.aggregates import integer_mean_aggregate, mean_aggregate
from streamlab.plans.formats import SPEND
from streamlab.sources.generated import gaussian_vectors
from streamlab.sources.text import sequence_scan
from streamlab.streaming import windows


def test_stream_watermark_keeps_rows_of_the_closing_batch(spark, tmp_path):
    # Timed spend lines made up for the test, one file (one micro-batch) per line.
    lines = ["1,10.0,1000", "1,20.0,9000", "1,1.0,11000", "1,5.0,3000", "1,2.0,12000", "1,100.0,4000", "1,1000.0,5000", "1,7.0,22000"]
    src = tmp_path / "lines"
    src.mkdir()
    for seq, line in enumerate(lines):
        spark.createDataFrame([(seq, line)], "seq long, line string").coalesce(1).write.parquet(str(src / f"b{seq:02d}"))
    stream = spark.readStream.schema("seq long, line string").option("maxFilesPerTrigger", 1).parquet(str(src / "*"))
    out = windows.spend_windows(stream, SPEND)
    q = out.writeStream.format("memory").queryName("spend10").outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    got = {r.window_start.second: (r.spend, r.last_time_ms) for r in spark.table("spend10").collect()}
    # Spark accepts rows for a window until the batch after the watermark passed its end.
    assert got == {0: (135.0, 4000), 10: (3.0, 12000)}


def test_mergeable_means(spark):
    # Integer samples made up for the test.
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -3), (2, -4)], "key int, value int")
    fmean = {r.key: r.m for r in mean_aggregate("value").apply(df, ["key"], "m").collect()}
    imean = {r.key: r.m for r in integer_mean_aggregate("value").apply(df, ["key"], "m").collect()}
    assert fmean == {1: 1.5, 2: -3.5} and imean == {1: 1.0, 2: -3.0}


def test_sequence_and_vectors(spark):
    seq = sequence_scan(spark, 1, 9)
    assert seq.count() == 9 and seq.agg(F.sum("id")).first()[0] == 45
    a = gaussian_vectors(spark, 100_000, seed=3, partitions=4)
    b = gaussian_vectors(spark, 1_000, seed=3, partitions=7)
    assert a.where("id < 1000").orderBy("id").collect() == b.orderBy("id").collect()
    stats = a.select([F.avg(F.col("values")[i]).alias(f"m{i}") for i in range(5)] + [F.stddev(F.col("values")[i]).alias(f"s{i}") for i in range(5)]).first()
    for i in range(5):
        assert abs(stats[f"m{i}"] - (i + 1)) < 0.02 and abs(stats[f"s{i}"] - 1) < 0.02


def test_rate_paced_vectors_match_the_table_form(spark):
    from streamlab.sources.generated import gaussian_stream

    q = gaussian_stream(spark, rows_per_second=50, seed=3).writeStream.format("memory").queryName("vectors").start()
    try:
        import time

        deadline = time.time() + 60
        while spark.table("vectors").count() < 20 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        q.stop()
    streamed = {r.id: r["values"] for r in spark.table("vectors").collect()}
    table = {r.id: r["values"] for r in gaussian_vectors(spark, max(streamed) + 1, seed=3).collect()}
    assert streamed and all(streamed[i] == table[i] for i in streamed)


def test_tagged_stream_lands_each_tag_in_its_folder(spark, tmp_path):
    from streamlab.sinks.tagged import stream_tagged, with_tag

    src = tmp_path / "src"
    spark.createDataFrame([(1,), (2,)], "v int").write.parquet(str(src))
    stream = with_tag(spark.readStream.schema("v int").parquet(str(src)), "main")
    stream_tagged(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert (tmp_path / "out" / "tag=main").is_dir()
    assert sorted(r.v for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2]


def test_a_replayed_batch_is_written_once(spark, tmp_path):
    from streamlab.streaming.batches import write_batch

    out, batch = str(tmp_path / "out"), spark.range(10)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for batch_id in (0, 0, 1, 0):
            write_batch(batch, out, batch_id)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert not list((tmp_path / "out").glob("batch_id=*/_SUCCESS"))
    assert {r.batch_id: r["count"] for r in spark.read.parquet(out).groupBy("batch_id").count().collect()} == {0: 10, 1: 10}
