"""Counts of a topic whose partitions lag behind each other."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from streamlab.streaming.partitioned import closed_counts, counts_so_far, stream_partitioned_counts

SCHEMA = "partition_id int, broker_ts timestamp, value string"
START = datetime(2024, 3, 4)


def test_a_lagging_partition_loses_nothing(spark, tmp_path):
    def message(partition: int, minutes: int, value: str = "x"):
        return (partition, START + timedelta(minutes=minutes), value)

    # Made-up messages: partition 1 lags by hours, partition 2 is first seen when the others are far ahead.
    drops = [
        [message(0, 5), message(0, 70), message(0, 300), message(1, 10)],
        [message(1, 20), message(1, 65, "y"), message(0, 310)],
        [message(1, 290), message(2, 30), (0, None, "x")],
    ]
    landing, out, seen = str(tmp_path / "landing"), str(tmp_path / "out"), []
    closed_after = []
    for drop in drops:
        seen += drop
        spark.createDataFrame(drop, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        rows_of = lambda batch: batch.select("broker_ts", F.col("value").alias("word"))
        stream_partitioned_counts(stream, out, str(tmp_path / "checkpoint"), rows_of, ["word"], "1 hour").awaitTermination()
        closed_after.append(closed_counts(spark, out).count())
        want = Counter((value, at.replace(minute=0)) for _, at, value in seen if at)
        assert {(r.word, r.window_start): r["count"] for r in counts_so_far(spark, out).collect()} == want
    assert closed_after == [0, 1, 1]
