"""Results do not depend on how many partitions or scan ranges Spark uses."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from streamlab.operators import files
from streamlab.plans import keyed, spend, tracking, words
from streamlab.sources.tables import read_table

JOBS = [
    (spend.user_spend_10s, ["user_id", "window_start"]),
    (spend.running_user_spend, ["seq"]),
    (keyed.watermark_3s_stamp, ["seq"]),
    (words.running_word_count, ["partition_id", "msg_offset", "token_pos"]),
    (tracking.top_urls_per_route, ["route", "rank"]),
]


@pytest.mark.parametrize("job,key", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_result_under_other_partition_counts(spark, sf0001, job, key):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, sf0001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, sf0001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, key, rtol=1e-9)


def test_chunk_lines_do_not_depend_on_scan_ranges(spark, sf0001):
    chunks = read_table(spark, sf0001, "tail_chunks")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        few = files.complete_lines(chunks).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = files.complete_lines(chunks).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many, ["file_index", "byte_offset"])


def test_same_result_in_any_session_time_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    out = {}
    try:
        for tz in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            daily = spend.user_spend_daily(spark, sf0001).selectExpr("user_id", "cast(day as string) AS day", "purchases")
            windows = spend.user_spend_10s(spark, sf0001).selectExpr("user_id", "unix_millis(window_start) AS start", "spend")
            out[tz] = (sorted(map(tuple, daily.collect())), sorted(map(tuple, windows.collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["America/New_York"] == out["UTC"]
