"""Small hand-made inputs with known answers, one per rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamlab.functions.tokens import lower_words, whitespace_tokens
from streamlab.operators import records
from streamlab.operators.aggregates import integer_mean
from streamlab.operators.routing import route_by_value, threshold_alerts
from streamlab.operators.windows import aggregate_windows, with_window
from streamlab.plans import access_log, words
from streamlab.plans.formats import PERSON, REQUEST


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "seq long, line string")


def test_irregular_person_lines(spark):
    # Profile lines made up for the test.
    lines = [
        "Ann , 20 , woman , 170.5",
        "Ann,20,woman,170.5,extra",
        "Ann,20,woman",
        "Ann,1.5,woman,170.5",
        '"Lee, Ann",20,woman,170.5',
        "\tBo　,7,man,180",
        "Cy,2147483648,man,170",
    ]
    got = {r.seq: (r.name, r.age, r.gender, r.height, r.error) for r in records.parse_lines(_lines(spark, lines), PERSON).collect()}
    assert got[0] == ("Ann", 20, "woman", pytest.approx(170.5), None)
    assert got[1] == ("Ann", 20, "woman", pytest.approx(170.5), None)
    assert got[2][4] == "fields"
    assert got[3][4] == "age"
    assert got[4][4] == "age"
    assert got[5][0] == "Bo　" and got[5][4] is None  # the ideographic space is not trimmed
    assert got[6][4] == "age"  # does not fit in 32 bits


def test_request_checks_in_order(spark):
    # Request lines made up for the test.
    lines = ["a,120ms,1", "a,12.5,1", "a, 7 ,\t9 ", "a,-1,x", "", "a,5"]
    got = [r.error for r in records.parse_lines(_lines(spark, lines), REQUEST).orderBy("seq").collect()]
    assert got == ["latency_ms", "latency_ms", None, "time_ms", "fields", "fields"]


@pytest.mark.parametrize(
    "text,expected",
    [("a  b  ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []), ("A\tB C", ["a\tb", "c"])],
)
def test_split_at_single_spaces(spark, text, expected):
    assert spark.range(1).select(lower_words(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("Logistic regression models are neat.", ["logistic", "regression", "models", "are", "neat."]),
     ("a\t\tb\n", ["a", "", "b"]), ("\na", ["", "a"]), ("", [""]), (" \r\n", [])],
)
def test_whitespace_tokens(spark, text, expected):
    assert spark.range(1).select(whitespace_tokens(F.lit(text))).first()[0] == expected


def test_alerts_and_routes(spark):
    # Requests and tracking hits made up for the test.
    req = spark.createDataFrame([("login", 499), ("search", 500), ("pay", 501), (None, 900)], "interface_id string, latency_ms int")
    out = {(r.interface_id, r.route, r.alert) for r in threshold_alerts(req, "latency_ms", 500, "interface_id").collect()}
    assert out == {("login", "main", None), ("search", "main", None), ("pay", "alert", "Time out for pay"), (None, "alert", None)}
    hits = spark.createDataFrame([("web",), ("mobile",), ("cs",), ("Web",), ("tv",), (" web",), (None,)], "terminal string")
    routes = [r.route for r in route_by_value(hits, "terminal", ["web", "mobile", "cs"]).collect()]
    assert routes == ["web", "mobile", "cs", "main", "main", "main", "main"]


def test_top_referrers_keep_quotes(spark, tmp_path):
    # Access-log lines made up for the test, in combined log format.
    lines = [
        '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET /x HTTP/1.1" 200 512 "http://example.com/a" "ua"',
        '10.0.0.2 - - [01/Jan/2024:00:00:01 +0000] "GET /y HTTP/1.1" 200 512 "http://example.com/a" "ua"',
        '10.0.0.3 - - [01/Jan/2024:00:00:02 +0000] "GET /x HTTP/1.1" 200 512 "https://example.com/b" "ua"',
        '10.0.0.4 - - [01/Jan/2024:00:00:03 +0000] "GET /x HTTP/1.1" 200 512 "-" "ua"',
        '10.0.0.5 - - [01/Jan/2024:00:00:04 +0000] "GET /x HTTP/1.1" 200 512',
        '10.0.0.6 - - [02/Feb/2024:00:00:04 +0000] "GET /x HTTP/1.1" 200 512 "HTTP://example.com/c" "ua"',
    ]
    spark.createDataFrame([(l, "a.log") for l in lines], "line string, file_name string").write.parquet(str(tmp_path / "access_log.parquet"))
    got = [(r.referrer, r.visits) for r in access_log.top5_referrers(spark, str(tmp_path)).collect()]
    assert got == [('"http://example.com/a"', 2), ('"https://example.com/b"', 1)]
    daily = [(str(r.day), r.rank, r.referrer) for r in access_log.daily_top5_referrers(spark, str(tmp_path)).collect()]
    assert sorted(daily) == [("2024-01-01", 1, '"http://example.com/a"'), ("2024-01-01", 2, '"https://example.com/b"')]


def test_hot_words_need_more_than_five(spark, tmp_path):
    # Topic messages made up for the test: six x and five y within one 5 s window.
    rows = [(i, 0, 1_700_000_000_000_000 + i, None, "x y" if i < 5 else "x") for i in range(6)]
    df = spark.createDataFrame(rows, "msg_offset long, partition_id int, us long, msg_key string, value string")
    df = df.withColumn("broker_ts", F.timestamp_micros("us")).drop("us")
    df.write.parquet(str(tmp_path / "word_msgs.parquet"))
    got = [(r.word, r["count"]) for r in words.hot_words_5s(spark, str(tmp_path)).collect()]
    assert got == [("x", 6)]


def test_sliding_integer_means(spark):
    # Integer samples made up for the test, with arrival times in milliseconds.
    rows = [(1, 1, 0), (1, 2, 60), (1, 4, 120), (2, -3, 10), (2, -4, 20)]
    df = spark.createDataFrame(rows, "key int, value int, ms long").withColumn("ts", F.timestamp_millis("ms"))
    out = aggregate_windows(with_window(df, "ts", "100 milliseconds", "50 milliseconds"), ["key"], [integer_mean("value").alias("m")])
    got = {(r.key, int(r.window_start.timestamp() * 1000)): r.m for r in out.collect()}
    assert got == {(1, -50): 1.0, (1, 0): 1.0, (1, 50): 3.0, (1, 100): 4.0, (2, -50): -3.0, (2, 0): -3.0}


def test_running_word_count_per_occurrence(spark, tmp_path):
    # Two topic messages made up for the test, the second arriving later.
    rows = [(0, 0, 1_000_000, "A a b"), (1, 0, 2_000_000, "a")]
    df = spark.createDataFrame(rows, "msg_offset long, partition_id int, us long, value string")
    df.withColumn("broker_ts", F.timestamp_micros("us")).drop("us").withColumn("msg_key", F.lit(None).cast("string")).write.parquet(
        str(tmp_path / "word_msgs.parquet")
    )
    got = sorted((r.msg_offset, r.token_pos, r.word, r.running_count) for r in words.running_word_count(spark, str(tmp_path)).collect())
    assert got == [(0, 0, "a", 1), (0, 1, "a", 2), (0, 2, "b", 1), (1, 0, "a", 3)]


def test_text_scan_reads_every_line(spark, tmp_path):
    from streamlab.sources.text import text_scan

    # Five one-word lines made up for the test, without a final newline.
    (tmp_path / "data.txt").write_text("alpha\nbeta\nalpha\ngamma\ndelta", encoding="utf-8")
    assert [r.value for r in text_scan(spark, str(tmp_path / "data.txt")).collect()] == ["alpha", "beta", "alpha", "gamma", "delta"]


def test_quarantine_keeps_line_and_reason(spark, tmp_path):
    # Request lines made up for the test.
    lines = _lines(spark, ["a,1,2", "b,x,2", "c"])
    bad = sorted((r.seq, r.line, r.error) for r in records.rejected_records(lines, REQUEST).collect())
    assert bad == [(1, "b,x,2", "latency_ms"), (2, "c", "fields")]
    records.write_parsed(records.parse_lines(lines, REQUEST), str(tmp_path / "ok"), str(tmp_path / "bad"), REQUEST.names)
    assert spark.read.parquet(str(tmp_path / "ok")).count() == 1
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 2


def test_times_outside_the_timestamp_range_do_not_fail(spark):
    from streamlab.functions.time import millis_to_ts, utc_day

    # Event times made up for the test: milliseconds, a number no timestamp holds, and microseconds by mistake.
    df = spark.createDataFrame([(1, 1_700_000_000_000), (2, 9_000_000_000_000_000_000), (3, 1_700_000_000_000_000)], "k int, ms long")
    out = aggregate_windows(with_window(df, millis_to_ts("ms"), "10 seconds"), ["k"], [F.count(F.lit(1)).alias("n")])
    got = {r.k: r.n for r in out.select("k", "n").collect()}
    assert got == {1: 1, 3: 1}
    assert df.select(utc_day("ms").isNull().alias("none")).where("none").count() == 1
