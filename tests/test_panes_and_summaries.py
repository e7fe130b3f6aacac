"""Sliding windows by panes against brute force, and stored summaries against exact numbers. Small rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from conftest import duck
from streamlab.operators.panes import fullest_span, sliding_sums
from streamlab.plans import access_log, requests


def test_hour_sliding_by_a_second(spark):
    rng = random.Random(9)
    rows = [(rng.choice("aab"), rng.randrange(-5_000, 9_000_000), rng.choice([1, -2, None])) for _ in range(40)]
    rows += [("a", 3_600_000, 5), ("c", None, 1)]
    table = spark.createDataFrame(rows, "k string, ms long, v int").withColumn("ts", F.timestamp_millis("ms"))
    got = sliding_sums(table, ["k"], "ts", 3_600_000_000, 1_000_000, {"v": F.col("v")})
    want: dict = defaultdict(lambda: [0, 0])
    for k, ms, v in rows:
        if ms is not None:
            for start in range(ms // 1000 - 3599, ms // 1000 + 1):
                want[k, start][0] += v or 0
                want[k, start][1] += 1
    found = {(r.k, r.s): [r.v or 0, r.n] for r in got.selectExpr("k", "unix_seconds(window_start) AS s", "v", "n").collect()}
    assert found == dict(want)
    assert got.where("window_end - window_start != INTERVAL 1 HOUR").count() == 0


def test_fullest_span_anywhere(spark):
    rng, size = random.Random(10), 50
    times = {k: [rng.randrange(-300, 300) for _ in range(60)] for k in "ab"} | {"edge": [-(2**63), -(2**63), 2**63 - 1, 0]}
    rows = [(k, t) for k, ts in times.items() for t in ts]
    got = {r.k: (r.start, r.n) for r in fullest_span(spark.createDataFrame(rows, "k string, t long"), "k", "t", size).collect()}
    for k, ts in times.items():
        counts = {t: sum(t <= u < t + size for u in ts) for t in ts}
        best = max(counts.values())
        assert got[k] == (min(t for t, n in counts.items() if n == best), best)


def test_latency_percentiles_within_half_a_percent(spark, sf001):
    exact = duck(sf001, ["request_lines"]).execute(
        requests.REQUEST_ROWS_SQL + "SELECT interface_id, CAST(make_timestamp(time_ms * 1000) AS DATE) AS day, latency_ms FROM valid"
    ).df()
    groups = {(i, d.date()): sorted(g) for (i, d), g in exact.groupby(["interface_id", "day"]).latency_ms}
    rows = requests.latency_percentiles(spark, sf001).collect()
    assert {(r.interface_id, r.day) for r in rows} == set(groups)
    for r in rows:
        values = groups[r.interface_id, r.day]
        assert r.requests == len(values)
        counts = Counter(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            below = sum(x < v for x in values)
            assert v in counts and below <= (q + 0.005) * len(values) and below + counts[v] >= (q - 0.005) * len(values)


def test_weekly_clients_within_three_percent(spark, sf001):
    exact = duck(sf001, ["access_log"]).execute(access_log.WEEKLY_ACTIVE_CLIENTS_SQL).df()
    want = {d.date(): (a, b) for d, a, b in exact.itertuples(index=False)}
    rows = access_log.weekly_active_clients(spark, sf001).collect()
    assert {r.day for r in rows} == set(want)
    for r in rows:
        for got, true in zip((r.clients_1d, r.clients_7d), want[r.day]):
            assert abs(got - true) <= max(1, 0.03 * true)
