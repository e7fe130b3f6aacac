"""Shopping sessions: joined over ranges of time, with every row read and moved once."""

from __future__ import annotations

import random

from streamlab.plans import sessions

SCHEMA = "seq long, user_id int, spend double, time_ms long"


def _one_by_one(rows: list[tuple]) -> set[tuple]:
    """The sessions, found by going through each user's rows in order of time."""
    found: list[list] = []
    for _, user, spend, time in sorted(rows, key=lambda r: (r[1], r[3])):
        if found and found[-1][0] == user and time - found[-1][2] <= sessions.GAP_MS:
            found[-1][2] = time
            found[-1][3] += 1
            found[-1][4] += spend
        else:
            found.append([user, time, time, 1, spend])
    return {tuple(f) for f in found}


def _made(spark, rows: list[tuple]) -> set[tuple]:
    out = sessions.sessions(spark.createDataFrame(rows, SCHEMA), "user_id").collect()
    assert len(out) == len(set(out))
    return {tuple(r) for r in out}


def test_sessions_over_many_ranges(spark):
    made_up = random.Random(5)
    rows = [(i, 1, 1.0, 9_000 * i) for i in range(400)]  # one session over all ranges
    rows += [(i, 2, 2.0, 10_000 * (i + i // 7)) for i in range(400, 800)]  # exactly the gap apart, then more
    rows += [(i, made_up.randrange(3, 40), float(made_up.randrange(9)), made_up.randrange(4_000_000)) for i in range(800, 2_000)]
    rows += [(i, 3, 1.0, 0) for i in range(2_000, 3_000)]  # very many at one moment
    rows += rows[:50]
    assert _made(spark, rows) == _one_by_one(rows)


def test_sessions_at_the_ends_of_time(spark):
    first, last = -(2**63), 2**63 - 1
    times = [first, first + 10_000, first + 20_001, -1, 0, last - 10_000, last]
    rows = [(i, 1, 1.0, t) for i, t in enumerate(times)]
    assert _made(spark, rows) == _one_by_one(rows)
    assert _made(spark, []) == set()


def test_one_moment_is_spread_over_tasks(spark, monkeypatch):
    seen = []
    with_chunks = sessions.with_chunks

    def watched(*args, **options):
        seen.append(with_chunks(*args, **options))
        return seen[-1]

    monkeypatch.setattr(sessions, "with_chunks", watched)
    rows = [(i, 1, 1.0, 1_700_000_000_000) for i in range(2_000)]
    assert _made(spark, rows) == _one_by_one(rows)
    sizes = [r["count"] for r in seen[0].groupBy(sessions.CHUNK).count().collect()]
    assert max(sizes) < 400


def test_purchases_are_read_once_and_moved_once(spark, sf0001):
    plan = sessions.user_spend_sessions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    # One exchange for the purchases, one for the parts of sessions.
    assert plan.count("Exchange hashpartitioning") == 2
