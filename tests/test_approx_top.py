"""Sketch-based top five: returned counts are exact and no clear winner is missed."""

from __future__ import annotations

import pytest

from streamlab.operators.heavy_hitters import approx_top_items
from streamlab.plans import access_log, words


def _check(approx, exact, item, count):
    exact_counts = {r[item]: r[count] for r in exact.collect()}
    got = [(r[item], r[count]) for r in approx.collect()]
    total = sum(exact_counts.values())
    assert len(got) == min(5, len(exact_counts))
    for it, c in got:
        assert abs(c - exact_counts[it]) <= 0.001 * total
    fifth = sorted(exact_counts.values(), reverse=True)[: 5][-1]
    returned = {it for it, _ in got}
    for it, c in exact_counts.items():
        if c > fifth + 0.002 * total:
            assert it in returned


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_words(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _check(words.approx_top_words(spark, d), words.word_totals(spark, d), "word", "total")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_referrers(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _check(access_log.approx_top_referrers(spark, d), access_log.referrer_counts(spark, d), "referrer", "visits")


@pytest.mark.parametrize("hot", [0, 3])
def test_a_long_tail_still_fills_the_ranking(spark, hot):
    tail = spark.range(200_000).selectExpr("concat('item', id) AS item")
    items = tail.union(spark.range(hot * 5_000).selectExpr("concat('hot', id % 3) AS item"))
    got = {r.item: r["count"] for r in approx_top_items(items, "item").collect()}
    assert len(got) == 5 and sum(n == 5_000 for n in got.values()) == hot
