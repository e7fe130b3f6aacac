"""Batch jobs stay in the JVM, read only the columns they use and rank without full sorts."""

from __future__ import annotations

import pytest

from streamlab.plans import access_log, keyed, requests, spend, tracking, words

JOBS = [
    spend.user_spend_10s, spend.running_user_spend, spend.user_spend_hourly_top5, requests.interface_latency_1min,
    tracking.top_urls_per_route, keyed.keyed_count_60s, words.word_totals, words.top_words, words.running_word_count,
    access_log.daily_top5_referrers, access_log.approx_top_referrers,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_or_nested_loops(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_rankings_limit_before_the_shuffle(spark, sf0001):
    plan = _plan(tracking.top_urls_per_route(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in _plan(words.top_words(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        words.word_totals(spark, sf0001).explain("formatted")
    assert "ReadSchema: struct<value:string>" in buf.getvalue()
