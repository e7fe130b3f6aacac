"""Every job that SQL can state exactly gives the same rows as its SQL statement."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from streamlab.plans import access_log, keyed, pairs, people, requests, sentences, sessions, tracking, words

CASES = [
    (requests, "request_line_parse", ["request_lines"], ["seq"]),
    (requests, "slow_request_alerts", ["request_lines"], ["seq"]),
    (requests, "interface_latency_1min", ["request_lines"], ["interface_id", "window_start"]),
    (requests, "slow_request_storms", ["request_lines"], ["interface_id", "window_start"]),
    (tracking, "track_line_parse", ["track_lines"], ["seq"]),
    (tracking, "route_by_terminal", ["track_lines"], ["seq"]),
    (tracking, "top_urls_per_route", ["track_lines"], ["route", "rank"]),
    (keyed, "keyed_line_parse", ["keyed_lines"], ["seq"]),
    (keyed, "keyed_count_60s", ["keyed_lines"], ["key", "window_start"]),
    (keyed, "ascending_sum_3min", ["keyed_lines"], ["key", "window_start"]),
    (keyed, "watermark_3s_stamp", ["keyed_lines"], ["seq"]),
    (pairs, "pair_line_parse", ["pair_lines"], ["seq"]),
    (pairs, "sliding_int_mean", ["pair_lines"], ["key", "window_start"]),
    (words, "message_tokens", ["word_msgs"], ["partition_id", "msg_offset", "token_pos"]),
    (words, "word_totals", ["word_msgs"], ["word"]),
    (words, "top_words", ["word_msgs"], ["word"]),
    (words, "running_word_count", ["word_msgs"], ["partition_id", "msg_offset", "token_pos"]),
    (words, "hot_words_5s", ["word_msgs"], ["word", "window_start"]),
    (access_log, "referrer_counts", ["access_log"], ["referrer"]),
    (access_log, "top5_referrers", ["access_log"], ["referrer"]),
    (access_log, "daily_top5_referrers", ["access_log"], ["day", "rank"]),
    (access_log, "daily_site_traffic", ["access_log"], ["day"]),
    (access_log, "broken_links", ["access_log"], ["url"]),
    (access_log, "tracked_vs_served", ["access_log", "track_lines"], ["day", "url"]),
    (requests, "peak_hour_load", ["request_lines"], ["interface_id"]),
    (keyed, "silent_devices", ["keyed_lines"], ["key", "silent_from_ms"]),
    (words, "trending_words", ["word_msgs"], ["hour_start", "rank"]),
    (people, "person_history", ["person_lines"], ["name", "version"]),
    (sentences, "sentence_keywords", ["sentences"], ["doc_id", "rank"]),
    (sessions, "user_spend_sessions", ["spend_lines"], ["user_id", "first_time_ms"]),
    (sessions, "purchases_once", ["spend_lines"], ["seq"]),
]


@pytest.mark.parametrize("module,name,tables,key", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, sf001, module, name, tables, key):
    df = getattr(module, name)(spark, sf001)
    assert_matches_sql(df, getattr(module, name.upper() + "_SQL"), sf001, tables, key)


@pytest.mark.parametrize("module,name,tables,key", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, module, name, tables, key):
    odd = f"{data_root}/odd"
    df = getattr(module, name)(spark, odd)
    assert_matches_sql(df, getattr(module, name.upper() + "_SQL"), odd, tables, key)
