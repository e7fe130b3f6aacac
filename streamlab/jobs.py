"""The batch jobs by name, for the command line and for schedulers.

Every job takes ``(spark, data_dir)`` and returns a DataFrame over the landed
tables under ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamlab.plans import access_log, keyed, pairs, people, reports, requests, sentences, sessions, spend, tailing, tracking, words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    fn.__name__: fn
    for fn in [
        spend.spend_line_parse, spend.user_spend_10s, spend.late_spend_rows, spend.user_spend_10s_backfill,
        spend.user_spend_daily, spend.user_spend_hourly_top5, spend.user_mean_spend_30s, spend.running_user_spend,
        requests.request_line_parse, requests.slow_request_alerts, requests.interface_latency_1min,
        requests.slow_request_storms, tracking.track_line_parse, tracking.route_by_terminal,
        tracking.top_urls_per_route, keyed.keyed_line_parse, keyed.keyed_count_60s, keyed.ascending_sum_3min,
        keyed.watermark_3s_stamp, pairs.pair_line_parse, pairs.sliding_int_mean, people.person_line_parse,
        people.names_with_count, people.person_sql_upsert, people.person_hash_upsert, reports.line_reject_report,
        words.message_tokens, words.word_totals, words.top_words, words.approx_top_words, words.running_word_count,
        words.hot_words_5s, access_log.referrer_counts, access_log.top5_referrers, access_log.daily_top5_referrers,
        access_log.approx_top_referrers, sentences.sentence_tokens, sentences.hashed_term_counts,
        sentences.idf_weights, sentences.tfidf_features, sentences.tfidf_label_classifier, tailing.tail_offsets,
        tailing.lines_from_chunks, sessions.user_spend_sessions, sessions.purchases_once, people.person_history,
        access_log.daily_site_traffic, sentences.sentence_keywords, requests.peak_hour_load, requests.latency_percentiles,
        access_log.weekly_active_clients, access_log.broken_links, access_log.tracked_vs_served, keyed.silent_devices,
        words.trending_words, sentences.sentence_topics,
    ]
}
