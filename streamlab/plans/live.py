"""The jobs as they run day by day: their table is read as a stream, and what they wrote is the result.

Each function starts the streaming job on everything that has arrived, waits
until it is written, and returns the written table in the form of the batch job
of the same name, which a backfill would run.  A scheduler that keeps the
output and checkpoint folders calls the ``stream_*`` functions themselves; they
continue where they stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.plans import keyed, pairs, requests, spend, tracking, words
from streamlab.plans.formats import TABLE_FORMATS
from streamlab.session import new_run_dir
from streamlab.sources.tables import stream_table
from streamlab.streaming.jobs import current_windows, stream_parsed
from streamlab.streaming.ordered import windows_so_far
from streamlab.streaming.partitioned import counts_so_far
from streamlab.streaming.running import running_rows


def _written(spark: SparkSession, data_dir: str, table: str, job: Callable) -> str:
    """Run ``job(stream, out_dir, checkpoint)`` on the rows of ``table`` up to now; the folder it wrote."""
    folder = new_run_dir(spark, table.replace("_", "-"))
    job(stream_table(spark, data_dir, table), f"{folder}/out", f"{folder}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return f"{folder}/out"


def user_spend_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per user and 10 s window; each window is written once, late purchases go to a table of their own."""
    return windows_so_far(spark, _written(spark, data_dir, "spend_lines", spend.stream_user_spend_10s_exact))


def late_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of late purchases that :func:`user_spend_10s` writes."""
    return spend.late_spend_rows_so_far(spark, _written(spark, data_dir, "spend_lines", spend.stream_user_spend_10s_exact))


def running_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its user's total so far."""
    return running_rows(spark, _written(spark, data_dir, "spend_lines", spend.stream_running_user_spend))


def user_mean_spend_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend per user and 30 s of arrival time."""
    changes = spark.read.parquet(_written(spark, data_dir, "spend_lines", spend.stream_user_mean_spend_30s))
    return current_windows(changes, ["user_id", "window_start"]).select("user_id", "window_start", "window_end", "mean_spend")


def keyed_count_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per device and 60 s window, each window written once."""
    return windows_so_far(spark, _written(spark, data_dir, "keyed_lines", keyed.stream_keyed_count_60s_exact))


def ascending_sum_3min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of event times per device and 3 min window under the in-order rule."""
    return windows_so_far(spark, _written(spark, data_dir, "keyed_lines", keyed.stream_ascending_sum_3min_exact))


def watermark_3s_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the watermark it met."""
    return spark.read.parquet(f"{_written(spark, data_dir, 'keyed_lines', keyed.stream_watermark_3s_stamp)}/rows").drop("batch_id")


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of devices, also those that still last."""
    changes = spark.read.parquet(_written(spark, data_dir, "keyed_lines", keyed.stream_activity))
    return keyed.silences(current_windows(changes, ["key", "span"]))


def sliding_int_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer means per key and sliding 100 ms window."""
    changes = spark.read.parquet(_written(spark, data_dir, "pair_lines", pairs.stream_sliding_int_mean))
    return current_windows(changes, ["key", "window_start"]).select("key", "window_start", "window_end", "int_mean")


def slow_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests from the folders of the main route and of the alerts."""
    routes = spark.read.parquet(_written(spark, data_dir, "request_lines", requests.stream_slow_request_alerts))
    return routes.select("seq", "interface_id", "latency_ms", "time_ms", "route", "alert")


def route_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking hits from the folder of each terminal's route."""
    routes = spark.read.parquet(_written(spark, data_dir, "track_lines", tracking.stream_route_by_terminal))
    return routes.select("seq", "terminal", "url", "time_ms", "route")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with its count so far."""
    return words.running_counts_so_far(spark, _written(spark, data_dir, "word_msgs", words.stream_running_word_count))


def hot_words_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words seen more than 5 times in 5 s of broker time."""
    changes = spark.read.parquet(_written(spark, data_dir, "word_msgs", words.stream_hot_words_5s))
    current = current_windows(changes, ["word", "window_start"]).where(F.col("count") > 5)
    return current.select("word", "window_start", "window_end", "count")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of each hour's rising words, made from the hourly counts that the stream keeps."""
    out = _written(spark, data_dir, "word_msgs", words.stream_hourly_words)
    words.risen(counts_so_far(spark, out)).write.parquet(f"{out}/rising")
    return spark.read.parquet(f"{out}/rising")


def _parsed(spark: SparkSession, data_dir: str, table: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The typed table and the quarantine that a stream of lines was split into, with the reason of each reject."""
    fmt = TABLE_FORMATS[table]

    def job(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict):
        return stream_parsed(lines, fmt, f"{out_dir}/typed", f"{out_dir}/quarantine", checkpoint, keep, trigger)

    out = _written(spark, data_dir, table, job)
    typed, rejected = spark.read.parquet(f"{out}/typed"), spark.read.parquet(f"{out}/quarantine")
    both = typed.unionByName(rejected, allowMissingColumns=True)
    return both.select(*keep, *fmt.names, "error")


def spend_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines after ingestion into a typed table and a quarantine."""
    return _parsed(spark, data_dir, "spend_lines")


def request_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines after ingestion into a typed table and a quarantine."""
    return _parsed(spark, data_dir, "request_lines")


def track_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking lines after ingestion into a typed table and a quarantine."""
    return _parsed(spark, data_dir, "track_lines")


def person_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines after ingestion into a typed table and a quarantine."""
    return _parsed(spark, data_dir, "person_lines")


def pair_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines after ingestion into a typed table and a quarantine."""
    return _parsed(spark, data_dir, "pair_lines", ("seq", "arrival_ts"))


def keyed_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines after ingestion into a typed table and a quarantine."""
    return _parsed(spark, data_dir, "keyed_lines")
