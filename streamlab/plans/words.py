"""Word jobs over the topic messages of ``word_msgs``.

Words are the lower-cased pieces of a message between single spaces (tabs and
punctuation stay inside words).  Messages with a null value have no words.

* :func:`message_tokens` emits every piece with its position, empty ones included.
* :func:`word_totals`, :func:`top_words` and :func:`approx_top_words` count words.
* :func:`running_word_count` gives each word occurrence its running count in
  message order.
* :func:`hot_words_5s` finds words seen more than 5 times in a 5 s window of
  broker time.
* :func:`trending_words` ranks the words of each hour by how much their use rose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.tokens import lower_words, nonempty
from streamlab.operators.aggregates import having, top_k, top_k_per_group
from streamlab.operators.heavy_hitters import approx_top_items
from streamlab.operators.scans import order_cuts, running_total, with_chunks
from streamlab.operators.windows import aggregate_windows, with_window
from streamlab.sources.tables import read_table
from streamlab.streaming import windows as stream_windows
from streamlab.streaming.jobs import stream_window_updates
from streamlab.streaming.partitioned import stream_partitioned_counts
from streamlab.streaming.running import running_rows, stream_running_totals

# Order of messages: broker time, then partition and offset.
MESSAGE_ORDER = ["broker_ts", "partition_id", "msg_offset"]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_msgs")


def tokens_of(msgs: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per token with ``token_pos`` (0-based among the kept tokens)."""
    toks = lower_words(F.col("value"))
    if not keep_empty:
        toks = nonempty(toks)
    carried = [c for c in msgs.columns if c != "value"]
    return msgs.where(F.col("value").isNotNull()).select(*carried, F.posexplode(toks).alias("token_pos", "token"))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every message, empty inner pieces included."""
    toks = tokens_of(messages(spark, data_dir).select("partition_id", "msg_offset", "value"))
    return toks.select("partition_id", "msg_offset", F.col("token_pos").cast("int"), "token")


def words_of(msgs: DataFrame) -> DataFrame:
    """The non-empty words of the messages, one row each."""
    return msgs.where(F.col("value").isNotNull()).select(F.explode(nonempty(lower_words(F.col("value")))).alias("word"))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all messages."""
    return words_of(messages(spark, data_dir).select("value")).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent words; ties by word in code-point order."""
    return top_k(word_totals(spark, data_dir), [F.desc("total"), F.asc("word")], 5)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent words from a bounded-memory sketch, recounted exactly."""
    words = words_of(messages(spark, data_dir).select("value"))
    return approx_top_items(words, "word", 5, "total")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with the number of occurrences of that word so far.

    The count runs in message order, then word position.  The scan is cut at
    quantiles of broker time, so a frequent word is counted by many tasks at
    once, each over about as many messages.
    """
    raw = messages(spark, data_dir)
    cuts = order_cuts(raw.select(F.unix_micros("broker_ts").alias("_ts")), "_ts")
    msgs = raw.select(*MESSAGE_ORDER, "value")
    toks = tokens_of(msgs, keep_empty=False).withColumnRenamed("token", "word").withColumn("_ts", F.unix_micros("broker_ts"))
    chunked = with_chunks(toks, "_ts", cuts=cuts).drop("_ts")
    counted = running_total(chunked, ["word"], [*MESSAGE_ORDER, "token_pos"], None, "running_count")
    return counted.select("partition_id", "msg_offset", F.col("token_pos").cast("int"), "word", "running_count")


def hot_words_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words (empty ones included) seen more than 5 times in a 5 s window of broker time."""
    toks = tokens_of(messages(spark, data_dir).select("broker_ts", "value")).withColumnRenamed("token", "word")
    windowed = with_window(toks, "broker_ts", "5 seconds")
    counted = aggregate_windows(windowed, ["word"], [F.count(F.lit(1)).alias("count")])
    return having(counted, "count", 5)


def risen(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words of each hour whose count rose most against the hour before.

    ``counts`` has one row per ``word, window_start``.  Each count also serves
    as the previous count of the next hour, so no table is joined with itself.
    """
    own = F.struct(F.col("window_start").alias("hour_start"), F.col("count"), F.lit(0).cast("long").alias("previous_count"))
    later = F.struct(
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.lit(0).cast("long").alias("count"), F.col("count").alias("previous_count")
    )
    both = counts.select("word", F.inline(F.array(own, later))).groupBy("hour_start", "word")
    compared = both.agg(F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count"))
    rising = compared.where(F.col("count") > F.col("previous_count"))
    ranked = top_k_per_group(rising, ["hour_start"], [F.desc(F.col("count") - F.col("previous_count")), F.asc("word")], k)
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"), "word", "count", "previous_count")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words of each hour of broker time whose use rose most against the hour before."""
    toks = _timed_words(messages(spark, data_dir))
    return risen(stream_windows.windowed(toks, ["word"], "broker_ts", "1 hour", [F.count(F.lit(1)).alias("count")]))


def _timed_words(msgs: DataFrame) -> DataFrame:
    return tokens_of(msgs.select("broker_ts", "value"), keep_empty=False).withColumnRenamed("token", "word")


# Lower-casing differs between engines for a few letters; these statements
# hold for the text the tables contain.
_TOKENS_SQL = r"""
WITH pieces AS (
  SELECT partition_id, msg_offset, broker_ts, value,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lower(value), ' '), ' ') END AS toks
  FROM word_msgs WHERE value IS NOT NULL
),
tokens AS (
  SELECT partition_id, msg_offset, broker_ts, CAST(pos - 1 AS INTEGER) AS token_pos, toks[pos] AS token
  FROM (SELECT *, generate_subscripts(toks, 1) AS pos FROM pieces)
)
"""

MESSAGE_TOKENS_SQL = _TOKENS_SQL + "SELECT partition_id, msg_offset, token_pos, token FROM tokens"

WORD_TOTALS_SQL = _TOKENS_SQL + "SELECT token AS word, count(*) AS total FROM tokens WHERE token <> '' GROUP BY 1"

TOP_WORDS_SQL = WORD_TOTALS_SQL + " ORDER BY total DESC, word LIMIT 5"

RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """,
words AS (
  SELECT partition_id, msg_offset, broker_ts, token AS word,
         CAST(row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY token_pos) - 1 AS INTEGER) AS token_pos
  FROM tokens WHERE token <> ''
)
SELECT partition_id, msg_offset, token_pos, word,
       count(*) OVER (PARTITION BY word ORDER BY broker_ts, partition_id, msg_offset, token_pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM words
"""

HOT_WORDS_5S_SQL = _TOKENS_SQL + """
SELECT token AS word, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 5000000) AS window_end,
       count(*) AS count
FROM (SELECT token, epoch_us(broker_ts) - epoch_us(broker_ts) % 5000000 AS start_us FROM tokens)
GROUP BY token, start_us
HAVING count(*) > 5
"""

TRENDING_WORDS_SQL = _TOKENS_SQL + """,
hours AS (
  SELECT token AS word, epoch_us(broker_ts) // 3600000000 AS h, count(*) AS count FROM tokens WHERE token <> '' GROUP BY ALL
),
compared AS (
  SELECT a.h, a.word, a.count, coalesce(b.count, 0) AS previous_count FROM hours a LEFT JOIN hours b ON b.word = a.word AND b.h = a.h - 1
)
SELECT make_timestamp(h * 3600000000) AS hour_start,
       CAST(row_number() OVER (PARTITION BY h ORDER BY count - previous_count DESC, word) AS INTEGER) AS rank,
       word, count, previous_count
FROM compared WHERE count > previous_count QUALIFY rank <= 5
"""


def stream_hourly_words(msgs: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Words per hour of broker time; an hour is written once every partition of the topic has passed it."""
    return stream_partitioned_counts(msgs, out_dir, checkpoint, _timed_words, ["word"], "1 hour", trigger=trigger)


def stream_hot_words_5s(msgs: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form: word counts per 5 s of broker time kept current in a change table (checkpoint every 5 s).

    Read the hot words with :func:`streamlab.streaming.jobs.current_windows`
    and keep counts above 5; counts only grow, so a window once hot stays hot.
    """

    toks = tokens_of(msgs.select("broker_ts", "value")).withColumnRenamed("token", "word")
    agg = stream_windows.windowed(toks, ["word"], "broker_ts", "5 seconds", [F.count(F.lit(1)).alias("count")])
    return stream_window_updates(agg, table_dir, checkpoint, trigger or {"processingTime": "5 seconds"})


def stream_hot_words_wall_clock(msgs: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Words per 5 s of the machine clock at processing time, as the live topic job runs.

    Every micro-batch stamps its messages with its own clock, so the result
    depends on when batches run; windows are kept current in a change table.
    """

    stamped = stream_windows.arrival_now(msgs.select("value"), "clock_ts")
    toks = tokens_of(stamped).withColumnRenamed("token", "word")
    agg = stream_windows.windowed(toks, ["word"], "clock_ts", "5 seconds", [F.count(F.lit(1)).alias("count")])
    return stream_window_updates(agg, table_dir, checkpoint, trigger or {"processingTime": "5 seconds"})


def stream_running_word_count(msgs: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Live form of :func:`running_word_count`: one row per occurrence; read with :func:`running_counts_so_far`."""
    toks = tokens_of(msgs.select(*MESSAGE_ORDER, "value"), keep_empty=False).withColumnRenamed("token", "word")
    return stream_running_totals(
        toks, out_dir, checkpoint, "word", [*MESSAGE_ORDER, "token_pos"], None, "running_count", F.unix_micros("broker_ts"), trigger
    )


def running_counts_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = "partition_id", "msg_offset", F.col("token_pos").cast("int"), "word", "running_count"
    return running_rows(spark, out_dir).select(*columns)
