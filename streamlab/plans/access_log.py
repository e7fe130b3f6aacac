"""Referrer reports over web server logs in combined format (``access_log``).

A line is split at single spaces (trailing empty pieces dropped).  Lines with
more than 10 pieces carry the referrer in piece 11, quotes included; only
referrers starting with ``"http`` count.

* :func:`referrer_counts` counts visits per referrer.
* :func:`top5_referrers` and :func:`approx_top_referrers` rank the top five,
  exactly or from a bounded-memory sketch.
* :func:`daily_top5_referrers` ranks the top five per day of the request time.

Lines in the full format also tell the site's traffic: :func:`daily_site_traffic`,
:func:`weekly_active_clients`, :func:`broken_links` and :func:`tracked_vs_served`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlab.functions.time import MAX_DAY_MS, MIN_TS_MS, utc_day
from streamlab.operators import records
from streamlab.operators.aggregates import count_by_key, top_k, top_k_per_group
from streamlab.operators.heavy_hitters import approx_top_items
from streamlab.operators.summaries import distinct_summaries, trailing_distinct
from streamlab.plans.formats import TRACK
from streamlab.session import new_run_dir
from streamlab.sources.tables import read_table

REFERRER_INDEX = 10
TIME_INDEX = 3
# A request time piece: '[dd/Mon/yyyy:HH:MM:SS'.
TIME_PIECE = r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A whole line: client, day, request, status, bytes and referrer are kept.
REQUEST = (
    r"^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}):(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\] "
    r"""\"([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "[^"]*"\z"""
)


def referrer_lines(log: DataFrame, with_day: bool = False) -> DataFrame:
    """``referrer`` (and ``day`` when asked) of every kept log line.

    Only pieces 4 and 11 matter, so the line is split at its first 11 spaces
    and the rest stays in one last piece.  Piece 11 is then the same as in a
    full split, and when it starts with ``"http`` the line has more than 10
    pieces even after trailing empty pieces are dropped.
    """
    pieces = F.split(F.col("line"), " ", REFERRER_INDEX + 2)
    staged = log.select(F.get(pieces, REFERRER_INDEX).alias("referrer"), F.get(pieces, TIME_INDEX).alias("_time"))
    kept = staged.where(F.col("referrer").startswith('"http'))
    if not with_day:
        return kept.select("referrer")
    day = F.when(F.col("_time").rlike(TIME_PIECE), F.try_to_date(F.substring("_time", 2, 11), "dd/MMM/yyyy"))
    return kept.select("referrer", day.alias("day")).where(F.col("day").isNotNull())


def read_requests(log: DataFrame) -> DataFrame:
    """``file_name, line`` and, of lines in the full combined format only, their ``day`` (null for all others).

    Further columns: ``client``, ``status``, ``bytes``, ``referrer`` and ``url``,
    which lies between the first and the last space of the request and is null
    where there are fewer than two.
    """
    def part(k: int) -> Column:
        return F.regexp_extract("line", REQUEST, k)

    size = F.when(part(5) == "-", F.lit(0).cast("long")).otherwise(part(5).try_cast("long"))
    url = F.when(part(3).rlike("(?s) .* "), F.regexp_extract(part(3), "(?s)^[^ ]* (.*) [^ ]*\\z", 1))
    read = log.select(
        "file_name", "line", F.try_to_date(part(2), "dd/MMM/yyyy").alias("day"), part(1).alias("client"), part(4).alias("status"),
        size.alias("bytes"), part(6).alias("referrer"), url.alias("url"),
    )
    return read.withColumn("day", F.when(F.col("line").rlike(REQUEST) & F.col("bytes").isNotNull(), F.col("day")))


def daily_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct clients, errors and bytes sent per day as written in the log.

    Lines that cannot be read go to the table ``unreadable`` in a folder of their own run.
    """
    requests = read_requests(read_table(spark, data_dir, "access_log"))
    requests.where("day is null").select("file_name", "line").write.parquet(f"{new_run_dir(spark, 'site-traffic')}/unreadable")
    return requests.where("day is not null").groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("client").alias("clients"),
        F.count_if(F.col("status") >= "400").alias("errors"),
        F.sum("bytes").alias("bytes_sent"),
    )


def weekly_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per day and per seven days, from one stored summary per day that outlives the log."""
    requests = read_requests(read_table(spark, data_dir, "access_log")).where("day is not null")
    path = f"{new_run_dir(spark, 'active-clients')}/days"
    distinct_summaries(requests, ["day"], "client").write.parquet(path)
    days = spark.read.parquet(path)
    return trailing_distinct(days, 1, "clients_1d").join(trailing_distinct(days, 7, "clients_7d"), "day")


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that were asked for but not found, with the referrer that sends most visitors there."""
    missing = read_requests(read_table(spark, data_dir, "access_log")).where("day is not null and status = '404' and url is not null")
    named = F.when(~F.col("referrer").isin("-", ""), F.col("referrer")).alias("referrer")
    counts = missing.select("url", named).groupBy("url", "referrer").agg(F.count(F.lit(1)).alias("n"))
    # The smallest of (-n, referrer): most visitors first, then code-point order.
    top = F.min(F.when(F.col("referrer").isNotNull(), F.struct((-F.col("n")).alias("less"), "referrer")))
    return counts.groupBy("url").agg(F.sum("n").alias("requests"), top.alias("top")).select(
        "url", "requests", F.col("top.referrer").alias("top_referrer"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_referrals")
    )


def tracked_vs_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked hits beside delivered pages per day and URL, to find pages whose tracking fails."""
    hits = records.valid_records(read_table(spark, data_dir, "track_lines"), TRACK).where(F.col("time_ms").between(MIN_TS_MS, MAX_DAY_MS))
    pages = read_requests(read_table(spark, data_dir, "access_log")).where("day is not null and status < '400' and url is not null")
    tracked = hits.select(utc_day("time_ms").alias("day"), "url", F.lit(1).alias("tracked"), F.lit(0).alias("served"))
    served = pages.select("day", "url", F.lit(0).alias("tracked"), F.lit(1).alias("served"))
    return tracked.unionByName(served).groupBy("day", "url").agg(F.sum("tracked").alias("tracked"), F.sum("served").alias("served"))


def referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per referrer over the whole log."""
    return count_by_key(referrer_lines(read_table(spark, data_dir, "access_log")), ["referrer"], "visits")


def top5_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five referrers with most visits; ties by referrer in code-point order."""
    return top_k(referrer_counts(spark, data_dir), [F.desc("visits"), F.asc("referrer")], 5)


def daily_top5_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the request time, the five referrers with most visits."""
    rows = referrer_lines(read_table(spark, data_dir, "access_log"), with_day=True)
    counts = count_by_key(rows, ["day", "referrer"], "visits")
    ranked = top_k_per_group(counts, ["day"], [F.desc("visits"), F.asc("referrer")], 5)
    return ranked.select("day", "rank", "referrer", "visits")


def approx_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent referrers from a bounded-memory sketch, recounted exactly."""
    return approx_top_items(referrer_lines(read_table(spark, data_dir, "access_log")), "referrer", 5, "visits")


_REFERRERS_SQL = r"""
WITH pieces AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS p
  FROM access_log
),
kept AS (
  SELECT p[11] AS referrer, p[4] AS time_piece FROM pieces
  WHERE len(p) > 10 AND starts_with(p[11], '"http')
)
"""

REFERRER_COUNTS_SQL = _REFERRERS_SQL + "SELECT referrer, count(*) AS visits FROM kept GROUP BY 1"

TOP5_REFERRERS_SQL = REFERRER_COUNTS_SQL + " ORDER BY visits DESC, referrer LIMIT 5"

DAILY_TOP5_REFERRERS_SQL = _REFERRERS_SQL + r""",
dated AS (
  SELECT referrer, CAST(try_strptime(substr(time_piece, 2, 11), '%d/%b/%Y') AS DATE) AS day
  FROM kept WHERE regexp_full_match(time_piece, '\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT day, CAST(rank AS INTEGER) AS rank, referrer, visits
FROM (
  SELECT day, referrer, visits, row_number() OVER (PARTITION BY day ORDER BY visits DESC, referrer) AS rank
  FROM (SELECT day, referrer, count(*) AS visits FROM dated WHERE day IS NOT NULL GROUP BY 1, 2)
)
WHERE rank <= 5
"""

DAILY_SITE_TRAFFIC_SQL = r"""
WITH parts AS (
  SELECT regexp_extract(line, '^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}):([0-9:]{8}) [+-][0-9]{4}\] "[^"]*" ([0-9]{3}) ([0-9]+|-) "[^"]*" "[^"]*"$',
                        ['client', 'day', 'clock', 'status', 'size']) AS p
  FROM access_log
)
SELECT CAST(try_strptime(p.day, '%d/%b/%Y') AS DATE) AS day, count(*) AS requests, count(DISTINCT p.client) AS clients,
       count(*) FILTER (p.status >= '400') AS errors, CAST(sum(CASE WHEN p.size = '-' THEN 0 ELSE CAST(p.size AS BIGINT) END) AS BIGINT) AS bytes_sent
FROM parts WHERE try_strptime(p.day || ' ' || p.clock, '%d/%b/%Y %H:%M:%S') IS NOT NULL GROUP BY 1
"""

_FULL_LINES_SQL = r"""
WITH parts AS (
  SELECT regexp_extract(line, '^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}):([0-9:]{8}) [+-][0-9]{4}\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "[^"]*"$',
                        ['client', 'day', 'clock', 'request', 'status', 'size', 'referrer']) AS p
  FROM access_log
),
pages AS (
  SELECT CAST(try_strptime(p.day, '%d/%b/%Y') AS DATE) AS day, p.client AS client, p.status AS status, p.referrer AS referrer,
         regexp_extract(p.request, '^[^ ]* (.*) [^ ]*$', 1, 's') AS url, regexp_matches(p.request, ' .* ', 's') AS has_url
  FROM parts WHERE try_strptime(p.day || ' ' || p.clock, '%d/%b/%Y %H:%M:%S') IS NOT NULL
)
"""

# Exact numbers; the job's own lie within 3% of them.
WEEKLY_ACTIVE_CLIENTS_SQL = _FULL_LINES_SQL + """
SELECT d.day, count(DISTINCT client) FILTER (p.day = d.day) AS clients_1d, count(DISTINCT client) AS clients_7d
FROM (SELECT DISTINCT day FROM pages) d JOIN pages p ON p.day BETWEEN d.day - 6 AND d.day GROUP BY d.day
"""

BROKEN_LINKS_SQL = _FULL_LINES_SQL + """,
counts AS (SELECT url, referrer, count(*) AS n FROM pages WHERE status = '404' AND has_url GROUP BY ALL)
SELECT url, CAST(sum(n) AS BIGINT) AS requests,
       first(referrer ORDER BY n DESC, referrer) FILTER (referrer NOT IN ('-', '')) AS top_referrer,
       coalesce(max(n) FILTER (referrer NOT IN ('-', '')), 0) AS top_referrals
FROM counts GROUP BY url
"""

TRACKED_VS_SERVED_SQL = _FULL_LINES_SQL + r""",
hits AS (
  SELECT f[2] AS url, TRY_CAST(trim(f[3], ' \t') AS BIGINT) AS time_ms
  FROM (SELECT string_split(line, ',') AS f FROM track_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '[ \t]*[+-]?[0-9]+[ \t]*')
)
SELECT day, url, CAST(sum(tracked) AS BIGINT) AS tracked, CAST(sum(served) AS BIGINT) AS served
FROM (
  SELECT CAST(make_timestamp(time_ms * 1000) AS DATE) AS day, url, 1 AS tracked, 0 AS served
  FROM hits WHERE time_ms BETWEEN -62135596800000 AND 253402300799999
  UNION ALL SELECT day, url, 0, 1 FROM pages WHERE has_url AND status < '400'
)
GROUP BY day, url
"""
