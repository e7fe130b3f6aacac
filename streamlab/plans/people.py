"""Profile jobs over ``person_lines`` (``name,age,gender,height``).

* :func:`person_line_parse` types the lines (fields trimmed of control
  characters) and quarantines bad ones.
* :func:`names_with_count` extracts the name of every line and reports how many
  lines it processed.
* :func:`person_sql_upsert` and :func:`person_hash_upsert` stream the lines into
  the ``person_message`` table and return it: one entry per name from its
  last-arrived valid line.  :func:`stream_person_upserts` feeds any store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlab.functions.fields import text_before
from streamlab.operators import records
from streamlab.operators.scans import CHUNK, with_chunks
from streamlab.plans.formats import PERSON
from streamlab.session import new_run_dir
from streamlab.sinks.counted import read_counted, write_counted
from streamlab.sinks.keyed_table import KeyedTable
from streamlab.sinks.upsert import hash_entries, latest_per_key, stream_upserts
from streamlab.sources.tables import read_table, stream_table

logger = logging.getLogger(__name__)

PERSON_VALUES = ["age", "gender", "height"]
PERSON_MESSAGE = "person_message"


def person_rows(lines: DataFrame) -> DataFrame:
    return records.valid_records(lines, PERSON)


def person_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile line typed, or null fields with the first failed check in ``error``."""
    parsed = records.parse_lines(read_table(spark, data_dir, "person_lines"), PERSON)
    return parsed.select("seq", "name", "age", "gender", "height", "error")


def extract_names(lines: DataFrame) -> DataFrame:
    """The name of every line: the text before its first comma, nothing trimmed."""
    return lines.select("seq", text_before("line").alias("name"))


def names_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of all profile lines, one row per line, written to a table; the log reports how many lines were processed."""
    path = f"{new_run_dir(spark, 'names')}/table"
    rows = write_counted(extract_names(read_table(spark, data_dir, "person_lines")), path)
    logger.info("%d profile lines processed", rows)
    return read_counted(spark, path)


def person_table(lines: DataFrame) -> DataFrame:
    """The ``person_message`` table after applying ``lines``: latest valid values per name."""
    return latest_per_key(person_rows(lines), ["name"], "seq", PERSON_VALUES)


def person_store(folder: str) -> KeyedTable:
    """The table ``person_message`` in ``folder``, one row per name."""
    return KeyedTable(f"{folder}/{PERSON_MESSAGE}", ["name"], PERSON_VALUES)


def person_sql_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``person_message`` after all profile lines were streamed into it."""
    folder = new_run_dir(spark, "person-message")
    store = person_store(folder)
    stream_person_upserts(stream_table(spark, data_dir, "person_lines"), store, f"{folder}/checkpoint").awaitTermination()
    return store.rows(spark)


def person_hash_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the hash ``person_message``, name -> ``'age:gender:height'``, after all lines were streamed into it."""
    folder = new_run_dir(spark, "person-hash")
    hashes = KeyedTable(f"{folder}/hashes", ["key", "field"], ["value"])
    rows = person_rows(stream_table(spark, data_dir, "person_lines"))
    fields = hash_entries(rows, "name", PERSON_VALUES, keep=("seq",)).withColumn("key", F.lit(PERSON_MESSAGE))
    stream_upserts(fields, hashes, f"{folder}/checkpoint").awaitTermination()
    return hashes.rows(spark).where(F.col("key") == PERSON_MESSAGE).select("field", "value")


def versions(rows: DataFrame) -> DataFrame:
    """Each run of equal values of a name as one version, with the time until the next one began.

    Arrival order is cut into ranges, so a name with very many lines is spread
    over tasks; one row per name and range carries what the next range needs.
    """
    values = F.struct(*PERSON_VALUES)
    chunked = with_chunks(rows.withColumn("values", values), "seq")
    ranges, inside = Window.partitionBy("name").orderBy(CHUNK), Window.partitionBy("name", CHUNK).orderBy("seq")
    ends = chunked.groupBy("name", CHUNK).agg(F.max_by("values", "seq").alias("last"))
    ends = ends.select("name", CHUNK, F.lag("last").over(ranges).alias("carried"))
    before = F.coalesce(F.lag("values").over(inside), F.col("carried"))
    changed = chunked.join(ends, ["name", CHUNK]).withColumn("before", before).where("before is null or values != before")

    sizes = changed.groupBy("name", CHUNK).agg(F.count(F.lit(1)).alias("n"), F.min_by("arrival_ts", "seq").alias("first"))
    sizes = sizes.select(
        "name",
        CHUNK,
        F.coalesce(F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(ranges).alias("later"),
    )
    return changed.withColumns({"place": F.row_number().over(inside), "next": F.lead("arrival_ts").over(inside)}).join(sizes, ["name", CHUNK]).select(
        "name",
        (F.col("earlier") + F.col("place")).cast("int").alias("version"),
        *PERSON_VALUES,
        F.col("arrival_ts").alias("valid_from"),
        F.coalesce("next", "later").alias("valid_to"),
    )


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every profile, with the times between which it held."""
    return versions(records.valid_records(read_table(spark, data_dir, "person_lines"), PERSON, keep=("seq", "arrival_ts")))


def stream_person_upserts(lines_stream: DataFrame, writer, checkpoint: str, trigger: dict | None = None):
    """Parse a stream of profile lines and hand each micro-batch of valid rows to an upsert ``writer``.

    ``writer`` is a :class:`~streamlab.sinks.keyed_table.KeyedTable`, a
    :class:`~streamlab.sinks.upsert.JdbcUpsert` or a
    :class:`~streamlab.sinks.upsert.HashUpsert`; each keeps the newest row per
    name, so replays change nothing.
    """
    return stream_upserts(person_rows(lines_stream), writer, checkpoint, trigger)


_PERSON_ROWS_SQL = r"""
WITH parts AS (
  SELECT seq, arrival_ts, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM person_lines
),
person_rows AS (
  SELECT seq, arrival_ts, f[1] AS name,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
         f[3] AS gender,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS FLOAT) END AS height,
         len(f) AS n_fields
  FROM parts
)
"""

PERSON_LINE_PARSE_SQL = _PERSON_ROWS_SQL + """
SELECT seq,
       CASE WHEN err IS NULL THEN name END AS name,
       CASE WHEN err IS NULL THEN age END AS age,
       CASE WHEN err IS NULL THEN gender END AS gender,
       CASE WHEN err IS NULL THEN height END AS height,
       err AS error
FROM (SELECT *, CASE WHEN n_fields < 4 THEN 'fields' WHEN age IS NULL THEN 'age'
                     WHEN height IS NULL THEN 'height' END AS err FROM person_rows)
"""

PERSON_SQL_UPSERT_SQL = _PERSON_ROWS_SQL + """
SELECT name, arg_max(age, seq) AS age, arg_max(gender, seq) AS gender, arg_max(height, seq) AS height
FROM person_rows WHERE n_fields >= 4 AND age IS NOT NULL AND height IS NOT NULL
GROUP BY name
"""

NAMES_WITH_COUNT_SQL = """
SELECT seq, CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS name
FROM person_lines
"""

PERSON_HISTORY_SQL = _PERSON_ROWS_SQL + """
, valid AS (SELECT *, {'a': age, 'g': gender, 'h': height} AS v FROM person_rows WHERE n_fields >= 4 AND age IS NOT NULL AND height IS NOT NULL),
marked AS (SELECT *, lag(v) OVER (PARTITION BY name ORDER BY seq) AS before FROM valid)
SELECT name, CAST(row_number() OVER w AS INTEGER) AS version, age, gender, height, arrival_ts AS valid_from, lead(arrival_ts) OVER w AS valid_to
FROM marked WHERE v IS DISTINCT FROM before WINDOW w AS (PARTITION BY name ORDER BY seq)
"""
