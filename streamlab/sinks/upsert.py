"""Idempotent upserts of a stream into keyed stores.

Each micro-batch is first reduced to one row per key, the one with the
largest arrival sequence (``max_by`` with a partial aggregate, so a hot key
costs one row per task before the shuffle).  The store keeps each row's
sequence and takes only newer rows, so the last arrival wins even if an older
batch is replayed or lands late.

Two remote stores are supported (``keyed_table`` has one on shared storage):

* a SQL table over JDBC: the batch is written in parallel to a staging table,
  then one ``MERGE`` statement updates or inserts by key in a transaction;
* a key-value hash: every partition opens one client and sends its fields in
  bulk; a second hash, ``<key>:seq``, holds their sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], seq_col: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``seq_col``."""
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(seq_col)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


@dataclass
class JdbcUpsert:
    """``foreachBatch`` writer: update-or-insert rows of a batch into ``table`` by ``keys``.

    ``table`` has ``columns`` and ``seq_col``; a row is updated only by a newer one.
    The staging table is replaced by each batch with a parallel JDBC write;
    the ``MERGE`` runs on the Spark driver through the JVM's JDBC driver
    manager, so one statement per batch crosses the network, not one per row.
    """

    url: str
    table: str
    keys: list[str]
    columns: list[str]
    seq_col: str = "seq"
    properties: dict | None = None
    staging_suffix: str = "_staging"

    def merge_sql(self) -> str:
        """The statement that applies the staging table: standard ``MERGE``, or the
        ``mysql`` / ``postgresql`` upsert forms when the URL names those databases."""
        staging = self.table + self.staging_suffix
        seq, columns = self.seq_col, [*self.columns, self.seq_col]
        cols = ", ".join(columns)
        values = [c for c in columns if c not in self.keys]
        if self.dialect == "mysql":
            # Assignments run from left to right, so the sequence is compared before it changes.
            sets = ", ".join(f"{c} = IF(VALUES({seq}) > {self.table}.{seq}, VALUES({c}), {self.table}.{c})" for c in values)
            return f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
        if self.dialect == "postgresql":
            sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in values)
            keys = ", ".join(self.keys)
            return f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {staging} ON CONFLICT ({keys}) DO UPDATE SET {sets} WHERE EXCLUDED.{seq} > {self.table}.{seq}"
        on = " AND ".join(f"t.{k} = s.{k}" for k in self.keys)
        sets = ", ".join(f"{c} = s.{c}" for c in values)
        vals = ", ".join(f"s.{c}" for c in columns)
        return (
            f"MERGE INTO {self.table} t USING {staging} s ON {on} "
            f"WHEN MATCHED AND s.{seq} > t.{seq} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
        )

    @property
    def dialect(self) -> str:
        for name in ("mysql", "mariadb", "postgresql"):
            if self.url.startswith(f"jdbc:{name}:"):
                return "mysql" if name == "mariadb" else name
        return "merge"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        values = [c for c in self.columns if c not in self.keys]
        reduced = latest_per_key(batch, self.keys, self.seq_col, [*values, self.seq_col])
        props = dict(self.properties or {})
        reduced.write.mode("overwrite").option("truncate", "true").jdbc(self.url, self.table + self.staging_suffix, properties=props)
        jvm = batch.sparkSession.sparkContext._jvm
        java_props = jvm.java.util.Properties()
        for k, v in props.items():
            java_props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, java_props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(self.merge_sql())
            stmt.close()
            conn.commit()
        finally:
            conn.close()


def hash_entries(df: DataFrame, field_col: str, value_cols: list[str], sep: str = ":", keep: tuple[str, ...] = ()) -> DataFrame:
    """``field`` and ``value``: the value columns as text joined by ``sep``; then the columns ``keep``.

    Uses ``concat`` rather than ``concat_ws`` so that a null value yields a
    null entry instead of silently shifting the fields.
    """
    parts = []
    for i, c in enumerate(value_cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return df.select(F.col(field_col).alias("field"), F.concat(*parts).alias("value"), *keep)


@dataclass
class HashUpsert:
    """``foreachBatch`` writer: sets every field of the hash ``key`` to its latest value.

    ``client_factory`` returns an object with ``set_newer(key, entries)``, which
    takes ``field: (value, seq)`` and leaves fields with a sequence as large
    alone (one round trip per call), and ``close()``.  It is called at most once
    per partition on the executors, so it must be importable there; fields go
    out in calls of at most ``pipeline_size`` entries.  A null value fails
    the batch: filter or fill such rows first.
    """

    key: str
    field_col: str
    value_cols: list[str]
    client_factory: Callable[[], object]
    seq_col: str = "seq"
    pipeline_size: int = 10_000

    def entries(self, batch: DataFrame) -> DataFrame:
        latest = latest_per_key(batch, [self.field_col], self.seq_col, [*self.value_cols, self.seq_col])
        return hash_entries(latest, self.field_col, self.value_cols, keep=(self.seq_col,))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key, factory, size, seq = self.key, self.client_factory, self.pipeline_size, self.seq_col

        def send(rows: Iterable) -> None:
            client = None
            entries: dict = {}
            try:
                for r in rows:
                    if r["value"] is None:
                        raise ValueError(f"field {r['field']!r} has a null value")
                    entries[r["field"]] = r["value"], r[seq]
                    if len(entries) >= size:
                        client = client or factory()
                        client.set_newer(key, entries)
                        entries = {}
                if entries:
                    client = client or factory()
                    client.set_newer(key, entries)
            finally:
                if client is not None:
                    client.close()

        self.entries(batch).foreachPartition(send)


class RedisHashClient:
    """``set_newer`` over a redis-py connection, when that package is installed."""

    # Runs in the server, so no other writer comes between comparing and setting.  Sequences are exact up to 2**53.
    SET_NEWER = """
    for i = 1, #ARGV, 3 do
        local known = redis.call('HGET', KEYS[2], ARGV[i])
        if not known or tonumber(ARGV[i + 2]) > tonumber(known) then
            redis.call('HSET', KEYS[1], ARGV[i], ARGV[i + 1])
            redis.call('HSET', KEYS[2], ARGV[i], ARGV[i + 2])
        end
    end
    """

    def __init__(self, **connection):
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("the redis package is needed for RedisHashClient") from exc
        self._conn = redis.Redis(**connection)

    def set_newer(self, key: str, entries: dict[str, tuple[str, int]]) -> None:
        flat = [part for field, (value, seq) in entries.items() for part in (field, value, seq)]
        self._conn.eval(self.SET_NEWER, 2, key, f"{key}:seq", *flat)

    def close(self) -> None:
        self._conn.close()


def stream_upserts(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None):
    """Run ``writer`` on every micro-batch of ``stream``; progress is kept in ``checkpoint``."""
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer)
    return query.trigger(**(trigger or {"availableNow": True})).start()
