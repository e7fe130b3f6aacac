"""Idempotent upserts: the last arrival per key wins and replays change nothing."""

from __future__ import annotations

import json
import os

from streamlab.plans import people
from streamlab.sinks.keyed_table import KeyedTable
from streamlab.sinks.upsert import HashUpsert, JdbcUpsert


class FileHashClient:
    """A stand-in key-value store that appends each call to a JSON-lines file."""

    def __init__(self, path):
        self.path = path

    def set_newer(self, key, entries):
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps({"key": key, "entries": entries}) + "\n")

    def close(self):
        return None


def _replay(path):
    store, newest = {}, {}
    if os.path.exists(path):
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                rec = json.loads(line)
                for field, (value, seq) in rec["entries"].items():
                    if seq > newest.get((rec["key"], field), -1):
                        newest[rec["key"], field] = seq
                        store.setdefault(rec["key"], {})[field] = value
    return store


# Profile lines made up for the test; seq is the arrival order.
FIRST = [(0, "Ines,41,woman,165.5"), (1, "周舟,33,man,171.0"), (2, "Tariq,27,man,184.6"), (3, "Olga,58,woman,159.3"), (4, "林溪,36,woman,168.8")]
SECOND = [(5, "Ines,42,woman,165.5"), (6, "Ines,43,woman,166.0")]


def test_hash_upsert_last_write_wins_and_replays_are_noops(spark, tmp_path):
    path = str(tmp_path / "hash.jsonl")
    writer = HashUpsert("person_message", "name", people.PERSON_VALUES, lambda: FileHashClient(path))
    for batch_id, rows in enumerate([FIRST, SECOND, SECOND, FIRST]):
        batch = people.person_rows(spark.createDataFrame(rows, "seq long, line string"))
        writer(batch, batch_id)
    store = _replay(path)["person_message"]
    assert len(store) == 5
    assert store["Ines"] == "43:woman:166.0" and store["Olga"] == "58:woman:159.3"


def test_hash_upsert_stream(spark, tmp_path):
    src = tmp_path / "lines"
    spark.createDataFrame(FIRST + SECOND, "seq long, line string").write.parquet(str(src))
    path = str(tmp_path / "hash.jsonl")
    writer = HashUpsert("person_message", "name", people.PERSON_VALUES, lambda: FileHashClient(path))
    stream = spark.readStream.schema("seq long, line string").parquet(str(src))
    q = people.stream_person_upserts(stream, writer, str(tmp_path / "ck"))
    q.awaitTermination()
    assert _replay(path)["person_message"]["Ines"] == "43:woman:166.0"


def test_sql_merge_statement():
    sink = JdbcUpsert("jdbc:none", "person_message", ["name"], ["name", "age", "gender", "height"])
    sql = sink.merge_sql()
    assert sql.startswith("MERGE INTO person_message t USING person_message_staging s ON t.name = s.name")
    assert "WHEN MATCHED AND s.seq > t.seq THEN UPDATE SET age = s.age, gender = s.gender, height = s.height, seq = s.seq" in sql


def test_upsert_statement_per_database():
    cols = ["name", "age", "gender", "height"]
    mysql = JdbcUpsert("jdbc:mysql://db/app", "person_message", ["name"], cols).merge_sql()
    assert "ON DUPLICATE KEY UPDATE age = IF(VALUES(seq) > person_message.seq, VALUES(age), person_message.age)" in mysql
    assert mysql.endswith("seq = IF(VALUES(seq) > person_message.seq, VALUES(seq), person_message.seq)")
    pg = JdbcUpsert("jdbc:postgresql://db/app", "person_message", ["name"], cols).merge_sql()
    assert "ON CONFLICT (name) DO UPDATE SET age = EXCLUDED.age" in pg
    assert pg.endswith("WHERE EXCLUDED.seq > person_message.seq")


def test_keyed_table_ignores_older_batches(spark, tmp_path):
    store = people.person_store(str(tmp_path))
    for batch_id, rows in enumerate([SECOND, FIRST, SECOND, FIRST]):
        store(people.person_rows(spark.createDataFrame(rows, "seq long, line string")), batch_id)
    got = {r.name: r.age for r in store.rows(spark).collect()}
    assert got == {"Ines": 43, "周舟": 33, "Tariq": 27, "Olga": 58, "林溪": 36}


def test_hash_upsert_small_pipelines(spark, tmp_path):
    path = str(tmp_path / "hash.jsonl")
    writer = HashUpsert("person_message", "name", people.PERSON_VALUES, lambda: FileHashClient(path), pipeline_size=2)
    writer(people.person_rows(spark.createDataFrame(FIRST + SECOND, "seq long, line string")), 0)
    store = _replay(path)["person_message"]
    assert len(store) == 5 and store["Ines"] == "43:woman:166.0"
    with open(path, encoding="utf-8") as fh:
        assert all(len(json.loads(line)["entries"]) <= 2 for line in fh)


def test_keyed_table_stays_small_and_ignores_replays(spark, tmp_path):
    """Forty made-up batches, merged every five: few files are read, and old batches change nothing."""
    store = KeyedTable(str(tmp_path / "t"), ["k"], ["v"], merge_every=5, files=2)
    batches = [spark.createDataFrame([(b % 7, b, b), (100 + b, b, b)], "k int, v int, seq int").coalesce(1) for b in range(40)]
    want = {}
    for b, batch in enumerate(batches):
        store(batch, b)
        want |= {b % 7: b, 100 + b: b}
    assert {r.k: r.v for r in store.rows(spark).collect()} == want
    opened = store.rows(spark).inputFiles()
    assert len(opened) <= 2 + 5 * 2
    assert len(list((tmp_path / "t" / "batches").glob("batch_id=*"))) <= 10
    for b in (0, 17, 39):
        store(batches[b], b)
    store(batches[3], 40)  # the same rows as a new batch
    assert {r.k: r.v for r in store.rows(spark).collect()} == want
    again = KeyedTable(str(tmp_path / "t"), ["k"], ["v"], merge_every=5, files=2)
    again(batches[5], 5)
    assert {r.k: r.v for r in again.rows(spark).collect()} == want
