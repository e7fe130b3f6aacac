"""Texts with very many matches are read in time that grows with their length. All addresses are made up."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from streamlab.llm import mixing
from streamlab.llm.pii import pseudonymised
from streamlab.llm.spans import pieces, placed


def test_places_of_many_matches(spark):
    texts = ["", "x", "12", " 1 22 é333", "".join(f"é{i} " for i in range(2_500)), "7 " * 100, "7 " * 101]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for row in table.select("t", placed(pieces(F.col("t"), "[0-9]+")).alias("found")).collect():
        assert [tuple(s) for s in row.found] == [(*m.span(), m.group()) for m in re.finditer("[0-9]+", row.t)]


def test_time_grows_with_the_matches(spark):
    def seconds(n: int) -> float:
        table = spark.createDataFrame([("2024-05-06 " * n,)], "t string").select(F.size(placed(pieces(F.col("t"), "[0-9-]+"))).alias("n"))
        began = time.monotonic()
        assert table.first()["n"] == n
        return time.monotonic() - began

    seconds(1_000)
    assert seconds(80_000) < 4 * seconds(40_000) + 2


def test_mail_address_with_very_many_labels(spark):
    docs = spark.createDataFrame([(1, "x@a" + ".a" * 100_000)], "doc_id long, text string")
    assert pseudonymised(docs).count() == 1
    pseudonymised(docs).write.format("noop").mode("overwrite").save()


def test_mix_does_not_depend_on_shuffle_partitions(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 17 + 1), "ab"[i % 3 == 0]) for i in range(900)], "doc_id long, text string, source string")
    before, taken = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("8", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            taken.append({r["id"]: r["copies"] for r in mixing.with_copies(docs).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert taken[0] == taken[1]
