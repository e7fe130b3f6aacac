"""Parallel ordered scans equal their one-pass definitions, whatever the chunking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamlab.operators.scans import prefix_max_before, running_total, with_chunks


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for i in range(3000):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 40)  # key 1 is hot
        out.append((i * 3 + rng.randint(0, 2), key, rng.randint(-50, 1000), None if rng.random() < 0.01 else rng.randint(-5, 9)))
    return out


@pytest.mark.parametrize("chunks", [1, 7, 64])
def test_prefix_max_before(spark, rows, chunks):
    df = spark.createDataFrame(rows, "seq long, key int, t long, v int")
    got = {r.seq: r.m for r in prefix_max_before(with_chunks(df, "seq", chunks), ["seq"], "t", "m").collect()}
    best = None
    for seq, _, t, _ in sorted(rows):
        assert got[seq] == best
        best = t if best is None else max(best, t)


@pytest.mark.parametrize("chunks", [1, 7, 64])
def test_running_total_per_key(spark, rows, chunks):
    df = spark.createDataFrame(rows, "seq long, key int, t long, v int")
    got = {r.seq: r.s for r in running_total(with_chunks(df, "seq", chunks), ["key"], ["seq"], F.col("v"), "s").collect()}
    sums = {}
    for seq, key, _, v in sorted(rows):
        sums[key] = sums.get(key, 0) + (v or 0)
        assert got[seq] == sums[key]
