"""Randomness tests of the secret scan: exact p-values, and secrets that are alone in their corpus."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from streamlab.llm import secret_scan


def _direct(token: str, symbols: str) -> float:
    """The combined p-value of the three tests, by the textbook formulas."""
    codes, n, m = [symbols.index(c) for c in token], len(token), len(symbols)
    middle = (m - 1) / 2
    chi = sum((k - n / m) ** 2 / (n / m) for k in Counter(codes).values()) + (m - len(set(codes))) * n / m
    uniform = (chi - (m - 1)) / math.sqrt(2 * (m - 1) * (n - 1) / n)
    high = sum(c > middle for c in codes)
    runs = 1 + sum((a > middle) != (b > middle) for a, b in zip(codes, codes[1:]))
    expected = 2 * high * (n - high) / n + 1
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:])) / ((m * m - 1) / 12 * math.sqrt(n - 1))
    scores = uniform, (runs - expected) / math.sqrt((expected - 1) * (expected - 2) / (n - 1)), serial
    x = -sum(math.log(max(math.erfc(abs(z) / math.sqrt(2)), 1e-12)) for z in scores)
    return math.exp(-x) * (1 + x + x * x / 2)


def test_p_values_equal_a_direct_calculation(spark):
    rng = random.Random(3)
    rows = [("".join(rng.choices(symbols, k=k)), i) for i, (_, _, symbols) in enumerate(secret_scan.ENCODINGS) for k in (20, 33, 64)]
    frame = spark.createDataFrame(rows, "token string, encoding int")
    got = frame.select("token", "encoding", secret_scan.randomness(frame.token, frame.encoding).alias("p")).collect()
    for row in got:
        assert row.p == pytest.approx(_direct(row.token, secret_scan.ENCODINGS[row.encoding][2]), abs=0.005)


@pytest.mark.parametrize("size_class,found,left", [(8, 0.75, 10), (9, 0.97, 1), (12, 0.97, 1)])
def test_a_lone_secret_is_judged_by_its_own_look(size_class, found, left):
    # Random tokens have evenly spread p-values, so every bin is as likely; ordinary ones lie in the lowest bins.
    bins = range(secret_scan.BINS)
    accepted = [at for at in bins if at / secret_scan.BINS >= secret_scan.thresholds([(5, size_class, at, 1)]).get((5, size_class), 2)]
    assert len(accepted) >= found * secret_scan.BINS and min(accepted) >= left


def test_ordinary_tokens_raise_the_bar():
    ordinary = [(5, 10, at, 100) for at in range(5)]
    assert secret_scan.thresholds([*ordinary, (5, 10, 50, 1)]) == {(5, 10): pytest.approx(0.05)}
