"""The live jobs write what the batch jobs compute from the same table."""

from __future__ import annotations

import inspect

import pytest

from conftest import assert_same_rows
from streamlab.jobs import JOBS
from streamlab.plans import live

LIVE = {n: f for n, f in inspect.getmembers(live, inspect.isfunction) if f.__module__ == live.__name__ and not n.startswith("_")}


@pytest.mark.parametrize("name", sorted(LIVE))
def test_live_equals_batch(spark, sf0001, name):
    assert_same_rows(LIVE[name](spark, sf0001).toPandas(), JOBS[name](spark, sf0001).toPandas(), rtol=1e-7)
