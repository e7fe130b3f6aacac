"""The shared state folder comes from the session and runs get fresh folders under it."""

from __future__ import annotations

import os

from streamlab.session import new_run_dir, state_root


def test_state_root_reads_the_session_setting(spark):
    root = state_root(spark)
    assert root and spark.conf.get("spark.checkpoint.dir").rstrip("/") == root
    assert state_root(spark) == root


def test_run_folders_are_new_and_empty(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    for path in (a, b):
        local = path[len("file:"):] if path.startswith("file:") else path
        assert os.path.isdir(local) and not os.listdir(local)
