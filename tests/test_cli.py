"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import pandas as pd

from streamlab.__main__ import main
from streamlab.jobs import JOBS


def test_every_job_has_a_description():
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())


def test_run_writes_result(spark, sf0001, tmp_path):
    out = tmp_path / "top"
    JOBS["top_words"](spark, sf0001).write.parquet(str(out))
    assert len(pd.read_parquet(out)) == 5
    assert main(["list"]) == 0
