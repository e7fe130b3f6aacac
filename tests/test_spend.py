"""Purchase jobs: exact comparison with their SQL statements, plus small hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from streamlab.operators.windows import split_late
from streamlab.plans import spend

CASES = [
    ("spend_line_parse", ["seq"]),
    ("user_spend_10s", ["user_id", "window_start"]),
    ("late_spend_rows", ["seq"]),
    ("user_spend_10s_backfill", ["user_id", "window_start"]),
    ("user_spend_daily", ["user_id", "day"]),
    ("user_spend_hourly_top5", ["window_start", "rank"]),
    ("user_mean_spend_30s", ["user_id", "window_start"]),
    ("running_user_spend", ["seq"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_spend_jobs_match_sql(spark, sf001, name, key):
    df = getattr(spend, name)(spark, sf001)
    assert_matches_sql(df, getattr(spend, name.upper() + "_SQL"), sf001, ["spend_lines"], key)


def test_late_rows_and_kept_rows_cover_valid_rows(spark, sf0001):
    valid = spend.spend_rows(spark, sf0001).count()
    late = spend.late_spend_rows(spark, sf0001).count()
    kept = split_late(spend.spend_rows(spark, sf0001), "10 seconds", 2000).where(~F.col("late")).count()
    assert late + kept == valid


def test_watermark_drops_rows_behind_closed_windows(spark):
    # Timed spend made up for the test, with out-of-order rows; seq gives the arrival order.
    rows = [
        (0, 1, 10.0, 1000),
        (1, 1, 20.0, 9000),
        (2, 1, 1.0, 11000),
        (3, 1, 5.0, 3000),
        (4, 1, 2.0, 12000),
        (5, 1, 100.0, 4000),
        (6, 1, 1000.0, 5000),
        (7, 1, 7.0, 22000),
    ]
    df = spark.createDataFrame(rows, "seq long, user_id int, spend double, time_ms long")
    out = split_late(df, "10 seconds", 2000)
    late = sorted(r.seq for r in out.where("late").collect())
    # Row 5 meets watermark 12000 - 2000 = 10000 >= 9999: late; row 6 too.  Row 3 meets 9000, still open.
    assert late == [5, 6]
    wm = {r.seq: r.watermark_ms for r in out.collect()}
    assert wm[0] is None and wm[1] == -1000 and wm[3] == 9000 and wm[7] == 10000


def test_backfill_runs_replace_earlier_windows(spark, sf0001, tmp_path):
    table = str(tmp_path / "spend10")
    full = spend.user_spend_10s_backfill(spark, sf0001)
    # A first run with halved spend, then the true recomputation: the later run must win.
    spend.write_backfill(full.withColumn("spend", F.col("spend") / 2), table, "20240101T000000")
    spend.write_backfill(full, table, "20240102T000000")
    current = spend.current_spend_windows(spark, table)
    from conftest import assert_same_rows

    assert_same_rows(current.toPandas(), full.toPandas(), ["user_id", "window_start"])
