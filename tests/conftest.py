"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from streamlab.session import build_session


_HERE = os.path.dirname(os.path.abspath(__file__))
# Python workers import the package and the test helpers from the same folders as this process.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [os.path.dirname(_HERE), _HERE, os.environ.get("PYTHONPATH", "")] if p
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "streamlab-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with ``tables`` of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = (s.dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s).astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s)
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (list, tuple)) or (
            s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "tolist")
        ):
            out[c] = s.map(lambda v: None if v is None else tuple(v))
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None, rtol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats compared with ``rtol``."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected[list(got.columns)])
    order = key or list(g.columns)
    g = _nulls_as_none(g.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True))
    e = _nulls_as_none(e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True))
    pd.testing.assert_frame_equal(g, e, check_dtype=False, check_exact=False, rtol=rtol, atol=1e-9)


def _nulls_as_none(frame: pd.DataFrame) -> pd.DataFrame:
    """One null marker on both sides: columns holding nulls become objects with None."""
    out = frame.copy()
    for c in out.columns:
        if out[c].isna().any() and not pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype(object).where(out[c].notna(), None)
    return out


def assert_matches_sql(df, sql: str, data_dir: str, tables: list[str], key: list[str] | None = None, rtol: float = 1e-9) -> None:
    """The Spark result ``df`` equals DuckDB's result of ``sql`` over the same tables."""
    expected = duck(data_dir, tables).execute(sql).df()
    assert_same_rows(df.toPandas(), expected, key, rtol)
