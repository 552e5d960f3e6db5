"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tablewise.session import local_session

TABLES = [
    "match_lines",
    "goal_scorers",
    "registrations",
    "purchases",
    "note_lines",
    "employees",
    "students",
    "electives",
]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not (
        session.sparkContext.getCheckpointDir()
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch() -> str:
    """A fresh folder for files a test writes itself."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame equals the SQL result: same columns, same rows (as a multiset,
    or as a sequence when ``ordered``)."""
    cur = duck(folder).execute(sql)
    expected = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    assert df.columns == [d[0] for d in cur.description]
    got = rows_of(df)
    if ordered:
        assert got == expected
    else:
        assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)
