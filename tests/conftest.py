"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from matchday.session import local_session

TABLES = ("raw_matches", "raw_player_stats", "raw_team_stats", "page_files")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="matchday-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sortable(row):
    return tuple((x is None, str(x)) for x in row)


def rows_equal(spark_df, duck_rows, columns, float_tol=1e-6):
    """Compare a Spark result with DuckDB rows as multisets, floats within tolerance."""
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    exp = [tuple(r) for r in duck_rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got_n = sorted((tuple(_norm(x) for x in r) for r in got), key=_sortable)
    exp_n = sorted((tuple(_norm(x) for x in r) for r in exp), key=_sortable)
    for g, e in zip(got_n, exp_n):
        for i, (a, b) in enumerate(zip(g, e)):
            if isinstance(a, tuple) and isinstance(b, tuple) and a and a[0] == "f" and b[0] == "f":
                assert abs(a[1] - b[1]) <= float_tol * max(1.0, abs(b[1])), (columns[i], g, e)
            else:
                assert a == b, (columns[i], g, e)
    return True


def check_against_sql(spark, folder, df, sql, columns=None):
    con = duck(folder)
    columns = columns or df.columns
    rel = con.sql(sql)
    duck_cols = rel.columns
    missing = [c for c in columns if c not in duck_cols]
    assert not missing, f"DuckDB SQL lacks {missing}"
    rows = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return rows_equal(df, rows, columns)
