"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import math
import os
import sys

import duckdb
import pytest

from mercato.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    """Folder of one sample of the raw tables: sf0.001, sf0.01, sf0.1, or odd (nulls and repeats)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("mercato-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _sort_key(row):
    rounded = tuple((v is None, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)
    exact = tuple((v is None, repr(v)) for v in row)
    return rounded, exact


def same_rows(got, expected, rel=1e-9) -> bool:
    """Multiset equality of row tuples; floats compare with a relative tolerance."""
    a = sorted((tuple(r) for r in got), key=_sort_key)
    b = sorted((tuple(r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
