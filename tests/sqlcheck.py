"""Helpers shared by the tests: DuckDB views over the test tables and row-set comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("film_catalog", "rating_import", "rating_rows", "rating_log", "search_log", "accounts", "logins",
          "people", "trailers", "item_factors", "user_factors")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(spark_rows, duck_rows, digits: int = 6, tol: float = 1e-6):
    """Compare two row lists as multisets; floats compared within ``tol``."""
    a = sorted((tuple(_norm(x, 9) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x, 9) for x in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)
