"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from footfall.session import build_session

TABLES = ("weekly_patterns", "social_distancing", "home_panel_summary", "core_poi",
          "geo_supplement", "zones", "fips_to_state", "naics_sector", "naics_subsector",
          "vendor_objects", "landed_objects", "monthly_patterns", "brand_info", "fips_to_county")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="footfall-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every test table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """The Spark result and the DuckDB rows hold the same multiset of rows."""
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), \
            f"first difference: {g} != {w}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
