"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from seatlake.session import build_session

TABLES = [
    "admission_plans",
    "plan_lines",
    "plan_deliveries",
    "regional_plans",
    "province_names",
    "list_985",
    "list_211",
    "province_985",
    "province_211",
    "university_locations",
    "first_class_disciplines",
    "exam_candidates",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]", shuffle_partitions=4, app="seatlake-tests", checkpoint_dir=tempfile.mkdtemp(prefix="seatlake-tests-")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of a folder registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, round(value, 6) if abs(value) < 1e12 else value)
    if isinstance(value, (list, tuple)):
        return (3, tuple(_norm(v) for v in value))
    if hasattr(value, "tolist"):
        return (3, tuple(_norm(v) for v in value.tolist()))
    if isinstance(value, bool):
        return (4, int(value))
    if isinstance(value, int):
        return (2, float(value))
    return (5, str(value))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Multiset (or ordered) equality with floats compared to 1e-9 relative."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a), sorted(e)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if va[0] == 2 and ve[0] == 2:
                assert math.isclose(va[1], ve[1], rel_tol=1e-9, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)
