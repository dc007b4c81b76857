"""Shared fixtures: one local session, the folder of test tables, helpers."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from barlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlake-tests-")
    session = build_session(
        "local[4]",
        app_name="barlake-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="barlake-test-run-")


def norm(value, places: int = 6):
    """Comparable form of a result value: rounded floats, NaN as text, times as text."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if hasattr(value, "isoformat"):
        return str(value)[:19]
    if isinstance(value, (list, tuple)):
        return str(value)
    return value


def as_bag(rows, places: int = 6) -> list:
    return sorted((tuple(norm(v, places) for v in r) for r in rows), key=repr)


def _sort_key(row) -> str:
    return repr(tuple(round(v, 3) if isinstance(v, float) and not math.isnan(v) else norm(v) for v in row))


def same_rows(ours, theirs, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal as multisets, floats within a tolerance (engines may sum in another order)."""
    if len(ours) != len(theirs):
        return False
    for a, b in zip(sorted(ours, key=_sort_key), sorted(theirs, key=_sort_key)):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) or math.isnan(y):
                    if not (math.isnan(x) and math.isnan(y)):
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif norm(x) != norm(y):
                return False
    return True
