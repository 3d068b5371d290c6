"""Shared fixtures: one local Spark session, table folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from inboxlens.session import build_session
from inboxlens.sources import schemas

TABLES = ["sms_messages", "contacts", "outbox", "responses", "delivery_events", "mark_requests",
          "thread_requests"]


@pytest.fixture(scope="session")
def spark():
    # A new folder for each test run: jobs resume where earlier runs over the same tables stopped.
    session = build_session("local[4]", app_name="inboxlens-tests", shuffle_partitions=4,
                            extra_conf={"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
                                        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="inboxlens-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="inboxlens-case-")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def assert_same_rows(got, expected, rel: float = 1e-9) -> None:
    """Order-free equality of row lists; doubles compare with a relative tolerance."""
    def key(r):
        return tuple((x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x))
                     for x in r)
    got, expected = sorted(map(tuple, got), key=key), sorted(map(tuple, expected), key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)


def as_multiset(rows) -> list[tuple]:
    """Rows as sorted normalised tuples, for order-free comparison."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, **tables) -> str:
    """Write small test tables (lists of tuples) as ``NAME.parquet`` under ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
