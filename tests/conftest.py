"""Shared fixtures: a local Spark session, table folders and a DuckDB connection.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    from tillflow.session import build_session
    scratch = tempfile.mkdtemp(prefix="tillflow-tests-")
    session = build_session("tillflow-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
                                   "spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tillflow-scratch-")


def tables_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return tables_dir(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return tables_dir(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = tables_dir(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck_for(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in sorted(os.listdir(folder)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, fname)}')")
    return con
