"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from vigil.session import build_session

TABLES = ("mst_txn", "mst_account", "mst_customer", "stg_txn", "stg_account", "stg_customer", "ref_txn_type",
          "rule_def", "load_batch", "alert", "alert_delivery", "consumer_action", "alert_txn")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "vigil-tests", 4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duck(folder: str, sql: str):
    """Run SQL in DuckDB over the tables of a folder, registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]
