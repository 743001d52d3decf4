"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from lotledger.session import build_session

TABLES = ["crawled_cars", "result_pages", "listing_state", "plan_state", "sale_state", "branch_regions"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[*]", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def rows(df) -> list[tuple]:
    """Order-insensitive comparable rows of a Spark or pandas frame."""
    pdf = df if isinstance(df, pd.DataFrame) else df.toPandas()
    pdf = pdf.copy()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime"):
            pdf[c] = pdf[c].dt.date
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)

    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)
