"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotledger.session import run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    What follows starts from the files: a lost executor costs no second run of
    the steps before, and the planner knows the table's real size.
    """
    path = f"{run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
