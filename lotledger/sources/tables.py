"""Readers for the input tables, always with a declared schema.

Every reader takes the folder that holds ``<table>.parquet`` and returns a
lazy DataFrame; column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotledger import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def _dealt(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    return df if partitions is None else df.repartition(partitions, *keys)


def read_crawled_cars(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Crawled rows as stored. ``partitions`` deals a table kept in one unsplittable file over so many tasks."""
    return _dealt(read_table(spark, base_dir, "crawled_cars", schemas.CRAWLED_CARS), partitions, "snapshot_id", "id")


def read_result_pages(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Result pages as stored; ``partitions`` as for ``read_crawled_cars``."""
    df = read_table(spark, base_dir, "result_pages", schemas.RESULT_PAGES)
    return _dealt(df, partitions, "snapshot_id", "attempt", "section", "page_no")


def snapshot_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                  timestamp_format: str | None = None) -> DataFrame:
    """Crawled listing records from Parquet, JSON lines or CSV (with header), one declared schema.

    Text formats fail on a malformed record instead of turning it into nulls,
    since a silently emptied row would later count its car as sold.
    """
    reader = spark.read.schema(schemas.CRAWLED_CARS)
    if fmt == "parquet":
        return reader.parquet(path)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "csv":
        return (reader.option("header", True).option("multiLine", True).option("nullValue", "\\N")
                .option("mode", "FAILFAST").csv(path))
    raise ValueError(f"unsupported snapshot format: {fmt}")


def read_branch_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "branch_regions", schemas.BRANCH_REGIONS)


@dataclass(frozen=True)
class State:
    """The three merged state tables: listings, plans and sale status."""

    listings: DataFrame
    plans: DataFrame
    status: DataFrame

    def persist(self) -> "State":
        return State(self.listings.persist(), self.plans.persist(), self.status.persist())

    def unpersist(self) -> None:
        for df in (self.listings, self.plans, self.status):
            df.unpersist()


def read_state(spark: SparkSession, base_dir: str) -> State:
    """Reads listing_state, plan_state and sale_state from ``base_dir``."""
    return State(
        listings=read_table(spark, base_dir, "listing_state", schemas.LISTINGS),
        plans=read_table(spark, base_dir, "plan_state", schemas.PLANS),
        status=read_table(spark, base_dir, "sale_state", schemas.STATUS),
    )


def state_scan(spark: SparkSession, base_dir: str) -> State:
    """The three state tables of ``base_dir`` (same as ``read_state``)."""
    return read_state(spark, base_dir)
