"""Storage of a replay's state after every accepted snapshot, as validity intervals.

Layout under ``root``::

    run=<id>/slots       k, snapshot_id of every accepted slot
    run=<id>/listings    listing row versions with valid_from, valid_to
    run=<id>/plans       plan row versions with valid_from, valid_to
    run=<id>/status      status row versions with valid_from, valid_to
    _published/run=<id>  one marker row per version: snapshot_id and row counts

A run writes its four tables first and its markers last, so a run that stops
midway publishes nothing and every earlier version stays readable. Row counts
in the markers are computed from the tables as read back from storage. When
two runs publish the same snapshot_id, readers use the newer run, so
republishing adds no version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from lotledger.operators.versions import rows_per_version
from lotledger.sources.tables import State


class StateHistory:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def publish(self, slots: DataFrame, listings: DataFrame, plans: DataFrame, status: DataFrame) -> str:
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        base = f"{self.root}/run={run}"
        slots.select("k", "snapshot_id").write.mode("overwrite").parquet(f"{base}/slots")
        for name, df in (("listings", listings), ("plans", plans), ("status", status)):
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        read = self.spark.read
        written_slots = read.parquet(f"{base}/slots")
        counts = written_slots
        for name, col in (("listings", "listing_rows"), ("plans", "plan_rows"), ("status", "status_rows")):
            counts = counts.join(rows_per_version(read.parquet(f"{base}/{name}"), written_slots, col), "k")
        (
            counts.select("snapshot_id", "k", "listing_rows", "plan_rows", "status_rows")
            .coalesce(1).write.mode("overwrite").json(f"{self.root}/_published/run={run}")
        )
        return run

    def markers(self) -> DataFrame:
        """One row per published snapshot_id: the newest run that published it."""
        try:
            m = self.spark.read.schema(
                "snapshot_id BIGINT, k INT, listing_rows BIGINT, plan_rows BIGINT, status_rows BIGINT, run STRING"
            ).json(f"{self.root}/_published")
        except AnalysisException:
            return self.spark.createDataFrame(
                [], "snapshot_id BIGINT, k INT, listing_rows BIGINT, plan_rows BIGINT, status_rows BIGINT, run STRING"
            )
        newest = Window.partitionBy("snapshot_id").orderBy(F.col("run").desc())
        return m.withColumn("r", F.row_number().over(newest)).filter("r = 1").drop("r")

    def versions(self) -> DataFrame:
        return self.markers().select("snapshot_id", "listing_rows", "plan_rows", "status_rows")

    def read(self, snapshot_id: int | None = None) -> State | None:
        """The state right after ``snapshot_id`` (default: the newest published version)."""
        m = self.markers()
        if snapshot_id is not None:
            m = m.filter(F.col("snapshot_id") == F.lit(snapshot_id))
        row = m.orderBy(F.col("snapshot_id").desc()).first()
        if row is None:
            return None
        base, k = f"{self.root}/run={row['run']}", row["k"]

        def at(name):
            df = self.spark.read.parquet(f"{base}/{name}")
            valid = (F.col("valid_from") <= F.lit(k)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(k)))
            return df.filter(valid).drop("valid_from", "valid_to")

        return State(at("listings"), at("plans"), at("status"))
