"""Keeping the merged state current while crawled rows land, in any landing order.

Rows arrive through a file stream in landing order. Each micro-batch:

1. writes its rows to a landing table (``landed/snapshot_id=<slot>/batch=<id>``; rewriting the
   same batch id after a restart replaces it, so a replayed batch is harmless);
2. finds the slots that gained rows never landed before (a slot that lands a
   second time with the same rows gains none and changes nothing);
3. picks a base: the newest published state that already reflects every
   landed slot up to its own last slot and no slot at or after the earliest
   changed slot. When a slot lands late, this rolls back to the state before
   it, so slots are always applied in snapshot_id order;
4. replays every landed slot after the base in one closed-form pass and
   publishes the result as a new version of all three tables, of which only
   the rows that differ from the base are written.

The stream's checkpoint records which files were read; the published
versions and a small landing log (slot, batch) record what was applied. A
stop at any point and a restart from the checkpoint therefore converge to the
same state as one uninterrupted run.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lotledger import schemas, session
from lotledger.operators import clean, replay, stage
from lotledger.sources import tables
from lotledger.sources.state_store import StateStore
from lotledger.sources.tables import State

LOG_SCHEMA = T.StructType([T.StructField("snapshot_id", T.LongType()), T.StructField("batch", T.LongType())])


def stream_source_path(path: str) -> str:
    """A file-stream path for ``path``: a folder as is, or a glob matching exactly one file."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


class SnapshotStream:
    def __init__(self, spark: SparkSession, initial: State, work_dir: str):
        self.spark = spark
        self.initial = initial
        self.work = work_dir.rstrip("/")
        self.store = StateStore(spark, f"{self.work}/state")

    # -- storage helpers -------------------------------------------------------

    def _landed(self) -> DataFrame:
        schema = T.StructType(list(schemas.CRAWLED_CARS.fields) + [T.StructField("batch", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(f"{self.work}/landed")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.work}/log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    # -- one micro-batch ---------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.store.is_published(version):
            return
        rows = batch.select(*[f.name for f in schemas.CRAWLED_CARS.fields]).withColumn("batch", F.lit(batch_id).cast("long"))
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_id", "batch").parquet(f"{self.work}/landed")
        )
        landed = self._landed()
        mine_all = landed.filter(F.col("batch") == batch_id)
        slots = [r["snapshot_id"] for r in mine_all.select("snapshot_id").distinct().collect()]
        # Only earlier landings of the same slots can make this batch's rows old news;
        # the filter on the partition column prunes every other slot's files.
        before = landed.filter(F.col("snapshot_id").isin(slots) & (F.col("batch") < batch_id))
        if before.isEmpty():
            touched = sorted(slots)
        else:
            mine, earlier = clean.drop_duplicate_rows(mine_all), clean.drop_duplicate_rows(before)
            cond = [mine[c].eqNullSafe(earlier[c]) for c in clean.SNAPSHOT_COLUMNS]
            fresh = mine.join(earlier, cond, "left_anti").select("snapshot_id").distinct()
            touched = sorted(r["snapshot_id"] for r in fresh.collect())
        (
            self.spark.createDataFrame([(s, batch_id) for s in touched], LOG_SCHEMA)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(f"{self.work}/log")
        )
        if not touched:
            return
        base = self._base_version(min(touched), batch_id)
        base_state = self.initial if base is None else self.store.read(base.version)
        base_slot = 0 if base is None else base.snapshot_id
        after = landed.filter(F.col("snapshot_id") > F.lit(base_slot))
        # The three published tables all read the staged rows and the replay's presence rows.
        staged = stage.stage_snapshots(after.drop("batch")).accepted().persist(StorageLevel.MEMORY_AND_DISK)
        r = replay.replay(base_state, staged).cache()
        last = landed.agg(F.max("snapshot_id").alias("s")).first()["s"]
        try:
            self.store.publish(r.state, version, last, None if base is None else base.version)
        finally:
            r.release()
            staged.unpersist()

    def _base_version(self, first_changed: int, batch_id: int):
        """Newest version that reflects all landed slots up to its last slot and none from first_changed on.

        None means the starting state, which reflects no landed slot at all.
        """
        log = [(r["snapshot_id"], r["batch"]) for r in self._log().collect()]
        best = None
        for p in self.store.published():
            if p.snapshot_id >= first_changed or p.version > batch_id:
                continue
            landed_after = [s for s, b in log if s <= p.snapshot_id and b >= p.version]
            if landed_after:
                continue
            if best is None or p.version > best.version:
                best = p
        return best

    # -- running -------------------------------------------------------------------

    def start(self, source: str, available_now: bool = True, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(schemas.CRAWLED_CARS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            reader.parquet(stream_source_path(source)).writeStream
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.work}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def current_status(self) -> DataFrame:
        state = self.store.read()
        return (self.initial if state is None else state).status


def incremental_snapshot_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streams crawled_cars into the state and returns the status once every row is read."""
    job = SnapshotStream(spark, tables.read_state(spark, base_dir), work_dir or session.run_dir(spark, "stream"))
    query = job.start(tables.table_path(base_dir, "crawled_cars"))
    query.awaitTermination()
    return job.current_status()
