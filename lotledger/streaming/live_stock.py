"""Each car's sale state, kept current while crawled rows land in any order.

A micro-batch stores its rows by crawl, then stages the crawls that it touched
again, with all their rows so far, and replaces the list of cars of just those.
A batch therefore costs as much as its own crawls, not as the history. A crawl
that lands twice gives the same list, one that lands late takes its place among
the others, and one found faulty by a later row loses its list. A batch repeated
after a stop replaces what it wrote. The sale states follow from the lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger import schemas, session
from lotledger.operators import stage
from lotledger.operators.sale_states import MISSES, sale_states
from lotledger.sources import sinks, tables
from lotledger.streaming.snapshot_stream import stream_source_path

PRESENCE = T.StructType([f for f in schemas.CRAWLED_CARS.fields if f.name in ("snapshot_id", "id", "price")])


class LiveStock:
    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.work = spark, work_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        landed = f"{self.work}/landed"
        (batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_id", "batch").parquet(landed))
        rows = self.spark.read.schema(T.StructType([*schemas.CRAWLED_CARS.fields, T.StructField("batch", T.LongType())])).parquet(landed)
        # Crawls are few; the list of those touched prunes all other folders.
        slots = [r.snapshot_id for r in rows.filter(F.col("batch") == batch_id).select("snapshot_id").distinct().collect()]
        touched = rows.filter(F.col("snapshot_id").isin(slots)).drop("batch")
        cars = stage.stage_snapshots(touched).accepted().select(*PRESENCE.names).distinct()
        sinks.replace_slots(cars, f"{self.work}/cars", "snapshot_id", touched.select("snapshot_id"))

    def run(self, source: str, max_files_per_trigger: int = 1000) -> None:
        """Takes in all files of ``source`` that the checkpoint doesn't know yet."""
        (self.spark.readStream.schema(schemas.CRAWLED_CARS).option("maxFilesPerTrigger", max_files_per_trigger)
         .parquet(stream_source_path(source)).writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.work}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def current(self, misses: int = MISSES) -> DataFrame:
        """The sale state of every car, as of the crawls taken in so far."""
        return sale_states(sinks.current_slots(self.spark, f"{self.work}/cars", "snapshot_id", PRESENCE), misses)


def live_stock_state(spark: SparkSession, base_dir: str, misses: int = MISSES, work_dir: str | None = None) -> DataFrame:
    """Streams crawled_cars and returns each car's sale state once every row is read."""
    session.ensure_checkpoints(spark)
    job = LiveStock(spark, work_dir or session.run_dir(spark, "live-stock"))
    job.run(tables.table_path(base_dir, "crawled_cars"))
    return job.current(misses)
