"""Ingesting result pages as they are stored, one crawl slot at a time.

Each micro-batch parses its pages where they are (no HTML is shuffled or
kept) and appends the compact parsed rows to a page table partitioned by
slot. The slots the batch touched are audited again from all of their parsed
pages, and their clean rows are written anew. So a page that lands or is
fetched again later adds its cars, and a slot whose last usable attempt turns
out unusable loses its rows. Reprocessing a batch after a restart appends the
same parsed pages again, which the per-page deduplication absorbs, so the final
rows do not depend on where the stream was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lotledger import schemas, session
from lotledger.operators import extract
from lotledger.plans.pages import CLEAN_COLUMNS, CLEAN_ROWS
from lotledger.sources import sinks, tables
from lotledger.streaming.snapshot_stream import stream_source_path

class PageStream:
    def __init__(self, spark: SparkSession, work_dir: str, url_prefix: str = extract.DEFAULT_URL_PREFIX):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.url_prefix = url_prefix

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.work}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = extract.parse_pages(batch)
        parsed.write.mode("append").partitionBy("snapshot_id").parquet(f"{self.work}/parsed")
        slots = [r["snapshot_id"] for r in batch.select("snapshot_id").distinct().collect()]
        if not slots:
            return
        pages = self._read("parsed", extract.PARSED_PAGE).filter(F.col("snapshot_id").isin(slots))
        x = extract.extraction_from_pages(extract.latest_pages(pages), self.url_prefix)
        touched = x["chosen"].select("snapshot_id")
        for name, rows in (("audit", x["audit"]), ("quarantine", x["rejects"]),
                           ("clean", extract.clean_slot_rows(x["normalized"], x["chosen"]).select(*CLEAN_ROWS.names))):
            sinks.replace_slots(rows, f"{self.work}/{name}", "snapshot_id", touched)

    def start(self, source: str, available_now: bool = True, max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(schemas.RESULT_PAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            reader.parquet(stream_source_path(source)).writeStream
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.work}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def clean_rows(self) -> DataFrame:
        return sinks.current_slots(self.spark, f"{self.work}/clean", "snapshot_id", CLEAN_ROWS).select(*CLEAN_COLUMNS)


def page_stream_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streams result_pages and returns the clean rows of every slot once all pages are read."""
    job = PageStream(spark, work_dir or session.run_dir(spark, "page-stream"))
    query = job.start(tables.table_path(base_dir, "result_pages"))
    query.awaitTermination()
    return job.clean_rows()
