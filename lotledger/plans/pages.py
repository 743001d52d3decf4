"""Jobs over stored result pages: extraction reports, ingest and one scheduled run.

The page table is parsed once per job; the compact parsed rows are cached
because the audit, the quarantine and the clean rows all read them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger import schemas, session
from lotledger.operators import extract, merge, stage
from lotledger.plans import snapshots
from lotledger.sources import sinks, tables
from lotledger.sources.state_store import StateStore
from lotledger.schemas import LISTING_COLUMNS
from lotledger.sources.tables import State

log = logging.getLogger(__name__)


CLEAN_COLUMNS = ["snapshot_id", "attempt", *LISTING_COLUMNS]
CLEAN_ROWS = T.StructType(
    [T.StructField("attempt", T.IntegerType())]
    + [f for f in schemas.CRAWLED_CARS.fields if f.name in LISTING_COLUMNS]
    + [T.StructField("snapshot_id", T.LongType())]
)


class SlotUnusable(RuntimeError):
    """The crawl slot has no complete attempt without rejected cards."""


def _x(spark, base_dir, url_prefix=extract.DEFAULT_URL_PREFIX):
    return extract.extraction(tables.read_result_pages(spark, base_dir), url_prefix)


def extract_listing_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["cards"]


def extract_listing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["ids"]


def pair_cards_with_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["pairs"]


def realigned_card_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["realigned"]


def card_id_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["mismatch"]


def normalize_listings(spark: SparkSession, base_dir: str, url_prefix: str = extract.DEFAULT_URL_PREFIX) -> DataFrame:
    return _x(spark, base_dir, url_prefix)["normalized"]


def reject_malformed_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["rejects"]


def snapshot_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["audit"]


def select_crawl_attempt(spark: SparkSession, base_dir: str) -> DataFrame:
    return _x(spark, base_dir)["chosen"]


@dataclass
class Ingest:
    clean: DataFrame        # read back: snapshot_id, attempt and the ten listing columns
    audit: DataFrame
    chosen: DataFrame
    quarantine: DataFrame
    mismatch: DataFrame


def ingest_pages(spark: SparkSession, pages: DataFrame, work_dir: str,
                 url_prefix: str = extract.DEFAULT_URL_PREFIX, require: int | None = None) -> Ingest:
    """Audits every attempt, quarantines bad cards and writes clean rows per slot.

    With ``require``, SlotUnusable is raised before any write if that slot has no usable attempt.
    """
    page_rows = extract.pages_once(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        x = extract.extraction_from_pages(page_rows, url_prefix)
        if require is not None and x["chosen"].filter((F.col("snapshot_id") == F.lit(require)) & F.col("usable")).isEmpty():
            raise SlotUnusable(f"crawl slot {require} has no complete attempt without rejected cards")
        sinks.write_report(x["audit"], f"{work_dir}/audit")
        sinks.write_report(x["rejects"], f"{work_dir}/quarantine")
        sinks.write_report(x["mismatch"], f"{work_dir}/mismatch")
        audit = spark.read.parquet(f"{work_dir}/audit")
        chosen = extract.select_crawl_attempt(audit)
        clean = extract.clean_slot_rows(x["normalized"], chosen)
        sinks.replace_slots(clean.select(*CLEAN_ROWS.names), f"{work_dir}/clean", "snapshot_id", chosen)
    finally:
        page_rows.unpersist()
    back = sinks.current_slots(spark, f"{work_dir}/clean", "snapshot_id", CLEAN_ROWS)
    return Ingest(
        clean=back.select(*CLEAN_COLUMNS),
        audit=audit,
        chosen=chosen,
        quarantine=spark.read.parquet(f"{work_dir}/quarantine"),
        mismatch=spark.read.parquet(f"{work_dir}/mismatch"),
    )


def ingest_result_pages(spark: SparkSession, base_dir: str, work_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Clean rows of every usable crawl slot. ``partitions`` deals pages kept in one unsplittable file over so many tasks."""
    pages = tables.read_result_pages(spark, base_dir, partitions)
    res = ingest_pages(spark, pages, work_dir or session.run_dir(spark, "ingest"))
    return res.clean


def run_slot(spark: SparkSession, pages: DataFrame, state: State, snapshot_id: int, work_dir: str,
             store: StateStore) -> State:
    """One scheduled run of one crawl slot; raises SlotUnusable before anything is written."""
    slot_pages = pages.filter(F.col("snapshot_id") == F.lit(snapshot_id))
    ing = ingest_pages(spark, slot_pages, f"{work_dir}/ingest", require=snapshot_id)
    rows = ing.clean.filter(F.col("snapshot_id") == F.lit(snapshot_id)).drop("attempt")
    sinks.archive_snapshots_csv(rows, f"{work_dir}/archive")
    one = snapshots.one_snapshot(rows, snapshot_id, cache=True)
    if one.accepted:
        sinks.staging_bulk_load(one.stage.staged.withColumn("snapshot_id", F.lit(snapshot_id).cast("long")),
                                f"{work_dir}/staging")
    return snapshots.apply_one(rows, state, store, snapshot_id, one)


def scheduled_slot_run(spark: SparkSession, base_dir: str, snapshot_id: int | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Status after one scheduled run (default: the first stored slot); the given status if rejected."""
    pages = tables.read_result_pages(spark, base_dir)
    if snapshot_id is None:
        snapshot_id = pages.agg(F.min("snapshot_id").alias("s")).first()["s"]
    work = work_dir or session.run_dir(spark, "slot")
    state = tables.read_state(spark, base_dir)
    try:
        return run_slot(spark, pages, state, snapshot_id, work, StateStore(spark, f"{work}/state")).status
    except snapshots.stage.SnapshotRejected as err:
        log.warning("state left unchanged: %s", err)
        return state.status


def scheduled_slot_run_sql() -> str:
    """Reference SQL (DuckDB) of the status after one run of the first stored slot."""
    slot_rows = (
        "ingested AS (" + extract.INGEST_ROWS + "),\n"
        "crawled_cars AS (SELECT snapshot_id, id, name, price, pc_type, model_year, km, fuel, area, url, crawled_at "
        "FROM ingested WHERE snapshot_id = (SELECT MIN(snapshot_id) FROM result_pages)),\n"
    )
    return merge.first_slot_status_sql(extract.pages_sql_ctes() + ",\n" + slot_rows + stage.STAGE_CTES)
