"""Jobs over crawled snapshots: cleaning reports, staging, archive and merge.

Functions named after a report take the session and the folder holding the
input tables and return a lazy DataFrame. Jobs that write (archive, staging,
state versions) write under ``work_dir``, by default a fresh folder below the
session's shared checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import session
from lotledger.functions import dates
from lotledger.operators import clean, merge, stage
from lotledger.operators.sizing import tasks_for
from lotledger.sources import crawl_files, sinks, tables
from lotledger.sources.state_store import StateStore
from lotledger.sources.tables import State

log = logging.getLogger(__name__)

REJECTS_SCHEMA = "snapshot_id BIGINT, bad_offers BIGINT, conflicting_ids BIGINT, reason STRING"


def _crawled(spark, base_dir):
    return tables.read_crawled_cars(spark, base_dir)


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    crawled = _crawled(spark, base_dir)
    return clean.duplicate_count(crawled, tasks_for(crawled))


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    crawled = _crawled(spark, base_dir)
    return clean.drop_duplicate_rows(crawled, tasks_for(crawled))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.null_profile(drop_duplicate_rows(spark, base_dir))


def drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    crawled = _crawled(spark, base_dir)
    return clean.clean_snapshots(crawled, tasks_for(crawled))


def explode_payment_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.explode_payment_plans(drop_null_rows(spark, base_dir))


def parse_payment_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.parsed_offer_report(clean.parse_payment_plans(explode_payment_plans(spark, base_dir)))


def key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage.key_conflicts(drop_null_rows(spark, base_dir))


def snapshot_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage.stage_snapshots(_crawled(spark, base_dir)).rejects


# --- one snapshot -----------------------------------------------------------------


@dataclass
class OneSnapshot:
    snapshot_id: int
    as_of: object            # the slot's Seoul date
    stage: stage.SnapshotStage
    accepted: bool


def one_snapshot(crawled: DataFrame, snapshot_id: int | None = None, cache: bool = False) -> OneSnapshot:
    """Stages one slot (default: the first) and decides whether the merge may use it.

    With ``cache`` the staged rows are kept for a job that writes several
    tables from them; that job unpersists them when done.
    """
    sid = snapshot_id if snapshot_id is not None else stage.smallest_snapshot(crawled)
    if sid is None:
        raise stage.SnapshotRejected("no crawled snapshot to stage")
    st = stage.stage_snapshot(crawled, sid)
    if cache:
        st.staged = st.staged.persist(StorageLevel.MEMORY_AND_DISK)
    return OneSnapshot(sid, dates.slot_date_py(sid), st, st.is_accepted())


def write_stage_reports(one: OneSnapshot, work_dir: str) -> None:
    """Duplicate and null counts and the verdict of one staged slot, as report tables."""
    base = f"{work_dir}/reports/snapshot_id={one.snapshot_id}"
    sinks.write_report(one.stage.duplicates, f"{base}/duplicates")
    sinks.write_report(one.stage.nulls, f"{base}/nulls")
    sinks.write_report(one.stage.rejects, f"{base}/rejects")


def stage_snapshot(spark: SparkSession, base_dir: str, snapshot_id: int | None = None,
                   work_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Staged plan rows of one slot, as the merge consumes them; none when it is rejected."""
    work = work_dir or session.run_dir(spark, "stage")
    one = one_snapshot(_crawled(spark, base_dir), snapshot_id)
    write_stage_reports(one, work)
    if not one.accepted:
        if strict:
            one.stage.require_accepted()
        log.warning("snapshot %s rejected: %s", one.snapshot_id, one.stage.rejection())
        return one.stage.staged.limit(0)
    # The staged rows are written once, so the merge reads them instead of staging again.
    staged = one.stage.staged.withColumn("snapshot_id", F.lit(one.snapshot_id).cast("long"))
    sinks.staging_bulk_load(staged, f"{work}/staging")
    back = sinks.read_staging(spark, f"{work}/staging").filter(F.col("snapshot_id") == F.lit(one.snapshot_id))
    return back.select(*stage.STAGE_OUTPUT)


def _merge_rule(spark, base_dir, snapshot_id, build, unchanged):
    crawled = _crawled(spark, base_dir)
    state = tables.read_state(spark, base_dir)
    one = one_snapshot(crawled, snapshot_id)
    if not one.accepted:
        return unchanged(state)
    return build(state, one.stage.staged, dates.as_date_literal(one.as_of))


def upsert_listings(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.upsert_listings(s.listings, st), lambda s: s.listings)


def prune_stale_plans(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.prune_stale_plans(s.plans, st), lambda s: s.plans.limit(0))


def upsert_plans(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.upsert_plans(s.plans, st), lambda s: s.plans)


def replace_snapshot_plans(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.replace_snapshot_plans(s.plans, st), lambda s: s.plans)


def register_new_listings(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.register_new_listings(s.status, st, d), lambda s: s.status)


def mark_sold(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.mark_sold(s.status, st, d), lambda s: s.status)


def restore_relisted(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.restore_relisted(s.status, st, d), lambda s: s.status)


def merge_status(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    return _merge_rule(spark, base_dir, snapshot_id,
                       lambda s, st, d: merge.merge_status(s.status, st, d), lambda s: s.status)


def merged_state(state: State, staged: DataFrame, as_of) -> State:
    """The three tables after one accepted snapshot."""
    d = dates.as_date_literal(as_of)
    return State(
        listings=merge.upsert_listings(state.listings, staged),
        plans=merge.replace_snapshot_plans(state.plans, staged),
        status=merge.merge_status(state.status, staged, d),
    )


def apply_one(crawled: DataFrame, state: State, store: StateStore, snapshot_id: int | None = None,
              one: OneSnapshot | None = None, base: int | None = None) -> State:
    """Merges one slot into ``state`` and publishes the result as version ``snapshot_id``.

    Where ``state`` is version ``base`` of the store, only the rows that the slot changes are written.

    Raises SnapshotRejected before anything is written when the slot has an
    unreadable offer or conflicting rows, so the published state is untouched.
    """
    if one is None:
        one = one_snapshot(crawled, snapshot_id, cache=True)
    try:
        one.stage.require_accepted()
        store.publish(merged_state(state, one.stage.staged, one.as_of), one.snapshot_id, one.snapshot_id, base)
    finally:
        one.stage.staged.unpersist()
    return store.read(one.snapshot_id)


def apply_snapshot(spark: SparkSession, base_dir: str, snapshot_id: int | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Status table after merging one slot; the given status when the slot is rejected."""
    state = tables.read_state(spark, base_dir)
    store = StateStore(spark, store_root or session.run_dir(spark, "state"))
    try:
        return apply_one(_crawled(spark, base_dir), state, store, snapshot_id).status
    except stage.SnapshotRejected as err:
        log.warning("state left unchanged: %s", err)
        return state.status


# --- the per-crawl load ------------------------------------------------------------


@dataclass
class LoadResult:
    staged: DataFrame          # read back from the staging area
    rejects: DataFrame         # rejected snapshots with reason
    duplicates: DataFrame      # rows and duplicates per snapshot
    nulls: DataFrame           # nulls per column and snapshot
    staging_report: sinks.WriteReport
    archive_dir: str
    staging_dir: str


def load_snapshots(spark: SparkSession, crawled: DataFrame, work_dir: str) -> LoadResult:
    """Cleans every snapshot, archives it, decides whether it may be merged and writes its staged rows.

    One aggregate of distinct rows with their copy counts is cached and feeds
    the duplicate report, the null profile, the archive and the staging; the
    rejected-slot list is written first and read back, so the staging step
    does not decide on the slots a second time.
    """
    counts = clean.row_counts(crawled, tasks_for(crawled)).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = clean.drop_null_rows(counts.drop("c"))
    staging = stage.stage_snapshots(crawled, cleaned)
    try:
        sinks.write_report(clean.duplicate_count_from(counts), f"{work_dir}/reports/duplicates")
        sinks.write_report(clean.null_profile(counts.drop("c")), f"{work_dir}/reports/nulls")
        slots = counts.select("snapshot_id")
        sinks.archive_snapshots_csv(cleaned, f"{work_dir}/archive", slots)
        sinks.write_report(staging.rejects, f"{work_dir}/reports/rejects")
        rejects = spark.read.schema(REJECTS_SCHEMA).parquet(f"{work_dir}/reports/rejects")
        report = sinks.staging_bulk_load(stage.staged_from(staging.parsed, rejects), f"{work_dir}/staging", slots)
    finally:
        counts.unpersist()
    read = spark.read
    return LoadResult(
        staged=sinks.read_staging(spark, f"{work_dir}/staging"),
        rejects=read.schema(REJECTS_SCHEMA).parquet(f"{work_dir}/reports/rejects"),
        duplicates=read.parquet(f"{work_dir}/reports/duplicates"),
        nulls=read.parquet(f"{work_dir}/reports/nulls"),
        staging_report=report,
        archive_dir=f"{work_dir}/archive",
        staging_dir=f"{work_dir}/staging",
    )


def load_crawled_snapshots(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    res = load_snapshots(spark, _crawled(spark, base_dir), work_dir or session.run_dir(spark, "load"))
    log.info("staged %d rows in %.1fs", res.staging_report.rows, res.staging_report.seconds)
    return res.staged.select(*stage.STAGED_COLUMNS)


def snapshot_archive_csv(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned snapshots archived as CSV per run hour, read back from the archive."""
    out = f"{work_dir or session.run_dir(spark, 'archive')}/archive"
    crawled = _crawled(spark, base_dir)
    sinks.archive_snapshots_csv(clean.clean_snapshots(crawled, tasks_for(crawled)), out, crawled.select("snapshot_id"))
    return sinks.read_archive(spark, out)


def staging_bulk_load(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Staged rows of accepted snapshots written per slot, read back from staging."""
    out = f"{work_dir or session.run_dir(spark, 'staging')}/staging"
    crawled = _crawled(spark, base_dir)
    report = sinks.staging_bulk_load(stage.stage_snapshots(crawled).accepted(), out, crawled.select("snapshot_id"))
    log.info("staged %d rows in %.1fs", report.rows, report.seconds)
    return sinks.read_staging(spark, out)


def snapshot_scan(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Crawls written as JSON and CSV files, and loaded from them as one table."""
    root = f"{work_dir or session.run_dir(spark, 'crawl-files')}/crawls"
    crawl_files.write_crawl_files(_crawled(spark, base_dir), root)
    return crawl_files.read_crawl_files(spark, root)
