"""Replaying all crawled snapshots into the state, and the series it yields.

The replay applies every accepted slot in snapshot_id order (never landing
order), skips rejected slots, and applies a slot that landed twice once,
since its rows are deduplicated before staging. It runs as one closed-form
pass (see ``operators.replay``), not as one job per slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger import session
from lotledger.operators import crawls, distinct_cars, market, replay, stage, versions
from lotledger.sources import sinks, tables
from lotledger.sources.state_history import StateHistory
from lotledger.sources.state_store import StateStore
from lotledger.sources.tables import State

DAY_SKETCH = T.StructType([T.StructField("day", T.DateType()), T.StructField("sketch", T.BinaryType())])


@dataclass
class History:
    staging: stage.Staging
    replay: replay.Replay

    def unpersist(self) -> None:
        self.replay.release()
        self.staging.staged.unpersist()


def replay_crawls(crawled: DataFrame, initial: State, cache: bool = False) -> History:
    """Stages every snapshot and folds the accepted ones into ``initial``.

    With ``cache`` the staged and presence rows are kept for a job that reads
    several outputs; such a job calls ``unpersist`` when done.
    """
    staging = stage.stage_snapshots(crawled)
    staging.staged = staging.accepted()
    if not cache:
        return History(staging, replay.replay(initial, staging.staged))
    staging.staged = staging.staged.persist(StorageLevel.MEMORY_AND_DISK)
    return History(staging, replay.replay(initial, staging.staged).cache())


def last_slot(r: replay.Replay) -> int | None:
    row = r.slots.agg(F.max("snapshot_id").alias("s")).first()
    return None if row is None else row["s"]


def replay_into_store(spark: SparkSession, crawled: DataFrame, initial: State, work_dir: str) -> tuple[State, History]:
    """Writes the final listings, plans and status as one published version and the skipped slots."""
    h = replay_crawls(crawled, initial, cache=True)
    sinks.write_report(h.staging.rejects, f"{work_dir}/skipped")
    store = StateStore(spark, f"{work_dir}/state")
    version = last_slot(h.replay) or 0
    store.publish(h.replay.state, version, version or None)
    return store.read(version), h


def replay_snapshot_history(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    crawled = tables.read_crawled_cars(spark, base_dir)
    final, h = replay_into_store(spark, crawled, tables.read_state(spark, base_dir),
                                 work_dir or session.run_dir(spark, "replay"))
    h.unpersist()
    return final.status


def relist_events(spark: SparkSession, base_dir: str) -> DataFrame:
    h = replay_crawls(tables.read_crawled_cars(spark, base_dir), tables.read_state(spark, base_dir))
    return h.replay.relists


def daily_sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    h = replay_crawls(tables.read_crawled_cars(spark, base_dir), tables.read_state(spark, base_dir))
    return replay.daily_history(h.replay)


def weekly_sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay.weekly_history(daily_sales_history(spark, base_dir))


def publish_versions(spark: SparkSession, crawled: DataFrame, initial: State, root: str) -> StateHistory:
    """Publishes the state after every accepted slot as interval tables plus markers."""
    h = replay_crawls(crawled, initial, cache=True)
    history = StateHistory(spark, root)
    history.publish(h.replay.slots, **_intervals(h, initial))
    h.unpersist()
    return history


def _intervals(h: History, initial: State) -> dict[str, DataFrame]:
    staged_k = h.staging.staged.join(h.replay.slots.select("snapshot_id", "k"), "snapshot_id")
    return {
        "listings": versions.listing_intervals(staged_k, initial),
        "plans": versions.plan_intervals(staged_k, initial),
        "status": versions.status_intervals(h.replay, initial),
    }


def write_change_feed(crawled: DataFrame, initial: State, root: str) -> None:
    """Stores what each accepted snapshot changes, by snapshot; those written before are replaced, so that no change is there twice."""
    h = replay_crawls(crawled, initial, cache=True)
    sinks.replace_slots(versions.change_feed(_intervals(h, initial), h.replay.slots), root, "snapshot_id", crawled.select("snapshot_id"))
    h.unpersist()


def read_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return sinks.current_slots(spark, root, "snapshot_id", versions.FEED)


def state_change_feed(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The listing, plan and status rows that each crawl changes, written as a table and read back."""
    root = f"{work_dir or session.run_dir(spark, 'feed')}/changes"
    write_change_feed(tables.read_crawled_cars(spark, base_dir), tables.read_state(spark, base_dir), root)
    return read_change_feed(spark, root)


def publish_state_version(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """One row per published version with the row counts of its three tables, read back."""
    root = f"{work_dir or session.run_dir(spark, 'versions')}/history"
    history = publish_versions(spark, tables.read_crawled_cars(spark, base_dir),
                               tables.read_state(spark, base_dir), root)
    return history.versions()


def sales_ledger(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every period each listing was on sale, stored under ``work_dir`` in place of an earlier ledger."""
    initial = tables.read_state(spark, base_dir)
    h = replay_crawls(tables.read_crawled_cars(spark, base_dir), initial)
    root = f"{work_dir or session.run_dir(spark, 'ledger')}/sales_ledger"
    sinks.replace_table(replay.sales_ledger(h.replay, initial), root)
    return sinks.current_table(spark, root)


def crawl_health(spark: SparkSession, base_dir: str, min_share: float = 0.5) -> DataFrame:
    """Missing, rejected, late and thin crawls of the six-hourly schedule."""
    return crawls.crawl_health(tables.read_crawled_cars(spark, base_dir), min_share)


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asking-price changes of each listing between its consecutive accepted crawls."""
    return market.price_changes(stage.stage_snapshots(tables.read_crawled_cars(spark, base_dir)).accepted())


def summarize_days(crawled: DataFrame, root: str) -> None:
    """Stores a sketch of the cars of each crawled day, in place of an earlier one of that day; other days stay as they are."""
    sinks.replace_slots(distinct_cars.daily_sketches(crawled), root, "day")


def cars_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Different cars between any two of the stored days, from their sketches alone."""
    return distinct_cars.distinct_cars(sinks.current_slots(spark, root, "day", DAY_SKETCH))


def distinct_cars_by_period(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    root = f"{work_dir or session.run_dir(spark, 'distinct-cars')}/days"
    summarize_days(tables.read_crawled_cars(spark, base_dir), root)
    return cars_by_period(spark, root)
