"""The overview page as batch jobs, and the end-to-end run from crawls and pages.

All parts of the overview are computed from one state version: the three
tables are read once and cached, so the figures, the ranking, the map and the
stock table cannot disagree even if a newer version is published meanwhile.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import session
from lotledger.operators import catalog, kpi, regions, replay, stage
from lotledger.plans import pages as page_jobs
from lotledger.sources import sinks, tables
from lotledger.sources.state_store import StateStore
from lotledger.sources.tables import State


@dataclass
class Overview:
    kpis: DataFrame
    top_brands: DataFrame
    region_points: DataFrame
    map_center: DataFrame
    available: DataFrame


def write_overview(spark: SparkSession, state: State, branch_regions: DataFrame, as_of: dt.date | None,
                   out_dir: str) -> Overview:
    """Writes the overview parts of one state version and returns them read back."""
    st = state.persist()
    try:
        if as_of is None:
            as_of = kpi.default_as_of(st.status)
        cbm = catalog.catalog_brand_model(st).persist(StorageLevel.MEMORY_AND_DISK)
        parts = {
            "kpis": kpi.kpi_overview(st, as_of),
            "top_brands": catalog.top_brands(catalog.sold_rows(cbm)),
            "region_points": regions.region_map_points(
                regions.stock_by_region(regions.stock_by_branch(st), branch_regions), branch_regions
            ),
            "map_center": regions.map_center(branch_regions),
            "available": catalog.available_listings(cbm),
        }
        for name, df in parts.items():
            sinks.write_report(df, f"{out_dir}/{name}")
        cbm.unpersist()
    finally:
        st.unpersist()
    return Overview(**{name: spark.read.parquet(f"{out_dir}/{name}") for name in parts})


def dashboard_overview(spark: SparkSession, base_dir: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Headline figures for ``as_of``; the other overview parts are written beside them."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    out = work_dir or session.run_dir(spark, "overview")
    ov = write_overview(spark, tables.read_state(spark, base_dir), tables.read_branch_regions(spark, base_dir),
                        as_of, out)
    return ov.kpis.select(*kpi.KPI_COLUMNS)


def pages_to_dashboard(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replays stored crawls, then ingested page slots, and reports the overview as of the last slot.

    Both sources are staged and folded in one closed-form pass: crawls form
    phase 0 and page slots phase 1, so page slots are applied after every
    crawl in snapshot_id order, each rejected slot skipped.
    """
    work = work_dir or session.run_dir(spark, "end-to-end")
    ing = page_jobs.ingest_pages(spark, tables.read_result_pages(spark, base_dir), f"{work}/ingest")
    crawled = stage.stage_snapshots(tables.read_crawled_cars(spark, base_dir)).accepted()
    paged = stage.stage_snapshots(ing.clean.drop("attempt")).accepted()
    both = crawled.withColumn("phase", F.lit(0)).unionByName(paged.withColumn("phase", F.lit(1)))
    both = both.persist(StorageLevel.MEMORY_AND_DISK)
    r = replay.replay(tables.read_state(spark, base_dir), both).cache()
    last = r.slots.orderBy(F.col("k").desc()).select("snapshot_id", "day").first()
    store = StateStore(spark, f"{work}/state")
    version = last["snapshot_id"] if last else 0
    store.publish(r.state, version, last["snapshot_id"] if last else None)
    r.release()
    both.unpersist()
    final = store.read(version)
    as_of = last["day"] if last else None
    ov = write_overview(spark, final, tables.read_branch_regions(spark, base_dir), as_of, f"{work}/overview")
    return ov.kpis.select(*kpi.KPI_COLUMNS)
