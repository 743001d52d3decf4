"""Randomized lifecycles, plan checks and end-to-end runs against the stepwise fold."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.operators import clean, kpi, replay, stage
from lotledger.plans import dashboard, history, inventory, pages as page_jobs, snapshots
from lotledger.sources import tables
from lotledger.sources.state_store import StateStore
from lotledger.sources.tables import State
from tests.conftest import data_dir
from tests.stepwise import fold

KINDS = ["할부", "렌트", "리스"]


def _scenario(seed: int):
    """Made-up listings: ids that come and go over twelve slots, with changing names and plans."""
    rnd = random.Random(seed)
    slots = [int(f"202603{d:02d}{h:02d}") for d in range(1, 5) for h in (0, 6, 12)]
    staged = []
    for i in range(1, 41):
        name = rnd.choice(["현대 그랜저", "기아 K5", "한별 무지개 3.3", "가온"])
        for s in slots:
            if rnd.random() < 0.55:
                if rnd.random() < 0.1:
                    name = rnd.choice(["현대 소나타", "기아 모닝"])
                price = rnd.randint(500, 3000)
                for kind in rnd.sample(KINDS, rnd.randint(1, 3)):
                    staged.append(dict(snapshot_id=s, id=i, name=name, price=price, pc_type=kind,
                                       monthly_cost=price // 40, model_year="2020-01", km=1000 * i,
                                       fuel="가솔린", area="강남", url=f"u{i}"))
    status, listings, plans = [], [], []
    for i in range(30, 51):
        sold = rnd.random() < 0.5
        status.append(dict(id=i, crawled_at=dt.date(2026, 2, 1), is_sold=sold,
                           sold_at=dt.date(2026, 2, 20) if sold else None))
        listings.append(dict(id=i, name="기존 차량", model_year="2019-01", km=5, fuel="디젤", area="새봄", url=f"u{i}"))
        plans.append(dict(id=i, pc_type="할부", monthly_cost=9, price=400))
    return staged, listings, plans, status


@pytest.mark.parametrize("seed", range(6))
def test_random_lifecycles_match_stepwise_fold(spark, seed):
    staged, listings, plans, status = _scenario(seed)
    initial = State(
        spark.createDataFrame(listings, schemas.LISTINGS),
        spark.createDataFrame(plans, schemas.PLANS),
        spark.createDataFrame(status, schemas.STATUS),
    )
    r = replay.replay(initial, spark.createDataFrame(staged, schemas.STAGED))
    want_l, want_p, want_s, want_rel, want_daily, _ = fold(staged, listings, plans, status)
    assert {x["id"]: (x["crawled_at"], x["is_sold"], x["sold_at"]) for x in r.state.status.collect()} == want_s
    assert {x["id"]: x.asDict() for x in r.state.listings.collect()} == want_l
    assert {(x["id"], x["pc_type"]): x.asDict() for x in r.state.plans.collect()} == want_p
    assert sorted(tuple(x) for x in r.relists.collect()) == sorted(want_rel)
    assert sorted(tuple(x) for x in replay.daily_history(r).collect()) == want_daily


NO_PYTHON = [
    inventory.catalog_brand_model, inventory.top_models, inventory.kpi_overview, inventory.region_map_points,
    snapshots.load_crawled_snapshots, history.relist_events, history.daily_sales_history,
]


@pytest.mark.parametrize("job", NO_PYTHON, ids=[j.__name__ for j in NO_PYTHON])
def test_no_python_outside_extraction(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_unusable_slot_fails_before_any_write(spark, work_dir):
    base = data_dir("sf0.01")
    chosen = page_jobs.select_crawl_attempt(spark, base)
    bad = chosen.filter(~F.col("usable")).select("snapshot_id").first()
    assert bad is not None
    store = StateStore(spark, f"{work_dir}/state")
    with pytest.raises(page_jobs.SlotUnusable):
        page_jobs.run_slot(spark, tables.read_result_pages(spark, base), tables.read_state(spark, base),
                           bad["snapshot_id"], work_dir, store)
    assert store.latest() is None


def test_pages_to_dashboard_matches_stepwise_fold(spark, work_dir):
    base = data_dir("sf0.001")
    got = dashboard.pages_to_dashboard(spark, base, work_dir).collect()[0].asDict()
    crawled = [r.asDict() for r in stage.stage_snapshots(tables.read_crawled_cars(spark, base)).staged.collect()]
    ing = page_jobs.ingest_pages(spark, tables.read_result_pages(spark, base), f"{work_dir}/again")
    paged = [r.asDict() for r in stage.stage_snapshots(ing.clean.drop("attempt")).staged.collect()]
    state = tables.read_state(spark, base)
    rank = {s: (0, s) for s in {r["snapshot_id"] for r in crawled}}
    rank.update({s: (1, s) for s in {r["snapshot_id"] for r in paged}})
    listings, plans, status, _, _, _ = fold(crawled + paged, [r.asDict() for r in state.listings.collect()],
                                            [r.asDict() for r in state.plans.collect()],
                                            [r.asDict() for r in state.status.collect()], slot_order=rank.get)
    final = State(
        spark.createDataFrame(list(listings.values()), schemas.LISTINGS),
        spark.createDataFrame(list(plans.values()), schemas.PLANS),
        spark.createDataFrame([dict(id=i, crawled_at=c, is_sold=s, sold_at=d) for i, (c, s, d) in status.items()],
                              schemas.STATUS),
    )
    last = max(rank, key=rank.get)
    want = kpi.kpi_overview(final, dt.date(int(str(last)[:4]), int(str(last)[4:6]), int(str(last)[6:8])))
    assert got == want.collect()[0].asDict()


def test_rows_are_dealt_before_copies_are_looked_for(spark):
    """Else a task holds the distinct rows of a whole file split."""
    crawled = tables.read_crawled_cars(spark, data_dir("sf0.001"))
    for cleaned in (clean.drop_duplicate_rows(crawled), clean.row_counts(crawled)):
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]


def test_verdict_on_each_listing_takes_one_pass(spark):
    """Offers of a listing are compared over all its rows of a snapshot, and read once for both checks."""
    columns = "snapshot_id long, id long, name string, price int, model_year string, km int, fuel string, area string, url string, pc_type string, monthly_cost int, ok boolean"
    car = ("한별 바람", 900, "2020-01", 5, "디젤", "하늬", "u")  # made up for the test
    parsed = spark.createDataFrame([
        (1, 1, *car, "할부", 20, True), (1, 1, *car, "리스", 30, True), (1, 1, *car, None, None, False),
        (1, 2, *car, "할부", 20, True), (1, 2, *car, "할부", 21, True),
        (1, 3, *car, None, None, False),
        (1, 4, *car, "할부", 20, True), (1, 4, "한별 노을", *car[1:], None, None, False),
        (2, 2, *car, "할부", 21, True)], columns)
    verdict = stage.per_listing(parsed)
    assert {(r.snapshot_id, r.id): r.conflict for r in verdict.collect()} == {
        (1, 1): False, (1, 2): True, (1, 3): False, (1, 4): True, (2, 2): False}
    crawled = tables.read_crawled_cars(spark, data_dir("sf0.001"))
    plan = stage.per_listing(stage.stage_snapshots(crawled).parsed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
