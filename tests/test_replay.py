"""The closed-form replay against the step-by-step fold, and the lifecycle rules."""

from __future__ import annotations

import datetime as dt

import pytest

from lotledger import schemas
from lotledger.operators import replay, stage
from lotledger.plans import history, snapshots
from lotledger.sources import tables
from lotledger.sources.state_store import StateStore
from lotledger.sources.tables import State
from tests.conftest import data_dir
from tests.stepwise import fold

D = dt.date


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    base = data_dir(request.param)
    crawled = tables.read_crawled_cars(spark, base)
    state = tables.read_state(spark, base)
    staged = [r.asDict() for r in stage.stage_snapshots(crawled).staged.collect()]
    expected = fold(staged, [r.asDict() for r in state.listings.collect()],
                    [r.asDict() for r in state.plans.collect()], [r.asDict() for r in state.status.collect()])
    return base, expected


def test_final_status_equals_stepwise_fold(spark, case, work_dir):
    base, (_, _, status, _, _, _) = case
    got = history.replay_snapshot_history(spark, base, work_dir)
    assert {r["id"]: (r["crawled_at"], r["is_sold"], r["sold_at"]) for r in got.collect()} == status


def test_final_listings_and_plans_equal_stepwise_fold(spark, case):
    base, (listings, plans, _, _, _, _) = case
    h = history.replay_crawls(tables.read_crawled_cars(spark, base), tables.read_state(spark, base))
    got_l = {r["id"]: r.asDict() for r in h.replay.state.listings.collect()}
    got_p = {(r["id"], r["pc_type"]): r.asDict() for r in h.replay.state.plans.collect()}
    assert got_l == listings
    assert got_p == plans


def test_relist_events_equal_stepwise_fold(spark, case):
    base, (_, _, _, relists, _, _) = case
    got = sorted(tuple(r) for r in history.relist_events(spark, base).collect())
    assert got == sorted(relists)


def test_daily_history_equals_stepwise_fold(spark, case):
    base, (_, _, _, _, daily, _) = case
    got = sorted(tuple(r) for r in history.daily_sales_history(spark, base).collect())
    assert got == daily


def test_weekly_history_sums_daily(spark, case):
    base, (_, _, _, _, daily, _) = case
    weekly = {r["week_start"]: r for r in history.weekly_sales_history(spark, base).collect()}
    for d, sold, relisted, new, _ in daily:
        assert d - dt.timedelta(days=d.weekday()) in weekly
    assert sum(r["sold"] for r in weekly.values()) == sum(x[1] for x in daily)
    assert sum(r["days"] for r in weekly.values()) == len(daily)
    start = D(2026, 9, 28)
    if start in weekly:
        assert weekly[start]["week_num"] == "39"


def test_published_versions_count_each_state(spark, case, work_dir):
    base, (_, _, _, _, _, versions) = case
    got = sorted(tuple(r) for r in history.publish_state_version(spark, base, work_dir).collect())
    assert got == versions
    # Republishing into the same place adds no version.
    again = history.publish_versions(spark, tables.read_crawled_cars(spark, base),
                                     tables.read_state(spark, base), f"{work_dir}/history")
    assert sorted(tuple(r) for r in again.versions().collect()) == versions


def test_replay_laws(spark, case, work_dir):
    base, _ = case
    status = history.replay_snapshot_history(spark, base, work_dir)
    rows = status.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    start = {r["id"]: tuple(r) for r in tables.read_state(spark, base).status.collect()}
    # Rows the starting state already breaks and no snapshot touches are carried over as given.
    carried = {i for i, r in start.items() if r[2] != (r[3] is not None)}
    assert all(r["is_sold"] == (r["sold_at"] is not None) for r in rows
               if not (r["id"] in carried and tuple(r) == start[r["id"]]))
    crawled = tables.read_crawled_cars(spark, base)
    staged = stage.stage_snapshots(crawled).staged
    last = staged.agg({"snapshot_id": "max"}).first()[0]
    last_ids = {r["id"] for r in staged.filter(f"snapshot_id = {last}").select("id").distinct().collect()}
    assert {r["id"] for r in rows if r["is_sold"] is False} == last_ids


# --- hand-built lifecycle -------------------------------------------------------


def _staged(spark, rows):
    cols = ["snapshot_id", "id", "name", "price", "pc_type", "monthly_cost", "model_year", "km", "fuel", "area", "url"]
    full = [dict(zip(cols, (s, i, n, p, k, c, "2021-03", 1000, "가솔린", "강남", f"u{i}"))) for s, i, n, p, k, c in rows]
    return spark.createDataFrame(full, schemas.STAGED), full


def test_lifecycle_fixture(spark):
    # Made-up listings for the test. Three crawls: 28 March (ids 1-4), 30 March (1 and 4;
    # id 1 cheaper, one plan dropped), 31 March (1, 3 as another car, 5).
    staged, full = _staged(spark, [
        (2025032800, 1, "현대 그랜저", 2000, "할부", 45), (2025032800, 1, "현대 그랜저", 2000, "렌트", 60),
        (2025032800, 2, "기아 K5", 1500, "할부", 30), (2025032800, 3, "기아 K3", 900, "할부", 20),
        (2025032800, 4, "현대 아반떼", 1200, "할부", 25),
        (2025033000, 1, "현대 그랜저", 1900, "할부", 43), (2025033000, 4, "현대 아반떼", 1200, "할부", 25),
        (2025033100, 1, "현대 그랜저", 1900, "할부", 43), (2025033100, 3, "기아 모닝", 700, "할부", 15),
        (2025033100, 5, "쌍용 티볼리", 1600, "할부", 33),
    ])
    empty = State(
        spark.createDataFrame([], schemas.LISTINGS),
        spark.createDataFrame([], schemas.PLANS),
        spark.createDataFrame([], schemas.STATUS),
    )
    r = replay.replay(empty, staged)
    status = {x["id"]: (x["crawled_at"], x["is_sold"], x["sold_at"]) for x in r.state.status.collect()}
    assert status == {
        1: (D(2025, 3, 28), False, None),
        2: (D(2025, 3, 28), True, D(2025, 3, 30)),
        3: (D(2025, 3, 31), False, None),
        4: (D(2025, 3, 28), True, D(2025, 3, 31)),
        5: (D(2025, 3, 31), False, None),
    }
    plans = sorted((x["id"], x["pc_type"], x["price"]) for x in r.state.plans.collect())
    assert (1, "할부", 1900) in plans and (1, "렌트", 2000) not in plans
    assert (2, "할부", 1500) in plans
    names = {x["id"]: x["name"] for x in r.state.listings.collect()}
    assert names[3] == "기아 모닝"
    relist = [tuple(x) for x in r.relists.collect()]
    assert relist == [(3, 2025033100, D(2025, 3, 31), D(2025, 3, 30), False)]
    _, _, expected, _, _, _ = fold(full, [], [], [])
    assert status == expected


def test_apply_snapshot_twice_changes_nothing(spark, work_dir):
    base = data_dir("sf0.001")
    crawled = tables.read_crawled_cars(spark, base)
    store = StateStore(spark, f"{work_dir}/state")
    once = snapshots.apply_one(crawled, tables.read_state(spark, base), store)
    twice = snapshots.apply_one(crawled, once, StateStore(spark, f"{work_dir}/state2"))
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(once.status) == key(twice.status)
    assert key(once.listings) == key(twice.listings)
    assert key(once.plans) == key(twice.plans)
