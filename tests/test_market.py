"""Reports against answers worked out by hand, on cars invented for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from lotledger import schemas
from lotledger.operators import crawls, kpi, market, prices, regions
from lotledger.sources import tables
from lotledger.sources.tables import State
from tests.conftest import data_dir

DAY = dt.date(2026, 8, 31)  # a Monday


def ago(days: int) -> dt.date:
    return DAY - dt.timedelta(days)


@pytest.fixture(scope="module")
def state(spark):
    cars = [(1, "Ara One", "north"), (2, "Ara Two", "south"), (3, "Ara One", "north"), (4, "Bel X", "nowhere"), (5, "Bel X", "north"), (6, " ", "south")]
    status = [(1, ago(0), False, None), (2, ago(7), False, None), (3, ago(40), True, ago(10)), (4, ago(100), False, None),
              (5, ago(3), True, ago(0)), (6, ago(-1), False, None)]
    plans = [(1, "rent", 40, 900), (1, "lease", 30, 900), (2, "rent", 60, 800), (3, "loan", 10, 700), (6, "rent", 1, 1)]
    return State(
        spark.createDataFrame([(i, n, "2020-01", 10, "gas", a, f"u{i}") for i, n, a in cars], schemas.LISTINGS),
        spark.createDataFrame(plans, schemas.PLANS),
        spark.createDataFrame(status, schemas.STATUS))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("R1", 1, 1.0, 2.0, "north"), ("R2", 2, 3.0, 4.0, None), ("R3", 3, 5.0, 6.0, "far")], schemas.BRANCH_REGIONS)


def test_stock_age_profile(state, lookup):
    got = {tuple(r) for r in market.stock_age_profile(state, lookup, DAY, (0, 7, 90)).collect()}
    assert got == {("R1", 0, 7, 1, 1.0), ("R1", 7, 90, 0, 0.0), ("R1", 90, None, 0, 0.0),
                   ("R2", 0, 7, 0, 0.0), ("R2", 7, 90, 1, 0.5), ("R2", 90, None, 1, 0.5),
                   ("R3", 0, 7, 0, None), ("R3", 7, 90, 0, None), ("R3", 90, None, 0, None)}


def test_plan_mix(state):
    got = {tuple(r) for r in market.plan_mix(state).collect()}
    assert got == {("Ara", "rent", 2, 1.0, 50.0), ("Ara", "lease", 1, 0.5, 30.0)}


def test_days_on_market(state):
    got = {tuple(r) for r in market.days_on_market(state).collect()}
    assert got == {("Ara", 1, 30.0, 30.0, 30), ("Bel", 1, 3.0, 3.0, 3)}


def test_price_changes(spark):
    rows = [(10, 1, 500), (11, 1, 500), (13, 1, 450), (10, 2, 300), (13, 2, 320), (13, 2, 320), (13, 3, 1)]
    got = {tuple(r) for r in market.price_changes(spark.createDataFrame(rows, "snapshot_id long, id long, price int"))
           .select("id", "snapshot_id", "prev_price", "price", "change").collect()}
    assert got == {(1, 13, 500, 450, -50), (2, 13, 300, 320, 20)}


def test_headline_figures(state):
    row = kpi.kpi_overview(state, DAY).first().asDict()
    want = {"available": 4, "new_today": 1, "sold": 2, "sold_today": 1, "sold_yesterday": 0, "this_week": 1, "last_week": 0,
            "week_start": DAY, "week_num": "35", "new_share": 25.0, "sold_share": 50.0, "daily_growth": 0.0, "weekly_growth": 0.0}
    assert {k: row[k] for k in want} == want


def test_stock_by_region(state, lookup):
    got = {tuple(r) for r in regions.stock_by_region(regions.stock_by_branch(state), lookup).collect()}
    assert got == {("R1", 1), ("R2", 3)}


def test_unsold_curve(spark):
    status = [(1, ago(10), True, ago(8)), (2, ago(5), False, None), (3, ago(9), True, ago(5)), (4, ago(1), False, None), (5, ago(4), True, None),
              (6, ago(-1), False, None), (7, ago(2), False, None)]
    state = State(spark.createDataFrame([(i, "Bel X" if i == 7 else "Ara One", None, None, None, None, "u") for i in range(1, 8)], schemas.LISTINGS.simpleString()),
                  None, spark.createDataFrame(status, schemas.STATUS))
    got = [tuple(r) for r in market.unsold_curve(state, DAY).orderBy("days").collect()]
    assert got == [("Ara", 2, 3, 1, pytest.approx(2 / 3)), ("Ara", 4, 2, 1, pytest.approx(1 / 3))]
    # Sales after the report date count as cars still on sale.
    assert [tuple(r)[1:4] for r in market.unsold_curve(state, ago(6)).collect()] == [(2, 2, 1)]


def test_crawl_health(spark):
    def crawl(slot, ids, landed, offer="rent 월 1만원", fuel="gas"):
        return [(slot, None, i, "Ara One", 100, offer, "2020-01", 1, fuel, "north", "u", DAY, dt.datetime(2026, 9, landed)) for i in ids]

    rows = [*crawl(2026090100, [1, 2, 3, 4], 1), *crawl(2026090100, [1, 2], 9), *crawl(2026090106, [1, 5], 4), *crawl(2026090112, [1, 6], 3, "?"),
            *crawl(2026090200, [1], 5), *crawl(2026090203, [1], 5, fuel=None)]
    crawled = spark.createDataFrame(rows, schemas.CRAWLED_CARS.simpleString())
    got = [tuple(r) for r in crawls.crawl_health(crawled).orderBy("snapshot_id").collect()]
    assert got == [(2026090100, "accepted", 4, None, None, False), (2026090106, "accepted", 2, 3, False, True),
                   (2026090112, "rejected", 2, None, None, False), (2026090118, "missing", 0, None, None, None),
                   (2026090200, "accepted", 1, 1, True, False), (2026090203, "empty", 0, None, None, False)]
    assert crawls.crawl_health(crawled.limit(0)).count() == 0


def test_price_estimates(spark):
    cars = prices.priced_cars(tables.read_state(spark, data_dir("sf0.1"))).toPandas()
    first = prices.price_estimates(spark.createDataFrame(cars)).toPandas().set_index("id")
    assert len(first) == len(cars) and (first.estimate > 0).all()
    assert (first.estimate - first.price).abs().mean() < (first.price - first.price.median()).abs().mean()
    # A car's own price does not enter its estimate, nor does the order of rows.
    one = cars.id.iloc[7]
    cars.loc[cars.id == one, "price"] = 1_000_000
    again = prices.price_estimates(spark.createDataFrame(cars[::-1]).repartition(5)).toPandas().set_index("id")
    assert again.estimate[one] == first.estimate[one]
    assert again.estimate.ne(first.estimate).any()
