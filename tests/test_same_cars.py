"""Links between sold cars and their later listings, on cars made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row

from lotledger.operators.same_cars import LEVELS, learn_weights, link_same_cars

CARS = "id long, name string, model_year string, km int, fuel string, area string, crawled_at date, is_sold boolean, sold_at date"
DAY = dt.date(2026, 3, 1)


def car(i: int, rng: random.Random, listed: int, sold: int | None) -> tuple:
    name = f"{rng.choice(['아라', '미르', 'Ostrin'])} {rng.choice(['구름', '하늘', '바람'])} {rng.randrange(10, 40) / 10} {rng.choice(['럭셔리', '모던', ''])}"
    return (i, name, f"{rng.randrange(2005, 2026)}-{rng.randrange(1, 13):02}", rng.randrange(200_000), rng.choice(["디젤", "LPG"]),
            rng.choice(["한솔", "새터", "온새"]), DAY + dt.timedelta(listed), sold is not None, None if sold is None else DAY + dt.timedelta(sold))


@pytest.fixture(scope="module")
def cars() -> list[tuple]:
    """Sold cars, cars on sale, and 60 of the sold ones back under ids from 5000, a few days later and slightly changed."""
    rng = random.Random(4)
    out = [car(i, rng, at := rng.randrange(100), at + rng.randrange(40) if i < 800 else None) for i in range(1000)]
    for i in range(0, 600, 10):
        _, name, year, km, fuel, _, _, _, sold = out[i]
        if i % 100 == 50:
            name = name.split()[0] + "  " + name.split()[1] + " facelift"  # listed under a changed name
        out.append((5000 + i, name, year, km + i, fuel, "새봄", sold + dt.timedelta(i % 20), False, None))
    return out


def test_returning_cars_are_linked(spark, cars):
    odd = [(9000, None, None, None, None, None, None, None, None), (9001, "", "x", -1, "", "", DAY, True, None)]
    links = link_same_cars(spark.createDataFrame(cars + odd, CARS).repartition(4)).collect()
    right = {r for r in links if r.later_id == r.earlier_id + 5000}
    assert len(right) >= 54 and len(right) >= 0.9 * len(links)
    assert len({r.earlier_id for r in links}) == len({r.later_id for r in links}) == len(links)
    assert all(0.5 <= r.probability <= 1 for r in links)
    again = link_same_cars(spark.createDataFrame((cars + odd)[::-1] + cars[:5], CARS)).collect()
    assert sorted(again) == sorted(links)


def test_many_equal_cars_give_few_pairs(spark):
    """Made-up stock of one model without mileage: every return is linked, each sold car once."""
    rows = [(i, "아라 구름 2.0", "2026-01", 10, "LPG", "한솔", DAY - dt.timedelta(9), True, DAY + dt.timedelta(i % 50)) for i in range(400)]
    rows += [(1000 + i, "아라 구름 2.0", "2026-01", 10, "LPG", "한솔", DAY + dt.timedelta(60), False, None) for i in range(5)]
    links = link_same_cars(spark.createDataFrame(rows, CARS)).collect()
    assert sorted(r.later_id for r in links) == list(range(1000, 1005))
    assert len({r.earlier_id for r in links}) == 5


def test_no_cars_no_links(spark, cars):
    assert link_same_cars(spark.createDataFrame([], CARS)).collect() == []
    assert link_same_cars(spark.createDataFrame(cars[900:910], CARS)).collect() == []


def test_attributes_count_by_what_they_tell():
    """Made-up pairs in which fuel agrees by chance only, and the name tells returning cars apart."""
    patterns = [Row(name=name, model_year=1, fuel=fuel, area=0, km=km, days=days, n=n)
                for name, km, days, n in ((2, 2, 2, 500), (0, 0, 0, 500)) for fuel in (0, 1)]
    learned = learn_weights(patterns)
    assert [p > 0.5 for p in learned.values()] == [True, True, False, False]
    assert learn_weights([]) == {} and list(LEVELS) == ["name", "model_year", "fuel", "area", "km", "days"]
