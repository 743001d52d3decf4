"""Reports that SQL can't state, against plain computations on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from lotledger import schemas
from lotledger.operators import name_variants, pace
from lotledger.plans import history
from lotledger.sources import tables
from lotledger.sources.tables import State
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 1)


# --- best deals and comparable cars -----------------------------------------------


CARS = "id long, brand string, price int, km int, model_year string, month int, crawled_at date, is_sold boolean, sold_at date"


# --- pace of sales ----------------------------------------------------------------

TIMES = "days int, sold boolean, price double, mileage double, age double"


def test_hazard_finds_the_maximum(spark):
    """At the coefficients found, the likelihood of made-up sales falls in every direction, and curves as the errors say."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 3)) * (2, 5, 1) + (10, 4, 7)
    days = np.ceil(rng.exponential(60 / np.exp((x - x.mean(axis=0)) @ (0.3, -0.1, 0.5)))).astype(int)
    sold = days < 90
    days = np.minimum(days, 90)

    def likelihood(b: np.ndarray) -> float:
        score = (x - x.mean(axis=0)) @ b
        return sum(score[i] - np.log(np.exp(score[days >= days[i]]).sum()) for i in np.flatnonzero(sold))

    rows = [(int(d), bool(s), *map(float, v)) for d, s, v in zip(days, sold, x, strict=True)]
    found = pace.sale_hazard(spark.createDataFrame(rows, TIMES)).collect()
    assert [r.feature for r in found] == ["price", "mileage", "age"]
    b, errors = np.array([r.coefficient for r in found]), np.array([r.std_error for r in found])
    assert np.allclose(b, (0.3, -0.1, 0.5), atol=4 * errors.max())
    step = 1e-4
    for axis in np.eye(3) * step:
        assert abs(likelihood(b + axis) - likelihood(b - axis)) / (2 * step) < 1e-3
    near = [[(likelihood(b + i + j) - likelihood(b + i - j) - likelihood(b - i + j) + likelihood(b - i - j)) / (4 * step**2)
             for j in np.eye(3) * step] for i in np.eye(3) * step]
    assert np.allclose(errors, np.sqrt(np.diag(np.linalg.inv(-np.array(near)))), rtol=1e-3)


def test_no_single_maximum(spark):
    """Without sales, without spread, or where the cheapest car always sells first, there is nothing to find."""
    none = [(i, False, float(i), float(i % 3), float(i % 5)) for i in range(20)]
    flat = [(i, True, 1.0, float(i % 3), float(i % 5)) for i in range(20)]
    told_apart = [(i + 1, True, float(i), float(i * 7 % 5), float(i * 3 % 4)) for i in range(30)]
    for rows in ([], none, flat, told_apart):
        assert [tuple(r)[1:] for r in pace.sale_hazard(spark.createDataFrame(rows, TIMES)).collect()] == [(None, None)] * 3


@pytest.mark.parametrize("seed", range(6))
def test_stretches_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    sales = np.concatenate([rng.poisson(rate, 4) for rate in (1, 9, 0)]) if seed else np.full(9, 2)
    n = len(sales)

    def cost(a: int, b: int) -> float:
        s = sales[a:b].sum()
        return 3 + (2 * s * np.log((b - a) / s) if s else 0)

    best = []
    for inner in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        cuts = (0, *inner, n)
        best.append((round(sum(cost(a, b) for a, b in itertools.pairwise(cuts)), 7), len(cuts), cuts))
    assert pace.stretches(sales, 3.0) == list(itertools.pairwise(min(best)[2]))


def state(spark, listings, status) -> State:
    return State(spark.createDataFrame(listings, schemas.LISTINGS), spark.createDataFrame([], schemas.PLANS), spark.createDataFrame(status, schemas.STATUS))


def test_a_shift_in_sales_is_found(spark):
    """One made-up brand sells one car a day, then ten; the other sells evenly."""
    days = [0] + [i for i in range(60) for _ in range(1 if i < 30 else 10)]
    sold = [("아라 구름", d) for d in days] + [("미르 하늘", d) for d in range(60)]
    listings = [(i, name, "2020-01", 1, "", "", "") for i, (name, _) in enumerate(sold)]
    status = [(i, DAY, True, DAY + dt.timedelta(d)) for i, (_, d) in enumerate(sold)]
    rows = pace.sales_change_points(state(spark, listings, status)).collect()
    shift = [(r.from_day - DAY).days for r in sorted(rows, key=lambda r: r.from_day) if r.brand == "아라"]
    assert shift == [0, 30] and [r.sales for r in rows if r.brand == "미르"] == [60]
    assert sum(r.sales for r in rows if r.brand is None) == len(sold)
    assert pace.sales_change_points(state(spark, [], [])).collect() == []


# --- names and distinct cars ------------------------------------------------------


def test_name_variants(spark):
    """Made-up names: marks, case and a rare misspelling are variants; a short or common word is another model."""
    names = ["미르 하늘 2.0 럭셔리"] * 40 + ["미르 하늘 2.0 (럭셔리)"] * 2 + ["미르 하늘 2.0 럭서리"] + ["미르 하늘 2.4 럭셔리", "미르 하눌 2.0 럭셔리"]
    names += ["라온 Lumo EV"] * 3 + ["라온  LUMO EV", "미르 Lumo EV", "미르", " "]
    rows = [(i, name, "2020-01", 1, "", "", "") for i, name in enumerate(names)]
    status = [(i, DAY, i % 2 == 0, None) for i in range(len(names))]
    got = {(r.brand, r.variant): (r.model, r.sold + r.on_sale, r.model_sold + r.model_on_sale)
           for r in name_variants.model_name_variants(state(spark, rows, status)).collect()}
    assert got == {("미르", "하늘 2.0 (럭셔리)"): ("하늘 2.0 럭셔리", 2, 40), ("미르", "하늘 2.0 럭서리"): ("하늘 2.0 럭셔리", 1, 40),
                   ("라온", "LUMO EV"): ("Lumo EV", 1, 3)}


def test_misspellings_equal_all_pairs(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abc", k=rng.randrange(1, 7))): rng.choice([1, 2, 30, 50]) for _ in range(200)}

    def one_edit(a: str, b: str) -> bool:
        def rests(w: str) -> set:
            return {(i, w[:i] + w[i + 1 :]) for i in range(len(w))}
        return a != b and bool({b} & {r for _, r in rests(a)} or {a} & {r for _, r in rests(b)} or (len(a) == len(b) and rests(a) & rests(b)))

    want = {}
    for w, n in words.items():
        close = [(-m, v) for v, m in words.items() if len(w) > 2 < len(v) and m >= 20 * n and one_edit(w, v)]
        if close:
            want[w] = min(close)[1]
    got = {r.word: r.meant for r in name_variants.misspellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got == want and want


def test_distinct_cars_of_any_period(spark, work_dir):
    """Within 5 % of the exact numbers, and a new day changes no stored one."""
    crawled = tables.read_crawled_cars(spark, data_dir("sf0.01"))
    last = crawled.agg({"snapshot_id": "max"}).first()[0] // 100 * 100
    history.summarize_days(crawled.filter(f"snapshot_id < {last}"), f"{work_dir}/days")
    before = {(r.from_day, r.to_day): r.cars for r in history.cars_by_period(spark, f"{work_dir}/days").collect()}
    history.summarize_days(crawled.filter(f"snapshot_id >= {last}"), f"{work_dir}/days")
    got = {(r.from_day, r.to_day): r.cars for r in history.cars_by_period(spark, f"{work_dir}/days").collect()}
    assert before.items() <= got.items() and len(got) > len(before)
    seen: dict[dt.date, set] = {}
    for r in crawled.select("snapshot_id", "id").distinct().collect():
        seen.setdefault(dt.datetime.strptime(str(r.snapshot_id)[:8], "%Y%m%d").date(), set()).add(r.id)
    assert len(got) == len(seen) * (len(seen) + 1) // 2
    for first in seen:
        ids: set = set()
        for day in sorted(d for d in seen if d >= first):
            ids |= seen[day]
            assert abs(got[first, day] - len(ids)) <= 0.05 * len(ids)
