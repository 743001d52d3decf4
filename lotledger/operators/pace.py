"""What sets the pace of sales: attributes that speed a sale up, and days on which the pace shifted."""

from __future__ import annotations

import datetime as dt
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.sources.tables import State

# --- sale hazard ------------------------------------------------------------------

FEATURES = ["price", "mileage", "age"]
#: Newton steps before the search gives up, and the step at which it has arrived.
STEPS, ARRIVED = 50, 1e-10
#: Least curvature per sale, of features scaled to unit spread, that still makes a single maximum.
FLAT = 1e-7


def time_to_sale(cars: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Days on sale up to ``as_of``, whether the car was sold by then, and the features of each of ``cars`` (from ``cars.comparable``)."""
    sold = F.col("is_sold") & (F.col("sold_at") <= F.lit(as_of))
    age = F.col("month") - F.year("crawled_at") * 12 - F.month("crawled_at")
    return cars.filter(~F.col("is_sold") | F.col("sold_at").isNotNull()).select(
        F.datediff(F.when(sold, F.col("sold_at")).otherwise(F.lit(as_of)), "crawled_at").alias("days"), sold.alias("sold"),
        (F.col("price") / 1_000).alias("price"), (F.col("km") / 10_000).alias("mileage"), (-age / 12).alias("age")).filter("days >= 0")


def sale_hazard(times: DataFrame) -> DataFrame:
    """How much each feature speeds up a sale: coefficients of a proportional-hazards model, with standard errors.

    A sale is compared with all cars that were on sale at least as long. Those
    groups nest, so that one pass over the cars, summed up per number of days, gives
    a whole Newton step; only these sums, a row per day, reach the driver. Both
    columns are null where the likelihood has no single maximum, as without sales or
    where one feature tells all sales apart.
    """
    spark = times.sparkSession
    stats = times.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in FEATURES for f in (F.avg, F.stddev_pop)]).first()
    middle = np.array([stats[f"avg_{name}"] or 0.0 for name in FEATURES])
    spread = np.array([stats[f"stddev_pop_{name}"] or 0.0 for name in FEATURES])
    found = _newton(times, middle, spread) if (spread > 0).all() else None
    rows = [(name, None, None) for name in FEATURES] if found is None else [
        (name, float(b), float(e)) for name, b, e in zip(FEATURES, found[0] / spread, found[1] / spread, strict=True)]
    return spark.createDataFrame(rows, "feature string, coefficient double, std_error double")


def _newton(times: DataFrame, middle: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients of the scaled features and their standard errors."""
    scaled = [(F.col(name) - float(m)) / float(s) for name, m, s in zip(FEATURES, middle, spread, strict=True)]
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]

    def likelihood(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, int]:
        weight = F.exp(sum((x * float(c) for x, c in zip(scaled, b, strict=True)), F.lit(0.0)))
        sums = times.groupBy("days").agg(
            F.count_if("sold").alias("sold"), *[F.sum(F.when(F.col("sold"), x)).alias(f"x{i}") for i, x in enumerate(scaled)], F.sum(weight).alias("w"),
            *[F.sum(weight * x).alias(f"w{i}") for i, x in enumerate(scaled)], *[F.sum(weight * scaled[i] * scaled[j]).alias(f"w{i}{j}") for i, j in pairs])
        rows = np.array([[float(v or 0) for v in r] for r in sums.orderBy(F.desc("days")).collect()])
        sold, of_sold, (total, *first_and_second) = rows[:, 1], rows[:, 2:5], rows[:, 5:].cumsum(axis=0).T
        mean = np.array(first_and_second[:3]).T / total[:, None]
        curvature = np.zeros((3, 3))
        for (i, j), products in zip(pairs, first_and_second[3:], strict=True):
            curvature[i, j] = curvature[j, i] = (sold * (products / total - mean[:, i] * mean[:, j])).sum()
        value = (of_sold.sum(axis=0) @ b) - (sold * np.log(total)).sum()
        return value, of_sold.sum(axis=0) - sold @ mean, curvature, int(sold.sum())

    b = np.zeros(3)
    value, slope, curvature, sales = likelihood(b)
    for _ in range(STEPS):
        if not sales or np.linalg.eigvalsh(curvature)[0] < FLAT * sales:
            return None
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < ARRIVED:
            return b + step, np.sqrt(np.diag(np.linalg.inv(curvature)))
        after = likelihood(b + step)
        while not after[0] >= value - 1e-9 * abs(value):  # too far: back towards the last point
            step = step / 2
            after = likelihood(b + step)
        b, (value, slope, curvature, sales) = b + step, after
    return None


# --- change points ----------------------------------------------------------------

#: Total costs closer than this are equal.
SAME = 1e-9


def stretches(sales: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """The cheapest cut of a daily series into stretches (first day, day after the last).

    A stretch costs ``2 * sales * ln(days / sales)`` plus ``penalty``. Among equal
    totals fewer stretches win, then earlier cuts. A start that is dearer than the
    best by more than the penalty never wins again, so most are given up early.
    """
    upto = np.concatenate(([0], np.cumsum(sales)))
    best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())]
    starts = np.array([0])
    for end in range(1, len(upto)):
        amount = (upto[end] - upto[starts]).astype(float)
        days = end - starts
        own = 2 * amount * np.log(days / np.where(amount > 0, amount, days))
        before = np.array([best[s][0] for s in starts])
        totals = before + own + penalty
        least = totals.min()
        ties = [(best[s][1] + 1, (*best[s][2], int(s))) for s in starts[totals <= least + SAME]]
        best.append((float(least), *min(ties)))
        starts = np.append(starts[before + own <= least + SAME * 2], end)
    cuts = [*best[-1][2], len(sales)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def sales_change_points(state: State, penalty: float | None = None) -> DataFrame:
    """Stretches of even pace in the daily sales of all cars (null brand) and of each brand.

    Sales are counted per day first, so a series has a row per day, however many
    cars were sold. All series cover the days from the first sale to the last.
    The default penalty is three times the logarithm of their number.
    """
    sold = state.status.filter(F.col("is_sold") & F.col("sold_at").isNotNull()).select("id", F.col("sold_at").alias("day"))
    daily = state.listings.select("id", text.brand_of(F.col("name")).alias("brand")).join(sold, "id").groupBy("brand", "day").agg(F.count("*").alias("sales"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    n = 0 if first is None else (last - first).days + 1
    price = 3 * log(max(n, 1)) if penalty is None else penalty
    series = daily.filter("brand is not null").unionByName(daily.groupBy("day").agg(F.sum("sales").alias("sales")).withColumn("brand", F.lit(None).cast("string")))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        sales = np.zeros(n, np.int64)
        sales[[(day - first).days for day in days["day"]]] = days["sales"]
        rows = [(days["brand"].iloc[0], first + dt.timedelta(a), first + dt.timedelta(b - 1), int(sales[a:b].sum()), sales[a:b].sum() / (b - a))
                for a, b in stretches(sales, price)]
        return pd.DataFrame(rows, columns=["brand", "from_day", "to_day", "sales", "sales_per_day"])

    return series.groupBy("brand").applyInPandas(cut, "brand string, from_day date, to_day date, sales bigint, sales_per_day double")
