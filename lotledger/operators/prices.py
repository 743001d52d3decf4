"""What a car should cost, judging by other cars.

The logarithm of a price is taken as a sum of effects: one of the whole market,
then of brand, model, year, mileage, fuel and branch. Each is the mean of what
the earlier ones leave over, drawn towards zero where few cars share the value.

Cars are dealt into ten folds by id, and each fold is estimated from the other
nine, so no car's price enters its own estimate. Sums are of whole numbers:
the order of rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.operators.sizing import sized_broadcast
from lotledger.sources.tables import State

FOLDS = 10
# Logarithms are kept as whole multiples of a millionth.
UNIT = 1_000_000
KM_BAND = 20_000
# Columns whose values share an effect, and how many cars' worth of evidence draws it to zero.
EFFECTS = [(["market"], 0), (["brand"], 10), (["brand", "model"], 10), (["year"], 10), (["km_band"], 10), (["fuel"], 10), (["area"], 10)]


def priced_cars(state: State) -> DataFrame:
    """Cars with attributes, status and price, and the values that effects go by; unreadable values become ''."""
    values = {
        "market": F.lit("all"),
        "brand": text.brand_of(F.col("name")),
        "model": text.model_of(F.col("name")),
        "year": F.regexp_extract("model_year", r"^\s*([0-9]{4})", 1),
        "km_band": F.floor(F.col("km") / KM_BAND).cast("string"),
        "fuel": F.trim("fuel"),
        "area": F.trim("area"),
    }
    prices = state.plans.groupBy("id").agg(F.max("price").alias("price"))
    return (
        state.listings.join(prices, "id").join(state.status.select("id", "is_sold"), "id")
        .select("id", "is_sold", "price", *[F.coalesce(v, F.lit("")).alias(k) for k, v in values.items()])
    )


def _effect(fold: int, evidence: int) -> Column:
    """Mean of what is left over in all folds but one."""
    others = F.col("fold") != fold
    total = F.sum(F.when(others, F.col(f"left_{fold}")))
    return F.coalesce(F.round(F.try_divide(total, F.count_if(others) + evidence)), F.lit(0)).cast("long").alias(f"effect_{fold}")


def price_estimates(cars: DataFrame) -> DataFrame:
    """``cars`` as of ``priced_cars``, each with its estimate; 1 if there are no other cars to judge by."""
    folds = range(FOLDS)
    log_price = F.round(F.log(F.greatest("price", F.lit(1))) * UNIT).cast("long")
    rows = cars.select("*", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"), F.lit(0).cast("long").alias("estimate"),
                       *[log_price.alias(f"left_{f}") for f in folds])
    for columns, evidence in EFFECTS:
        effects = sized_broadcast(rows.groupBy(*columns).agg(*[_effect(f, evidence) for f in folds]))
        own = F.get(F.array(*[f"effect_{f}" for f in folds]), F.col("fold"))
        rows = rows.join(effects, columns).select(
            *cars.columns, "fold", (F.col("estimate") + own).alias("estimate"),
            *[(F.col(f"left_{f}") - F.col(f"effect_{f}")).alias(f"left_{f}") for f in folds])
    return rows.select("id", "is_sold", "price", F.exp(F.col("estimate") / UNIT).alias("estimate"))
