"""Linking sold cars with later listings of the same car under another id.

The merge sees such a car as a sale and a new car. Neither id nor url tells them
apart from real sales, so the cars are compared by what they are. No pair is
known to be right beforehand: expectation maximisation over all compared pairs
learns how often each attribute agrees among returning cars and among others,
and with that how much it counts (record linkage after Fellegi and Sunter).

Comparing every sold car with every later one would grow with the square of the
stock. Instead, cars meet in blocks of equal attributes and close mileage. In
each block a listing is compared with the last few cars sold before it, so that
pairs grow with the number of listings even where many cars are alike.
"""

from __future__ import annotations

from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.sources.tables import State

#: Attributes that the cars of a block share, and the most kilometres driven between sale and return that a block surely covers.
BLOCKS = [(("name", "model_year"), 5_000), (("name",), 1_000), (("make", "model_year", "fuel"), 500)]
#: Cars sold last in its block that a listing is compared with.
SOLD_BEFORE = 5
#: Levels of agreement of each attribute, and how often returning and other cars are taken to reach them before any pair is seen.
LEVELS = {
    "name": ((0.05, 0.05, 0.9), (0.8, 0.1, 0.1)),
    "model_year": ((0.05, 0.95), (0.5, 0.5)),
    "fuel": ((0.05, 0.95), (0.5, 0.5)),
    "area": ((0.5, 0.5), (0.9, 0.1)),
    "km": ((0.05, 0.15, 0.8), (0.4, 0.4, 0.2)),
    "days": ((0.1, 0.3, 0.6), (0.5, 0.3, 0.2)),
}
#: Pairs that those expectations weigh as much as, and rounds of expectation maximisation.
WEIGHT, ROUNDS = 20.0, 100


def cars_for_linking(state: State) -> DataFrame:
    """Listings with their sale status, as ``link_same_cars`` takes them."""
    return state.listings.select("id", "name", "model_year", "km", "fuel", "area").join(
        state.status.select("id", "crawled_at", "is_sold", "sold_at"), "id")


def _pairs(cars: DataFrame, columns: tuple[str, ...], reach: int) -> DataFrame:
    """Ids of sold cars and later listings in the same block, each listing with the last ``SOLD_BEFORE`` cars sold before it."""
    known = cars.filter(reduce(Column.__and__, [F.col(c).isNotNull() for c in (*columns, "km")]))
    step = F.floor(F.col("km") / reach)
    sold = known.filter(F.col("is_sold") & F.col("sold_at").isNotNull()).select(
        "id", *columns, F.explode(F.array(step, step + 1)).alias("step"), F.col("sold_at").alias("day"), F.lit(1).alias("sold"))
    listed = known.filter("crawled_at is not null").select("id", *columns, step.alias("step"), F.col("crawled_at").alias("day"), F.lit(0).alias("sold"))
    block = [*columns, "step"]
    # On one day sales come first, since a car may return on the day of its sale.
    by_day = Window.partitionBy(*block).orderBy("day", F.desc("sold"), "id").rowsBetween(Window.unboundedPreceding, 0)
    events = sold.unionByName(listed).withColumn("number", F.sum("sold").over(by_day))
    earlier = events.filter("sold = 1").select(*block, "number", F.col("id").alias("earlier_id"))
    later = events.filter("sold = 0").select(*block, F.col("id").alias("later_id"), F.explode(F.sequence(
        F.col("number"), F.col("number") - SOLD_BEFORE + 1, F.lit(-1))).alias("number"))
    return later.join(earlier, [*block, "number"]).select("earlier_id", "later_id").filter("earlier_id <> later_id")


def _agreement() -> dict[str, Column]:
    """Level of agreement per attribute of a pair (a, b); an unknown value agrees with none."""
    def equal(name: str) -> Column:
        return F.coalesce(F.col(f"a.{name}") == F.col(f"b.{name}"), F.lit(False))

    driven, days = F.col("b.km") - F.col("a.km"), F.datediff("b.crawled_at", "a.sold_at")
    return {
        "name": F.when(equal("name"), 2).when(equal("make"), 1).otherwise(0),
        **{name: equal(name).cast("int") for name in ("model_year", "fuel", "area")},
        "km": F.when(driven.between(0, 1_000), 2).when(driven.between(0, 10_000), 1).otherwise(0),
        "days": F.when(days <= 30, 2).when(days <= 180, 1).otherwise(0),
    }


def learn_weights(patterns: list[Row]) -> dict[tuple[int, ...], float]:
    """Probability that a pair is one car, for each pattern of agreement; ``n`` is the number of pairs with it."""
    keys = [tuple(p[name] for name in LEVELS) for p in patterns]
    counts = [p["n"] for p in patterns]
    share, rates = 0.5, [[list(same), list(other)] for same, other in LEVELS.values()]
    same = [0.0] * len(keys)
    for _ in range(ROUNDS):
        for i, key in enumerate(keys):
            yes, no = (prod(rates[a][c][level] for a, level in enumerate(key)) for c in (0, 1))
            same[i] = share * yes / (share * yes + (1 - share) * no)
        share = (sum(p * n for p, n in zip(same, counts, strict=True)) + WEIGHT / 2) / (sum(counts) + WEIGHT)
        for a, expected in enumerate(LEVELS.values()):
            for c in (0, 1):
                weights = [(p if c == 0 else 1 - p) * n for p, n in zip(same, counts, strict=True)]
                total = sum(weights) + WEIGHT
                rates[a][c] = [(sum(w for w, key in zip(weights, keys, strict=True) if key[a] == level) + WEIGHT * e) / total
                               for level, e in enumerate(expected[c])]
    return dict(zip(keys, same, strict=True))


def link_same_cars(cars: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs judged to be one car: ``earlier_id`` (sold), ``later_id`` (listed on the day of that sale or after) and ``probability``.

    An id is linked at most once as the earlier and once as the later car: the
    likeliest pair goes first, then less driven, sooner and smaller ids. The
    patterns of agreement that are gathered to learn from number a few hundred
    at most. Each step's pairs are checkpointed, so the session needs a
    checkpoint folder.
    """
    words = text.name_tokens(F.col("name"))
    cars = cars.distinct().withColumn("make", F.when(F.size(words) > 1, F.array_join(F.slice(words, 1, 2), " "))).checkpoint()
    pairs = reduce(DataFrame.unionByName, [_pairs(cars, *block) for block in BLOCKS]).distinct()
    compared = (
        pairs.join(cars.alias("a"), F.col("earlier_id") == F.col("a.id")).join(cars.alias("b"), F.col("later_id") == F.col("b.id"))
        .select("earlier_id", "later_id", (F.col("b.km") - F.col("a.km")).alias("driven"),
                F.datediff("b.crawled_at", "a.sold_at").alias("gap"), *[level.alias(name) for name, level in _agreement().items()])
    ).checkpoint()
    patterns = compared.groupBy(*LEVELS).agg(F.count("*").alias("n")).orderBy(*LEVELS).collect()
    learned = cars.sparkSession.createDataFrame(
        [(*key, p) for key, p in learn_weights(patterns).items() if p >= least], ", ".join(f"{name} int" for name in LEVELS) + ", probability double")
    likely = compared.join(F.broadcast(learned), list(LEVELS))
    return _one_to_one(likely.select("earlier_id", "later_id", "probability", "driven", "gap"))


def _one_to_one(pairs: DataFrame) -> DataFrame:
    """Pairs in which each side is the other's first choice; those left over choose again until none is left."""
    order = [F.desc("probability"), F.abs("driven"), "gap", "earlier_id", "later_id"]
    chosen = []
    while True:
        ranked = pairs.withColumn("a", F.row_number().over(Window.partitionBy("earlier_id").orderBy(*order))).withColumn(
            "b", F.row_number().over(Window.partitionBy("later_id").orderBy(*order))).checkpoint()
        first = ranked.filter("a = 1 and b = 1").select("earlier_id", "later_id", "probability")
        chosen.append(first)
        pairs = ranked.drop("a", "b").join(first.select("earlier_id"), "earlier_id", "left_anti").join(first.select("later_id"), "later_id", "left_anti")
        if first.isEmpty():
            return reduce(DataFrame.unionByName, chosen)
