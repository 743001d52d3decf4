"""How many different cars were on offer in any period, from one small sketch per day.

Distinct counts of days can't be added up, since most cars are on offer for many
days. Sketches can: the union of the days' sketches is the sketch of the period. A
sketch has a fixed size however many cars a day has, and crawls, repeats and order
don't matter to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import dates

#: Binary logarithm of a sketch's counters: 16 KB a day, and a standard error of 0.8 %.
PRECISION = 14


def daily_sketches(crawled: DataFrame) -> DataFrame:
    """One sketch of listing ids per calendar day of the crawls."""
    return crawled.groupBy(dates.slot_date(F.col("snapshot_id")).alias("day")).agg(F.hll_sketch_agg("id", PRECISION).alias("sketch"))


def distinct_cars(sketches: DataFrame) -> DataFrame:
    """Different cars from one day to another, for each pair of days with a sketch.

    For each first day the sketches of the days from then on are united one by
    one, so every period costs a single union.
    """
    days = sketches.select(F.col("day").alias("from_day"))
    growing = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = days.join(sketches, F.col("day") >= F.col("from_day"))
    return periods.select("from_day", F.col("day").alias("to_day"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(growing)).alias("cars"))
