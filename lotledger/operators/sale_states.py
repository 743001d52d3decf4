"""Each car's present sale state, from the crawls that list it.

A crawl can miss a car, so a single absence proves nothing. A car counts as sold
once several crawls in a row lack it. Whether it does depends only on the numbers
of the crawls that have it, so the state follows from one window over each car's
crawls, in whatever order they became known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.replay import slot_sequence
from lotledger.operators.sizing import sized_broadcast

#: Crawls in a row that must lack a car, one day of them by default.
MISSES = 4


def sale_states(presence: DataFrame, misses: int = MISSES) -> DataFrame:
    """One row per car in ``presence`` (snapshot_id, id, price), the cars of every crawl that counts.

    ``state`` is 'on sale' if the last crawl has the car, 'sold' if ``misses`` or
    more crawls since lack it, else 'missing'. ``listed_slot`` and ``last_slot``
    are the first and last crawl of its latest time on sale, ``price`` is the last
    one's, and ``sales`` counts all its sales so far.
    """
    slots = sized_broadcast(slot_sequence(presence))
    last = slots.agg(F.coalesce(F.max("k"), F.lit(0))).first()[0]
    by_slot = Window.partitionBy("id").orderBy("k")
    rows = presence.join(slots.select("snapshot_id", "k"), "snapshot_id").withColumn("before", F.lag("k").over(by_slot))
    starts = F.col("before").isNull() | (F.col("k") - F.col("before") > misses)
    cars = rows.withColumn("starts", starts).groupBy("id").agg(
        F.max("k").alias("k"), F.max_by("snapshot_id", F.when(F.col("starts"), F.col("k"))).alias("listed_slot"),
        F.max("snapshot_id").alias("last_slot"), F.max_by("price", "k").alias("price"), (F.count_if("starts") - 1).alias("returns"))
    sold = F.lit(last) - F.col("k") >= misses
    following = slots.select((F.col("k") - 1).alias("k"), "day")
    return cars.join(following, "k", "left").select(
        "id", F.when(F.col("k") == last, "on sale").when(sold, "sold").otherwise("missing").alias("state"), "listed_slot", "last_slot", "price",
        F.when(sold, F.col("day")).alias("sold_on"), (F.col("returns") + sold.cast("long")).alias("sales"))


def sale_states_sql(stage_prefix: str, misses: int = MISSES) -> str:
    return stage_prefix + f""",
slots AS (SELECT snapshot_id, ROW_NUMBER() OVER (ORDER BY snapshot_id) AS k FROM (SELECT DISTINCT snapshot_id FROM staged)),
seen AS (SELECT DISTINCT s.id, s.price, k, snapshot_id FROM staged s JOIN slots USING (snapshot_id)),
gaps AS (SELECT *, COALESCE(k - LAG(k) OVER (PARTITION BY id ORDER BY k) > {misses}, TRUE) AS starts FROM seen),
cars AS (
  SELECT id, MAX(k) AS k, MAX(snapshot_id) FILTER (starts) AS listed_slot, MAX(snapshot_id) AS last_slot, arg_max(price, k) AS price,
         COUNT(*) FILTER (starts) - 1 AS returns
  FROM gaps GROUP BY id
),
ages AS (SELECT *, (SELECT MAX(k) FROM slots) - k AS missed FROM cars)
SELECT a.id, CASE WHEN missed = 0 THEN 'on sale' WHEN missed >= {misses} THEN 'sold' ELSE 'missing' END AS state, listed_slot, last_slot, price,
  CASE WHEN missed >= {misses} THEN strptime(substr(CAST(n.snapshot_id AS VARCHAR), 1, 8), '%Y%m%d')::DATE END AS sold_on,
  returns + (missed >= {misses})::INT AS sales
FROM ages a LEFT JOIN slots n ON n.k = a.k + 1"""
