"""How the market moves: time to sell, and asking-price changes between crawls.

Both are keyed aggregates or windows by listing id; the exact median keeps
one count per distinct day value, so its buffer is bounded by the number of
days, not by the number of sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.operators import regions
from lotledger.sources.tables import State


def days_on_market(state: State) -> DataFrame:
    """Per brand of the listing name: sold listings and the days from listing to sale."""
    sold = state.status.filter(F.col("is_sold") == F.lit(True)).filter(F.col("sold_at").isNotNull())
    rows = sold.join(state.listings.select("id", "name"), "id").select(
        text.brand_of(F.col("name")).alias("brand"),
        F.datediff("sold_at", "crawled_at").alias("days"),
    ).filter(F.col("brand").isNotNull())
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("sold"),
        F.avg("days").alias("avg_days"),
        F.percentile(F.col("days").cast("double"), F.lit(0.5)).alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def stock_age_profile(state: State, branch_regions: DataFrame, as_of: dt.date, bounds: Sequence[int] = (0, 7, 30, 60, 90)) -> DataFrame:
    """Cars on sale per region and age in days since listing or relisting, empty buckets included.

    A bucket reaches from one bound up to the next, the last one without end.
    Cars listed after ``as_of`` are left out. ``share`` is of the region's cars,
    null if it has none.
    """
    bounds = sorted(bounds)
    age = F.datediff(F.lit(as_of), "crawled_at")
    lower = F.array_max(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("age")))
    on_sale = state.status.filter(F.col("is_sold") == F.lit(False)).select("id", age.alias("age")).filter(F.col("age") >= bounds[0])
    cars = state.listings.select("id", "area").join(on_sale, "id").groupBy("area", lower.alias("from_days")).agg(F.count("*").alias("cnt"))
    named = regions.with_region(cars, branch_regions).groupBy("region", "from_days").agg(F.sum("cnt").alias("cnt"))
    buckets = F.array(*[F.struct(F.lit(b).alias("from_days"), F.lit(e).cast("int").alias("to_days"))
                        for b, e in zip(bounds, [*bounds[1:], None], strict=True)])
    rows = branch_regions.select("region").distinct().select("region", F.inline(buckets)).join(named, ["region", "from_days"], "left")
    cars = F.coalesce("cnt", F.lit(0)).cast("bigint")
    all_cars = F.sum("cnt").over(Window.partitionBy("region"))
    return rows.select("region", "from_days", "to_days", cars.alias("cars"), F.try_divide(cars.cast("double"), all_cars).alias("share"))


def unsold_curve(state: State, as_of: dt.date) -> DataFrame:
    """Per brand and days on sale: the share of cars still unsold after so many days.

    Cars not sold by ``as_of`` count as at risk up to their present age, so that
    slow sellers are not left out as in a mean over sold cars (Kaplan-Meier).
    Rows are counted per brand and day before the running sums.
    """
    sold = F.col("is_sold") & (F.col("sold_at") <= F.lit(as_of))
    cars = (
        state.status.filter(~F.col("is_sold") | F.col("sold_at").isNotNull())
        .select("id", sold.alias("sold"), F.datediff(F.when(sold, F.col("sold_at")).otherwise(F.lit(as_of)), "crawled_at").alias("days"))
        .filter("days >= 0")
        .join(state.listings.select("id", text.brand_of(F.col("name")).alias("brand")).filter("brand is not null"), "id")
    )
    per_day = cars.groupBy("brand", "days").agg(F.count("*").alias("cars"), F.count_if("sold").alias("sold"))
    by_days = Window.partitionBy("brand").orderBy("days")
    at_risk = F.sum("cars").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        per_day.withColumn("at_risk", at_risk)
        .withColumn("unsold_share", F.product(1 - F.col("sold") / F.col("at_risk")).over(by_days))
        .filter("sold > 0")
        .select("brand", "days", "at_risk", "sold", "unsold_share")
    )


def plan_mix(state: State) -> DataFrame:
    """Per brand and plan kind: cars on sale that offer it, their share of the brand's cars, and the mean monthly cost."""
    on_sale = state.status.filter(F.col("is_sold") == F.lit(False)).select("id")
    cars = state.listings.select("id", text.brand_of(F.col("name")).alias("brand")).filter("brand is not null").join(on_sale, "id")
    brands = cars.groupBy("brand").agg(F.count("*").alias("cars"))
    plans = cars.join(state.plans.select("id", "pc_type", "monthly_cost"), "id").groupBy("brand", "pc_type").agg(
        F.count("*").alias("listings"), F.avg("monthly_cost").alias("mean_monthly_cost"))
    return plans.join(brands, "brand").select(
        "brand", "pc_type", "listings", (F.col("listings") / F.col("cars")).alias("share"), "mean_monthly_cost")


def price_changes(staged: DataFrame) -> DataFrame:
    """Each asking-price change of a listing between its consecutive accepted crawls."""
    prices = staged.groupBy("snapshot_id", "id").agg(F.min("price").alias("price"))
    w = Window.partitionBy("id").orderBy("snapshot_id")
    return (
        prices.select(
            "id", "snapshot_id", "price",
            F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
            F.lag("price").over(w).alias("prev_price"),
        )
        .filter(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price")))
        .select("id", "snapshot_id", "prev_snapshot_id", "prev_price", "price",
                (F.col("price") - F.col("prev_price")).alias("change"))
    )


DAYS_ON_MARKET_SQL = """
WITH r AS (
  SELECT regexp_extract_all(l.name, '[^\\s\\pZ\\x{0B}\\x{85}]+')[1] AS brand,
         datediff('day', s.crawled_at, s.sold_at) AS days
  FROM sale_state s JOIN listing_state l ON s.id = l.id
  WHERE s.is_sold = TRUE AND s.sold_at IS NOT NULL
)
SELECT brand, COUNT(*) AS sold, AVG(days) AS avg_days,
       quantile_cont(days, 0.5) AS median_days, CAST(MAX(days) AS INTEGER) AS max_days
FROM r WHERE brand IS NOT NULL GROUP BY brand
"""


UNSOLD_CURVE_SQL = """
WITH d AS (SELECT MAX(sold_at) AS as_of FROM sale_state),
c AS (
  SELECT regexp_extract_all(l.name, '[^\\s\\pZ\\x{0B}\\x{85}]+')[1] AS brand, s.is_sold AS sold,
         datediff('day', s.crawled_at, CASE WHEN s.is_sold THEN s.sold_at ELSE d.as_of END) AS days
  FROM sale_state s JOIN listing_state l ON s.id = l.id, d WHERE NOT s.is_sold OR s.sold_at IS NOT NULL
),
r AS (SELECT * FROM c WHERE days >= 0 AND brand IS NOT NULL),
e AS (SELECT brand, days, COUNT(*) AS sold FROM r WHERE sold GROUP BY ALL),
a AS (SELECT e.*, (SELECT COUNT(*) FROM r WHERE r.brand = e.brand AND r.days >= e.days) AS at_risk FROM e)
SELECT brand, CAST(days AS INTEGER) AS days, at_risk, sold,
       (SELECT PRODUCT(1 - b.sold / b.at_risk) FROM a b WHERE b.brand = a.brand AND b.days <= a.days) AS unsold_share
FROM a
"""


def price_changes_sql(stage_prefix: str) -> str:
    return stage_prefix + """,
pr AS (SELECT snapshot_id, id, MIN(price) AS price FROM staged GROUP BY snapshot_id, id),
w AS (
  SELECT id, snapshot_id, price,
    LAG(snapshot_id) OVER (PARTITION BY id ORDER BY snapshot_id) AS prev_snapshot_id,
    LAG(price) OVER (PARTITION BY id ORDER BY snapshot_id) AS prev_price
  FROM pr
)
SELECT id, snapshot_id, prev_snapshot_id, prev_price, price, price - prev_price AS change
FROM w WHERE prev_price IS NOT NULL AND prev_price <> price
"""
