"""Regional stock: on-sale cars per dealer branch, per region, and map points.

Branch counts are aggregated first (one row per branch value), and only that
small result meets the region lookup, so the lookup join never touches
listing rows. The lookup is broadcast only after its row count is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.operators.sizing import sized_broadcast
from lotledger.sources.tables import State

def stock_by_branch(state: State) -> DataFrame:
    on_sale = state.status.filter(F.col("is_sold") == F.lit(False)).select("id")
    return (
        state.listings.select("id", "area").join(on_sale, "id")
        .groupBy("area").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    )


def region_lookup(branch_regions: DataFrame) -> DataFrame:
    return branch_regions.select("region", "region_rank", "lat", "lng", "branch").dropDuplicates()


def default_region(lookup: DataFrame) -> str | None:
    """Region of the lookup row with a null branch: the catch-all for unknown branches."""
    row = lookup.filter(F.col("branch").isNull()).select("region").orderBy("region").first()
    return None if row is None else row["region"]


def with_region(branch_rows: DataFrame, branch_regions: DataFrame) -> DataFrame:
    """Rows by branch (``area``) with its ``region`` in place of it; unknown branches get the catch-all region."""
    lookup = region_lookup(branch_regions)
    named = sized_broadcast(
        lookup.filter(F.col("branch").isNotNull()).select("branch", "region").dropDuplicates(["branch"]),
        materialize=False,
    )
    fallback = default_region(lookup)
    rest = [c for c in branch_rows.columns if c != "area"]
    return branch_rows.join(named, branch_rows["area"] == named["branch"], "left").select(
        F.coalesce(F.col("region"), F.lit(fallback)).alias("region"), *rest
    )


def stock_by_region(branch_counts: DataFrame, branch_regions: DataFrame) -> DataFrame:
    mapped = with_region(branch_counts, branch_regions)
    return mapped.groupBy("region").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def region_points(branch_regions: DataFrame) -> DataFrame:
    return region_lookup(branch_regions).select("region_rank", "region", "lat", "lng").dropDuplicates(["region"])


def region_map_points(region_counts: DataFrame, branch_regions: DataFrame) -> DataFrame:
    """Every region once, in display order, with its stock or 0."""
    points = region_points(branch_regions)
    return (
        points.join(region_counts, "region", "left")
        .select("region_rank", "region", "lat", "lng", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
        .orderBy("region_rank", "region")
    )


def _exact_mean(col: str):
    """Mean whose sum is exact (decimal), so it does not depend on summation order."""
    total = F.sum(F.col(col).cast("decimal(24,12)")).cast("double")
    return total / F.count(F.col(col)).cast("double")


def map_center(branch_regions: DataFrame) -> DataFrame:
    """Centre of the region map: mean latitude minus one degree, and mean longitude."""
    pts = branch_regions.select("region", "lat", "lng").dropDuplicates()
    return pts.agg((_exact_mean("lat") - 1).alias("center_lat"), _exact_mean("lng").alias("center_lng"))


STOCK_BY_BRANCH_SQL = """
SELECT l.area, COUNT(*) AS cnt
FROM listing_state l JOIN sale_state s ON l.id = s.id
WHERE s.is_sold = FALSE GROUP BY l.area
"""

_REGION_CTE = """
WITH b AS (
  SELECT l.area, COUNT(*) AS cnt FROM listing_state l JOIN sale_state s ON l.id = s.id
  WHERE s.is_sold = FALSE GROUP BY l.area
),
lk AS (SELECT DISTINCT region, region_rank, lat, lng, branch FROM branch_regions),
dflt AS (SELECT MIN(region) AS region FROM lk WHERE branch IS NULL),
r AS (
  SELECT COALESCE((SELECT MIN(lk.region) FROM lk WHERE lk.branch = b.area), (SELECT region FROM dflt)) AS region,
         b.cnt
  FROM b
),
rc AS (SELECT region, CAST(SUM(cnt) AS BIGINT) AS cnt FROM r GROUP BY region)
"""

STOCK_BY_REGION_SQL = _REGION_CTE + "SELECT region, cnt FROM rc"

REGION_MAP_POINTS_SQL = _REGION_CTE + """
SELECT p.region_rank, p.region, p.lat, p.lng, COALESCE(rc.cnt, 0) AS cnt
FROM (SELECT DISTINCT region_rank, region, lat, lng FROM lk) p LEFT JOIN rc ON p.region = rc.region
ORDER BY p.region_rank
"""

MAP_CENTER_SQL = """
SELECT CAST(SUM(CAST(lat AS DECIMAL(24,12))) AS DOUBLE) / CAST(COUNT(lat) AS DOUBLE) - 1 AS center_lat,
       CAST(SUM(CAST(lng AS DECIMAL(24,12))) AS DOUBLE) / CAST(COUNT(lng) AS DOUBLE) AS center_lng
FROM (SELECT DISTINCT region, lat, lng FROM branch_regions)
"""


def stock_rollup(state: State, branch_regions: DataFrame, as_of: dt.date | None, days: int = 30) -> DataFrame:
    """Stock, its asking value and recent sales by region, branch and brand, with subtotals, in one pass.

    ``level`` is 0 for all cars, then 1 for regions, 2 for their branches and 3 for
    the brands there. ``days_of_stock`` is how long the stock lasts at the pace of
    the last ``days`` days. Cars are counted per branch and brand before subtotals
    are formed from those counts.
    """
    recent = F.col("is_sold") & F.col("sold_at").between(F.date_sub(F.lit(as_of), days - 1), F.lit(as_of))
    status = state.status.filter(~F.col("is_sold") | recent).select("id", "is_sold")
    prices = state.plans.groupBy("id").agg(F.max("price").alias("price"))
    cars = state.listings.select("id", "area", text.brand_of(F.col("name")).alias("brand")).join(status, "id").join(prices, "id", "left")
    counts = cars.groupBy("area", "brand").agg(
        F.count_if(~F.col("is_sold")).alias("stock"), F.sum(F.when(~F.col("is_sold"), F.col("price"))).alias("value"), F.count_if("is_sold").alias("sold"))
    placed = with_region(counts.withColumn("branch_name", F.col("area")), branch_regions).withColumnRenamed("branch_name", "area")
    levels = [[], ["region"], ["region", "area"], ["region", "area", "brand"]]
    sums = placed.groupingSets([[F.col(c) for c in level] for level in levels], "region", "area", "brand").agg(
        F.grouping_id().alias("left_out"), F.sum("stock").alias("stock"), F.coalesce(F.sum("value"), F.lit(0)).alias("asking_value"), F.sum("sold").alias("sold"))
    # Each column left out is a bit of the grouping id: 7, 3, 1 and 0 for levels 0 to 3.
    level = F.lit(3) - F.bit_count("left_out")
    return sums.filter("stock is not null").select(
        level.cast("int").alias("level"), "region", "area", "brand", "stock", "asking_value", "sold",
        F.try_divide(F.col("stock") * F.lit(days).cast("double"), F.col("sold")).alias("days_of_stock"))


STOCK_ROLLUP_SQL = r"""
WITH d AS (SELECT MAX(sold_at) AS as_of FROM sale_state),
p AS (SELECT id, MAX(price) AS price FROM plan_state GROUP BY id),
r AS (SELECT branch, MIN(region) AS region FROM branch_regions WHERE branch IS NOT NULL GROUP BY branch),
c AS (
  SELECT COALESCE(r.region, (SELECT MIN(region) FROM branch_regions WHERE branch IS NULL)) AS region, l.area,
    regexp_extract_all(l.name, '[^\s\pZ\x{0B}\x{85}]+')[1] AS brand, s.is_sold, p.price
  FROM listing_state l JOIN sale_state s ON s.id = l.id CROSS JOIN d LEFT JOIN p ON p.id = l.id LEFT JOIN r ON r.branch = l.area
  WHERE NOT s.is_sold OR s.sold_at BETWEEN d.as_of - 29 AND d.as_of
),
g AS (
  SELECT 0 AS level, NULL AS region, NULL AS area, NULL AS brand, is_sold, price FROM c
  UNION ALL SELECT 1, region, NULL, NULL, is_sold, price FROM c
  UNION ALL SELECT 2, region, area, NULL, is_sold, price FROM c
  UNION ALL SELECT 3, region, area, brand, is_sold, price FROM c
)
SELECT level, region, area, brand, COUNT(*) FILTER (NOT is_sold) AS stock, COALESCE(SUM(price) FILTER (NOT is_sold), 0)::BIGINT AS asking_value,
  COUNT(*) FILTER (is_sold) AS sold, CASE WHEN COUNT(*) FILTER (is_sold) > 0 THEN stock * 30.0::DOUBLE / COUNT(*) FILTER (is_sold) END AS days_of_stock
FROM g GROUP BY level, region, area, brand"""
