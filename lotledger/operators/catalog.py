"""Catalog, brand and model analytics over the merged state.

The catalog joins listings, plans and sale status on id and keeps one row per
distinct (name, plan price, model_year, km, fuel, area, url, is_sold), which
is what the dashboard lists: the id is not shown (the url carries it), plan
rows at one price collapse, and a listing without a plan is absent.

Counts "over a brand" or "over a model" are computed as a grouped aggregate
joined back on the key, not as a window partitioned by that key: a brand may
hold a third of all rows, and a window would put all of them in one task,
while the aggregate combines map-side. Its result (one row per brand or
model) is broadcast after its size is checked, so the join back never
shuffles catalog rows by a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.operators.sizing import sized_broadcast
from lotledger.sources.tables import State

CATALOG_COLUMNS = ["name", "price", "model_year", "km", "fuel", "area", "url", "is_sold"]


def catalog(state: State, is_sold: bool | None = None) -> DataFrame:
    """Distinct catalog rows; ``is_sold`` restricts to sold or on-sale listings."""
    status = state.status.select("id", "is_sold").filter(F.col("is_sold").isNotNull())
    if is_sold is not None:
        status = status.filter(F.col("is_sold") == F.lit(is_sold))
    joined = (
        state.listings.select("id", "name", "model_year", "km", "fuel", "area", "url")
        .join(state.plans.select("id", "price"), "id")
        .join(status, "id")
    )
    return joined.select(*CATALOG_COLUMNS).dropDuplicates()


def sold_catalog(state: State) -> DataFrame:
    return catalog(state, True)


def available_catalog(state: State) -> DataFrame:
    return catalog(state, False)


def with_brand_model(cat: DataFrame) -> DataFrame:
    """Adds brand (first name token) and model (tokens 2 to 5)."""
    return cat.select(
        "*",
        text.brand_of(F.col("name")).alias("brand"),
        text.model_of(F.col("name")).alias("model"),
    )


def catalog_brand_model(state: State) -> DataFrame:
    return with_brand_model(catalog(state))


def sold_rows(cbm: DataFrame) -> DataFrame:
    return cbm.filter(F.col("is_sold"))


def brand_count_window(sold: DataFrame) -> DataFrame:
    """Each sold row with the number of sold rows of its brand (null brand: null)."""
    counts = sold.filter(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("cnt"))
    return sold.join(sized_broadcast(counts), "brand", "left").select(*sold.columns, "cnt")


def model_counts(sold: DataFrame) -> DataFrame:
    """Per model text: sold rows with a non-null brand, whatever the brand."""
    return sold.groupBy("model").agg(F.count("brand").alias("cnt"))


def model_count_window(sold: DataFrame) -> DataFrame:
    """Each sold row with the number of sold rows of its model across all brands."""
    counts = sized_broadcast(model_counts(sold).withColumnRenamed("model", "m"))
    return (
        sold.join(counts, sold["model"].eqNullSafe(counts["m"]), "left")
        .select(*sold.columns, F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
    )


def brand_options(sold: DataFrame) -> DataFrame:
    return sold.filter(F.col("brand").isNotNull()).select("brand").distinct()


def model_options(sold: DataFrame) -> DataFrame:
    return sold.filter(F.col("brand").isNotNull()).select("brand", "model").distinct()


def top_brands(sold: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the most sold rows; ties broken by brand (code point order)."""
    counts = sold.filter(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.orderBy(F.col("cnt").desc(), F.col("brand").asc()).limit(k)
    w = Window.orderBy(F.col("cnt").desc(), F.col("brand").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "brand", F.col("cnt").cast("bigint"))


def top_models(sold: DataFrame, k: int = 10) -> DataFrame:
    """Per brand, its k models with the most sold rows counted across all brands.

    The ranking window runs over distinct (brand, model) pairs, never over
    catalog rows, so a hot brand costs one row per model it sells.
    """
    named = sold.filter(F.col("brand").isNotNull())
    counts = named.groupBy("model").agg(F.count(F.lit(1)).alias("cnt"))
    pairs = named.select("brand", "model").distinct().join(sized_broadcast(counts), "model")
    w = Window.partitionBy("brand").orderBy(F.col("cnt").desc(), F.col("model").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    total = F.sum("cnt").over(Window.partitionBy("brand"))
    return ranked.select(
        "brand",
        F.col("rank").cast("int").alias("rank"),
        "model",
        F.col("cnt").cast("bigint").alias("cnt"),
        (F.col("cnt") / total).alias("share"),
    )


def available_listings(cbm: DataFrame, brand: str | None = None, model: str | None = None) -> DataFrame:
    """On-sale rows for browsing; optionally one brand, or one model of any brand."""
    rows = cbm.filter(~F.col("is_sold"))
    if brand is not None:
        rows = rows.filter(F.col("brand") == F.lit(brand))
    if model is not None:
        rows = rows.filter(F.col("model") == F.lit(model))
    return rows.select("name", "price", "model_year", "km", "fuel", "area", "url", "brand", "model")


def _rounded_mean(col: str, cond) -> F.Column:
    return F.bround(F.avg(F.when(cond, F.col(col))), 0).cast("bigint")


def brand_summary(cbm: DataFrame) -> DataFrame:
    """Per brand: sold and available rows; mean price and km of available rows."""
    avail = ~F.col("is_sold")
    return (
        cbm.filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count_if(F.col("is_sold")).cast("bigint").alias("sold"),
            F.count_if(avail).cast("bigint").alias("available"),
            _rounded_mean("price", avail).alias("avg_price"),
            _rounded_mean("km", avail).alias("avg_km"),
        )
    )


def model_summary(cbm: DataFrame) -> DataFrame:
    """Per model text across brands: sold and available rows; means of sold rows."""
    sold = F.col("is_sold")
    return (
        cbm.filter(F.col("brand").isNotNull())
        .groupBy("model")
        .agg(
            F.count_if(sold).cast("bigint").alias("sold"),
            F.count_if(~sold).cast("bigint").alias("available"),
            _rounded_mean("price", sold).alias("avg_price"),
            _rounded_mean("km", sold).alias("avg_km"),
        )
    )


def summary_display(summary: DataFrame) -> DataFrame:
    """A brand or model summary as the dashboard prints it: mean km with thousands separators."""
    return summary.withColumn("avg_km", F.format_number(F.col("avg_km"), 0))


def price_mileage_points(cbm: DataFrame) -> DataFrame:
    """Distinct (brand, model, price, km, is_sold) points with the model's row count per series."""
    named = cbm.filter(F.col("brand").isNotNull())
    counts = named.groupBy("model", "is_sold").agg(F.count(F.lit(1)).alias("cnt"))
    return (
        named.select("brand", "model", "price", "km", "is_sold")
        .join(sized_broadcast(counts), ["model", "is_sold"])
        .select("brand", "model", "price", "km", "is_sold", F.col("cnt").cast("bigint"))
        .dropDuplicates()
    )


CATALOG_SQL = """
WITH cat AS (
  SELECT DISTINCT l.name, p.price, l.model_year, l.km, l.fuel, l.area, l.url, s.is_sold
  FROM listing_state l JOIN plan_state p ON l.id = p.id JOIN sale_state s ON l.id = s.id
  WHERE s.is_sold IS NOT NULL
),
tok AS (
  SELECT *, regexp_extract_all(name, '[^\\s\\pZ\\x{0B}\\x{85}]+') AS t FROM cat
),
cbm AS (
  SELECT name, price, model_year, km, fuel, area, url, is_sold,
    t[1] AS brand,
    array_to_string(t[2:5], ' ') AS model
  FROM tok
),
sold AS (SELECT * FROM cbm WHERE is_sold)
"""

SOLD_CATALOG_SQL = CATALOG_SQL + "SELECT name, price, model_year, km, fuel, area, url, is_sold FROM cat WHERE is_sold"
AVAILABLE_CATALOG_SQL = CATALOG_SQL + "SELECT name, price, model_year, km, fuel, area, url, is_sold FROM cat WHERE NOT is_sold"
CATALOG_BRAND_MODEL_SQL = CATALOG_SQL + "SELECT * FROM cbm"
BRAND_COUNT_WINDOW_SQL = CATALOG_SQL + """
SELECT s.*, CASE WHEN s.brand IS NULL THEN NULL ELSE COUNT(*) OVER (PARTITION BY s.brand) END AS cnt FROM sold s
"""
MODEL_COUNT_WINDOW_SQL = CATALOG_SQL + """
SELECT s.*, COUNT(s.brand) OVER (PARTITION BY s.model) AS cnt FROM sold s
"""
BRAND_OPTIONS_SQL = CATALOG_SQL + "SELECT DISTINCT brand FROM sold WHERE brand IS NOT NULL"
MODEL_OPTIONS_SQL = CATALOG_SQL + "SELECT DISTINCT brand, model FROM sold WHERE brand IS NOT NULL"
TOP_BRANDS_SQL = CATALOG_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cnt DESC, brand) AS INTEGER) AS rank, brand, cnt FROM (
  SELECT brand, COUNT(*) AS cnt FROM sold WHERE brand IS NOT NULL GROUP BY brand
) ORDER BY cnt DESC, brand LIMIT 10
"""
TOP_MODELS_SQL = CATALOG_SQL + """,
mc AS (SELECT model, COUNT(*) AS cnt FROM sold WHERE brand IS NOT NULL GROUP BY model),
bm AS (SELECT DISTINCT s.brand, s.model, mc.cnt FROM sold s JOIN mc ON s.model = mc.model WHERE s.brand IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY brand ORDER BY cnt DESC, model) AS rk FROM bm)
SELECT brand, CAST(rk AS INTEGER) AS rank, model, cnt,
  cnt / SUM(cnt) OVER (PARTITION BY brand) AS share
FROM r WHERE rk <= 10
"""
AVAILABLE_LISTINGS_SQL = CATALOG_SQL + """
SELECT name, price, model_year, km, fuel, area, url, brand, model FROM cbm WHERE NOT is_sold
"""
BRAND_SUMMARY_SQL = CATALOG_SQL + """
SELECT brand,
  COUNT(*) FILTER (WHERE is_sold) AS sold,
  COUNT(*) FILTER (WHERE NOT is_sold) AS available,
  CAST(round_even(AVG(price) FILTER (WHERE NOT is_sold), 0) AS BIGINT) AS avg_price,
  CAST(round_even(AVG(km) FILTER (WHERE NOT is_sold), 0) AS BIGINT) AS avg_km
FROM cbm WHERE brand IS NOT NULL GROUP BY brand
"""
MODEL_SUMMARY_SQL = CATALOG_SQL + """
SELECT model,
  COUNT(*) FILTER (WHERE is_sold) AS sold,
  COUNT(*) FILTER (WHERE NOT is_sold) AS available,
  CAST(round_even(AVG(price) FILTER (WHERE is_sold), 0) AS BIGINT) AS avg_price,
  CAST(round_even(AVG(km) FILTER (WHERE is_sold), 0) AS BIGINT) AS avg_km
FROM cbm WHERE brand IS NOT NULL GROUP BY model
"""
PRICE_MILEAGE_POINTS_SQL = CATALOG_SQL + """
SELECT DISTINCT brand, model, price, km, is_sold,
  COUNT(*) OVER (PARTITION BY model, is_sold) AS cnt
FROM cbm WHERE brand IS NOT NULL
"""
