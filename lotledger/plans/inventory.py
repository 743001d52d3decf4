"""Inventory, sales and regional reports over the stored state tables.

Each function takes the session and the folder holding ``listing_state``,
``plan_state``, ``sale_state`` (and ``branch_regions``) and returns a lazy
DataFrame. ``as_of`` is the report date; by default it is the latest
inferred sale date in the status table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import session
from lotledger.operators import cars, catalog, deals, invariants, kpi, market, name_variants, pace, prices, regions
from lotledger.sources import tables


def _state(spark, base_dir):
    return tables.read_state(spark, base_dir)


def _as_of(state, as_of):
    if as_of is None:
        as_of = kpi.default_as_of(state.status)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of


def sold_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.sold_catalog(_state(spark, base_dir))


def available_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.available_catalog(_state(spark, base_dir))


def catalog_brand_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.catalog_brand_model(_state(spark, base_dir))


def _sold(spark, base_dir):
    return catalog.sold_rows(catalog.with_brand_model(catalog.sold_catalog(_state(spark, base_dir))))


def brand_count_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.brand_count_window(_sold(spark, base_dir))


def model_count_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.model_count_window(_sold(spark, base_dir))


def brand_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.brand_options(_sold(spark, base_dir))


def model_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.model_options(_sold(spark, base_dir))


def top_brands(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return catalog.top_brands(_sold(spark, base_dir), k)


def top_models(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return catalog.top_models(_sold(spark, base_dir), k)


def available_listings(spark: SparkSession, base_dir: str, brand: str | None = None,
                       model: str | None = None) -> DataFrame:
    cbm = catalog.with_brand_model(catalog.available_catalog(_state(spark, base_dir)))
    return catalog.available_listings(cbm, brand, model)


def brand_summary(spark: SparkSession, base_dir: str, brand: str | None = None) -> DataFrame:
    """Per brand (or one brand): sold and available rows, mean price and km of available rows."""
    out = catalog.brand_summary(catalog.catalog_brand_model(_state(spark, base_dir)))
    return out if brand is None else out.filter(F.col("brand") == F.lit(brand))


def model_summary(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Per model text (or one model) across brands: row counts and means of sold rows."""
    out = catalog.model_summary(catalog.catalog_brand_model(_state(spark, base_dir)))
    return out if model is None else out.filter(F.col("model") == F.lit(model))


def price_mileage_points(spark: SparkSession, base_dir: str, brand: str | None = None,
                         model: str | None = None) -> DataFrame:
    """Price and mileage points; counts are taken before the optional brand and model filter."""
    out = catalog.price_mileage_points(catalog.catalog_brand_model(_state(spark, base_dir)))
    if brand is not None:
        out = out.filter(F.col("brand") == F.lit(brand))
    if model is not None:
        out = out.filter(F.col("model") == F.lit(model))
    return out


def available_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.available_count(_state(spark, base_dir))


def new_today_count(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    st = _state(spark, base_dir)
    return kpi.new_today_count(st.status, _as_of(st, as_of))


def sold_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.sold_count(_state(spark, base_dir).status)


def daily_sales(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    st = _state(spark, base_dir)
    return kpi.daily_sales(st.status, _as_of(st, as_of))


def kpi_overview(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    st = _state(spark, base_dir)
    return kpi.kpi_overview(st, _as_of(st, as_of))


def this_week_sales(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return kpi_overview(spark, base_dir, as_of).select("week_start", "week_num", "this_week")


def last_week_sales(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return kpi_overview(spark, base_dir, as_of).select("last_week")


def kpi_shares(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return kpi_overview(spark, base_dir, as_of).select("new_share", "sold_share")


def sales_growth(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return kpi_overview(spark, base_dir, as_of).select("daily_growth", "weekly_growth")


def stock_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    return regions.stock_by_branch(_state(spark, base_dir))


def stock_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    br = tables.read_branch_regions(spark, base_dir)
    return regions.stock_by_region(regions.stock_by_branch(_state(spark, base_dir)), br)


def region_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    br = tables.read_branch_regions(spark, base_dir)
    return regions.region_map_points(regions.stock_by_region(regions.stock_by_branch(_state(spark, base_dir)), br), br)


def map_center(spark: SparkSession, base_dir: str) -> DataFrame:
    return regions.map_center(tables.read_branch_regions(spark, base_dir))


def state_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    return invariants.state_invariants(_state(spark, base_dir))


def days_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.days_on_market(_state(spark, base_dir))


def stock_age_profile(spark: SparkSession, base_dir: str, as_of=None, bounds=(0, 7, 30, 60, 90)) -> DataFrame:
    state = _state(spark, base_dir)
    return market.stock_age_profile(state, tables.read_branch_regions(spark, base_dir), _as_of(state, as_of), bounds)


def plan_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.plan_mix(_state(spark, base_dir))


def unsold_curve(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    state = _state(spark, base_dir)
    return market.unsold_curve(state, _as_of(state, as_of))


def price_estimates(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """What each car should cost, judged by other cars. The priced cars are stored once, since every step reads them."""
    path = f"{work_dir or session.run_dir(spark, 'prices')}/cars"
    prices.priced_cars(_state(spark, base_dir)).write.parquet(path)
    session.ensure_checkpoints(spark)
    return prices.price_estimates(spark.read.parquet(path))


def best_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return deals.best_deals(cars.comparable(_state(spark, base_dir)))


def comparable_cars(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    session.ensure_checkpoints(spark)
    return deals.comparable_cars(cars.comparable(_state(spark, base_dir)), k)


def sale_hazard(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    state = _state(spark, base_dir)
    session.ensure_checkpoints(spark)
    # Every step of the fit reads the times.
    return pace.sale_hazard(pace.time_to_sale(cars.comparable(state), _as_of(state, as_of)).checkpoint())


def sales_change_points(spark: SparkSession, base_dir: str, penalty: float | None = None) -> DataFrame:
    return pace.sales_change_points(_state(spark, base_dir), penalty)


def stock_rollup(spark: SparkSession, base_dir: str, as_of=None, days: int = 30) -> DataFrame:
    state = _state(spark, base_dir)
    return regions.stock_rollup(state, tables.read_branch_regions(spark, base_dir), _as_of(state, as_of), days)


def model_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_variants.model_name_variants(_state(spark, base_dir))
