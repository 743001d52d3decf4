"""Headline inventory and sales figures for one report date (``as_of``).

Every figure is a conditional count over the status table, so the whole set
is one aggregate after a single join on id: the status table is joined to a
per-id count of listing rows (a pair counts once per matching listing row),
and all counts are taken in one pass with partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import dates
from lotledger.sources.tables import State

KPI_COLUMNS = [
    "as_of", "available", "new_today", "sold", "sold_today", "sold_yesterday", "week_start",
    "week_num", "this_week", "last_week", "new_share", "sold_share", "daily_growth", "weekly_growth",
]


def default_as_of(status: DataFrame) -> dt.date | None:
    """The latest inferred sale date: the report date when the caller gives none."""
    return status.agg(F.max("sold_at").alias("d")).first()["d"]


def _share(part: Column, whole: Column) -> Column:
    return F.bround(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, 1)


def _growth(now: Column, before: Column) -> Column:
    change = (now - before).cast("double") / before.cast("double") * 100.0
    return F.when(before == 0, F.lit(0.0)).otherwise(F.bround(change, 1))


def headline_counts(state: State, as_of: dt.date) -> DataFrame:
    """One row with the raw counts every headline figure is built from."""
    d = dates.as_date_literal(as_of)
    ws = dates.week_start(d)
    last_ws = dates.week_start(F.date_sub(d, 7))
    listing_rows = state.listings.groupBy("id").agg(F.count(F.lit(1)).alias("lc"))
    s = state.status.select("id", "crawled_at", "is_sold", "sold_at").join(listing_rows, "id", "left")
    lc = F.coalesce(F.col("lc"), F.lit(0))
    sold = F.col("is_sold") == F.lit(True)
    sold_week = F.trunc(F.col("sold_at"), "week")
    return s.agg(
        F.sum(F.when(F.col("is_sold") == F.lit(False), lc).otherwise(0)).cast("bigint").alias("available"),
        F.count_if(F.col("crawled_at") == d).cast("bigint").alias("new_today"),
        F.count_if(sold).cast("bigint").alias("sold"),
        F.count_if(sold & (F.col("sold_at") == d)).cast("bigint").alias("sold_today"),
        F.count_if(sold & (F.col("sold_at") == F.date_sub(d, 1))).cast("bigint").alias("sold_yesterday"),
        F.sum(F.when(sold & (sold_week == ws), lc).otherwise(0)).cast("bigint").alias("this_week"),
        F.sum(F.when(sold & (sold_week == last_ws), lc).otherwise(0)).cast("bigint").alias("last_week"),
    ).select(
        d.alias("as_of"), "available", "new_today", "sold", "sold_today", "sold_yesterday",
        ws.alias("week_start"), dates.week_num(d).alias("week_num"), "this_week", "last_week",
    )


def kpi_overview(state: State, as_of: dt.date) -> DataFrame:
    c = headline_counts(state, as_of)
    return c.select(
        "*",
        _share(F.col("new_today"), F.col("available")).alias("new_share"),
        _share(F.col("sold_today"), F.col("sold")).alias("sold_share"),
        _growth(F.col("sold_today"), F.col("sold_yesterday")).alias("daily_growth"),
        _growth(F.col("this_week"), F.col("last_week")).alias("weekly_growth"),
    ).select(*KPI_COLUMNS)


def _status_count(status: DataFrame, cond: Column, name: str) -> DataFrame:
    return status.agg(F.count_if(cond).cast("bigint").alias(name))


def available_count(state: State) -> DataFrame:
    """On-sale status rows joined to listing rows on id, one count per pair."""
    on_sale = state.status.filter(F.col("is_sold") == F.lit(False)).select("id")
    return on_sale.join(state.listings.select("id"), "id").agg(F.count(F.lit(1)).cast("bigint").alias("available"))


def new_today_count(status: DataFrame, as_of: dt.date) -> DataFrame:
    return _status_count(status, F.col("crawled_at") == dates.as_date_literal(as_of), "new_today")


def sold_count(status: DataFrame) -> DataFrame:
    return _status_count(status, F.col("is_sold") == F.lit(True), "sold")


def daily_sales(status: DataFrame, as_of: dt.date) -> DataFrame:
    d = dates.as_date_literal(as_of)
    sold = F.col("is_sold") == F.lit(True)
    return status.agg(
        F.count_if(sold & (F.col("sold_at") == d)).cast("bigint").alias("sold_today"),
        F.count_if(sold & (F.col("sold_at") == F.date_sub(d, 1))).cast("bigint").alias("sold_yesterday"),
    )


_KPI_CTE = """
WITH p AS (SELECT {as_of} AS d),
lc AS (SELECT id, COUNT(*) AS lc FROM listing_state GROUP BY id),
s AS (SELECT s.*, COALESCE(lc.lc, 0) AS lc FROM sale_state s LEFT JOIN lc ON s.id = lc.id),
c AS (
  SELECT
    p.d AS as_of,
    CAST(SUM(CASE WHEN is_sold = FALSE THEN lc ELSE 0 END) AS BIGINT) AS available,
    COUNT(*) FILTER (WHERE crawled_at = p.d) AS new_today,
    COUNT(*) FILTER (WHERE is_sold) AS sold,
    COUNT(*) FILTER (WHERE is_sold AND sold_at = p.d) AS sold_today,
    COUNT(*) FILTER (WHERE is_sold AND sold_at = p.d - 1) AS sold_yesterday,
    CAST(date_trunc('week', p.d) AS DATE) AS week_start,
    lpad(CAST((dayofyear(p.d) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS week_num,
    CAST(SUM(CASE WHEN is_sold AND date_trunc('week', sold_at) = date_trunc('week', p.d) THEN lc ELSE 0 END) AS BIGINT) AS this_week,
    CAST(SUM(CASE WHEN is_sold AND date_trunc('week', sold_at) = date_trunc('week', p.d - 7) THEN lc ELSE 0 END) AS BIGINT) AS last_week
  FROM s, p GROUP BY p.d
),
k AS (
  SELECT *,
    CASE WHEN available = 0 THEN NULL ELSE round_even(new_today / available * 100, 1) END AS new_share,
    CASE WHEN sold = 0 THEN NULL ELSE round_even(sold_today / sold * 100, 1) END AS sold_share,
    CASE WHEN sold_yesterday = 0 THEN 0.0 ELSE round_even((sold_today - sold_yesterday) / sold_yesterday * 100, 1) END AS daily_growth,
    CASE WHEN last_week = 0 THEN 0.0 ELSE round_even((this_week - last_week) / last_week * 100, 1) END AS weekly_growth
  FROM c
)
"""


def kpi_sql(columns: str, as_of_sql: str = "(SELECT MAX(sold_at) FROM sale_state)") -> str:
    """Reference SQL of the headline figures; ``as_of_sql`` defaults to the latest sale date."""
    return _KPI_CTE.format(as_of=as_of_sql) + f"SELECT {columns} FROM k"


KPI_OVERVIEW_SQL = kpi_sql(", ".join(KPI_COLUMNS))

AVAILABLE_COUNT_SQL = """
SELECT COUNT(*) AS available FROM sale_state s JOIN listing_state l ON s.id = l.id WHERE s.is_sold = FALSE
"""
NEW_TODAY_COUNT_SQL = kpi_sql("new_today")
SOLD_COUNT_SQL = "SELECT COUNT(*) FILTER (WHERE is_sold) AS sold FROM sale_state"
DAILY_SALES_SQL = kpi_sql("sold_today, sold_yesterday")
THIS_WEEK_SALES_SQL = kpi_sql("week_start, week_num, this_week")
LAST_WEEK_SALES_SQL = kpi_sql("last_week")
KPI_SHARES_SQL = kpi_sql("new_share, sold_share")
SALES_GROWTH_SQL = kpi_sql("daily_growth, weekly_growth")
