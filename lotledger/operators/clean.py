"""Cleaning and reshaping of crawled snapshots.

A crawl's rows are deduplicated over the ten listing columns, rows with a
null in any of them are dropped, and the packed payment offers are split and
parsed into plan kind and monthly cost. Every step is keyed by snapshot_id,
so one pass over the whole table cleans every snapshot at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.schemas import LISTING_COLUMNS

SNAPSHOT_COLUMNS = ["snapshot_id", *LISTING_COLUMNS]


def copies_together(crawled: DataFrame, tasks: int | None = None) -> DataFrame:
    """The eleven columns, dealt so that copies of a row are in one partition.

    Stored crawls take a dozen bytes a row and some hundreds in memory. Rows
    compared as they are read would thus fill a task's memory with those of a whole
    file split; dealt first, a task holds one shuffle partition. ``tasks`` is their
    number where a table is too large for the session's usual one.
    """
    rows = crawled.select(*SNAPSHOT_COLUMNS)
    return rows.repartition(*SNAPSHOT_COLUMNS) if tasks is None else rows.repartition(tasks, *SNAPSHOT_COLUMNS)


def row_counts(crawled: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each distinct (snapshot_id, ten listing columns) row with its number of copies ``c``.

    The duplicate report, the null profile and the cleaned rows all derive from
    this one aggregate.
    """
    return copies_together(crawled, tasks).groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))


def duplicate_count_from(counts: DataFrame) -> DataFrame:
    return counts.groupBy("snapshot_id").agg(
        F.sum("c").cast("bigint").alias("rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
    )


def duplicate_count(crawled: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows per snapshot and how many of them repeat an earlier row exactly."""
    return duplicate_count_from(row_counts(crawled, tasks))


def drop_duplicate_rows(crawled: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per distinct (snapshot_id, ten listing columns); nulls compare equal."""
    return copies_together(crawled, tasks).dropDuplicates()


def null_profile(deduped: DataFrame) -> DataFrame:
    """Nulls per listing column and snapshot, zero counts included, in long form."""
    wide = deduped.groupBy("snapshot_id").agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in LISTING_COLUMNS]
    )
    return wide.unpivot("snapshot_id", LISTING_COLUMNS, "column_name", "nulls")


def drop_null_rows(deduped: DataFrame) -> DataFrame:
    """Rows with no null in any listing column; empty strings stay."""
    return deduped.dropna(how="any", subset=LISTING_COLUMNS)


def clean_snapshots(crawled: DataFrame, tasks: int | None = None) -> DataFrame:
    return drop_null_rows(drop_duplicate_rows(crawled, tasks))


def explode_payment_plans(cleaned: DataFrame) -> DataFrame:
    """One row per packed offer, split on the exact ' | ' separator, numbered from 1."""
    pieces = F.split(F.col("pc_type"), text.OFFER_SEPARATOR_REGEX, -1)
    exploded = cleaned.select(
        *[c for c in cleaned.columns if c != "pc_type"],
        F.posexplode(pieces).alias("pos", "offer"),
    )
    return exploded.select(
        "snapshot_id", "id", "name", "price",
        (F.col("pos") + 1).cast("int").alias("offer_no"),
        "offer", "model_year", "km", "fuel", "area", "url", "crawled_at",
    )


def parse_payment_plans(offers: DataFrame) -> DataFrame:
    """Adds pc_type (plan kind), monthly_cost and ok to each offer row."""
    cost = text.offer_cost(F.col("offer"))
    ok = cost.isNotNull()  # an offer with a cost also has a kind
    return offers.select(
        "*",
        F.when(ok, text.offer_kind(F.col("offer"))).alias("pc_type"),
        cost.alias("monthly_cost"),
        ok.alias("ok"),
    )


def parsed_offer_report(parsed: DataFrame) -> DataFrame:
    return parsed.select("snapshot_id", "id", "offer_no", "offer", "pc_type", "monthly_cost", "ok")


DUPLICATE_COUNT_SQL = """
SELECT snapshot_id, CAST(SUM(c) AS BIGINT) AS rows, CAST(SUM(c) - COUNT(*) AS BIGINT) AS duplicates
FROM (
  SELECT snapshot_id, id, name, price, pc_type, model_year, km, fuel, area, url, crawled_at,
         COUNT(*) AS c
  FROM crawled_cars
  GROUP BY ALL
) GROUP BY snapshot_id
"""

DROP_DUPLICATE_ROWS_SQL = """
SELECT DISTINCT snapshot_id, id, name, price, pc_type, model_year, km, fuel, area, url, crawled_at
FROM crawled_cars
"""

NULL_PROFILE_SQL = """
WITH d AS (
  SELECT DISTINCT snapshot_id, id, name, price, pc_type, model_year, km, fuel, area, url, crawled_at
  FROM crawled_cars
)
SELECT snapshot_id, column_name, CAST(nulls AS BIGINT) AS nulls FROM (
  SELECT snapshot_id,
    SUM(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS id,
    SUM(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS name,
    SUM(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS price,
    SUM(CASE WHEN pc_type IS NULL THEN 1 ELSE 0 END) AS pc_type,
    SUM(CASE WHEN model_year IS NULL THEN 1 ELSE 0 END) AS model_year,
    SUM(CASE WHEN km IS NULL THEN 1 ELSE 0 END) AS km,
    SUM(CASE WHEN fuel IS NULL THEN 1 ELSE 0 END) AS fuel,
    SUM(CASE WHEN area IS NULL THEN 1 ELSE 0 END) AS area,
    SUM(CASE WHEN url IS NULL THEN 1 ELSE 0 END) AS url,
    SUM(CASE WHEN crawled_at IS NULL THEN 1 ELSE 0 END) AS crawled_at
  FROM d GROUP BY snapshot_id
) UNPIVOT (nulls FOR column_name IN (id, name, price, pc_type, model_year, km, fuel, area, url, crawled_at))
"""

CLEAN_ROWS_CTE = """
clean AS (
  SELECT DISTINCT snapshot_id, id, name, price, pc_type, model_year, km, fuel, area, url, crawled_at
  FROM crawled_cars
  WHERE id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND pc_type IS NOT NULL
    AND model_year IS NOT NULL AND km IS NOT NULL AND fuel IS NOT NULL AND area IS NOT NULL
    AND url IS NOT NULL AND crawled_at IS NOT NULL
)"""

DROP_NULL_ROWS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT * FROM clean
"""

OFFERS_CTE = """
offers AS (
  SELECT snapshot_id, id, name, price, CAST(o.ord AS INTEGER) AS offer_no, o.offer AS offer,
         model_year, km, fuel, area, url, crawled_at
  FROM clean,
       LATERAL (SELECT UNNEST(string_split(pc_type, ' | ')) AS offer,
                       UNNEST(generate_series(1, len(string_split(pc_type, ' | ')))) AS ord) o
)"""

PARSED_CTE = """
parsed AS (
  SELECT *,
    regexp_matches(offer, '^(.+?) 월 ?([0-9]+(?:,[0-9]{3})*)만원$') AS ok0,
    regexp_extract(offer, '^(.+?) 월 ?([0-9]+(?:,[0-9]{3})*)만원$', 1) AS kind0,
    TRY_CAST(replace(regexp_extract(offer, '^(.+?) 월 ?([0-9]+(?:,[0-9]{3})*)만원$', 2), ',', '') AS INTEGER) AS cost0
  FROM offers
)"""

EXPLODE_PAYMENT_PLANS_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {OFFERS_CTE}
SELECT * FROM offers
"""

PARSE_PAYMENT_PLANS_SQL = f"""
WITH {CLEAN_ROWS_CTE}, {OFFERS_CTE}, {PARSED_CTE}
SELECT snapshot_id, id, offer_no, offer,
  CASE WHEN ok0 AND cost0 IS NOT NULL THEN kind0 END AS pc_type,
  CASE WHEN ok0 AND cost0 IS NOT NULL THEN cost0 END AS monthly_cost,
  (ok0 AND cost0 IS NOT NULL) AS ok
FROM parsed
"""

SNAPSHOT_ARCHIVE_CSV_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT lpad(CAST(snapshot_id AS VARCHAR), 10, '0') AS run_hour,
       id, name, price, pc_type, model_year, km, fuel, area, url, crawled_at
FROM clean
"""
