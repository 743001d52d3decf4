"""Staging: the plan-level rows each snapshot hands to the merge, and its verdict.

A snapshot is rejected whole when one of its offers cannot be read, when one
id carries two different listing rows, or when one (id, plan kind) carries
two monthly costs. Merging such a load would either crash the upsert or infer
sales from a bad crawl, so its rows never reach the state.

Everything here works on all snapshots at once, keyed by snapshot_id; the
per-snapshot verdict table has one row per crawl slot, so it stays small
however large a single crawl grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions import text
from lotledger.operators import clean
from lotledger.operators.sizing import sized_broadcast
from lotledger.schemas import LISTING_VERSION_COLS

STAGED_COLUMNS = [
    "snapshot_id", "id", "name", "price", "pc_type", "monthly_cost",
    "model_year", "km", "fuel", "area", "url",
]


class SnapshotRejected(RuntimeError):
    """Raised in strict mode when a snapshot may not be merged."""


@dataclass
class Staging:
    cleaned: DataFrame      # deduplicated rows without nulls, ten columns + snapshot_id
    parsed: DataFrame       # one row per offer: packed offers, offer, pc_type, monthly_cost, ok
    rejects: DataFrame      # snapshot_id, bad_offers, conflicting_ids, reason
    staged: DataFrame       # accepted snapshots only, STAGED_COLUMNS

    def accepted(self) -> DataFrame:
        """``staged``, with the rejected slots decided first: a short list that is kept and broadcast, so no row moves by slot."""
        self.rejects = sized_broadcast(self.rejects)
        # Dealt by id: jobs that follow each car through the crawls find its rows together and move none again.
        rows = self.parsed.filter("ok").select(*STAGED_COLUMNS, "ok").repartition("id")
        return staged_from(rows, self.rejects)


def _version_hashes():
    """Two independent hashes of a listing version (96 bits in all).

    Two different versions of one id collide in both only with negligible
    probability, so comparing their minimum and maximum per id tells whether
    an id has one version or several, with fixed-width aggregation buffers.
    """
    cols = [F.col(c) for c in LISTING_VERSION_COLS]
    return F.xxhash64(*cols), F.hash(*cols)


def per_listing(parsed: DataFrame) -> DataFrame:
    """Per (snapshot_id, id): whether it has several listing versions or plan costs.

    Both checks share one pass over the offers. It moves fixed-width values and the
    plan kind only (hashes stand for the listing's texts), once, to where the
    listing's other offers of that snapshot are.
    """
    h1, h2 = _version_hashes()
    listing = ["snapshot_id", "id"]
    offers = parsed.select(*listing, "pc_type", "monthly_cost", "price", h1.alias("h1"), h2.alias("h2")).repartition(*listing)
    ends = [f(c).alias(f"{name}_{c}") for c in ("monthly_cost", "price", "h1", "h2") for name, f in (("min", F.min), ("max", F.max))]
    # Offers that cannot be read have neither kind nor cost, so they add no cost to compare.
    kinds = offers.groupBy(*listing, "pc_type").agg(*ends)
    return kinds.groupBy(*listing).agg(
        ((F.min("min_h1") != F.max("max_h1")) | (F.min("min_h2") != F.max("max_h2"))).alias("several_versions"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.bool_or(F.col("min_monthly_cost") != F.col("max_monthly_cost")).alias("several_costs"),
    ).withColumn("conflict", F.col("several_versions") | F.coalesce(F.col("several_costs"), F.lit(False)))


def key_conflicts(cleaned: DataFrame) -> DataFrame:
    """(snapshot_id, id) pairs with more than one distinct listing row."""
    versions = cleaned.select("snapshot_id", "id", *LISTING_VERSION_COLS).dropDuplicates()
    return (
        versions.groupBy("snapshot_id", "id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("versions") > 1)
    )


def bad_offer_counts(parsed: DataFrame) -> DataFrame:
    """Unreadable offers per snapshot, each distinct crawled row counted once."""
    identity = [("packed" if c == "pc_type" else c) for c in clean.SNAPSHOT_COLUMNS]
    return (
        parsed.filter(~F.col("ok")).select(*identity, "offer_no").dropDuplicates()
        .groupBy("snapshot_id").agg(F.count(F.lit(1)).cast("bigint").alias("bad_offers"))
    )


def snapshot_rejects_from(listings: DataFrame, bad: DataFrame) -> DataFrame:
    """One row per rejected snapshot with the count of bad offers and conflicting ids."""
    conflicting = listings.filter("conflict").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("conflicting_ids")
    )
    verdict = bad.join(conflicting, "snapshot_id", "full_outer").select(
        "snapshot_id",
        F.coalesce("bad_offers", F.lit(0)).cast("bigint").alias("bad_offers"),
        F.coalesce("conflicting_ids", F.lit(0)).cast("bigint").alias("conflicting_ids"),
    )
    return verdict.filter((F.col("bad_offers") > 0) | (F.col("conflicting_ids") > 0)).withColumn(
        "reason", F.when(F.col("bad_offers") > 0, F.lit("offer")).otherwise(F.lit("conflict"))
    )


def staged_from(parsed: DataFrame, rejects: DataFrame) -> DataFrame:
    """Plan rows of accepted snapshots: one per (snapshot_id, id, pc_type)."""
    rows = parsed.filter("ok").select(*STAGED_COLUMNS).dropDuplicates()
    return rows.join(rejects.select("snapshot_id"), "snapshot_id", "left_anti")


def stage_snapshots(crawled: DataFrame, cleaned: DataFrame | None = None) -> Staging:
    """Cleans and parses every snapshot in ``crawled`` and decides which may be merged.

    A caller that already holds the cleaned rows passes them as ``cleaned``;
    otherwise they are only built when a caller uses them. The
    parsed offers need no deduplication first: every aggregate below is
    insensitive to exact copies, which collapse in its map-side partial step.
    """
    if cleaned is None:
        cleaned = clean.clean_snapshots(crawled)
        no_nulls = crawled.select(*clean.SNAPSHOT_COLUMNS).dropna(how="any", subset=clean.LISTING_COLUMNS)
    else:
        no_nulls = cleaned
    pieces = F.split(F.col("pc_type"), text.OFFER_SEPARATOR_REGEX, -1)
    offers = no_nulls.select(
        *[F.col(c).alias("packed") if c == "pc_type" else F.col(c) for c in clean.SNAPSHOT_COLUMNS],
        F.posexplode(pieces).alias("pos", "offer"),
    ).withColumn("offer_no", (F.col("pos") + 1).cast("int"))
    parsed = clean.parse_payment_plans(offers)
    rejects = snapshot_rejects_from(per_listing(parsed), bad_offer_counts(parsed))
    return Staging(cleaned, parsed, rejects, staged_from(parsed, rejects))


def smallest_snapshot(crawled: DataFrame) -> int | None:
    """The first crawl slot present; a single scalar aggregate."""
    row = crawled.agg(F.min("snapshot_id").alias("s")).first()
    return None if row is None else row["s"]


@dataclass
class SnapshotStage:
    """Staging of one snapshot together with its reports."""

    snapshot_id: int
    staged: DataFrame           # id, pc_type, monthly_cost, price, name, model_year, km, fuel, area, url
    duplicates: DataFrame       # duplicate_count rows of this snapshot
    nulls: DataFrame            # null_profile rows of this snapshot
    rejects: DataFrame          # zero or one snapshot_rejects row

    def rejection(self) -> tuple[str, int, int] | None:
        row = self.rejects.first()
        if row is None:
            return None
        return row["reason"], row["bad_offers"], row["conflicting_ids"]

    def is_accepted(self) -> bool:
        return self.rejection() is None and self.staged.limit(1).count() > 0

    def require_accepted(self) -> None:
        verdict = self.rejection()
        if verdict is not None:
            reason, bad, conflicting = verdict
            raise SnapshotRejected(
                f"snapshot {self.snapshot_id} rejected ({reason}): "
                f"{bad} unreadable offers, {conflicting} conflicting ids"
            )
        if self.staged.limit(1).count() == 0:
            raise SnapshotRejected(f"snapshot {self.snapshot_id} has no clean rows")


STAGE_OUTPUT = ["id", "pc_type", "monthly_cost", "price", "name", "model_year", "km", "fuel", "area", "url"]


def stage_snapshot(crawled: DataFrame, snapshot_id: int) -> SnapshotStage:
    """Stages one snapshot; the filter on snapshot_id reaches the Parquet scan."""
    one = crawled.filter(F.col("snapshot_id") == F.lit(snapshot_id))
    staging = stage_snapshots(one)
    deduped = clean.drop_duplicate_rows(one)
    return SnapshotStage(
        snapshot_id=snapshot_id,
        staged=staging.staged.select(*STAGE_OUTPUT),
        duplicates=clean.duplicate_count(one),
        nulls=clean.null_profile(deduped),
        rejects=staging.rejects,
    )


_STAGE_CTES = f"""
{clean.CLEAN_ROWS_CTE}, {clean.OFFERS_CTE}, {clean.PARSED_CTE},
p AS (
  SELECT snapshot_id, id, name, price, model_year, km, fuel, area, url, offer,
    (ok0 AND cost0 IS NOT NULL) AS ok,
    CASE WHEN ok0 AND cost0 IS NOT NULL THEN kind0 END AS pc_type,
    CASE WHEN ok0 AND cost0 IS NOT NULL THEN cost0 END AS monthly_cost
  FROM parsed
),
bad AS (SELECT snapshot_id, COUNT(*) FILTER (WHERE NOT ok) AS bad_offers FROM p GROUP BY snapshot_id),
listing_conf AS (
  SELECT snapshot_id, id FROM (
    SELECT DISTINCT snapshot_id, id, name, price, model_year, km, fuel, area, url FROM clean)
  GROUP BY snapshot_id, id HAVING COUNT(*) > 1
),
cost_conf AS (
  SELECT snapshot_id, id FROM (
    SELECT DISTINCT snapshot_id, id, pc_type, monthly_cost FROM p WHERE ok)
  GROUP BY snapshot_id, id, pc_type HAVING COUNT(*) > 1
),
conf AS (
  SELECT snapshot_id, COUNT(*) AS conflicting_ids FROM (
    SELECT snapshot_id, id FROM listing_conf UNION SELECT snapshot_id, id FROM cost_conf)
  GROUP BY snapshot_id
),
rejects AS (
  SELECT COALESCE(b.snapshot_id, c.snapshot_id) AS snapshot_id,
    CAST(COALESCE(b.bad_offers, 0) AS BIGINT) AS bad_offers,
    CAST(COALESCE(c.conflicting_ids, 0) AS BIGINT) AS conflicting_ids
  FROM bad b FULL OUTER JOIN conf c ON b.snapshot_id = c.snapshot_id
  WHERE COALESCE(b.bad_offers, 0) > 0 OR COALESCE(c.conflicting_ids, 0) > 0
),
staged AS (
  SELECT DISTINCT snapshot_id, id, name, price, pc_type, monthly_cost, model_year, km, fuel, area, url
  FROM p WHERE ok AND snapshot_id NOT IN (SELECT snapshot_id FROM rejects)
)"""

# Shared WITH-clause prefix for SQL that starts from staged snapshot rows.
STAGE_CTES = _STAGE_CTES.strip()
STAGE_SQL_PREFIX = "WITH " + _STAGE_CTES

KEY_CONFLICTS_SQL = f"""
WITH {clean.CLEAN_ROWS_CTE}
SELECT snapshot_id, id, COUNT(*) AS versions, MIN(price) AS min_price, MAX(price) AS max_price
FROM (SELECT DISTINCT snapshot_id, id, name, price, model_year, km, fuel, area, url FROM clean)
GROUP BY snapshot_id, id HAVING COUNT(*) > 1
"""

SNAPSHOT_REJECTS_SQL = STAGE_SQL_PREFIX + """
SELECT snapshot_id, bad_offers, conflicting_ids,
  CASE WHEN bad_offers > 0 THEN 'offer' ELSE 'conflict' END AS reason
FROM rejects
"""

LOAD_CRAWLED_SNAPSHOTS_SQL = STAGE_SQL_PREFIX + """
SELECT snapshot_id, id, name, price, pc_type, monthly_cost, model_year, km, fuel, area, url FROM staged
"""

STAGE_SNAPSHOT_SQL = STAGE_SQL_PREFIX + """
SELECT id, pc_type, monthly_cost, price, name, model_year, km, fuel, area, url FROM staged
WHERE snapshot_id = (SELECT MIN(snapshot_id) FROM crawled_cars)
"""

STAGING_BULK_LOAD_SQL = STAGE_SQL_PREFIX + """
SELECT snapshot_id, id, pc_type, name, price, monthly_cost, model_year, km, fuel, area, url FROM staged
"""
