"""Merging one staged snapshot into the listing, plan and sale-status tables.

Each rule is a join keyed by ``id`` (or ``(id, pc_type)``), so every table is
shuffled once by its key and the staged side, already distinct per key, never
multiplies rows. ``staged`` is the plan-level output of stage_snapshot for an
accepted snapshot; callers gate rejected snapshots before calling these.

Status rules per id (I = ids of the snapshot):

=============  ===========  ===========  =======  =======
prior status   in I         crawled_at   is_sold  sold_at
=============  ===========  ===========  =======  =======
none           yes          as_of        false    null
on sale        yes          unchanged    false    null
on sale        no           unchanged    true     as_of
sold           no           unchanged    true     unchanged
sold           yes          as_of        false    null
=============  ===========  ===========  =======  =======
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.schemas import LISTING_ATTRS

STATUS_COLUMNS = ["id", "crawled_at", "is_sold", "sold_at"]
PLAN_COLUMNS = ["id", "pc_type", "monthly_cost", "price"]
LISTING_COLUMNS = ["id", *LISTING_ATTRS]


def snapshot_ids(staged: DataFrame) -> DataFrame:
    return staged.select("id").distinct()


def snapshot_listings(staged: DataFrame) -> DataFrame:
    return staged.select(*LISTING_COLUMNS).dropDuplicates(["id"])


def snapshot_plans(staged: DataFrame) -> DataFrame:
    return staged.select(*PLAN_COLUMNS).dropDuplicates(["id", "pc_type"])


def upsert_listings(listings: DataFrame, staged: DataFrame) -> DataFrame:
    """Ids of the snapshot take its attributes; other ids keep their row."""
    new = snapshot_listings(staged)
    kept = listings.select(*LISTING_COLUMNS).join(new.select("id"), "id", "left_anti")
    return kept.unionByName(new)


def prune_stale_plans(plans: DataFrame, staged: DataFrame) -> DataFrame:
    """Plans to delete: id present in the snapshot, plan kind no longer offered."""
    offered = snapshot_plans(staged).select("id", "pc_type")
    return (
        plans.select(*PLAN_COLUMNS)
        .join(snapshot_ids(staged), "id", "left_semi")
        .join(offered, ["id", "pc_type"], "left_anti")
    )


def upsert_plans(plans: DataFrame, staged: DataFrame) -> DataFrame:
    """(id, plan kind) pairs of the snapshot take its cost and price; others stay."""
    new = snapshot_plans(staged)
    kept = plans.select(*PLAN_COLUMNS).join(new.select("id", "pc_type"), ["id", "pc_type"], "left_anti")
    return kept.unionByName(new)


def replace_snapshot_plans(plans: DataFrame, staged: DataFrame) -> DataFrame:
    """Every plan of an id in the snapshot replaced by the snapshot's plans."""
    kept = plans.select(*PLAN_COLUMNS).join(snapshot_ids(staged), "id", "left_anti")
    return kept.unionByName(snapshot_plans(staged))


def _with_presence(status: DataFrame, staged: DataFrame) -> DataFrame:
    present = snapshot_ids(staged).withColumn("present", F.lit(True))
    return status.select(*STATUS_COLUMNS).join(present, "id", "left").withColumn(
        "present", F.coalesce("present", F.lit(False))
    )


def register_new_listings(status: DataFrame, staged: DataFrame, as_of: Column) -> DataFrame:
    """Unseen ids join the status table as on sale, dated as_of."""
    new = snapshot_ids(staged).join(status.select("id"), "id", "left_anti").select(
        "id",
        as_of.alias("crawled_at"),
        F.lit(False).alias("is_sold"),
        F.lit(None).cast("date").alias("sold_at"),
    )
    return status.select(*STATUS_COLUMNS).unionByName(new)


def mark_sold(status: DataFrame, staged: DataFrame, as_of: Column) -> DataFrame:
    """On-sale ids missing from the snapshot become sold on as_of."""
    s = _with_presence(status, staged)
    hit = (F.col("is_sold") == F.lit(False)) & ~F.col("present")
    return s.select(
        "id",
        "crawled_at",
        F.when(hit, F.lit(True)).otherwise(F.col("is_sold")).alias("is_sold"),
        F.when(hit, as_of).otherwise(F.col("sold_at")).alias("sold_at"),
    )


def restore_relisted(status: DataFrame, staged: DataFrame, as_of: Column) -> DataFrame:
    """Sold ids present in the snapshot go back on sale, dated as_of, sale erased."""
    s = _with_presence(status, staged)
    hit = (F.col("is_sold") == F.lit(True)) & F.col("present")
    return s.select(
        "id",
        F.when(hit, as_of).otherwise(F.col("crawled_at")).alias("crawled_at"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_sold")).alias("is_sold"),
        F.when(hit, F.lit(None).cast("date")).otherwise(F.col("sold_at")).alias("sold_at"),
    )


def merge_status(status: DataFrame, staged: DataFrame, as_of: Column) -> DataFrame:
    """All status rules in one full outer join on id."""
    present = snapshot_ids(staged).withColumn("present", F.lit(True))
    j = status.select(*STATUS_COLUMNS).withColumn("known", F.lit(True)).join(present, "id", "full_outer")
    known = F.coalesce(F.col("known"), F.lit(False))
    here = F.coalesce(F.col("present"), F.lit(False))
    new = ~known & here
    relist = known & here & (F.col("is_sold") == F.lit(True))
    sale = known & ~here & (F.col("is_sold") == F.lit(False))
    return j.select(
        "id",
        F.when(new | relist, as_of).otherwise(F.col("crawled_at")).alias("crawled_at"),
        F.when(new | relist, F.lit(False)).when(sale, F.lit(True)).otherwise(F.col("is_sold")).alias("is_sold"),
        F.when(new | relist, F.lit(None).cast("date")).when(sale, as_of).otherwise(F.col("sold_at")).alias("sold_at"),
    )


# SQL of the single-snapshot rules over the first crawl slot, built on the
# staging CTEs. ``acc`` is 1 when that slot is accepted and has rows.
_FIRST_SLOT = """,
s AS (SELECT MIN(snapshot_id) AS sid FROM crawled_cars),
cur AS (SELECT st.* FROM staged st, s WHERE st.snapshot_id = s.sid),
acc AS (SELECT CASE WHEN (SELECT COUNT(*) FROM cur) > 0 THEN 1 ELSE 0 END AS ok),
as_of AS (SELECT strptime(substr(CAST(sid AS VARCHAR), 1, 8), '%Y%m%d')::DATE AS d FROM s),
ids AS (SELECT DISTINCT id FROM cur)
"""


def _first_slot_sql(stage_prefix: str, body: str) -> str:
    return stage_prefix + _FIRST_SLOT + body


def sql_for(stage_prefix: str) -> dict[str, str]:
    """Reference SQL of the single-snapshot rules, keyed by rule name."""
    q = {}
    q["upsert_listings"] = _first_slot_sql(stage_prefix, """
SELECT id, name, model_year, km, fuel, area, url FROM listing_state
WHERE (SELECT ok FROM acc) = 0 OR id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT DISTINCT id, name, model_year, km, fuel, area, url FROM cur WHERE (SELECT ok FROM acc) = 1
""")
    q["prune_stale_plans"] = _first_slot_sql(stage_prefix, """
SELECT p.id, p.pc_type, p.monthly_cost, p.price FROM plan_state p
WHERE (SELECT ok FROM acc) = 1 AND p.id IN (SELECT id FROM ids)
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = p.id AND c.pc_type = p.pc_type)
""")
    q["upsert_plans"] = _first_slot_sql(stage_prefix, """
SELECT p.id, p.pc_type, p.monthly_cost, p.price FROM plan_state p
WHERE (SELECT ok FROM acc) = 0
   OR NOT EXISTS (SELECT 1 FROM cur c WHERE c.id = p.id AND c.pc_type = p.pc_type)
UNION ALL
SELECT DISTINCT id, pc_type, monthly_cost, price FROM cur WHERE (SELECT ok FROM acc) = 1
""")
    q["replace_snapshot_plans"] = _first_slot_sql(stage_prefix, """
SELECT p.id, p.pc_type, p.monthly_cost, p.price FROM plan_state p
WHERE (SELECT ok FROM acc) = 0 OR p.id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT DISTINCT id, pc_type, monthly_cost, price FROM cur WHERE (SELECT ok FROM acc) = 1
""")
    q["register_new_listings"] = _first_slot_sql(stage_prefix, """
SELECT id, crawled_at, is_sold, sold_at FROM sale_state
UNION ALL
SELECT id, (SELECT d FROM as_of), FALSE, CAST(NULL AS DATE) FROM ids
WHERE (SELECT ok FROM acc) = 1 AND id NOT IN (SELECT id FROM sale_state)
""")
    q["mark_sold"] = _first_slot_sql(stage_prefix, """
SELECT id, crawled_at,
  CASE WHEN a.ok = 1 AND is_sold = FALSE AND id NOT IN (SELECT id FROM ids) THEN TRUE ELSE is_sold END AS is_sold,
  CASE WHEN a.ok = 1 AND is_sold = FALSE AND id NOT IN (SELECT id FROM ids) THEN (SELECT d FROM as_of) ELSE sold_at END AS sold_at
FROM sale_state, acc a
""")
    q["restore_relisted"] = _first_slot_sql(stage_prefix, """
SELECT id,
  CASE WHEN a.ok = 1 AND is_sold = TRUE AND id IN (SELECT id FROM ids) THEN (SELECT d FROM as_of) ELSE crawled_at END AS crawled_at,
  CASE WHEN a.ok = 1 AND is_sold = TRUE AND id IN (SELECT id FROM ids) THEN FALSE ELSE is_sold END AS is_sold,
  CASE WHEN a.ok = 1 AND is_sold = TRUE AND id IN (SELECT id FROM ids) THEN NULL ELSE sold_at END AS sold_at
FROM sale_state, acc a
""")
    merged = MERGE_STATUS_BODY
    q["merge_status"] = _first_slot_sql(stage_prefix, merged)
    q["apply_snapshot"] = _first_slot_sql(stage_prefix, merged)
    return q


# Status rules of the first slot over sale_state, continuing the first-slot WITH clause.
MERGE_STATUS_BODY = """
SELECT COALESCE(s.id, i.id) AS id,
  CASE WHEN a.ok = 0 THEN s.crawled_at
       WHEN s.id IS NULL THEN (SELECT d FROM as_of)
       WHEN i.id IS NOT NULL AND s.is_sold = TRUE THEN (SELECT d FROM as_of)
       ELSE s.crawled_at END AS crawled_at,
  CASE WHEN a.ok = 0 THEN s.is_sold
       WHEN s.id IS NULL THEN FALSE
       WHEN i.id IS NOT NULL AND s.is_sold = TRUE THEN FALSE
       WHEN i.id IS NULL AND s.is_sold = FALSE THEN TRUE
       ELSE s.is_sold END AS is_sold,
  CASE WHEN a.ok = 0 THEN s.sold_at
       WHEN s.id IS NULL THEN CAST(NULL AS DATE)
       WHEN i.id IS NOT NULL AND s.is_sold = TRUE THEN CAST(NULL AS DATE)
       WHEN i.id IS NULL AND s.is_sold = FALSE THEN (SELECT d FROM as_of)
       ELSE s.sold_at END AS sold_at
FROM sale_state s FULL OUTER JOIN ids i ON s.id = i.id, acc a
WHERE s.id IS NOT NULL OR a.ok = 1
"""


def first_slot_status_sql(stage_ctes: str) -> str:
    """Status after the first slot of ``crawled_cars``, given the staging CTEs without WITH."""
    return "WITH " + stage_ctes + _FIRST_SLOT + MERGE_STATUS_BODY
