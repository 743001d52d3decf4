"""Rules the merged state must keep, with a violation count per rule.

Each rule is an aggregate or an anti join keyed by id, so the check runs in
a handful of shuffles however large the tables grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.sources.tables import State

RULES = [
    "listing_id_repeated", "plan_key_repeated", "status_id_repeated", "sold_without_date",
    "date_without_sale", "status_without_listing", "plan_without_listing",
]


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once (all such rows counted)."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def state_invariants(state: State) -> DataFrame:
    listing_ids = state.listings.select("id").distinct()
    parts = {
        "listing_id_repeated": _repeated_rows(state.listings, ["id"]),
        "plan_key_repeated": _repeated_rows(state.plans, ["id", "pc_type"]),
        "status_id_repeated": _repeated_rows(state.status, ["id"]),
        "sold_without_date": _count(
            state.status.filter((F.col("is_sold") == F.lit(True)) & F.col("sold_at").isNull())
        ),
        "date_without_sale": _count(
            state.status.filter(~F.coalesce(F.col("is_sold"), F.lit(False)) & F.col("sold_at").isNotNull())
        ),
        "status_without_listing": _count(state.status.join(listing_ids, "id", "left_anti")),
        "plan_without_listing": _count(state.plans.join(listing_ids, "id", "left_anti")),
    }
    frames = [parts[r].select(F.lit(r).alias("rule"), "violations") for r in RULES]
    return reduce(DataFrame.unionByName, frames)


STATE_INVARIANTS_SQL = """
SELECT 'listing_id_repeated' AS rule, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations
FROM (SELECT id, COUNT(*) AS n FROM listing_state GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'plan_key_repeated', CAST(COALESCE(SUM(n), 0) AS BIGINT)
FROM (SELECT id, pc_type, COUNT(*) AS n FROM plan_state GROUP BY id, pc_type HAVING COUNT(*) > 1)
UNION ALL
SELECT 'status_id_repeated', CAST(COALESCE(SUM(n), 0) AS BIGINT)
FROM (SELECT id, COUNT(*) AS n FROM sale_state GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'sold_without_date', COUNT(*) FROM sale_state WHERE is_sold = TRUE AND sold_at IS NULL
UNION ALL
SELECT 'date_without_sale', COUNT(*) FROM sale_state WHERE COALESCE(is_sold, FALSE) = FALSE AND sold_at IS NOT NULL
UNION ALL
SELECT 'status_without_listing', COUNT(*) FROM sale_state s WHERE NOT EXISTS (SELECT 1 FROM listing_state l WHERE l.id = s.id)
UNION ALL
SELECT 'plan_without_listing', COUNT(*) FROM plan_state p WHERE NOT EXISTS (SELECT 1 FROM listing_state l WHERE l.id = p.id)
"""
