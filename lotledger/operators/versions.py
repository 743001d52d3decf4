"""Every intermediate state of a replay, stored as validity intervals.

Publishing a full copy of the three tables after each of n snapshots would
write n times the whole status table, although a snapshot changes only a few
rows. Instead each table becomes a history of row versions, each valid for
the slot ordinals ``valid_from <= k < valid_to`` (``valid_to`` null: still
valid). The state after slot k is the rows valid at k, and the row counts of
every version come from one sweep over interval ends. Intervals are derived
from the same per-id presence rows as the replay, with windows keyed by id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger import schemas
from lotledger.operators.merge import PLAN_COLUMNS
from lotledger.operators.replay import Replay
from lotledger.schemas import LISTING_ATTRS
from lotledger.sources.tables import State


def status_intervals(r: Replay, initial: State) -> DataFrame:
    p = r.presence
    ends = p.filter("is_end")
    on_sale = ends.select(
        "id",
        F.col("run_crawled_at").alias("crawled_at"),
        F.lit(False).alias("is_sold"),
        F.lit(None).cast("date").alias("sold_at"),
        F.col("run_start_k").alias("valid_from"),
        F.when(F.col("next_day").isNotNull(), F.col("k") + 1).alias("valid_to"),
    )
    sold = ends.filter(F.col("next_day").isNotNull()).select(
        "id",
        F.col("run_crawled_at").alias("crawled_at"),
        F.lit(True).alias("is_sold"),
        F.col("next_day").alias("sold_at"),
        (F.col("k") + 1).alias("valid_from"),
        F.col("next_k").alias("valid_to"),
    )
    first_seen = p.filter("is_real").groupBy("id").agg(F.min("k").alias("first_k"))
    kept = (
        initial.status.filter(~F.coalesce(F.col("is_sold") == F.lit(False), F.lit(False)))
        .join(first_seen, "id", "left")
        .select("id", "crawled_at", "is_sold", "sold_at",
                F.lit(0).alias("valid_from"), F.col("first_k").alias("valid_to"))
    )
    return on_sale.unionByName(sold).unionByName(kept)


def _changes(rows: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` differs from the id's previous row, with the next change as valid_to."""
    w = Window.partitionBy("id").orderBy("k")
    changed = rows.withColumn("prev", F.lag(value).over(w)).filter(
        F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col(value))
    )
    return changed.select(
        "id", value, F.col("k").alias("valid_from"), F.lead("k").over(w).alias("valid_to")
    )


def listing_intervals(staged_k: DataFrame, initial: State) -> DataFrame:
    attrs = F.struct(*LISTING_ATTRS).alias("attrs")
    snap = staged_k.select("id", "k", attrs).dropDuplicates(["id", "k"])
    start = initial.listings.select("id", F.lit(0).alias("k"), attrs)
    ch = _changes(snap.unionByName(start), "attrs")
    return ch.select("id", *[F.col(f"attrs.{a}").alias(a) for a in LISTING_ATTRS], "valid_from", "valid_to")


def plan_intervals(staged_k: DataFrame, initial: State) -> DataFrame:
    """Plan sets of each id, from the slot that changes the set to the next one that does.

    Sets are compared by two hashes of their plans (128 bits), so no set is gathered for a crawl that changes nothing.
    """
    start = initial.plans.select(*PLAN_COLUMNS, F.lit(0).alias("k"))
    plans = staged_k.select(*PLAN_COLUMNS, "k").distinct().unionByName(start.distinct())
    values = [F.col(c) for c in PLAN_COLUMNS if c != "id"]
    slot, by_time = Window.partitionBy("id", "k"), Window.partitionBy("id").orderBy("k")
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), *values, *[c.isNull() for c in values])).over(slot) for salt in (1, 2)]
    earlier = (Window.unboundedPreceding, -1)
    changed = plans.withColumn("set", F.struct(*hashes)).withColumn("prev", F.last("set").over(by_time.rangeBetween(*earlier))).filter(
        F.col("prev").isNull() | (F.col("prev") != F.col("set")))
    next_change = F.last("k").over(Window.partitionBy("id").orderBy(F.desc("k")).rangeBetween(*earlier))
    return changed.select(*PLAN_COLUMNS, F.col("k").alias("valid_from"), next_change.alias("valid_to"))


def rows_per_version(intervals: DataFrame, slots: DataFrame, name: str) -> DataFrame:
    """Rows valid at each slot ordinal k, by a sweep over interval starts and ends."""
    starts = intervals.groupBy(F.col("valid_from").alias("k")).agg(F.count(F.lit(1)).alias("d"))
    ends = intervals.filter(F.col("valid_to").isNotNull()).groupBy(F.col("valid_to").alias("k")).agg(
        (-F.count(F.lit(1))).alias("d")
    )
    every = slots.select("k", F.lit(0).cast("long").alias("d"))
    deltas = starts.unionByName(ends).unionByName(every).groupBy("k").agg(F.sum("d").alias("d"))
    # One row per slot ordinal: a few thousand rows, so an unpartitioned running sum is cheap.
    running = F.sum("d").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return deltas.select("k", running.cast("bigint").alias(name))


#: Tables of the state with their keys, as a feed names them.
KEYS = {"listings": ["id"], "plans": ["id", "pc_type"], "status": ["id"]}
VALUES = {f.name: f for table in (schemas.LISTINGS, schemas.PLANS, schemas.STATUS) for f in table if f.name not in ("id", "pc_type")}
FEED = T.StructType([schemas.CRAWLED_CARS["snapshot_id"], T.StructField("table_name", T.StringType()), T.StructField("op", T.StringType()),
                     schemas.PLANS["id"], schemas.PLANS["pc_type"], *VALUES.values()])


def change_feed(intervals: dict[str, DataFrame], slots: DataFrame) -> DataFrame:
    """Every row that a snapshot inserts, updates or deletes, from the validity intervals of each table.

    A version that follows on another of its key without a gap is an update, or
    no change if the values are the same. After a gap it is an insert. A version
    that ends with none following on it is a delete, whose values are null.
    """
    events = []
    for name, versions in intervals.items():
        key = KEYS[name]
        values = [c for c in versions.columns if c not in (*key, "valid_from", "valid_to")]
        by_time = Window.partitionBy(*key).orderBy("valid_from")
        row = F.struct(*values)
        versions = versions.withColumns({
            "follows": F.coalesce(F.lag("valid_to").over(by_time) == F.col("valid_from"), F.lit(False)),
            "same": F.lag(row).over(by_time).eqNullSafe(row),
            "goes_on": F.coalesce(F.lead("valid_from").over(by_time) == F.col("valid_to"), F.lit(False))})
        # Versions from ordinal 0 on are the state before the first snapshot.
        written = versions.filter((F.col("valid_from") > 0) & ~(F.col("follows") & F.col("same"))).select(
            F.col("valid_from").alias("k"), F.when(F.col("follows"), "update").otherwise("insert").alias("op"), *key, *values)
        deleted = versions.filter(F.col("valid_to").isNotNull() & ~F.col("goes_on")).select(
            F.col("valid_to").alias("k"), F.lit("delete").alias("op"), *key)
        events.append(written.unionByName(deleted, allowMissingColumns=True).withColumn("table_name", F.lit(name)))
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events)
    return changes.join(slots.select("k", "snapshot_id"), "k").select(*FEED.names)
