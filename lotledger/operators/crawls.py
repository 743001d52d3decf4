"""Health of the crawl schedule.

The merge takes every car absent from a crawl as sold, so a crawl that is
missing, late or far too thin makes false sales. This report finds such crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators import stage
from lotledger.operators.sizing import sized_broadcast
from lotledger.schemas import LISTING_COLUMNS

CRAWL_HOURS = [0, 6, 12, 18]
# How many earlier accepted crawls a crawl's size is compared with.
NEIGHBOURS = 4


def scheduled_slots(present: DataFrame) -> DataFrame:
    """Every slot of the schedule from the first to the last snapshot_id of ``present``."""
    ends = present.agg(F.min("snapshot_id").alias("lo"), F.max("snapshot_id").alias("hi"))
    day = [F.to_date(F.substring(F.col(c).cast("string"), 1, 8), "yyyyMMdd") for c in ("lo", "hi")]
    hours = ends.select("lo", "hi", F.explode(F.sequence(*day)).alias("day")).select(
        "lo", "hi", "day", F.explode(F.array(*map(F.lit, CRAWL_HOURS))).alias("hour"))
    slot = F.date_format("day", "yyyyMMdd").cast("long") * 100 + F.col("hour")
    return hours.select("lo", "hi", slot.alias("snapshot_id")).filter("snapshot_id between lo and hi").select("snapshot_id")


def crawl_health(crawled: DataFrame, min_share: float = 0.5) -> DataFrame:
    """One row per crawl slot, scheduled or present: what became of it and how it compares with those before.

    ``vanished`` counts the cars of the last accepted crawl that this one lacks;
    ``thin`` marks a crawl with fewer than ``min_share`` of the cars of the
    largest of the four accepted before it; ``overtaken`` marks one that landed
    after a later slot. Only the search for vanished cars moves rows by id. All
    else works on one row per slot.
    """
    landed = crawled.groupBy("snapshot_id").agg(F.min("landed_at").alias("landed_at"))
    seen = crawled.select("snapshot_id", *LISTING_COLUMNS).dropna().select("snapshot_id", "id").distinct()
    rejected = stage.stage_snapshots(crawled).rejects.select("snapshot_id", F.lit(True).alias("rejected"))
    status = (
        F.when(F.col("landed_at").isNull(), "missing").when(F.col("cars").isNull(), "empty")
        .when(F.col("rejected"), "rejected").otherwise("accepted")
    )
    slots = sized_broadcast(
        scheduled_slots(landed).union(landed.select("snapshot_id")).distinct()
        .join(landed, "snapshot_id", "left")
        .join(seen.groupBy("snapshot_id").agg(F.count("*").alias("cars")), "snapshot_id", "left")
        .join(rejected, "snapshot_id", "left")
        .select("snapshot_id", "landed_at", status.alias("status"), F.coalesce("cars", F.lit(0)).cast("bigint").alias("cars"))
    )
    in_order = Window.orderBy("snapshot_id")
    accepted = slots.filter("status = 'accepted'").select(
        "snapshot_id", F.row_number().over(in_order).alias("k"),
        F.max("cars").over(in_order.rowsBetween(-NEIGHBOURS, -1)).alias("most_before"))

    numbered = seen.join(sized_broadcast(accepted.select("snapshot_id", "k"), materialize=False), "snapshot_id")
    following = F.lead("k").over(Window.partitionBy("id").orderBy("k"))
    gone = (
        numbered.select("k", following.alias("next_k")).filter("next_k is null or next_k > k + 1")
        .groupBy((F.col("k") + 1).alias("k")).agg(F.count("*").alias("gone"))
    )
    compared = accepted.join(gone, "k", "left")
    first_later = F.min("landed_at").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    late = F.coalesce(first_later < F.col("landed_at"), F.lit(False))
    return (
        slots.withColumn("overtaken", F.when(F.col("landed_at").isNotNull(), late))
        .join(compared, "snapshot_id", "left")
        .select("snapshot_id", "status", "cars",
                F.when(F.col("k") > 1, F.coalesce("gone", F.lit(0))).cast("bigint").alias("vanished"),
                (F.col("cars") < min_share * F.col("most_before")).alias("thin"), "overtaken")
    )
