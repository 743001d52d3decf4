"""Replaying many accepted snapshots in one pass, without a per-snapshot loop.

Folding snapshot after snapshot through the merge rules would need one Spark
job per crawl slot and a plan that grows with every step. The fold has a
closed form instead. Number the accepted slots 1..n in snapshot_id order and
record, per id, the slots where it is present (its *presence rows*). An id
that starts on sale gets an extra presence row at slot 0. Then, per id:

* its status is decided by its last presence row: on sale if that is slot n,
  otherwise sold on the date of the slot right after it;
* crawled_at is the date where its last unbroken run of presence starts (or
  the starting crawled_at when that run starts at slot 0);
* every run start after a gap is a relist, every run end before slot n is a
  sale, and a first presence of an id the status table never knew is a new
  listing.

All of this is window functions partitioned by id over at most one row per
(id, slot), plus a small table with one row per accepted slot. Listings and
plans take the values of each id's last presence. The work is one shuffle by
id, whatever the number of slots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import dates
from lotledger.operators.sizing import sized_broadcast
from lotledger.operators.merge import LISTING_COLUMNS, PLAN_COLUMNS, STATUS_COLUMNS
from lotledger.sources.tables import State


@dataclass
class Replay:
    state: State            # final listings, plans and status
    slots: DataFrame        # k, snapshot_id, day of every accepted slot
    presence: DataFrame     # one row per (id, k) with the run and event flags
    sold: DataFrame         # id, snapshot_id, sold_on
    relists: DataFrame      # id, snapshot_id, relisted_on, prev_sold_on, same_name
    new: DataFrame          # id, snapshot_id, day

    def cache(self) -> "Replay":
        """Keeps the presence rows, which every output reads, for the caller's job."""
        self.presence.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        self.presence.unpersist()


def is_start_expr():
    """A presence row that starts a run: no earlier presence, or a gap before it."""
    return F.col("prev_k").isNull() | (F.col("prev_k") != F.col("k") - 1)


def slot_key(staged: DataFrame) -> list[str]:
    """Columns that identify and order a slot: an optional ``phase``, then snapshot_id.

    A phase lets a caller apply one source of snapshots after another (for
    example stored crawls, then ingested pages) whatever their slot ids.
    """
    return ["phase", "snapshot_id"] if "phase" in staged.columns else ["snapshot_id"]


def slot_sequence(staged: DataFrame) -> DataFrame:
    """k (1-based), slot key and day of each accepted slot.

    One row per crawl slot: four a day, whatever the inventory size, so the
    unpartitioned window here sorts a few thousand rows at most.
    """
    key = slot_key(staged)
    w = Window.orderBy(*key)
    return (
        staged.select(*key).distinct()
        .select(
            *key,
            F.row_number().over(w).alias("k"),
            dates.slot_date(F.col("snapshot_id")).alias("day"),
        )
    )


def replay(initial: State, staged: DataFrame) -> Replay:
    """Applies every accepted snapshot in ``staged`` to ``initial`` in slot order."""
    # One row per slot, four a day: computed once and broadcast, so presence rows move by id alone.
    slots = sized_broadcast(slot_sequence(staged))
    nxt = slots.select((F.col("k") - 1).alias("k"), F.col("day").alias("next_day"))

    status0 = initial.status.select(*STATUS_COLUMNS)
    init = status0.select(
        "id",
        F.col("crawled_at").alias("init_crawled_at"),
        F.col("is_sold").alias("init_sold"),
        F.col("sold_at").alias("init_sold_at"),
    )

    key = slot_key(staged)
    real = (
        staged.select(*key, "id", "name", "price").dropDuplicates([*key, "id"])
        .join(slots, key)
        .select("id", "k", "snapshot_id", "day", "name", "price")
    )
    virtual = init.filter(F.col("init_sold") == F.lit(False)).select(
        "id",
        F.lit(0).alias("k"),
        F.lit(None).cast("long").alias("snapshot_id"),
        F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("price"),
    )
    w = Window.partitionBy("id").orderBy("k")
    rows = (
        real.unionByName(virtual)
        .join(nxt, "k", "left")
        .join(init, "id", "left")
        .withColumn("prev_k", F.lag("k").over(w))
        .withColumn("next_k", F.lead("k").over(w))
        .withColumn("prev_name", F.lag("name").over(w))
        .withColumn("prev_next_day", F.lag("next_day").over(w))
    )
    known = F.col("init_crawled_at").isNotNull() | F.col("init_sold").isNotNull()
    is_start = is_start_expr()
    is_end = F.col("next_k").isNull() | (F.col("next_k") != F.col("k") + 1)
    crawled_here = F.when(F.col("k") == 0, F.col("init_crawled_at")).otherwise(F.col("day"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(
        "run_start_k", F.last(F.when(is_start_expr(), F.col("k")), ignorenulls=True).over(upto)
    ).withColumn(
        "run_crawled_at", F.last(F.when(is_start_expr(), crawled_here), ignorenulls=True).over(upto)
    )
    presence = rows.select(
        "id", "k", "snapshot_id", "day", "next_day", "name", "price", "prev_k", "next_k",
        "run_start_k", "run_crawled_at",
        "init_crawled_at", "init_sold", "init_sold_at",
        is_start.alias("is_start"),
        is_end.alias("is_end"),
        (F.col("k") >= 1).alias("is_real"),
        (
            (F.col("k") >= 1) & is_start
            & (F.col("prev_k").isNotNull() | (F.col("init_sold") == F.lit(True)))
        ).alias("is_relist"),
        ((F.col("k") >= 1) & F.col("prev_k").isNull() & ~known).alias("is_new"),
        F.when(F.col("prev_k").isNotNull(), F.col("prev_next_day"))
        .otherwise(F.col("init_sold_at")).alias("prev_sold_on"),
        # Name of the previous real presence; before the first one the listing table has it.
        F.when(F.col("prev_k") >= 1, F.col("prev_name")).alias("prev_name"),
    )

    start_order = F.when(F.col("is_start"), F.col("k"))
    crawled = F.when(F.col("k") == 0, F.col("init_crawled_at")).otherwise(F.col("day"))
    last_sale = F.max_by(F.col("next_day"), F.col("k"))
    from_presence = presence.groupBy("id").agg(
        F.max_by(crawled, start_order).alias("crawled_at"),
        last_sale.isNotNull().alias("is_sold"),
        last_sale.alias("sold_at"),
    )
    untouched = status0.join(presence.select("id"), "id", "left_anti")
    status = untouched.unionByName(from_presence.select(*STATUS_COLUMNS))

    wl = Window.partitionBy("id")
    last_rows = (
        staged.join(slots.select(*key, "k"), key)
        .withColumn("last_k", F.max("k").over(wl))
        .filter(F.col("k") == F.col("last_k"))
    )
    new_listings = last_rows.select(*LISTING_COLUMNS).dropDuplicates(["id"])
    new_plans = last_rows.select(*PLAN_COLUMNS).dropDuplicates(["id", "pc_type"])
    touched = staged.select("id").distinct()
    listings = initial.listings.select(*LISTING_COLUMNS).join(touched, "id", "left_anti").unionByName(new_listings)
    plans = initial.plans.select(*PLAN_COLUMNS).join(touched, "id", "left_anti").unionByName(new_plans)

    sold = (
        presence.filter(F.col("is_end") & F.col("next_day").isNotNull())
        .join(slots.select(F.col("k").alias("sk"), F.col("snapshot_id").alias("sold_slot")),
              F.col("sk") == F.col("k") + 1)
        .select("id", F.col("sold_slot").alias("snapshot_id"), F.col("next_day").alias("sold_on"))
    )
    # Only relist rows need the starting listing name, so only they meet the listing table.
    names0 = initial.listings.select("id", F.col("name").alias("init_name")).dropDuplicates(["id"])
    relists = (
        presence.filter("is_relist")
        .join(names0, "id", "left")
        .select(
            "id", "snapshot_id",
            F.col("day").alias("relisted_on"),
            "prev_sold_on",
            F.coalesce(F.col("prev_name"), F.col("init_name")).eqNullSafe(F.col("name")).alias("same_name"),
        )
    )
    new = presence.filter("is_new").select("id", "snapshot_id", "day")
    return Replay(State(listings, plans, status), slots, presence, sold, relists, new)


def daily_history(r: Replay) -> DataFrame:
    """Per date with an accepted slot: sales, relists, new listings and closing stock."""
    sold = r.sold.groupBy(F.col("sold_on").alias("day")).agg(F.countDistinct("id").alias("sold"))
    relisted = r.relists.groupBy(F.col("relisted_on").alias("day")).agg(F.countDistinct("id").alias("relisted"))
    new = r.new.groupBy("day").agg(F.countDistinct("id").alias("new_listings"))
    per_slot = r.presence.filter("is_real").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    closing = (
        r.slots.join(per_slot, "k", "left")
        .groupBy("day")
        .agg(F.coalesce(F.max_by("n", "k"), F.lit(0)).alias("available_end"))
    )
    out = (
        closing.join(sold, "day", "left").join(relisted, "day", "left").join(new, "day", "left")
        .select(
            "day",
            F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
            F.coalesce("relisted", F.lit(0)).cast("bigint").alias("relisted"),
            F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings"),
            F.col("available_end").cast("bigint").alias("available_end"),
        )
    )
    return out


def sales_ledger(r: Replay, initial: State) -> DataFrame:
    """Every period a listing was on sale, numbered per id in time order.

    The status table forgets a sale when its listing returns; the ledger keeps
    it. Name and price are those of the period's last crawl that has the car, or
    the starting tables' where no crawl does.
    """
    crawl = F.when(F.col("is_real"), F.col("k"))
    sold_on = F.max_by("next_day", "k")
    runs = r.presence.groupBy("id", "run_start_k").agg(
        F.first("run_crawled_at").alias("listed_on"), sold_on.isNotNull().alias("is_sold"), sold_on.alias("sold_on"),
        F.max_by("name", crawl).alias("name"), F.max_by("price", crawl).alias("price"), F.bool_or("is_real").alias("crawled"))
    sold_before = initial.status.filter("is_sold").select(
        "id", F.lit(-1).alias("run_start_k"), F.col("crawled_at").alias("listed_on"), "is_sold", F.col("sold_at").alias("sold_on"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("price"), F.lit(False).alias("crawled"))
    names = initial.listings.groupBy("id").agg(F.min("name").alias("first_name"))
    prices = initial.plans.groupBy("id").agg(F.max("price").alias("first_price"))
    rows = runs.unionByName(sold_before).join(names, "id", "left").join(prices, "id", "left")
    return rows.select(
        "id", F.row_number().over(Window.partitionBy("id").orderBy("run_start_k")).alias("period"), "listed_on", "is_sold", "sold_on",
        F.when(F.col("crawled"), F.col("name")).otherwise(F.col("first_name")).alias("name"),
        F.when(F.col("crawled"), F.col("price")).otherwise(F.col("first_price")).alias("price"))


def weekly_history(daily: DataFrame) -> DataFrame:
    ws = dates.week_start(F.col("day"))
    return (
        daily.groupBy(ws.alias("week_start"))
        .agg(
            F.sum("sold").cast("bigint").alias("sold"),
            F.sum("relisted").cast("bigint").alias("relisted"),
            F.sum("new_listings").cast("bigint").alias("new_listings"),
            F.count(F.lit(1)).cast("bigint").alias("days"),
        )
        .select("week_start", dates.week_num(F.col("week_start")).alias("week_num"),
                "sold", "relisted", "new_listings", "days")
    )


def _replay_sql(stage_prefix: str) -> str:
    """WITH-clause continuation giving per-id presence rows with run flags, in DuckDB SQL."""
    return stage_prefix + """,
slots AS (
  SELECT snapshot_id, ROW_NUMBER() OVER (ORDER BY snapshot_id) AS k,
         strptime(substr(CAST(snapshot_id AS VARCHAR), 1, 8), '%Y%m%d')::DATE AS day
  FROM (SELECT DISTINCT snapshot_id FROM staged)
),
nxt AS (SELECT k - 1 AS k, day AS next_day FROM slots),
names0 AS (SELECT id, MIN(name) AS init_name FROM listing_state GROUP BY id),
init AS (
  SELECT s.id, s.crawled_at AS init_crawled_at, s.is_sold AS init_sold, s.sold_at AS init_sold_at, n.init_name
  FROM sale_state s LEFT JOIN names0 n ON n.id = s.id
),
real AS (
  SELECT DISTINCT st.id, sl.k, st.snapshot_id, sl.day, st.name
  FROM staged st JOIN slots sl ON sl.snapshot_id = st.snapshot_id
),
virt AS (
  SELECT id, 0 AS k, CAST(NULL AS BIGINT) AS snapshot_id, CAST(NULL AS DATE) AS day, init_name AS name
  FROM init WHERE init_sold = FALSE
),
pres AS (
  SELECT p.*, x.next_day, i.init_crawled_at, i.init_sold, i.init_sold_at, i.init_name,
    (i.id IS NOT NULL) AS known,
    LAG(p.k) OVER w AS prev_k, LEAD(p.k) OVER w AS next_k,
    LAG(p.name) OVER w AS prev_name0, LAG(x.next_day) OVER w AS prev_next_day
  FROM (SELECT * FROM real UNION ALL SELECT * FROM virt) p
  LEFT JOIN nxt x ON x.k = p.k
  LEFT JOIN init i ON i.id = p.id
  WINDOW w AS (PARTITION BY p.id ORDER BY p.k)
),
flags AS (
  SELECT *,
    (prev_k IS NULL OR prev_k <> k - 1) AS is_start,
    (next_k IS NULL OR next_k <> k + 1) AS is_end
  FROM pres
),
final AS (
  SELECT id,
    arg_max(CASE WHEN k = 0 THEN init_crawled_at ELSE day END, k) FILTER (WHERE is_start) AS crawled_at,
    arg_max_null(next_day, k) AS sold_at
  FROM flags GROUP BY id
),
status AS (
  SELECT id, crawled_at, sold_at IS NOT NULL AS is_sold, sold_at FROM final
  UNION ALL
  SELECT id, crawled_at, is_sold, sold_at FROM sale_state WHERE id NOT IN (SELECT id FROM final)
),
relists AS (
  SELECT id, snapshot_id, day AS relisted_on,
    CASE WHEN prev_k IS NOT NULL THEN prev_next_day ELSE init_sold_at END AS prev_sold_on,
    (CASE WHEN prev_k IS NOT NULL THEN prev_name0 ELSE init_name END) IS NOT DISTINCT FROM name AS same_name
  FROM flags
  WHERE k >= 1 AND is_start AND (prev_k IS NOT NULL OR init_sold = TRUE)
),
sold_ev AS (SELECT next_day AS day, id FROM flags WHERE is_end AND next_day IS NOT NULL),
new_ev AS (SELECT day, id FROM flags WHERE k >= 1 AND prev_k IS NULL AND NOT known),
per_slot AS (SELECT k, COUNT(*) AS n FROM real GROUP BY k),
closing AS (
  SELECT sl.day, arg_max(COALESCE(ps.n, 0), sl.k) AS available_end
  FROM slots sl LEFT JOIN per_slot ps ON ps.k = sl.k GROUP BY sl.day
),
daily AS (
  SELECT c.day,
    (SELECT COUNT(DISTINCT id) FROM sold_ev e WHERE e.day = c.day) AS sold,
    (SELECT COUNT(DISTINCT id) FROM relists r WHERE r.relisted_on = c.day) AS relisted,
    (SELECT COUNT(DISTINCT id) FROM new_ev n WHERE n.day = c.day) AS new_listings,
    CAST(c.available_end AS BIGINT) AS available_end
  FROM closing c
)"""


def _version_counts_sql(stage_prefix: str) -> str:
    """Row counts of the three tables after every accepted slot, as running sums of changes."""
    return _replay_sql(stage_prefix) + """,
first_seen AS (SELECT id, MIN(k) AS fk FROM real GROUP BY id),
new_listing AS (
  SELECT fk AS k, COUNT(*) AS d FROM first_seen
  WHERE id NOT IN (SELECT id FROM listing_state) GROUP BY fk
),
new_status AS (
  SELECT fk AS k, COUNT(*) AS d FROM first_seen
  WHERE id NOT IN (SELECT id FROM sale_state) GROUP BY fk
),
plans_at AS (
  SELECT st.id, sl.k, COUNT(*) AS n
  FROM (SELECT DISTINCT snapshot_id, id, pc_type FROM staged) st JOIN slots sl ON sl.snapshot_id = st.snapshot_id
  GROUP BY st.id, sl.k
),
init_plans AS (SELECT id, COUNT(*) AS n FROM (SELECT DISTINCT id, pc_type FROM plan_state) GROUP BY id),
plan_steps AS (
  SELECT p.k, p.n - COALESCE(LAG(p.n) OVER (PARTITION BY p.id ORDER BY p.k), ip.n, 0) AS d
  FROM plans_at p LEFT JOIN init_plans ip ON ip.id = p.id
),
plan_delta AS (SELECT k, SUM(d) AS d FROM plan_steps GROUP BY k),
counts AS (
  SELECT sl.k, sl.snapshot_id,
    (SELECT COUNT(DISTINCT id) FROM listing_state)
      + COALESCE(SUM(nl.d) OVER (ORDER BY sl.k ROWS UNBOUNDED PRECEDING), 0) AS listing_rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT id, pc_type FROM plan_state))
      + COALESCE(SUM(pd.d) OVER (ORDER BY sl.k ROWS UNBOUNDED PRECEDING), 0) AS plan_rows,
    (SELECT COUNT(*) FROM sale_state)
      + COALESCE(SUM(ns.d) OVER (ORDER BY sl.k ROWS UNBOUNDED PRECEDING), 0) AS status_rows
  FROM slots sl
  LEFT JOIN new_listing nl ON nl.k = sl.k
  LEFT JOIN new_status ns ON ns.k = sl.k
  LEFT JOIN plan_delta pd ON pd.k = sl.k
)"""


def sales_ledger_sql(stage_prefix: str) -> str:
    return _replay_sql(stage_prefix) + """,
runs AS (SELECT *, SUM(is_start::INT) OVER (PARTITION BY id ORDER BY k) AS run FROM flags),
bounds AS (SELECT id, run, MIN(k) AS k0, MAX(k) AS k1, MAX(snapshot_id) AS last_slot FROM runs GROUP BY id, run),
crawl_price AS (SELECT snapshot_id, id, MAX(name) AS name, MAX(price) AS price FROM staged GROUP BY ALL),
periods AS (
  SELECT b.id, b.run, CASE WHEN a.k = 0 THEN a.init_crawled_at ELSE a.day END AS listed_on,
    z.next_day IS NOT NULL AS is_sold, z.next_day AS sold_on, b.last_slot
  FROM bounds b JOIN runs a ON a.id = b.id AND a.k = b.k0 JOIN runs z ON z.id = b.id AND z.k = b.k1
  UNION ALL SELECT id, 0, crawled_at, is_sold, sold_at, NULL FROM sale_state WHERE is_sold
)
SELECT p.id, CAST(ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY p.run) AS INTEGER) AS period, listed_on, is_sold, sold_on,
  CASE WHEN last_slot IS NULL THEN n.init_name ELSE c.name END AS name,
  CASE WHEN last_slot IS NULL THEN (SELECT MAX(price) FROM plan_state s WHERE s.id = p.id) ELSE c.price END AS price
FROM periods p LEFT JOIN names0 n ON n.id = p.id LEFT JOIN crawl_price c ON c.id = p.id AND c.snapshot_id = p.last_slot"""


def replay_status_sql(stage_prefix: str) -> str:
    return _replay_sql(stage_prefix) + "\nSELECT id, crawled_at, is_sold, sold_at FROM status"


def relist_events_sql(stage_prefix: str) -> str:
    return _replay_sql(stage_prefix) + "\nSELECT id, snapshot_id, relisted_on, prev_sold_on, same_name FROM relists"


def daily_history_sql(stage_prefix: str) -> str:
    return _replay_sql(stage_prefix) + "\nSELECT day, sold, relisted, new_listings, available_end FROM daily"


def weekly_history_sql(stage_prefix: str) -> str:
    return _replay_sql(stage_prefix) + """
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start,
  lpad(CAST((dayofyear(date_trunc('week', day)) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS week_num,
  CAST(SUM(sold) AS BIGINT) AS sold, CAST(SUM(relisted) AS BIGINT) AS relisted,
  CAST(SUM(new_listings) AS BIGINT) AS new_listings, COUNT(*) AS days
FROM daily GROUP BY 1, 2"""


def version_counts_sql(stage_prefix: str) -> str:
    return _version_counts_sql(stage_prefix) + """
SELECT snapshot_id, CAST(listing_rows AS BIGINT) AS listing_rows, CAST(plan_rows AS BIGINT) AS plan_rows,
  CAST(status_rows AS BIGINT) AS status_rows FROM counts"""
