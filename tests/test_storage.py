"""Archive, staging and versioned state: rewrites replace, interrupted publishes stay invisible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotledger import schemas
from lotledger.operators import clean, sizing, stage
from lotledger.plans import history, snapshots
from lotledger.sources import sinks, state_store, tables
from lotledger.sources.state_history import StateHistory
from lotledger.sources.state_store import StateStore
from lotledger.sources.tables import State
from tests.conftest import data_dir
from tests.stepwise import fold


def test_archive_rerun_replaces_only_its_hour(spark, work_dir):
    base = data_dir("odd")
    cleaned = clean.clean_snapshots(tables.read_crawled_cars(spark, base))
    sinks.archive_snapshots_csv(cleaned, f"{work_dir}/a")
    first = sinks.read_archive(spark, f"{work_dir}/a")
    total = first.count()
    hour = first.agg(F.min("run_hour")).first()[0]
    in_hour = first.filter(F.col("run_hour") == hour).count()
    one = cleaned.filter(F.col("snapshot_id") == int(hour)).limit(3)
    sinks.archive_snapshots_csv(one, f"{work_dir}/a")
    after = sinks.read_archive(spark, f"{work_dir}/a")
    assert after.filter(F.col("run_hour") == hour).count() == 3
    assert after.filter(F.col("run_hour") != hour).count() == total - in_hour
    # Exact values survive the round trip, trailing spaces and empty offers included.
    want = sorted(tuple(r) for r in cleaned.filter(F.col("snapshot_id") != int(hour)).drop("snapshot_id").collect())
    got = sorted(tuple(r) for r in after.filter(F.col("run_hour") != hour).drop("run_hour").collect())
    assert got == want


def test_archive_compares_a_large_table_in_more_tasks(spark, work_dir, monkeypatch):
    """A thousand cars made up for this test, each crawled twice alike: more rows than the session's eight tasks may hold."""
    car = ("한별 바람", 900, "할부 월 20만원", "2020-01", 5, "디젤", "하늬", "u", dt.date(2026, 9, 1), None)
    rows = [(2026090106, None, i, *car) for i in range(1000)]
    spark.createDataFrame(rows * 2, schemas.CRAWLED_CARS).write.parquet(f"{work_dir}/crawled_cars.parquet")
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    archived, write = [], sinks.archive_snapshots_csv
    monkeypatch.setattr(sinks, "archive_snapshots_csv", lambda cleaned, *rest: (archived.append(cleaned), write(cleaned, *rest)))
    assert sorted(r.id for r in snapshots.snapshot_archive_csv(spark, work_dir, work_dir).collect()) == list(range(1000))
    in_task = archived[0].groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in in_task.collect()) <= 50


def test_staging_rewrite_replaces_the_slot(spark, work_dir):
    staged = stage.stage_snapshots(tables.read_crawled_cars(spark, data_dir("sf0.001"))).staged
    report = sinks.staging_bulk_load(staged, f"{work_dir}/s")
    assert report.rows == staged.count()
    slot = staged.agg(F.min("snapshot_id")).first()[0]
    in_slot = staged.filter(F.col("snapshot_id") == slot).count()
    sinks.staging_bulk_load(staged.filter(F.col("snapshot_id") == slot).limit(1), f"{work_dir}/s")
    back = sinks.read_staging(spark, f"{work_dir}/s")
    assert back.filter(F.col("snapshot_id") == slot).count() == 1
    assert back.count() == report.rows - in_slot + 1


def test_rerun_clears_a_slot_that_is_now_rejected(spark, work_dir):
    """Crawled rows made up for this test: the second run finds one car at two prices, and names like the null mark."""
    row = (2026090106, None, 1, "\\N", 100, "할부 월 9만원", "2020-01", 5, "gas", "north", "u1", dt.date(2026, 9, 1), None)
    first = spark.createDataFrame([row], schemas.CRAWLED_CARS)
    again = spark.createDataFrame([row, (*row[:4], 200, *row[5:])], schemas.CRAWLED_CARS)
    one = snapshots.load_snapshots(spark, first, work_dir)
    assert one.staged.count() == 1
    assert sinks.read_archive(spark, one.archive_dir).first()["name"] == "\\N"
    assert snapshots.load_snapshots(spark, again, work_dir).staged.count() == 0


def test_interrupted_publish_leaves_previous_version(spark, work_dir):
    state = tables.read_state(spark, data_dir("sf0.001"))
    store = StateStore(spark, f"{work_dir}/state")
    v1 = store.publish(state, 1, 1)
    assert v1.status_rows == state.status.count()
    # A publish of version 2 that stops after its first table: no marker, so readers keep version 1.
    (
        state.listings.limit(1).withColumn("version", F.lit(2).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("version").parquet(f"{work_dir}/state/listings")
    )
    assert store.latest().version == 1
    assert store.read().listings.count() == state.listings.count()
    store.publish(state, 2, 2)
    assert store.latest().version == 2
    assert store.read().listings.count() == state.listings.count()
    assert store.publish(state.persist(), 2, 2).listing_rows == state.listings.count()
    assert [p.version for p in store.published()] == [1, 2]


def test_a_version_stores_only_what_changed(spark, work_dir, monkeypatch):
    """Ten cars sold, five renamed, one plan dropped and one car added, several times over, on the stored tables."""
    monkeypatch.setattr(state_store, "MOST_LAYERS", 4)
    state = tables.read_state(spark, data_dir("sf0.001"))
    store = StateStore(spark, f"{work_dir}/state")
    store.publish(state, 1, 1)
    ids = [r.id for r in state.status.orderBy("id").collect()]
    for version in range(2, 7):
        before = store.read(version - 1)
        some = ids[version * 2 : version * 2 + 10]
        new = State(
            before.listings.withColumn("name", F.when(F.col("id").isin(some[:5]), f"name {version}").otherwise(F.col("name")))
            .unionByName(before.listings.limit(1).withColumn("id", F.lit(-version).cast("long"))),
            before.plans.filter(F.col("id") != ids[-version]),
            before.status.withColumn("crawled_at", F.when(F.col("id").isin(some), dt.date(2027, 1, version)).otherwise(F.col("crawled_at"))))
        want = [sorted(t.collect()) for t in (new.listings, new.plans, new.status)]
        store.publish(new, version, version, version - 1)
        written = [spark.read.parquet(f"{work_dir}/state/{t}/version={version}").count() for t in ("listings", "plans", "status")]
        if version < 5:
            assert written == [6, len(before.plans.filter(F.col("id") == ids[-version]).collect()), 10]
        else:  # after four layers a version is whole again
            assert (written[2] == len(ids)) == (version == 5)
        got = store.read(version)
        assert [sorted(t.collect()) for t in (got.listings, got.plans, got.status)] == want
        found = store.latest()
        assert [found.listing_rows, found.plan_rows, found.status_rows] == [len(w) for w in want]


def test_history_reads_any_version(spark, work_dir):
    base = data_dir("sf0.001")
    crawled = tables.read_crawled_cars(spark, base)
    state = tables.read_state(spark, base)
    hist = history.publish_versions(spark, crawled, state, f"{work_dir}/h")
    staged = [r.asDict() for r in stage.stage_snapshots(crawled).staged.collect()]
    slots = sorted({r["snapshot_id"] for r in staged})
    middle = slots[len(slots) // 2]
    upto = [r for r in staged if r["snapshot_id"] <= middle]
    listings, plans, status, _, _, _ = fold(upto, [r.asDict() for r in state.listings.collect()],
                                            [r.asDict() for r in state.plans.collect()],
                                            [r.asDict() for r in state.status.collect()])
    v = StateHistory(spark, f"{work_dir}/h").read(middle)
    assert {r["id"]: (r["crawled_at"], r["is_sold"], r["sold_at"]) for r in v.status.collect()} == status
    assert {r["id"]: r.asDict() for r in v.listings.collect()} == listings
    assert {(r["id"], r["pc_type"]): r.asDict() for r in v.plans.collect()} == plans
    assert hist.read().status.count() == len(fold(staged, [r.asDict() for r in state.listings.collect()], [],
                                                  [r.asDict() for r in state.status.collect()])[2])
