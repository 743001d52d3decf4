"""Streams converge to the batch results whatever the landing order, repeats and stops."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq

from lotledger.plans import history
from lotledger.plans import pages as page_jobs
from lotledger.sources import tables
from lotledger.streaming.live_stock import LiveStock, live_stock_state
from lotledger.streaming.page_stream import PageStream
from lotledger.streaming.snapshot_stream import SnapshotStream
from tests.conftest import data_dir


def _land(folder, groups, start=0):
    """Writes each group of rows as its own file, in order, with increasing file times."""
    os.makedirs(folder, exist_ok=True)
    now = time.time()
    for i, g in enumerate(groups, start=start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(g, path)
        os.utime(path, (now + i, now + i))


def _status(df):
    return {r["id"]: (r["crawled_at"], r["is_sold"], r["sold_at"]) for r in df.collect()}


def test_snapshot_stream_equals_replay_with_late_and_repeated_landings(spark, work_dir):
    base = data_dir("sf0.001")
    t = pq.read_table(tables.table_path(base, "crawled_cars")).sort_by("landed_at")
    slots = sorted(set(t.column("snapshot_id").to_pylist()))
    late = slots[len(slots) // 3]
    # Land the slots in order except one, which lands last; the first slot lands twice.
    order = [s for s in slots if s != late] + [late, slots[0]]
    groups = []
    for s in order:
        mask = [x == s for x in t.column("snapshot_id").to_pylist()]
        groups.append(t.filter(mask))
    size = len(groups) // 5 + 1
    files = [pa.concat_tables(groups[i:i + size]) for i in range(0, len(groups), size)]
    landing = f"{work_dir}/landing"
    # First run sees half of the files, then stops; the second run resumes from the checkpoint.
    half = len(files) // 2
    _land(landing, files[:half])
    SnapshotStream(spark, tables.read_state(spark, base), f"{work_dir}/stream").start(
        landing, max_files_per_trigger=1).awaitTermination()
    _land(landing, files[half:], start=half)
    resumed = SnapshotStream(spark, tables.read_state(spark, base), f"{work_dir}/stream")
    resumed.start(landing, max_files_per_trigger=1).awaitTermination()
    want = _status(history.replay_snapshot_history(spark, base, f"{work_dir}/batch"))
    assert _status(resumed.current_status()) == want


def test_page_stream_equals_batch_ingest(spark, work_dir):
    base = data_dir("sf0.001")
    t = pq.read_table(tables.table_path(base, "result_pages")).sort_by("fetched_ts")
    n = t.num_rows
    files = [t.slice(i, 7) for i in range(0, n, 7)]
    landing = f"{work_dir}/pages"
    half = len(files) // 2
    _land(landing, files[:half])
    PageStream(spark, f"{work_dir}/ps").start(landing, max_files_per_trigger=2).awaitTermination()
    _land(landing, files[half:], start=half)
    job = PageStream(spark, f"{work_dir}/ps")
    job.start(landing, max_files_per_trigger=2).awaitTermination()
    want = page_jobs.ingest_pages(spark, tables.read_result_pages(spark, base), f"{work_dir}/batch").clean
    assert sorted(tuple(r) for r in job.clean_rows().collect()) == sorted(tuple(r) for r in want.collect())


def test_page_stream_follows_late_and_refetched_pages(spark, work_dir):
    """Two crawls posing as sections of one slot land apart; then a page is fetched again, made up to lack its prices."""
    base = data_dir("sf0.001")
    audits = page_jobs.snapshot_completeness(spark, base).filter("complete and rejected = 0").orderBy("snapshot_id").limit(2).collect()
    slots = [(a["snapshot_id"], a["attempt"]) for a in audits]
    rows = [dict(r, snapshot_id=slots[0][0], attempt=slots[0][1], section=slots.index(k) + 1)
            for r in pq.read_table(tables.table_path(base, "result_pages")).to_pylist() if (k := (r["snapshot_id"], r["attempt"])) in slots]
    schema = pq.read_schema(tables.table_path(base, "result_pages"))
    sections = sorted({r["section"] for r in rows})
    late = dict(rows[0], fetched_ts=max(r["fetched_ts"] for r in rows) + dt.timedelta(hours=1),
                html=re.sub(r"[\d,]+만원", "가격상담", rows[0]["html"]))
    files = [pa.Table.from_pylist([r for r in rows if r["section"] == s], schema) for s in sections]
    landing = f"{work_dir}/pages"

    def land_and_read(groups, start):
        _land(landing, groups, start)
        job = PageStream(spark, f"{work_dir}/ps")
        job.start(landing, max_files_per_trigger=1).awaitTermination()
        return sorted(tuple(r) for r in job.clean_rows().collect())

    got = land_and_read(files, 0)
    want = page_jobs.ingest_pages(spark, spark.read.parquet(landing), f"{work_dir}/batch").clean
    assert got and got == sorted(tuple(r) for r in want.collect())
    assert land_and_read([pa.Table.from_pylist([late], schema)], len(files)) == []


def test_live_stock_survives_late_repeated_and_faulty_landings(spark, work_dir):
    """A crawl landing in two parts, one landing last, one landing again, and a stop in between give the batch result."""
    base = data_dir("sf0.001")
    t = pq.read_table(tables.table_path(base, "crawled_cars")).sort_by("landed_at")
    by_slot = {s: t.filter(pa.compute.equal(t["snapshot_id"], s)) for s in sorted(set(t["snapshot_id"].to_pylist()))}
    slots = list(by_slot)
    late, split = slots[len(slots) // 3], slots[len(slots) // 2]
    files = [pa.concat_tables(by_slot[s] for s in slots[i : i + 60] if s not in (late, split)) for i in range(0, len(slots), 60)]
    files[1:1] = [by_slot[split].slice(0, 3), by_slot[slots[0]]]
    files += [by_slot[split].slice(3), by_slot[late]]
    _land(f"{work_dir}/landing", files[:4])
    LiveStock(spark, f"{work_dir}/stock").run(f"{work_dir}/landing", 1)
    _land(f"{work_dir}/landing", files[4:], start=4)
    resumed = LiveStock(spark, f"{work_dir}/stock")
    resumed.run(f"{work_dir}/landing", 1)
    for misses in (4, 1):
        want = live_stock_state(spark, base, misses, f"{work_dir}/whole-{misses}").collect()
        assert sorted(resumed.current(misses).collect()) == sorted(want) and len({r.state for r in want}) > 1
    resumed.process(spark.read.parquet(f"{work_dir}/landing/part-0002.parquet"), 2)  # a batch repeated after a stop
    assert sorted(resumed.current(1).collect()) == sorted(want)
