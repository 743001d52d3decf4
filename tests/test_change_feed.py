"""Applying the change feed to the starting tables, row by row, gives the replayed state."""

from __future__ import annotations

import pytest

from lotledger.operators.versions import KEYS
from lotledger.plans import history
from lotledger.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_leads_to_the_final_state(spark, work_dir, folder):
    crawled, initial = tables.read_crawled_cars(spark, data_dir(folder)), tables.read_state(spark, data_dir(folder))
    final = history.replay_crawls(crawled, initial).replay.state
    history.write_change_feed(crawled, initial, f"{work_dir}/feed")
    feed = history.read_change_feed(spark, f"{work_dir}/feed").orderBy("snapshot_id").collect()
    assert len({(r.snapshot_id, r.table_name, r.id, r.pc_type) for r in feed}) == len(feed) > 100
    assert {r.op for r in feed} == {"insert", "update", "delete"} and all(r.table_name == "plans" for r in feed if r.op == "delete")
    for name, key in KEYS.items():
        before, after = getattr(initial, name), getattr(final, name)
        values = [c for c in before.columns if c not in key]
        rows = {tuple(r[k] for k in key): tuple(r[v] for v in values) for r in before.collect()}
        for r in (r for r in feed if r.table_name == name):
            at, value = tuple(r[k] for k in key), tuple(r[v] for v in values)
            assert (r.op == "insert") == (at not in rows) and rows.get(at) != value
            if r.op == "delete":
                assert set(value) == {None}
                del rows[at]
            else:
                rows[at] = value
        assert rows == {tuple(r[k] for k in key): tuple(r[v] for v in values) for r in after.collect()}
    history.write_change_feed(crawled, initial, f"{work_dir}/feed")
    assert history.read_change_feed(spark, f"{work_dir}/feed").count() == len(feed)
