"""A plain-Python, one-snapshot-at-a-time fold of the merge rules.

It is the independent model the Spark jobs are checked against: it applies
accepted snapshots in slot order exactly as the rules are stated, keeping
all three tables in dictionaries.
"""

from __future__ import annotations

import datetime as dt


def slot_date(snapshot_id: int) -> dt.date:
    t = str(snapshot_id)
    return dt.date(int(t[:4]), int(t[4:6]), int(t[6:8]))


def fold(staged_rows, listing_rows, plan_rows, status_rows, slot_order=None):
    """Returns final tables, relist events, per-day history and per-version row counts."""
    status = {r["id"]: (r["crawled_at"], r["is_sold"], r["sold_at"]) for r in status_rows}
    listings = {r["id"]: dict(r) for r in listing_rows}
    plans = {(r["id"], r["pc_type"]): dict(r) for r in plan_rows}
    by_slot = {}
    for r in staged_rows:
        by_slot.setdefault(r["snapshot_id"], []).append(r)
    relists, daily, versions = [], {}, []
    for s in sorted(by_slot, key=slot_order):
        rows = by_slot[s]
        d = slot_date(s)
        ids = {r["id"] for r in rows}
        day = daily.setdefault(d, {"sold": set(), "relisted": set(), "new": set(), "avail": 0})
        for i in ids:
            if i not in status:
                status[i] = (d, False, None)
                day["new"].add(i)
        for i, (c, sold, sold_at) in list(status.items()):
            if sold is False and i not in ids:
                status[i] = (c, True, d)
                day["sold"].add(i)
            elif sold is True and i in ids:
                name = next(r["name"] for r in rows if r["id"] == i)
                before = listings.get(i, {}).get("name")
                relists.append((i, s, d, sold_at, before == name))
                status[i] = (d, False, None)
                day["relisted"].add(i)
        for r in rows:
            listings[r["id"]] = {k: r[k] for k in ("id", "name", "model_year", "km", "fuel", "area", "url")}
        plans = {k: v for k, v in plans.items() if k[0] not in ids}
        for r in rows:
            plans[(r["id"], r["pc_type"])] = {k: r[k] for k in ("id", "pc_type", "monthly_cost", "price")}
        day["avail"] = sum(1 for v in status.values() if v[1] is False)
        versions.append((s, len(listings), len(plans), len(status)))
    history = sorted(
        (d, len(v["sold"]), len(v["relisted"]), len(v["new"]), v["avail"]) for d, v in daily.items()
    )
    return listings, plans, status, relists, history, versions
