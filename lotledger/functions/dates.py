"""Date expressions: a crawl slot's Seoul date, Monday week starts, week numbers.

A crawl slot id is the Seoul wall-clock hour ``yyyyMMddHH``; its first eight
digits are the Seoul calendar date every merge and report uses, independent
of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def slot_date(snapshot_id: Column) -> Column:
    return F.to_date(F.substring(snapshot_id.cast("string"), 1, 8), "yyyyMMdd")


def slot_date_py(snapshot_id: int) -> dt.date:
    text = str(snapshot_id)
    return dt.date(int(text[0:4]), int(text[4:6]), int(text[6:8]))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_num(day: Column) -> Column:
    """Seven-day blocks counted from 1 January, as two-digit text ('13' for 2025-03-31)."""
    n = F.floor((F.dayofyear(day) - 1) / 7) + 1
    return F.lpad(n.cast("string"), 2, "0")


def as_date_literal(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")
