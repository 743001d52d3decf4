"""Snapshot records read the same from Parquet, JSON lines and CSV."""

from __future__ import annotations

import pytest

from lotledger.sources import tables
from tests.conftest import data_dir

MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_snapshot_scan_round_trip(spark, work_dir, fmt):
    rows = tables.snapshot_scan(spark, tables.table_path(data_dir("odd"), "crawled_cars"))
    out = f"{work_dir}/{fmt}"
    writer = rows.write.mode("overwrite").option("timestampFormat", MICROS)
    if fmt == "json":
        writer.json(out)
    else:
        (writer.option("header", True).option("nullValue", "\\N")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = tables.snapshot_scan(spark, out, fmt, timestamp_format=MICROS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_unknown_format_is_refused(spark):
    with pytest.raises(ValueError):
        tables.snapshot_scan(spark, "/nowhere", "xml")
