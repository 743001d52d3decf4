"""Crawls written to JSON and CSV files come back exactly, or fail. Rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lotledger import schemas
from lotledger.sources.crawl_files import COLUMNS, RECORD, read_crawl_files, write_crawl_files

TEXTS = ["", None, " lead", "trail \t", "　x ", 'q"uo"te', '"', '""', ",", "back\\slash\\", '\\"', "line\nbreak", "a\rb", "crlf\r\nx",
         "\\N", "null", "NaN", "#c", "'", "\n", "﻿b", "한별 é", "\x01", " "]
SLOT = 2026090106


def records(texts: list[str | None]) -> list[tuple]:
    return [(i, text, i, "할부 월 20만원", text, None if i % 3 else i, "LPG", text, f"u{i}", dt.date(2026, 9, 1)) for i, text in enumerate(texts)]


def as_crawled(spark, rows: list[tuple]):
    return spark.createDataFrame([(SLOT + i % 2, *row) for i, row in enumerate(rows)], "snapshot_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RECORD))


def test_text_comes_back_exactly(spark, work_dir):
    rows = records([*TEXTS, TEXTS[5]])
    write_crawl_files(as_crawled(spark, rows + rows[:2]), f"{work_dir}/crawls")
    got = read_crawl_files(spark, f"{work_dir}/crawls")
    assert got.columns == COLUMNS
    for kind in ("json", "csv"):
        back = [(r.snapshot_id, *r[2:]) for r in got.filter(f"format = '{kind}'").collect()]
        want = [(SLOT + i % 2, *row) for i, row in enumerate(rows + rows[:2])]
        assert sorted(back, key=repr) == sorted(want, key=repr)


def write(root: str, kind: str, slot: int, content: str) -> None:
    folder = f"{root}/format={kind}/snapshot_id={slot}"
    os.makedirs(folder)
    with open(f"{folder}/part-0.{kind}", "w", encoding="utf-8", newline="") as f:
        f.write(content)


GOOD = '{"id": 1, "name": "a", "price": 2, "km": 3, "crawled_at": "2026-09-01"}\n'


def test_columns_in_any_order(spark, work_dir):
    names = schemas.LISTING_COLUMNS
    values = dict(zip(names, ["7", "한별 하늘", "900", "렌트 월 9만원", "2020-01", "5", "디젤", "새봄", "u", "2026-09-01"], strict=True))
    write(work_dir, "json", SLOT, GOOD)
    for i, order in enumerate([names, names[::-1], [*names[3:], "other", *names[:3]]]):
        write(work_dir, "csv", SLOT + i, ",".join(order) + "\n" + ",".join(values.get(name, "more") for name in order) + "\n")
    got = read_crawl_files(spark, work_dir).filter("format = 'csv'").drop("snapshot_id").distinct().collect()
    assert [tuple(r) for r in got] == [("csv", 7, "한별 하늘", 900, "렌트 월 9만원", "2020-01", 5, "디젤", "새봄", "u", dt.date(2026, 9, 1))]


@pytest.mark.parametrize("bad", ["id", "price", "km", "crawled_at"])
@pytest.mark.parametrize("kind", ["json", "csv"])
def test_a_value_that_does_not_fit_fails(spark, work_dir, kind, bad):
    names = schemas.LISTING_COLUMNS
    values = {"id": "1", "price": "2", "km": "3", "crawled_at": "2026-09-01"} | {bad: "12.5x"}
    write(work_dir, "csv", SLOT, ",".join(names) + "\n" + (",".join(values.get(n, "t") for n in names) + "\n" if kind == "csv" else ""))
    write(work_dir, "json", SLOT, GOOD.replace("}", f', "{bad}": "12.5x"}}') if kind == "json" else GOOD)
    with pytest.raises(Exception, match="MALFORMED|CANNOT_PARSE|FAILFAST|FAILED_READ"):
        read_crawl_files(spark, work_dir).collect()
