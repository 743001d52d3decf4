"""Extraction from stored result pages, on hand-built pages and on the stored ones."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow as pa
import pytest

from lotledger import schemas
from lotledger.functions import html_cards
from lotledger.operators import extract
from lotledger.plans import pages as page_jobs
from lotledger.sources import tables
from tests.conftest import data_dir

# Pages, cards, names and photo URLs below are made up for the test.
PHOTO_7 = "https://img.example.com/carpicture/a/b/pic_{id}_1.jpg"
PHOTO_10 = "https://img.example.com/a/b/c/d/{id}_x/e/f.jpg"


def card(id_text, name=" 현대 그랜저 IG 2.4 프리미엄 스페셜 ", price="2,150만원 할인",
         offers=(" 할부 월 45만원", " 렌트 월 60만원"), date="21년 3월식(22년형)", km="45,210km",
         fuel="가솔린", area="강남", photo=PHOTO_7, with_photo=True):
    img = f'<img alt="챠량이미지" src="{photo.format(id=id_text)}">' if with_photo else ""
    lis = "".join(f'<li><span class="el-link--inner">{o}</span></li>' for o in offers)
    price_html = "" if price is None else f'<p class="carExp">{price}</p>'
    return (
        f'<div class="carListBox">{img}<img alt="인증" src="https://img.example.com/icon/cert_1.png">'
        f'<div class="detailInfo srchTimedeal"><div class="carName">{name}</div>{price_html}'
        f'<ul class="carPayMeth">{lis}</ul>'
        f'<p class="detailCarCon"><span>{date}</span><span>{km}</span><span>{fuel}</span><span>{area}</span></p>'
        f"</div></div>"
    )


def page(cards, last=True, advertised="1"):
    pager = '<img alt="이전">' + ("" if last else '<img alt="다음">')
    return (
        f'<html><body><h2 class="subTitle mt64 ft22">검색결과 <span class="textRed">{advertised}</span>대</h2>'
        f'<div class="resultCnt">{"".join(cards)}</div>'
        f'<div class="paging">{pager}<ul><li>1</li></ul></div></body></html>'
    )


def pages_df(spark, rows):
    data = [(s, a, sec, p, dt.datetime(2026, 11, 1, 0, 0, i), h) for i, (s, a, sec, p, h) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RESULT_PAGES)


def test_one_card_page(spark):
    x = extract.extraction(pages_df(spark, [(2026110100, 1, 0, 1, page([card("101")]))]))
    n = x["normalized"].collect()
    assert len(n) == 1
    r = n[0]
    assert (r["id"], r["name"], r["price"], r["model_year"], r["km"], r["fuel"], r["area"]) == (
        101, "현대 그랜저 IG 2.4 프리미엄 스페셜", 2150, "2021-03", 45210, "가솔린", "강남")
    assert r["pc_type"] == "할부 월 45만원 | 렌트 월 60만원"
    assert r["crawled_at"] == dt.date(2026, 11, 1)
    audit = x["audit"].collect()[0]
    assert (audit["complete"], audit["advertised"], audit["extracted"], audit["mismatch"]) == (True, 1, 1, False)


def test_ten_part_photo_url_keeps_leading_zeros(spark):
    x = extract.extraction(pages_df(spark, [(2026110100, 1, 0, 1, page([card("0102", photo=PHOTO_10)]))]))
    r = x["normalized"].collect()[0]
    assert r["id"] == 102 and r["url"].endswith("EC0102")


def test_missing_photo_shifts_ids_and_is_reported(spark):
    cards = [card("1"), card("2", with_photo=False), card("3")]
    x = extract.extraction(pages_df(spark, [(2026110100, 1, 0, 1, page(cards, advertised="3"))]))
    pairs = sorted((r["pos"], r["id_text"]) for r in x["pairs"].collect())
    assert pairs == [(1, "1"), (2, "3")]
    mm = x["mismatch"].collect()
    assert [(r["cards"], r["images"]) for r in mm] == [(3, 2)]
    assert x["audit"].collect()[0]["mismatch"] is True


def test_malformed_card_rejects_its_attempt(spark):
    bad = [card("1"), card("2", price="가격상담"), card("3", date="상담")]
    x = extract.extraction(pages_df(spark, [(2026110100, 1, 0, 1, page(bad, advertised="3"))]))
    assert sorted((r["pos"], r["reason"]) for r in x["rejects"].collect()) == [(2, "price"), (3, "model_year")]
    chosen = x["chosen"].collect()[0]
    assert chosen["usable"] is False and chosen["attempt"] is None


def test_incomplete_attempt_and_retry(spark):
    rows = [
        (2026110100, 1, 0, 1, page([card("1")], last=False)),
        (2026110100, 2, 0, 1, page([card("1")], last=False)),
        (2026110100, 2, 0, 2, page([card("2")], last=True, advertised="2")),
    ]
    x = extract.extraction(pages_df(spark, rows))
    audit = {r["attempt"]: r for r in x["audit"].collect()}
    assert audit[1]["complete"] is False and audit[1]["advertised"] is None
    assert audit[2]["complete"] is True and audit[2]["pages"] == 2 and audit[2]["extracted"] == 2
    assert [tuple(r) for r in x["chosen"].collect()] == [(2026110100, 2, True, 2)]
    assert sorted(r["id"] for r in x["clean"].collect()) == [1, 2]


def test_page_stored_twice_counts_once(spark):
    p = page([card("1"), card("2")], advertised="2")
    x = extract.extraction(pages_df(spark, [(2026110100, 1, 0, 1, p), (2026110100, 1, 0, 1, p)]))
    assert x["cards"].count() == 2
    assert x["audit"].collect()[0]["pages"] == 1


def test_entities_decoded_and_text_kept_whole(spark):
    html = page([card("7", name=" Kia &amp; Co  K5 ", offers=(" 리스 월1,050만원",))])
    r = extract.extraction(pages_df(spark, [(2026110100, 1, 0, 1, html)]))
    cards = r["cards"].collect()[0]
    assert cards["name_text"] == " Kia & Co  K5 "
    n = r["normalized"].collect()[0]
    assert n["name"] == "Kia & Co  K5" and n["pc_type"] == "리스 월1,050만원"


def test_pages_without_results_give_no_rows(spark):
    x = extract.extraction(pages_df(spark, [(2026110100, 1, 0, 1, "<html><body>maintenance</body></html>")]))
    assert x["cards"].count() == 0 and x["mismatch"].count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_pages_match_a_regex_reading(spark, folder):
    """Card and photo counts and ids per page agree with a plain regex reading of the HTML."""
    base = data_dir(folder)
    stored = tables.read_result_pages(spark, base).collect()
    latest = {}
    for r in stored:
        key = (r["snapshot_id"], r["attempt"], r["section"], r["page_no"])
        if key not in latest or r["fetched_ts"] >= latest[key]["fetched_ts"]:
            latest[key] = r
    expected = {}
    for key, r in latest.items():
        body = r["html"].split('<div class="paging"')[0]
        n_cards = len(re.findall(r'<div class="detailInfo srchTimedeal">', body))
        srcs = re.findall(r'<img alt="챠량이미지" src="([^"]+)"', body)
        expected[key] = (n_cards, [html_cards.photo_id_text(s) for s in srcs])
    x = extract.extraction(tables.read_result_pages(spark, base))
    got = {}
    for r in x["pages"].collect():
        got[(r["snapshot_id"], r["attempt"], r["section"], r["page_no"])] = (len(r["cards"]), list(r["photo_ids"]))
    assert got == expected


def test_ingest_writes_clean_rows_once_per_card(spark, work_dir):
    base = data_dir("sf0.001")
    res = page_jobs.ingest_pages(spark, tables.read_result_pages(spark, base), work_dir)
    rows = res.clean.collect()
    keys = [tuple(r) for r in rows]
    assert len(keys) == len(set(keys))
    usable = {r["snapshot_id"]: r["attempt"] for r in res.chosen.collect() if r["usable"]}
    assert {r["snapshot_id"] for r in rows} == set(usable)
    assert all(r["attempt"] == usable[r["snapshot_id"]] for r in rows)
    again = page_jobs.ingest_pages(spark, tables.read_result_pages(spark, base), work_dir)
    assert sorted(tuple(r) for r in again.clean.collect()) == sorted(keys)


def test_pager_and_total_rules():
    page = ('<h2 class="subTitle">Other</h2><h2 class="subTitle"><span class="textRed">1,204</span></h2>'
            '<div class="paging"><img alt="이전"><img src="next.png"></div>')
    parsed = html_cards.parse_page(page)
    assert parsed["pager_alt"] is None and parsed["advertised_text"] == "1,204"


PAGE_ROW = "snapshot_id long, attempt int, section int, page_no int, fetched_ts timestamp, html string"


def test_a_missing_photo_leaves_the_other_ids(spark):
    """Taking one card's photo out of a page changes that card's id only; pairing by position shifts all ids after it."""
    ids = ["01", "02", "03", "04"]
    pages = []
    for gone in [None, *ids]:
        body = "".join(card(i, with_photo=i != gone, photo=PHOTO_10 if i == "03" else PHOTO_7) for i in ids)
        stray = f'<img alt="챠량이미지" src="{PHOTO_7.format(id="99")}">'
        pages.append((int(gone or 0), 1, 1, 1, dt.datetime(2026, 11, 1), f'{stray}<div class="resultCnt">{body}{stray}</div>'))
    rows = extract.extraction(spark.createDataFrame(pages + pages[:1], PAGE_ROW))["realigned"].orderBy("snapshot_id", "pos").collect()
    for gone in range(5):
        own = [r for r in rows if r.snapshot_id == gone]
        assert [r.id_text for r in own] == [None if int(i) == gone else i for i in ids]
        left = [i for i in ids if int(i) != gone] + ["99"]
        assert [r.paired_id for r in own] == left[:4]
        assert [r.shifted for r in own] == [r.id_text != r.paired_id for r in own]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_own_photos_of_stored_pages(spark, folder):
    """Between two cards of a stored page stands the photo of the second, by plain text search."""
    pages = tables.read_result_pages(spark, data_dir(folder))
    expected = {}
    for r in pages.join(extract.pages_once(pages).select(*extract.PAGE_KEY, "fetched_ts", "page_hash"), [*extract.PAGE_KEY, "fetched_ts"]).filter(
            "xxhash64(html) = page_hash").collect():
        parts = r.html.partition('class="resultCnt"')[2].split('<div class="detailInfo srchTimedeal">')[:-1]
        photos = [re.findall(r'<img alt="챠량이미지" src="(https://[^"]*)"', part) for part in parts]
        expected[r.snapshot_id, r.attempt, r.section, r.page_no] = [html_cards.photo_id_text(p[-1]) if p else None for p in photos]
    got: dict[tuple, list] = {}
    for r in page_jobs.realigned_card_ids(spark, data_dir(folder)).orderBy("pos").collect():
        got.setdefault(tuple(r)[:4], []).append(r.id_text)
    assert got == {k: v for k, v in expected.items() if v}


def test_markup_that_is_not_closed():
    """Made-up markup with nested cards, comments, character references and elements left open."""
    page = ("<DIV class='x resultCnt'><!-- <div class='detailInfo srchTimedeal'> --><div class='detailInfo srchTimedeal'>"
            "<div class=carName>A &amp; B <b>x</b><br/>c</div><p class='detailCarCon'><span>1<span>2</span></span><i><span>no</span></i></p>"
            "<div class='carName'>two</div><ul class='carPayMeth'><li><span class='el-link--inner'>o1<li><span class='el-link--inner'>o2</ul>"
            "<div class='detailInfo srchTimedeal'><p class=carExp>5 < 6</p></div></div></div><p class='carExp'>out</p>")
    outer, inner = html_cards.parse_page(page)["cards"]
    assert outer == {"name_text": "A & B xc", "price_text": "5 < 6", "offers": ["o1o2", "o2"], "details": ["12"]}
    assert inner == {"name_text": None, "price_text": "5 < 6", "offers": [], "details": None}
    assert html_cards.parse_page(None)["cards"] == []


def test_pages_are_parsed_a_few_at_a_time():
    """Made-up pages in one large batch: cards of all pages at once would fill the worker's memory."""
    pages = pa.RecordBatch.from_pydict({"page_no": list(range(100)), "html": [f"<img alt='{i}'><div class='resultCnt'></div>" if i % 7 else None for i in range(100)]})
    schema = pa.schema([("page_no", pa.int64()), ("has_result", pa.bool_()), ("photo_ids", pa.list_(pa.string()))])
    parsed = list(html_cards.parse_page_batches([pages], schema))
    assert max(b.num_rows for b in parsed) <= html_cards.PAGES_AT_ONCE < 100
    assert pa.Table.from_batches(parsed).to_pylist() == [{"page_no": i, "has_result": i % 7 > 0, "photo_ids": []} for i in range(100)]
