"""Column expressions for names, offers, prices, dates and week numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotledger.functions import dates, text


def _eval(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_brand_and_model_split_on_every_unicode_space(spark):
    names = [  # made-up listing names for the test
        "현대 그랜저 IG 2.4 프리미엄 스페셜",
        "기아",
        "",
        "현대\u00a0소나타\u3000DN8  2.0",  # no-break and ideographic spaces, a double space
        "  Altessa   Mira ",
    ]
    assert _eval(spark, names, text.brand_of) == ["현대", "기아", None, "현대", "Altessa"]
    assert _eval(spark, names, text.model_of) == ["그랜저 IG 2.4 프리미엄", "", "", "소나타 DN8 2.0", "Mira"]


def test_offer_parsing(spark):
    offers = ["할부 월 45만원", "리스 월1,050만원", "렌트 월 60만원", "할부 상담문의", "", "할부 월 45", "할부 월 1,05만원"]
    kinds = _eval(spark, offers, text.offer_kind)
    costs = _eval(spark, offers, text.offer_cost)
    assert kinds[:3] == ["할부", "리스", "렌트"]
    assert costs[:3] == [45, 1050, 60]
    assert costs[3:] == [None, None, None, None]


def test_price_and_km(spark):
    assert _eval(spark, ["2,150만원 할인", "738만원", "가격상담", None], text.price_from_text) == [2150, 738, None, None]
    assert _eval(spark, ["45,210km", "km", "1,696,519km"], text.km_from_text) == [45210, None, 1696519]


def test_model_year_century_rule(spark):
    got = _eval(spark, ["21년 3월식(22년형)", "99년 12월식", "68년 1월식", "69년 1월식", "21년 13월식", "21년 3월"],
                text.model_year_from_text)
    assert got == ["2021-03", "1999-12", "2068-01", "1969-01", None, None]


def test_name_strip_keeps_inner_spaces(spark):
    assert _eval(spark, ["　 현대  그랜저 \n"], text.strip_unicode) == ["현대  그랜저"]


def test_slot_date_and_week_number(spark):
    df = spark.createDataFrame([(2025033100,), (2026090100,)], "s long")
    got = df.select(dates.slot_date(F.col("s")).alias("d")).select(
        "d", dates.week_start(F.col("d")).alias("w"), dates.week_num(F.col("d")).alias("n")
    ).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2025, 3, 31), dt.date(2025, 3, 31), "13"),
        (dt.date(2026, 9, 1), dt.date(2026, 8, 31), "35"),
    ]


def test_summary_display_formats_mean_km(spark):
    from lotledger.operators import catalog
    df = spark.createDataFrame([("현대", 2, 1, 1500, 45210)], "brand string, sold long, available long, avg_price long, avg_km long")
    assert catalog.summary_display(df).first()["avg_km"] == "45,210"


def test_offer_with_a_line_end_is_unreadable(spark):
    row = spark.createDataFrame([("할부 월 45만원\n",)], "o string").select(text.offer_kind(F.col("o")), text.offer_cost(F.col("o"))).first()
    assert tuple(row) == (None, None)
