"""Personal data against plain regular expressions. All names, numbers and addresses are made up for these tests."""

from __future__ import annotations

import re

import pytest

from lotledger.llm.personal_data import KINDS, find_personal_data, likelihoods
from pyspark.sql import Row
from pyspark.sql import functions as F


def luhn(number: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return sum(digits[::2]) % 10 == sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) * 9 % 10


def digits(text: str) -> int:
    return len(re.sub("[^0-9]", "", text))


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= digits(m) <= 19 and luhn(m)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= digits(m) <= 15),
}

TEXTS = [
    None, "", "no data at all", "a@b.c", "x a@b a@b@c.d.e, f%g@h-i.jk_l@m.n.", "é𝒳ü bob@example.com ann@example.org",
    "10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 0001.02.3.000255", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111 1111 1111 1111 1",
    "card 4111111111111111+1 (555) 010-9999", "+12", "+1 234 567", "+49 30 901820 +49 (0)30-9018.20", "+1 (555) 010-1234 123456789012",
    "1 " * 5000, "a" * 20_000, "a.b@" * 5000, "1.2.3." * 5000, "u@v.w " * 3000, "\n\t+44 20 7946 0958\x00+44 20 7946 0958",
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("own")).withColumn("kind", F.lit(1))
    return find_personal_data(docs).collect()


def test_strict_finds_equal_regular_expressions(found):
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = (TEXTS[3] if row.doc_id is None else TEXTS[row.doc_id]) or ""
        want = [(kind, m.start(), m.end()) for kind, (pattern, fits) in PLAIN.items() for m in re.finditer(pattern, text) if fits(m.group())]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.base] == want, text[:50]


def test_other_notations_are_added(spark):
    """A made-up corpus in which most finds are plain, and some are written in other ways."""
    rows = [(i, f"Write to user{i}@example.com or call +1 (555) 010-{1000 + i}.") for i in range(200)]
    rows += [(1000 + i, f"e-mail: person{i} at example dot com, phone (555) 010-{2000 + i} 99") for i in range(20)]
    rows += [(2000 + i, f"Invoice order 12-345-{6000 + i}, we met at noon dot by dot. Build 1.2.3.{i}x") for i in range(50)]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    for i in range(1000, 1020):
        added = [(s.kind, texts[i][s.start : s.end]) for s in got[i] if not s.base]
        assert added == [("email", f"person{i - 1000} at example dot com"), ("phone", f"(555) 010-{i + 1000}")]
    assert not any(s for i in range(2000, 2050) for s in got[i] if not s.base)


def test_a_number_swallowed_by_what_follows_is_found(spark):
    text = "reach us: +1 (555) 010-1234 123456789012"
    docs = spark.createDataFrame([(i, text) for i in range(30)] + [(i, f"phone +1 (555) 010-{i}") for i in range(1000, 1200)], "doc_id long, text string")
    spans = find_personal_data(docs).filter("doc_id = 0").first().spans
    assert [(s.kind, text[s.start : s.end], s.base) for s in spans] == [("phone", "+1 (555) 010-1234", False)]


def test_unreliable_labelers_count_less():
    """Made-up votes: two labelers agree with each other, the third votes at random."""
    groups = [Row(form=a, listed=a, context=c, n=100) for a in (0, 1) for c in (0, 1)]
    likely = likelihoods(groups)
    assert likely[0] < 0.1 > likely[1] and likely[2] > 0.9 < likely[3]
    assert likelihoods([]) == []


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert [kind.name for kind in KINDS] == list(PLAIN)
