"""Column expressions for the listing text fields.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Java's ``(?U)`` flag makes ``\\s`` match every Unicode
whitespace character (no-break and ideographic spaces included), which is
how a listing name is tokenized.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal run of characters that are not Unicode whitespace.
TOKEN_PATTERN = r"(?U)\S+"

# One payment offer: plan kind, a space, the month marker, an optional
# space, then the monthly cost in 만원 with optional thousands commas.
OFFER_PATTERN = r"^(.+?) 월 ?([0-9]+(?:,[0-9]{3})*)만원\z"

# Separator between packed offers in pc_type: space, bar, space.
OFFER_SEPARATOR_REGEX = r" \| "
OFFER_SEPARATOR = " | "

# Card date text such as '21년 3월식(22년형)': two-digit year and month before '식'.
MODEL_YEAR_PATTERN = r"^([0-9]{2})년 ([0-9]{1,2})월\z"


def name_tokens(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(TOKEN_PATTERN), 0)


def brand_of(name: Column) -> Column:
    """First token of the name, null when the name has none."""
    return F.get(name_tokens(name), 0)


def model_of(name: Column) -> Column:
    """Tokens 2 to 5 joined by one space; '' for a name of fewer than two tokens."""
    return F.array_join(F.slice(name_tokens(name), 2, 4), " ")


def strip_unicode(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def lstrip_unicode(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+", "")


def offer_kind(offer: Column) -> Column:
    """Plan kind of an offer, null where it cannot be read. A kind that is read is never empty."""
    return F.nullif(F.regexp_extract(offer, OFFER_PATTERN, 1), F.lit(""))


def offer_cost(offer: Column) -> Column:
    """Monthly cost of an offer, null where it cannot be read or is no integer."""
    digits = F.regexp_extract(offer, OFFER_PATTERN, 2)
    return F.replace(digits, F.lit(","), F.lit("")).try_cast("int")


def price_from_text(price_text: Column) -> Column:
    """First whitespace-separated token without ',' and '만원', as an integer."""
    token = F.regexp_extract(price_text, r"(?U)^\s*(\S+)", 1)
    cleaned = F.replace(F.replace(token, F.lit(","), F.lit("")), F.lit("만원"), F.lit(""))
    return F.when(cleaned != "", cleaned.try_cast("int"))


def km_from_text(km_text: Column) -> Column:
    cleaned = F.replace(F.replace(km_text, F.lit("km"), F.lit("")), F.lit(","), F.lit(""))
    return F.when(cleaned != "", cleaned.try_cast("int"))


def model_year_from_text(date_text: Column) -> Column:
    """'YY년 M월식…' as 'YYYY-MM'; years 69 to 99 fall in the 1900s, others in the 2000s."""
    head = F.substring_index(date_text, "식", 1)
    matched = F.instr(date_text, "식") > 0
    ok = matched & head.rlike(MODEL_YEAR_PATTERN)
    yy = F.regexp_extract(head, MODEL_YEAR_PATTERN, 1).try_cast("int")
    mm = F.regexp_extract(head, MODEL_YEAR_PATTERN, 2).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    valid = ok & (mm >= 1) & (mm <= 12)
    return F.when(
        valid,
        F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(mm.cast("string"), 2, "0")),
    )
