"""Extraction of listing rows from stored result pages, and the crawl audit.

Pages are parsed where they are stored: one ``mapInArrow`` pass turns each
page (about 15 KB of HTML) into a compact row of card fields and photo ids,
so no shuffle ever moves HTML. A page stored twice is resolved after parsing,
by keeping the copy with the latest fetched_ts per page key; only the compact
parsed rows are shuffled for that.

Pairing the nth card with the nth photo happens inside each page row with
array functions, so it needs no join. The audit of every crawl attempt is a
two-level aggregate over page rows (section, then attempt).
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lotledger.functions import dates, html_cards, text
from lotledger.schemas import LISTING_COLUMNS

PAGE_KEY = ["snapshot_id", "attempt", "section", "page_no"]
ATTEMPT_KEY = ["snapshot_id", "attempt"]

# Prefix of a listing's detail page; the id text follows it.
DEFAULT_URL_PREFIX = "https://www.usedlot.example/bc/detail/carInfoDtl?code=EC"

CARD_TYPE = T.StructType([
    T.StructField("name_text", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("offers", T.ArrayType(T.StringType())),
    T.StructField("details", T.ArrayType(T.StringType())),
])

PARSED_PAGE = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("page_hash", T.LongType()),
    T.StructField("has_result", T.BooleanType()),
    T.StructField("cards", T.ArrayType(CARD_TYPE)),
    T.StructField("photo_ids", T.ArrayType(T.StringType())),
    T.StructField("own_ids", T.ArrayType(T.StringType())),
    T.StructField("pager_alt", T.StringType()),
    T.StructField("advertised_text", T.StringType()),
])

_PARSED_FIELDS = html_cards.PARSED_FIELDS


def parse_pages(pages: DataFrame) -> DataFrame:
    """One compact row per stored page copy (duplicates not yet resolved)."""
    # Ship the small parser module with the task instead of requiring it on every worker.
    cloudpickle.register_pickle_by_value(html_cards)
    src = pages.select(*PAGE_KEY, "fetched_ts", F.xxhash64("html").alias("page_hash"), "html")
    return src.mapInArrow(functools.partial(html_cards.parse_page_batches, schema=to_arrow_schema(PARSED_PAGE)), PARSED_PAGE)


def latest_pages(parsed: DataFrame) -> DataFrame:
    """One row per page key: the copy with the latest fetched_ts (ties: larger hash)."""
    payload = F.struct(*[F.col(c) for c in ["fetched_ts", "page_hash", *_PARSED_FIELDS]])
    order = F.struct("fetched_ts", "page_hash")
    latest = parsed.groupBy(*PAGE_KEY).agg(F.max_by(payload, order).alias("p"))
    return latest.select(*PAGE_KEY, *[F.col(f"p.{c}").alias(c) for c in ["fetched_ts", "page_hash", *_PARSED_FIELDS]])


def pages_once(pages: DataFrame) -> DataFrame:
    return latest_pages(parse_pages(pages))


def listing_cards(page_rows: DataFrame) -> DataFrame:
    exploded = page_rows.select(*PAGE_KEY, F.posexplode("cards").alias("i", "c"))
    return exploded.select(
        *PAGE_KEY,
        (F.col("i") + 1).cast("int").alias("pos"),
        F.col("c.name_text").alias("name_text"),
        F.col("c.price_text").alias("price_text"),
        F.col("c.offers").alias("offers"),
        F.col("c.details").alias("details"),
    )


def listing_ids(page_rows: DataFrame) -> DataFrame:
    exploded = page_rows.select(*PAGE_KEY, F.posexplode("photo_ids").alias("i", "id_text"))
    return exploded.select(*PAGE_KEY, (F.col("i") + 1).cast("int").alias("pos"), "id_text")


def _paired_size():
    return F.least(F.size("cards"), F.size("photo_ids"))


def paired_cards(page_rows: DataFrame) -> DataFrame:
    """The nth card with the nth photo id of its page; surplus on either side dropped."""
    n = _paired_size()
    zipped = F.arrays_zip(F.slice("cards", 1, n).alias("card"), F.slice("photo_ids", 1, n).alias("id_text"))
    exploded = page_rows.filter(n > 0).select(*PAGE_KEY, F.posexplode(zipped).alias("i", "z"))
    return exploded.select(
        *PAGE_KEY,
        (F.col("i") + 1).cast("int").alias("pos"),
        F.col("z.id_text").alias("id_text"),
        F.col("z.card.name_text").alias("name_text"),
        F.col("z.card.price_text").alias("price_text"),
        F.col("z.card.offers").alias("offers"),
        F.col("z.card.details").alias("details"),
    )


def realigned_card_ids(page_rows: DataFrame) -> DataFrame:
    """Every card with the id of its own photo, and the id that pairing by position gives it.

    A card's own photo is the last one between the card before it and itself. A
    missing photo leaves that one card without an id, instead of shifting the ids
    of all cards after it.
    """
    cards = page_rows.select(*PAGE_KEY, "photo_ids", F.posexplode("own_ids").alias("i", "id_text"))
    paired = F.get("photo_ids", F.col("i"))
    return cards.select(*PAGE_KEY, (F.col("i") + 1).alias("pos"), "id_text", paired.alias("paired_id"),
                        (~F.col("id_text").eqNullSafe(paired)).alias("shifted"))


def card_id_mismatch(page_rows: DataFrame) -> DataFrame:
    return page_rows.select(
        *PAGE_KEY,
        F.size("cards").cast("bigint").alias("cards"),
        F.size("photo_ids").cast("bigint").alias("images"),
    ).filter(F.col("cards") != F.col("images"))


def normalize_listings(pairs: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Typed listing rows from paired card text; unreadable fields become null."""
    d = F.col("details")
    return pairs.select(
        *PAGE_KEY, "pos",
        F.when(F.col("id_text").rlike("^[0-9]+$"), F.col("id_text").try_cast("bigint")).alias("id"),
        text.strip_unicode(F.col("name_text")).alias("name"),
        text.price_from_text(F.col("price_text")).alias("price"),
        F.array_join(F.transform("offers", text.lstrip_unicode), text.OFFER_SEPARATOR).alias("pc_type"),
        text.model_year_from_text(F.get(d, 0)).alias("model_year"),
        text.km_from_text(F.get(d, 1)).alias("km"),
        F.get(d, 2).alias("fuel"),
        F.get(d, 3).alias("area"),
        F.concat(F.lit(url_prefix), F.col("id_text")).alias("url"),
        dates.slot_date(F.col("snapshot_id")).alias("crawled_at"),
    )


# Fields checked for a malformed card, in the order the first failure is reported.
REQUIRED_FIELDS = ["id", "name", "price", "model_year", "km", "fuel", "area"]


def reject_malformed_cards(normalized: DataFrame) -> DataFrame:
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])
    return normalized.select(*PAGE_KEY, "pos", reason.alias("reason")).filter(F.col("reason").isNotNull())


def snapshot_completeness(page_rows: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per crawl attempt: pages, sections, completeness, advertised and extracted cards.

    A section is finished when its last page was reached and shows a readable
    advertised count; an attempt is complete when all its sections are.
    """
    last_page = F.col("pager_alt").isNotNull() & (F.col("pager_alt") != F.lit(html_cards.NEXT_PAGE_ALT))
    digits = F.regexp_replace(text.strip_unicode(F.col("advertised_text")), ",", "")
    advertised = F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
    per_section = page_rows.groupBy(*ATTEMPT_KEY, "section").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max_by(advertised, F.when(last_page, F.col("page_no"))).alias("advertised"),
        F.sum(_paired_size()).alias("extracted"),
    )
    per_attempt = per_section.groupBy(*ATTEMPT_KEY).agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.count(F.lit(1)).cast("bigint").alias("sections"),
        F.bool_and(F.col("advertised").isNotNull()).alias("complete"),
        F.sum("advertised").cast("bigint").alias("advertised_sum"),
        F.sum("extracted").cast("bigint").alias("extracted"),
    )
    rejected = reject_malformed_cards(normalized).groupBy(*ATTEMPT_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected")
    )
    adv = F.when(F.col("complete"), F.col("advertised_sum"))
    return (
        per_attempt.join(rejected, ATTEMPT_KEY, "left")
        .select(
            *ATTEMPT_KEY, "pages", "sections", "complete",
            adv.alias("advertised"),
            "extracted",
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
        .withColumn("mismatch", F.col("advertised") != F.col("extracted"))
    )


def select_crawl_attempt(audit: DataFrame) -> DataFrame:
    usable = F.col("complete") & (F.col("rejected") == 0) & (F.col("extracted") > 0)
    return audit.groupBy("snapshot_id").agg(
        F.max(F.when(usable, F.col("attempt"))).cast("int").alias("attempt"),
        F.bool_or(usable).alias("usable"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
    )


def clean_slot_rows(normalized: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of each slot's chosen attempt, deduplicated and without nulls."""
    picked = chosen.filter("usable").select("snapshot_id", "attempt")
    rows = normalized.join(picked, ATTEMPT_KEY, "left_semi").select(*ATTEMPT_KEY, *LISTING_COLUMNS)
    return rows.dropDuplicates().dropna(how="any", subset=LISTING_COLUMNS)


def extraction(pages: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> dict[str, DataFrame]:
    """Every extraction product of a page table, sharing one parse."""
    return extraction_from_pages(pages_once(pages), url_prefix)


def extraction_from_pages(page_rows: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> dict[str, DataFrame]:
    """Every extraction product of parsed page rows (one row per page key)."""
    pairs = paired_cards(page_rows)
    normalized = normalize_listings(pairs, url_prefix)
    audit = snapshot_completeness(page_rows, normalized)
    chosen = select_crawl_attempt(audit)
    return {
        "pages": page_rows,
        "cards": listing_cards(page_rows),
        "ids": listing_ids(page_rows),
        "pairs": pairs,
        "realigned": realigned_card_ids(page_rows),
        "mismatch": card_id_mismatch(page_rows),
        "normalized": normalized,
        "rejects": reject_malformed_cards(normalized),
        "audit": audit,
        "chosen": chosen,
        "clean": clean_slot_rows(normalized, chosen),
    }


# Reference SQL (DuckDB) of the extraction jobs, reading the stored markup with regular
# expressions. It relies on the markup's fixed attribute order, which the parser above does not.
_WS = r"[\s\pZ\x{0B}\x{85}]"

_PAGES_SQL = r"""
WITH pg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT snapshot_id, attempt, section, page_no, fetched_ts, html,
      ROW_NUMBER() OVER (PARTITION BY snapshot_id, attempt, section, page_no
                         ORDER BY fetched_ts DESC, hash(html) DESC) AS rn
    FROM result_pages) WHERE rn = 1
),
sec AS (
  SELECT *,
    CASE WHEN strpos(html, '<div class="resultCnt">') > 0 THEN
      split_part(substr(html, strpos(html, '<div class="resultCnt">')), '<div class="paging"', 1) END AS rc
  FROM pg
),
card_pieces AS (
  SELECT snapshot_id, attempt, section, page_no, string_split(rc, '<div class="detailInfo srchTimedeal">') AS parts
  FROM sec WHERE rc IS NOT NULL
),
cards AS (
  SELECT snapshot_id, attempt, section, page_no, CAST(idx - 1 AS INTEGER) AS pos, parts[idx] AS piece
  FROM (SELECT *, unnest(range(2, len(parts) + 1)) AS idx FROM card_pieces)
),
card_fields AS (
  SELECT snapshot_id, attempt, section, page_no, pos,
    CASE WHEN regexp_matches(piece, '<div class="carName">') THEN regexp_extract(piece, '(?s)<div class="carName">(.*?)</div>', 1) END AS name_text,
    CASE WHEN regexp_matches(piece, '<p class="carExp">') THEN regexp_extract(piece, '(?s)<p class="carExp">(.*?)</p>', 1) END AS price_text,
    CASE WHEN regexp_matches(piece, '<ul class="carPayMeth">')
      THEN regexp_extract_all(regexp_extract(piece, '(?s)<ul class="carPayMeth">(.*?)</ul>', 1), '(?s)<span class="el-link--inner">(.*?)</span>', 1)
      ELSE CAST([] AS VARCHAR[]) END AS offers,
    CASE WHEN regexp_matches(piece, '<p class="detailCarCon">')
      THEN regexp_extract_all(regexp_extract(piece, '(?s)<p class="detailCarCon">(.*?)</p>', 1), '(?s)<span>(.*?)</span>', 1) END AS details
  FROM cards
),
img_lists AS (
  SELECT snapshot_id, attempt, section, page_no,
    regexp_extract_all(rc, '<img alt="챠량이미지" src="(https://[A-Za-z0-9_.]+/[A-Za-z0-9_]+[^"]*)"', 1) AS srcs
  FROM sec WHERE rc IS NOT NULL
),
photo_ids AS (
  SELECT snapshot_id, attempt, section, page_no, CAST(idx AS INTEGER) AS pos,
    CASE WHEN len(string_split(srcs[idx], '/')) = 10
      THEN split_part(string_split(srcs[idx], '/')[8], '_', 1)
      ELSE split_part(string_split(srcs[idx], '/')[7], '_', 2) END AS id_text
  FROM (SELECT *, unnest(range(1, len(srcs) + 1)) AS idx FROM img_lists)
),
pairs AS (
  SELECT c.snapshot_id, c.attempt, c.section, c.page_no, c.pos, i.id_text, c.name_text, c.price_text, c.offers, c.details
  FROM card_fields c JOIN photo_ids i USING (snapshot_id, attempt, section, page_no, pos)
),
norm AS (
  SELECT snapshot_id, attempt, section, page_no, pos,
    CASE WHEN regexp_matches(id_text, '^[0-9]+$') THEN TRY_CAST(id_text AS BIGINT) END AS id,
    regexp_replace(name_text, '^WS+|WS+$', '', 'g') AS name,
    TRY_CAST(NULLIF(replace(replace(regexp_extract(price_text, '^WS*([^\s\pZ\x{0B}\x{85}]+)', 1), ',', ''), '만원', ''), '') AS INTEGER) AS price,
    array_to_string(list_transform(offers, lambda x: regexp_replace(x, '^WS+', '')), ' | ') AS pc_type,
    CASE WHEN strpos(details[1], '식') > 0
          AND regexp_matches(split_part(details[1], '식', 1), '^[0-9]{2}년 [0-9]{1,2}월$')
          AND CAST(regexp_extract(split_part(details[1], '식', 1), '년 ([0-9]{1,2})월', 1) AS INTEGER) BETWEEN 1 AND 12
      THEN lpad(CAST(CASE WHEN CAST(substr(details[1], 1, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                     + CAST(substr(details[1], 1, 2) AS INTEGER) AS VARCHAR), 4, '0')
           || '-' || lpad(regexp_extract(split_part(details[1], '식', 1), '년 ([0-9]{1,2})월', 1), 2, '0') END AS model_year,
    TRY_CAST(NULLIF(replace(replace(details[2], 'km', ''), ',', ''), '') AS INTEGER) AS km,
    details[3] AS fuel,
    details[4] AS area,
    'https://www.usedlot.example/bc/detail/carInfoDtl?code=EC' || id_text AS url,
    strptime(substr(CAST(snapshot_id AS VARCHAR), 1, 8), '%Y%m%d')::DATE AS crawled_at
  FROM pairs
),
card_rejects AS (
  SELECT snapshot_id, attempt, section, page_no, pos,
    CASE WHEN id IS NULL THEN 'id' WHEN name IS NULL THEN 'name' WHEN price IS NULL THEN 'price'
         WHEN model_year IS NULL THEN 'model_year' WHEN km IS NULL THEN 'km' WHEN fuel IS NULL THEN 'fuel'
         WHEN area IS NULL THEN 'area' END AS reason
  FROM norm
),
page_info AS (
  SELECT s.snapshot_id, s.attempt, s.section, s.page_no,
    COALESCE((SELECT COUNT(*) FROM cards c WHERE c.snapshot_id = s.snapshot_id AND c.attempt = s.attempt
              AND c.section = s.section AND c.page_no = s.page_no), 0) AS cards,
    COALESCE(len(i.srcs), 0) AS images,
    list_last(regexp_extract_all(split_part(substr(s.html, strpos(s.html, '<div class="paging">')), '</div>', 1), '<img alt="([^"]*)"', 1)) AS pager_alt,
    strpos(s.html, '<div class="paging">') > 0 AS has_paging,
    TRY_CAST(trim(replace(regexp_extract(s.html, '(?s)<h2 class="subTitle[^"]*">.*?<span class="textRed">([^<]*)</span>', 1), ',', '')) AS BIGINT) AS advertised
  FROM sec s LEFT JOIN img_lists i USING (snapshot_id, attempt, section, page_no)
),
per_section AS (
  SELECT snapshot_id, attempt, section, COUNT(*) AS pages,
    arg_max_null(advertised, page_no) FILTER (WHERE has_paging AND pager_alt IS NOT NULL AND pager_alt <> '다음') AS advertised,
    SUM(LEAST(cards, images)) AS extracted
  FROM page_info GROUP BY snapshot_id, attempt, section
),
audit AS (
  SELECT a.snapshot_id, a.attempt, CAST(SUM(a.pages) AS BIGINT) AS pages, COUNT(*) AS sections,
    bool_and(a.advertised IS NOT NULL) AS complete,
    CASE WHEN bool_and(a.advertised IS NOT NULL) THEN CAST(SUM(a.advertised) AS BIGINT) END AS advertised,
    CAST(SUM(a.extracted) AS BIGINT) AS extracted,
    (SELECT COUNT(*) FROM card_rejects r WHERE r.reason IS NOT NULL AND r.snapshot_id = a.snapshot_id AND r.attempt = a.attempt) AS rejected
  FROM per_section a GROUP BY a.snapshot_id, a.attempt
),
chosen AS (
  SELECT snapshot_id,
    CAST(MAX(attempt) FILTER (WHERE complete AND rejected = 0 AND extracted > 0) AS INTEGER) AS attempt,
    bool_or(complete AND rejected = 0 AND extracted > 0) AS usable,
    COUNT(*) AS attempts
  FROM audit GROUP BY snapshot_id
)
""".replace("WS", _WS)

EXTRACT_LISTING_CARDS_SQL = _PAGES_SQL + "SELECT * FROM card_fields"
EXTRACT_LISTING_IDS_SQL = _PAGES_SQL + "SELECT * FROM photo_ids"
PAIR_CARDS_WITH_IDS_SQL = _PAGES_SQL + "SELECT * FROM pairs"
CARD_ID_MISMATCH_SQL = _PAGES_SQL + """SELECT snapshot_id, attempt, section, page_no,
  CAST(cards AS BIGINT) AS cards, CAST(images AS BIGINT) AS images FROM page_info WHERE cards <> images"""
NORMALIZE_LISTINGS_SQL = _PAGES_SQL + "SELECT * FROM norm"
REJECT_MALFORMED_CARDS_SQL = _PAGES_SQL + "SELECT * FROM card_rejects WHERE reason IS NOT NULL"
SNAPSHOT_COMPLETENESS_SQL = _PAGES_SQL + """SELECT snapshot_id, attempt, pages, sections, complete, advertised,
  extracted, rejected, advertised <> extracted AS mismatch FROM audit"""
SELECT_CRAWL_ATTEMPT_SQL = _PAGES_SQL + "SELECT * FROM chosen"
INGEST_ROWS = """SELECT DISTINCT n.snapshot_id, n.attempt, n.id, n.name, n.price, n.pc_type,
  n.model_year, n.km, n.fuel, n.area, n.url, n.crawled_at
FROM norm n JOIN chosen c ON c.snapshot_id = n.snapshot_id AND c.attempt = n.attempt AND c.usable
WHERE n.id IS NOT NULL AND n.name IS NOT NULL AND n.price IS NOT NULL AND n.pc_type IS NOT NULL
  AND n.model_year IS NOT NULL AND n.km IS NOT NULL AND n.fuel IS NOT NULL AND n.area IS NOT NULL
  AND n.url IS NOT NULL AND n.crawled_at IS NOT NULL"""
INGEST_RESULT_PAGES_SQL = _PAGES_SQL + INGEST_ROWS


def pages_sql_ctes() -> str:
    """The page-reading CTEs without the leading WITH, for composing larger statements."""
    return _PAGES_SQL.strip()[len("WITH"):]
