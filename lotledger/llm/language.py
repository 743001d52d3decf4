"""Language identification by compression.

For each language, sampled texts form a raw dictionary. A text is compressed
with every dictionary, and the language whose dictionary makes it smallest is
chosen. If the next best is nearly as small, the choice is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.tokens import utf8_rows

#: Documents sampled per language, characters in a stretch taken of each, and bytes of a dictionary.
FIT_DOCS, FIT_CHARS, DICTIONARY = 200, 1_000, 64_000
#: Bytes compressed at once, so that a long text cannot become its own dictionary.
STRETCH = 4_096
#: How many texts of a length tell what margin is usual, and the steps in which margins from 0 to 1 are counted.
ENOUGH, MARGIN_STEPS = 20, 100_000
UNKNOWN = "und"

#: ASCII letters in lower case and all other bytes as they are; ASCII digits and marks become spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def _has_letter(text: bytes) -> bool:
    return any(97 <= b <= 122 for b in text[:64]) or any(c.isalpha() for c in text.decode("utf-8", "ignore"))


@dataclass
class LanguageModel:
    """Raw dictionaries by language, the most frequent first: it wins if two make a text equally small."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        options = zstandard.ZstdCompressionParameters.from_level(
            5, min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0)
        out = []
        for name, data in self.dictionaries.items():
            held = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=options)
            out.append((name, zstandard.ZstdCompressor(dict_data=held, compression_params=options)))
        return out


def identify(text: bytes, compressors: list) -> tuple[str, float, int]:
    """Language of a text, the margin of the choice, and the bytes of words that it rests on.

    The margin is how much smaller the text gets than with the next best, 0 to 1.
    """
    text = b" " + b" ".join(text.translate(_LETTERS).split()) + b" "
    if not compressors or not _has_letter(text):
        return UNKNOWN, 0.0, 0
    stretches = [text[i : i + STRETCH] for i in range(0, len(text), STRETCH)]
    sizes = [sum(len(c.compress(s)) for s in stretches) for _, c in compressors]
    best, *others = sorted(sizes)
    return compressors[sizes.index(best)][0], 1 - best / others[0] if others else 1.0, len(text) - 2


def _drawn(docs: DataFrame, most: int, lang_col: str, text_col: str) -> tuple[list[str], DataFrame]:
    """The languages, most frequent first, and about ``most`` different texts of each: ``lang``, ``text`` and ``order``.

    Texts are drawn by their own hash and each stays once, so neither missing
    nor repeated ids nor copies of one text make the sample larger.
    """
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and length(text) > 0")
    found = (docs.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("texts"))
             .orderBy(F.col("n").desc(), "lang").collect())
    share = F.create_map(*[F.lit(x) for r in found for x in (r.lang, min(1.0, most / max(1, r.texts)))]) if found else None
    rows = docs.withColumn("order", F.xxhash64("text"))
    draw = F.pmod("order", F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = rows.filter(draw < share[F.col("lang")] if found else F.lit(False))
    return [r.lang for r in found], rows.groupBy("lang", "order").agg(F.first("text").alias("text"))


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learns a dictionary per language from about ``FIT_DOCS`` different texts of each.

    A dictionary has room for a stretch of each text. It starts anywhere in the text,
    as the text's hash says, since openings are often boilerplate.
    """
    names, drawn = _drawn(docs, FIT_DOCS, lang_col, text_col)
    start = F.pmod("order", F.greatest(F.length("text") - FIT_CHARS, F.lit(0)) + 1) + 1
    rows = (drawn.select("lang", F.substring("text", start.cast("int"), F.lit(FIT_CHARS)).alias("text"), "order")
            .toArrow().sort_by([("lang", "ascending"), ("order", "ascending"), ("text", "ascending")]).to_pylist())
    held: dict[str, list[bytes]] = {}
    for r in rows:
        held.setdefault(r["lang"], []).append(b" ".join(r["text"].encode().translate(_LETTERS).split()))
    return LanguageModel({k: b" ".join(dict.fromkeys(held[k]))[:DICTIONARY] for k in names if k in held})


def usual_margins(docs: DataFrame, model: LanguageModel, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[float]]:
    """Least margins to accept, by chosen language and bit length of the words' bytes.

    ``docs`` are labelled documents that the model was not fitted to. Every
    different text of them is tried whole and cut to shorter lengths. The least
    margin is half of what 95 % of these texts reach: a text in no known language
    has a margin near 0. It is 0 for texts so short that clean ones have no margin
    either, and for lengths below the first that enough texts have; longer ones
    use the last that has enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), utf8_rows(batch.column(1)), strict=True):
                text = text.tobytes()
                for n in sorted({min(len(text), 8 << i) for i in range(10)} | {len(text)}):
                    lang, margin, size = identify(text[:n], compressors)
                    rows.append((key, n, lang, min(size, STRETCH).bit_length(), int(margin * MARGIN_STEPS)))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "lang" else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)

    names = ["key", "cut", "lang", "bits", "step"]
    texts = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    tried = texts.mapInArrow(run, "key bigint, cut bigint, lang string, bits bigint, step bigint").distinct()
    steps = tried.groupBy("lang", "bits", "step").agg(F.count("*").alias("n"))
    group = Window.partitionBy("lang", "bits")
    upto = F.sum("n").over(group.orderBy("step"))
    reached = steps.withColumns({"upto": upto, "texts": F.sum("n").over(group)}).filter((F.col("upto") > 0.05 * F.col("texts")) & (F.col("texts") >= ENOUGH))
    held = {(r.lang, r.bits): r.step / MARGIN_STEPS / 2 for r in reached.groupBy("lang", "bits").agg(F.min("step").alias("step")).collect()}
    out = {}
    for lang in {lang for lang, _ in held}:
        least = [0.0]
        for bits in range(1, STRETCH.bit_length() + 1):
            least.append(held.get((lang, bits), least[-1]))
        out[lang] = least
    return out


def language(text: Column, model: LanguageModel, least_margin: float | dict[str, list[float]] = 0.01) -> Column:
    """``lang``, ``margin`` and ``accepted`` for each whole text.

    A null text or one without a letter is ``und``, with margin 0, and is not
    accepted. Neither is a choice whose margin is below ``least_margin``, one for
    all texts or those of ``usual_margins``; its ``lang`` is still the best guess.
    """
    fields = [("lang", pa.string()), ("margin", pa.float64()), ("accepted", pa.bool_())]

    def least(lang: str, size: int) -> float:
        if isinstance(least_margin, dict):
            return least_margin[lang][min(size, STRETCH).bit_length()] if lang in least_margin else 0.0
        return least_margin

    @F.arrow_udf("struct<lang string, margin double, accepted boolean>")
    def run(texts: pa.Array) -> pa.Array:
        compressors = model.compressors()
        found = [identify(t.tobytes(), compressors) for t in utf8_rows(texts)]
        rows = [(lang, margin, lang != UNKNOWN and margin >= least(lang, size)) for lang, margin, size in found]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])

    return run(text)
