"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
and read again as the next stage's documents. All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.jobs import LEAST_SCORE, quality_model, tokenizer_file
from lotledger.llm.language import fit_languages, language, usual_margins
from lotledger.llm.mixing import mix_sources, repeat_copies
from lotledger.llm.near_duplicates import drop_near_duplicates
from lotledger.llm.packing import pack_documents
from lotledger.llm.quality import quality
from lotledger.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that others of the corpus are labelled with.

    Gibberish, other languages and texts without letters go: no known language
    fits them clearly better than the rest. What is clear depends on the length
    and is measured on all texts of a fifth, which the languages are not learned
    from. Without any labelled language all documents stay.
    """
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5))
    model = fit_languages(docs.filter(part != 0))
    if not model.dictionaries:
        return docs
    least = usual_margins(docs.filter(part == 0), model)
    return docs.filter(language(F.col("text"), model, least)["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not take for junk."""
    return docs.filter(quality(F.col("text"), quality_model(docs, spark, folder)) >= LEAST_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 % similarity of five-word sequences."""
    return drop_near_duplicates(docs, n=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its target."""
    return repeat_copies(docs, mix_sources(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the mix in sequences of 4096."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
