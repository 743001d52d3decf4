"""The operations of this package applied to the tables of one folder.

Each job is a function of (spark, folder) that reads ``<folder>/<table>.parquet``
in full and returns a DataFrame. Classifiers are fitted on labelled rows of
some folds; ``held_out`` marks the documents of the fold they never saw.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.hard_negatives import mine_hard_negatives
from lotledger.llm.labelled import fold, labelled_texts
from lotledger.llm.language import fit_languages, language
from lotledger.llm.mixing import mix_sources
from lotledger.llm.near_duplicates import link_near_duplicates
from lotledger.llm.packing import pack_documents
from lotledger.llm.personal_data import KINDS, find_personal_data
from lotledger.llm.quality import FIT_DOCS as QUALITY_DOCS
from lotledger.llm.quality import QualityModel, fit_quality, quality
from lotledger.llm.sharding import shard_documents
from lotledger.llm.top_k import exact_top_k, whole_weights
from lotledger.llm.toxicity import FIT_DOCS as TOXICITY_DOCS
from lotledger.llm.toxicity import fit_toxicity, toxicity
from lotledger.llm.whitening import whiten

#: Least score with which a document counts as label 1.
LEAST_SCORE = 0.3
#: Most bytes of text in a shard.
SHARD_BYTES = 64 << 20


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product of whole weights."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), whole_weights(F.col("embedding")).alias("weights"))
    found = exact_top_k(rows.filter("id % 100 = 0"), rows, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(fold(F.col("doc_id"), 4) != 2)
    model = fit_toxicity(*labelled_texts(docs, labels, "toxic", TOXICITY_DOCS))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by at least 85 % similarity of their four-word sequences."""
    linked = link_near_duplicates(_documents(spark, folder), n=4, percent=85)
    return linked.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of at most 64 MiB of text."""
    return shard_documents(_documents(spark, folder), SHARD_BYTES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens."""
    pieces = pack_documents(_documents(spark, folder), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_sources(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_model(docs: DataFrame, spark: SparkSession, folder: str) -> QualityModel:
    """A quality classifier fitted on labelled documents outside fold 0 of 5."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(fold(F.col("doc_id"), 5) != 0)
    return fit_quality(*labelled_texts(docs, labels, "quality", QUALITY_DOCS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    docs = _documents(spark, folder)
    model = quality_model(docs, spark, folder)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the other folds' texts."""
    docs = _documents(spark, folder)
    model = fit_languages(docs.filter(fold(F.col("doc_id"), 4) != 2))
    found = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("score"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: finds of the strict patterns, counted and hashed, and all spans.

    A span reads ``kind:start:end``; spans are joined by commas.
    """
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    counts = [number(kind.name) for kind in KINDS]
    return find_personal_data(_documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Five hard negatives for each of the five nearest rows of an anchor's label; every hundredth row is an anchor.

    Every seventh row moves to the next label first, which gives labels some overlap.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), label.alias("label"), whole_weights(F.col("embedding"), 256).alias("weights"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their eight leading principal components, scaled to unit variance."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.transform(whole_weights(F.col("embedding")), lambda x: x + 100_000).alias("weights"))
    return whiten(rows).withColumnRenamed("id", "vec_id")
