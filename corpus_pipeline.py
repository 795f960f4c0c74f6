"""Prepare a document corpus for training, in five stages.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the session's shared checkpoint folder and reads it back, so a
lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import language, mixing, near_duplicates, packing, quality
from matchday.llm.jobs import table, vocabulary
from matchday.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a language model accepts; null texts and texts without a letter go, repeated rows stay."""
    models = language.fit_languages(docs)
    return docs.where(language.identified(models, "text", docs)["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and short texts fail them, repeated rows share a verdict."""
    return quality.with_verdict(docs, table(spark, sf_dir, "labels")).where("_kept").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, and one of equal rows; texts without words are no copies."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice; a null source is a source, a null text counts as one word."""
    return mixing.repeated(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in the training sequences; a null text has an end mark only."""
    return packing.packed_documents(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_copies),
    ("mixing", balanced_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
