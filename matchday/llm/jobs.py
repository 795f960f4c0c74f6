"""The corpus operators as jobs of (spark, folder) over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import filter_audit, language, mixing, near_duplicates, packing, phrases, quality, sharding, text_model, vectors, warc
from matchday.llm.byte_pairs import ByteCoder
from matchday.llm.staging import shared_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """Path of the word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models of two folds of three; ``accepted`` is false for what no model fits."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    models = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified(models, "text", docs).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.accepted", "r.entropy")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models of nine folds of ten."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    found = text_model.scored(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.sharded(docs, ["doc_id", "size", "text_crc32"], 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs certified on the labelled ones."""
    found = quality.with_verdict(table(spark, folder, "documents"), table(spark, folder, "labels"), ["doc_id"])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *(f"_f.{c}" for c in counts), quality.base_failed("_f").alias("base_failed"), F.col("_kept").alias("kept"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document; the document whose id names the class is kept."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    path = shared_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    found = warc.read_archives(spark, path, with_payload=False)
    return found.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem"
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 4,096 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), vocabulary())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as often as its source's weight asks for, at most twice, with its place in the mixture."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("n_words"))
    return mixing.mixed(docs, tokens=F.col("n_words"))


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and class of every embedding vector, at a cosine of 0.9 or more."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, per source, and each one's fair share."""
    return filter_audit.audited_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    return phrases.collocations(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and the digest of the bytes that they decode to."""
    coder = ByteCoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = table(spark, folder, "documents").select("doc_id", coder.ids("text").alias("ids"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2(coder.decoded("ids"), 256).alias("decoded_sha256")
    )
