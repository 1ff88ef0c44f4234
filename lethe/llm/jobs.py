"""The text operators applied to the tables of a folder.

Each function takes a SparkSession and a folder with ``documents.parquet`` and, where it needs
them, ``labels.parquet`` and ``benchmark.parquet``. All read whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import (
    divergence, licenses, line_dedup, packing, phrases, pii, positional_index, repeats, secret_scan, simhash, token_sections,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is close enough to its language."""
    return divergence.quality(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words those cover."""
    found = positional_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the long lines that many documents repeat, as a digest."""
    docs = table(spark, folder, "documents")
    kept = line_dedup.without_repeated_lines(docs, line_dedup.build(docs))
    return kept.select("doc_id", "without.n_lines", "without.n_dropped", F.sha2("without.text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of each line of each document, as the whole document is encoded."""
    return token_sections.line_tokens(table(spark, folder, "documents"))


def text_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and signed tokens left in documents."""
    return secret_scan.secrets(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that occur anywhere else, as a digest."""
    return repeats.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and whether its label was held out of training."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    return docs.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), toxicity.score(model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def toxicity_model(documents: DataFrame, labels: DataFrame):
    """A classifier that has seen no held-out document."""
    return toxicity.train(documents.where(~held_out()), labels.where(~held_out()))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, addresses, card and phone numbers left in documents."""
    return pii.personal_data(table(spark, folder, "documents"))


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document states, by name or by their wording."""
    return licenses.licenses(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))
