"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack documents.

Each stage is a function of (spark, docs, folder). It works on all documents that the stage
before it kept, and all but the last return the columns they were given. ``run`` writes each
stage's result to the shared checkpoint folder and reads it back, so a failed run loses one
stage at most and no stage recomputes another.

Rows are told apart by their doc_id and text together, so a missing or shared doc_id costs no
document its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import jobs, line_dedup, packing, positional_index, simhash, toxicity
from lethe.llm.frames import stored


ROW = "key of the row"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only rows of equal doc_id and text share; nulls count as values."""
    return docs.withColumn(ROW, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    model = jobs.toxicity_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.score(model) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long lines that many of them repeat."""
    new = "without repeated lines"
    kept = line_dedup.without_repeated_lines(docs, line_dedup.build(docs), new)
    text = F.col(f"`{new}`.text")
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select([
        F.when(F.col(f"`{new}`.n_dropped") > 0, columns[c]).otherwise(F.col(f"`{c}`")).alias(c) if c in columns
        else F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select(F.col(ROW).alias("doc_id"), "text"))
    ids = keyed.select(ROW, "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = groups.select(F.col("doc_id").alias(ROW), "component_id").distinct().join(ids, ROW).groupBy("component_id").agg(
        first.alias(ROW)).select(ROW)
    return keyed.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    keyed = _keyed(docs)
    found = positional_index.contamination(
        keyed.select(F.col(ROW).alias("doc_id"), "text"), jobs.table(spark, folder, "benchmark"))
    return keyed.join(found.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
