"""Reversible removal of lines that many documents repeat.

``LineIndex`` holds what is known of a corpus's lines:

* ``references``: the exact table, one row per document and distinct line key;
* ``repeated``: how many documents hold a key and the largest doc_id among them, for the keys
  that reach the threshold;
* ``filters``: one cuckoo filter for each shard of the repeated keys.

Documents can be added and deleted. Both change the exact counts of the keys they hold, and
keys that cross the threshold are inserted in or deleted from their shard's filter, so the
index always equals one built from the remaining documents.

The filters answer for most lines that nothing repeats them, so only hits are shuffled to the
exact table. They travel to every task while they are small; past ``FILTER_BYTES`` each shard's
filter meets the references of that shard in the tasks that hold them, and the driver sees none.

A line's key is the line without white space at its ends and with A-Z lower-cased. Rows that
share a doc_id count as one document. A null text is one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.cuckoo import CuckooFilter
from lethe.llm.frames import as_bytes, map_batches, stored, texts

MIN_DOCUMENTS = 5
MIN_CHARACTERS = 40
SHARD_KEYS = 200_000  # repeated keys in a shard's filter when the index is built
FILTER_BYTES = 64 << 20
SHARD_PARTS = 32  # tasks that share a shard's references, so that one frequent line does not fill a task
KEY = ["k0", "k1"]  # the two halves of a 128-bit hash


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame  # k0, k1, doc_id
    repeated: DataFrame  # k0, k1, n_docs, last_doc
    filters: DataFrame  # shard, filter
    shards: int
    min_documents: int
    min_characters: int


def _key(line: bytes, min_characters: int) -> bytes | None:
    """The 128-bit hash of a line's key, or None for a short line."""
    key = line.strip().lower()
    if len(key) < min_characters or len(key) < 4 * min_characters and len(key.decode()) < min_characters:
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(documents: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """(k0, k1, doc_id): the distinct keys of each document's long lines."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [{_key(x, min_characters) for x in t.split(b"\n")} - {None} for t in as_bytes(batch.column(1))]
        halves = np.frombuffer(b"".join(k for s in sets for k in s), "<i8").reshape(-1, 2)
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(s) for s in sets])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(halves[:, 0])), pa.array(np.ascontiguousarray(halves[:, 1])),
             pa.array(ids, pa.int64(), from_pandas=True)], [*KEY, "doc_id"])

    return map_batches(texts(documents), make, "k0 bigint, k1 bigint, doc_id bigint")


def _counted(references: DataFrame, min_documents: int) -> DataFrame:
    return (
        references.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_documents)
    )


def _shard(shards: int):
    return F.pmod("k1", F.lit(shards)).cast("int").alias("shard")


def _changed_filters(filters: DataFrame, gone: DataFrame, new: DataFrame, shards: int) -> DataFrame:
    """The filters after deleting the keys of ``gone`` and inserting those of ``new``."""
    changes = gone.select(*KEY, F.lit(-1).alias("change")).unionByName(new.select(*KEY, F.lit(1).alias("change")))

    def update(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = int((keys if len(keys) else old)["shard"].iloc[0])
        if len(old):
            table = CuckooFilter.from_bytes(old["filter"].iloc[0])
        else:
            table = CuckooFilter(2 * len(keys))
        hashes = keys["k0"].to_numpy(np.int64).view(np.uint64)
        for h in hashes[keys["change"].to_numpy() < 0]:
            table.delete(int(h))
        for h in hashes[keys["change"].to_numpy() > 0]:
            table.insert(int(h))
        return pd.DataFrame({"shard": [shard], "filter": [table.to_bytes()]})

    return filters.groupBy("shard").cogroup(changes.withColumn("shard", _shard(shards)).groupBy("shard")).applyInPandas(
        update, "shard int, filter binary")


def build(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS) -> LineIndex:
    """The index of a whole corpus."""
    # Rows that share a doc_id may repeat a reference; the pair is counted once.
    spark = documents.sparkSession
    references = stored(line_references(documents, min_characters).distinct(), "line-references")
    repeated = stored(_counted(references, min_documents), "line-counts")
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    # As an Arrow table, it needs no Python workers of its own.
    empty = spark.createDataFrame(pa.table({"shard": pa.array([], pa.int32()), "filter": pa.array([], pa.binary())}))
    filters = stored(_changed_filters(empty, repeated.limit(0), repeated, shards), "line-filters")
    return LineIndex(references, repeated, filters, shards, min_documents, min_characters)


def _recounted(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index over ``references``, which differ from the old ones in the ``touched`` keys."""
    touched = stored(touched.select(*KEY).distinct(), "line-touched")
    fresh = stored(_counted(references.join(touched, KEY, "left_semi"), index.min_documents), "line-recounts")
    before = index.repeated.join(touched, KEY, "left_semi")
    filters = _changed_filters(
        index.filters, before.join(fresh, KEY, "left_anti"), fresh.join(before, KEY, "left_anti"), index.shards)
    repeated = index.repeated.join(touched, KEY, "left_anti").unionByName(fresh)
    return replace(index, references=references, repeated=stored(repeated, "line-counts"),
                   filters=stored(filters, "line-filters"))


def insert(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index after adding documents; references it already has are not counted again."""
    new = stored(
        line_references(documents, index.min_characters).distinct()
        .join(index.references, [*KEY, "doc_id"], "left_anti"), "line-new")
    return _recounted(index, stored(index.references.unionByName(new), "line-references"), new)


def delete(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index after deleting the documents named in the column ``doc_id``."""
    ids = doc_ids.select("doc_id").distinct()
    gone = index.references.join(ids, "doc_id", "left_semi")
    return _recounted(index, stored(index.references.join(ids, "doc_id", "left_anti"), "line-references"), gone)


def _tested_by_shard(index: LineIndex, references: DataFrame) -> DataFrame:
    """``references`` without those that the filter of their shard rules out.

    A filter is sorted before the references of its shard, so a task holds one filter at a time
    and streams the references past it."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(SHARD_PARTS - 1))).alias("part")
    part = F.pmod(F.hash("doc_id"), F.lit(SHARD_PARTS)).alias("part")
    rows = index.filters.select("shard", parts, "filter").unionByName(
        references.select(_shard(index.shards), part, *KEY, "doc_id"), allowMissingColumns=True)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            filters, keys = batch.column("filter"), batch.column("k0").fill_null(0).to_numpy().view(np.uint64)
            hit = np.zeros(len(keys), bool)
            new = np.flatnonzero(filters.is_valid().to_numpy(zero_copy_only=False))
            for start, end in pairwise([-1, *new.tolist(), len(keys)]):
                if start >= 0:
                    table = CuckooFilter.from_bytes(filters[start].as_py())
                # A shard without repeated keys has no filter. Another's then lets some of its references
                # pass, which the exact table drops.
                if table and end > start + 1:
                    hit[start + 1 : end] = table.contains(keys[start + 1 : end])
            yield batch.select([*KEY, "doc_id"]).filter(pa.array(hit))

    placed = rows.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("filter").isNull())
    return placed.mapInArrow(test, "k0 bigint, k1 bigint, doc_id bigint")


def _maybe_repeated(index: LineIndex, references: DataFrame) -> DataFrame:
    """``references`` without those that the filters rule out."""
    size = index.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    if size > FILTER_BYTES:
        return _tested_by_shard(index, references)
    tables = {r["shard"]: CuckooFilter.from_bytes(r["filter"]) for r in index.filters.collect()}
    shards = index.shards

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        k0, k1 = (batch.column(i).to_numpy() for i in (0, 1))
        hit = np.zeros(len(k0), bool)
        shard = k1 % shards
        for s in np.unique(shard):
            if int(s) in tables:
                mine = shard == s
                hit[mine] = tables[int(s)].contains(k0[mine].view(np.uint64))
        return batch.filter(pa.array(hit))

    return map_batches(references.select(*KEY, "doc_id"), make, "k0 bigint, k1 bigint, doc_id bigint")


def _rewritten(text: str, keys: np.ndarray | None, min_characters: int) -> tuple[str, int, int]:
    """(text without the lines of these keys, its lines, how many went)."""
    if keys is None:
        return text, text.count("\n") + 1, 0
    drop = {k.tobytes() for k in np.asarray(keys, "<i8").reshape(-1, 2)}
    lines = text.encode().split(b"\n")
    kept = [x for x in lines if _key(x, min_characters) not in drop]
    return b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)


def without_repeated_lines(documents: DataFrame, index: LineIndex, result: str = "without") -> DataFrame:
    """Every row of ``documents``, which ``index`` covers, with the column ``result`` added: a
    struct of the text without repeated lines, n_lines and n_dropped.

    A key in at least ``min_documents`` documents loses its lines everywhere but in the
    document with the largest doc_id. The other lines stay in order, joined by newlines.
    """
    keys = f"{result} keys"  # replaced below, so it cannot clash for long
    drops = (
        _maybe_repeated(index, index.references).join(index.repeated, KEY).where("doc_id < last_doc")
        .groupBy("doc_id").agg(F.flatten(F.collect_list(F.array(*KEY))).alias(keys))
    )
    min_characters = index.min_characters

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def rewritten(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, dropped in batches:
            rows = [_rewritten(t, k, min_characters) for t, k in zip(text, dropped, strict=True)]
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return documents.join(drops, "doc_id", "left").withColumn(
        result, rewritten(F.coalesce("text", F.lit("")), F.col(f"`{keys}`"))).drop(keys)
