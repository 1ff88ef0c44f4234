"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most two bits, and
belong to one group when links join them. The search for links:

1. Equal fingerprints are collapsed first, so exact copies cost one row.
2. A fingerprint is embedded as the number of set bits in each of its 16 segments of 4 bits.
   One flipped bit moves the embedding by one step along one axis, so the Manhattan distance
   of two embeddings never exceeds the Hamming distance of the fingerprints.
3. Grid range join: every point is entered in its own grid cell and in the cells one step
   away. Points within distance two then meet in at least one cell. Cells with one point hold
   no pair and go; for random fingerprints that is nearly all of them.
4. Exact check: two fingerprints differ in at most two bits exactly when some 64-bit value
   differs from each of them in at most one. The points left in a cell are keyed by these
   values. A value has at most 65 fingerprints around it, so no group grows with the data and
   no cell is expanded into all its pairs.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.frames import as_bytes, map_batches, stored, texts
from lethe.operators.graph import connected_components

SHINGLE_WORDS = 3
SEED = 42
SEGMENTS = 16  # of four bits each
_ROWS = 1 << 16  # hashes unpacked to bits at a time


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    Words are what white space separates, with A-Z lower-cased. Bit i is set when more than
    half of the shingles' XXH64 hashes have it set. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    digest, count = xxhash.xxh64_intdigest, len(words) - size + 1
    hashes = np.fromiter((digest(g, SEED) for g in grams), np.uint64, count).view(np.uint8).reshape(-1, 8)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, count, _ROWS):
        set_bits += np.unpackbits(hashes[i : i + _ROWS], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint bigint), one row per row of ``documents``."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t, shingle_words) for t in as_bytes(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return map_batches(texts(documents), make, "doc_id bigint, fingerprint bigint")


def _embedded(column: str) -> str:
    """SQL for the set bits of each 4-bit segment, one count per hexadecimal digit."""
    high, odd = f"shiftrightunsigned({column}, 1)", f"{0x5555555555555555}L"
    pairs = f"(shiftleft({column} & {high} & {odd}, 1) | (({column} ^ {high}) & {odd}))"
    return f"(({pairs} & {0x3333333333333333}L) + (shiftrightunsigned({pairs}, 2) & {0x3333333333333333}L))"


def links(prints: DataFrame) -> DataFrame:
    """(src, dst) pairs of distinct fingerprints at most two bits apart.

    ``prints`` has distinct values in ``fingerprint``. Not every such pair is listed, but the
    listed ones join the same groups.
    """
    steps = ["point"]
    for i in range(SEGMENTS):
        count = f"(shiftrightunsigned(point, {4 * i}) & 15)"
        step = 1 << (4 * i)
        steps += [f"if({count} < 4, point + {step}L, null)", f"if({count} > 0, point - {step}L, null)"]
    cells = (
        prints.select("fingerprint", F.expr(_embedded("fingerprint")).alias("point"))
        .select("fingerprint", "point", F.explode(F.expr(f"array({', '.join(steps)})")).alias("cell"))
        .where("cell is not null")
    )
    # Stored, so that the join below may split a cell in which very many fingerprints meet.
    shared = stored(
        cells.groupBy("cell").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
        .where("lo < hi").select("cell"), "simhash-cells")
    # A value one flip away lies in the cell when the flip is in the segment where cell and
    # point differ, and sets or clears a bit as the cell asks.
    flips = F.expr(
        "case when cell = point then array(fingerprint) else "
        "transform(filter(sequence(0, 63), b -> "
        "if(shiftright(fingerprint, b) & 1 = 1, point - shiftleft(1L, b - b % 4), "
        "point + shiftleft(1L, b - b % 4)) = cell), b -> fingerprint ^ shiftleft(1L, b)) end"
    )
    near = cells.join(shared, "cell").select("fingerprint", F.explode(flips).alias("between"))
    first = F.min("fingerprint").over(Window.partitionBy("between"))
    return near.select(F.col("fingerprint").alias("src"), first.alias("dst")).where("src != dst").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    """
    prints = stored(fingerprints(documents, shingle_words), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(links(distinct)).select(F.col("node").alias("fingerprint"), "component")
    rooted = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    roots = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(rooted.join(roots, "component").select("fingerprint", "component_id"), "simhash-labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
