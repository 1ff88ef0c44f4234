"""Mine hard negatives with an inverted multi-index.

For each anchor and each of its positives, the best rows of the same label, this finds the
best rows of another label that are similar to the anchor, but less so than the positive.

The index splits vectors in two halves. Each half has a codebook of ``CODEWORDS`` centres, and a
pair of centres is a cell. A centre bounds the half-score of all its rows: their inner product
with half an anchor is at most that of the centre plus the anchor's length times the centre's
radius. A search visits the cells by the sum of their two half-bounds, highest first, with a heap that
holds only the cells next to visited ones. It stops when no unvisited cell can reach the
window, or all results in it are higher than the next bound. So the result is exact, and the
codebooks only decide how many cells a search visits.

The index lies in blocks of ``BLOCK_ROWS`` rows with cells and radii of their own, and the anchors in
packs. Every pack meets every block once, and what the blocks find is merged by rank. One search finds
the positives, a second the negatives of all positives of an anchor.

Components are scaled and rounded down to whole numbers, and a score is their exact inner product; it
must fit 64 bits. Rows with a null id, a null label, a null vector, or a null or non-finite component
take no part. A shorter vector counts as if it ended in zeros. Candidates equal in id and
score count once, and repeated anchors too. A row is no candidate of an anchor with its id.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.frames import stored

CODEWORDS = 8  # of each half
SAMPLE_ROWS = 20_000  # the codebooks are fitted on so many rows, chosen by a hash of their id
BLOCK_ROWS = 16_384
PACK_ROWS = 512
EXACT = 2**53  # below it, doubles add whole numbers exactly

_NONE = np.iinfo(np.int64).max  # what a row must score where nothing more is wanted


def _rows(vectors: DataFrame, scale: int) -> DataFrame:
    """The rows that take part, with whole components."""
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(scale * x).cast("double"))
    return vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable).select(
        F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _codebooks(rows: DataFrame, width: int) -> list[np.ndarray]:
    """``CODEWORDS`` centres for each half, by Lloyd's method on a sample of bounded size."""
    share = max(1, rows.count() // SAMPLE_ROWS)  # leaves little more than the sample to be sorted
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select(
        "vector").toArrow()
    x = _matrix(sample.column("vector").combine_chunks(), width) if sample.num_rows else np.zeros((1, width))
    books = []
    for half in np.split(x, [width // 2], axis=1):
        centres = half[np.linspace(0, len(half) - 1, CODEWORDS).astype(int)]
        for _ in range(10):
            nearest = _nearest(half, centres)
            centres = np.stack([half[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        books.append(centres)
    return books


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * half @ centres.T, axis=1)


def _packed(rows: DataFrame, size: int, schema: str, pack: Callable[[pa.Table, int], dict]) -> DataFrame:
    """One row made by ``pack`` for each ``size`` rows or fewer of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = TaskContext.get().partitionId() << 32

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number, held
            if held:
                yield pa.RecordBatch.from_pylist([pack(pa.Table.from_batches(held).combine_chunks(), number)])
            number, held = number + 1, []

        for batch in batches:
            while batch.num_rows:
                room = size - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == size:
                    yield from flush()
        yield from flush()

    return rows.mapInArrow(run, schema)


def _index(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of rows sorted by their cell; ``cells`` holds the cell of each row."""
    books = _codebooks(rows, width)

    def pack(table: pa.Table, number: int) -> dict:
        x = _matrix(table["vector"].chunk(0), width)
        left, right = (_nearest(h, b) for h, b in zip(np.split(x, [width // 2], axis=1), books, strict=True))
        cells = left * CODEWORDS + right
        order = np.argsort(cells, kind="stable")
        ids, labels = (table[c].to_numpy()[order] for c in ("id", "label"))
        return {"block": number, "ids": ids.tobytes(), "labels": labels.tobytes(), "vectors": x[order].tobytes(),
                "cells": cells[order].tobytes()}

    return _packed(rows, BLOCK_ROWS, "block bigint, ids binary, labels binary, vectors binary, cells binary", pack)


class _Block:
    """A block's cells, with the centres and radii of the halves of its own rows."""

    def __init__(self, ids: bytes, labels: bytes, vectors: bytes, cells: bytes):
        self.ids, self.labels, self.cells = (np.frombuffer(x, np.int64) for x in (ids, labels, cells))
        self.vectors = np.frombuffer(vectors).reshape(len(self.ids), -1)
        self.ends = np.searchsorted(self.cells, np.arange(CODEWORDS**2 + 1))
        self.longest = float(np.sqrt((self.vectors**2).sum(1).max(initial=0)))
        self.whole = None
        halves = np.split(self.vectors, [self.vectors.shape[1] // 2], axis=1)
        self.halves = []
        for half, code in zip(halves, (self.cells // CODEWORDS, self.cells % CODEWORDS), strict=True):
            centres, radii = np.zeros((CODEWORDS, half.shape[1])), np.full(CODEWORDS, -np.inf)
            for c in np.unique(code):
                own = half[code == c]
                centres[c] = own.mean(0)
                radii[c] = np.sqrt(((own - centres[c]) ** 2).sum(1).max())
            self.halves.append((centres, radii))

    def scores(self, cell: int, anchor: np.ndarray, length: float) -> np.ndarray:
        rows = slice(self.ends[cell], self.ends[cell + 1])
        if self.longest * length < EXACT:
            return (self.vectors[rows] @ anchor).astype(np.int64)
        if self.whole is None:
            self.whole = self.vectors.astype(np.int64)
        return self.whole[rows] @ anchor.astype(np.int64)

    def visited(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """(bound, cell) by falling bounds: no row of this or a later cell scores higher."""
        parts = np.split(anchor, [len(anchor) // 2])
        bounds = [centres @ part + radii * np.sqrt(part @ part) if part.any() else np.where(radii < 0, -np.inf, 0.0)
                  for part, (centres, radii) in zip(parts, self.halves, strict=True)]
        slack = 1 + 1e-9 * self.longest * float(np.sqrt(anchor @ anchor))  # for rounding
        left, right = (np.argsort(-b) for b in bounds)
        heap, seen = [(-(bounds[0][left[0]] + bounds[1][right[0]]), 0, 0)], {(0, 0)}
        while heap and heap[0][0] < np.inf:
            bound, i, j = heapq.heappop(heap)
            yield slack - bound, int(left[i] * CODEWORDS + right[j])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < CODEWORDS and b < CODEWORDS and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-(bounds[0][left[a]] + bounds[1][right[b]]), a, b))


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The best ``k`` distinct (-score, id)."""
    out: list[tuple[int, int]] = []
    for i in np.lexsort((ids, -scores)):
        if not out or out[-1] != (-int(scores[i]), int(ids[i])):
            if len(out) == k:
                break
            out.append((-int(scores[i]), int(ids[i])))
    return out


def _search(
    block: _Block, anchor: int, label: int, vector: np.ndarray, windows: np.ndarray, same: bool, k: int,
) -> list[list[tuple[int, int]]]:
    """For each (low, high) in ``windows``, the best ``k`` rows with a score in it, as (-score, id)."""
    length = float(np.sqrt(vector @ vector))
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    least = [low if low <= high else _NONE for low, high in windows.tolist()]  # what a row must score to be among the best
    for bound, cell in block.visited(vector):
        if bound < min(least):
            break
        rows = slice(block.ends[cell], block.ends[cell + 1])
        scores = block.scores(cell, vector, length)
        fits = (scores >= min(least)) & ((block.labels[rows] == label) == same) & (block.ids[rows] != anchor)
        if not fits.any():
            continue
        ids, scores = block.ids[rows][fits], scores[fits]
        for w, high in enumerate(windows[:, 1]):
            inside = (scores >= least[w]) & (scores <= high)
            if inside.any():
                best[w] = sorted({*best[w], *_first(ids[inside], scores[inside], k)})[:k]
                if len(best[w]) == k:
                    least[w] = -best[w][-1][0]
    return best


def _packs(anchors: DataFrame, width: int, windows: Callable[[list], list[tuple[int, int]]]) -> DataFrame:
    """Anchors in packs, each with the ``windows`` made of its ``positives``."""

    def pack(table: pa.Table, number: int) -> dict:
        made = [windows(p) for p in table["positives"].to_pylist()]
        most = max(map(len, made))
        filled = np.array([[*w, *[(1, 0)] * (most - len(w))] for w in made], np.int64)
        numbers = {f"anchor_{c}": table[c].to_numpy().tobytes() for c in ("id", "label", "key")}
        return numbers | {"anchor_vectors": _matrix(table["vector"].chunk(0), width).tobytes(), "windows": filled.tobytes()}

    packs = -(-anchors.count() // PACK_ROWS)
    return _packed(anchors.repartition(max(1, packs), "key"), PACK_ROWS,
                   "anchor_id binary, anchor_label binary, anchor_key binary, anchor_vectors binary, windows binary", pack)


def _found(packs: DataFrame, index: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor, key, slot, id, score, rank): the best ``k`` rows for each window of each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                block = _Block(*(row[c] for c in ("ids", "labels", "vectors", "cells")))
                ids, labels, keys = (np.frombuffer(row[f"anchor_{c}"], np.int64).tolist() for c in ("id", "label", "key"))
                vectors = np.frombuffer(row["anchor_vectors"]).reshape(len(ids), -1)
                windows = np.frombuffer(row["windows"], np.int64).reshape(len(ids), -1, 2)
                hits = [
                    (anchor, key, slot, found, -score)
                    for anchor, label, key, v, w in zip(ids, labels, keys, vectors, windows, strict=True)
                    for slot, best in enumerate(_search(block, anchor, label, v, w, same, k)) for score, found in best]
                columns = np.array(hits, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "key", "slot", "id", "score"])

    # Spark takes packs of binary columns for small and would broadcast them all; here a task reads a few files of each side.
    met = index.drop("block").crossJoin(stored(packs, "packs").hint("shuffle_replicate_nl"))
    found = met.mapInArrow(run, "anchor bigint, key bigint, slot bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "key", "slot").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has the columns ``id``, ``label`` and ``vector``; ``is_anchor`` is a condition on
    ``id`` and ``label``. A negative scores ``low`` to ``high`` percent of its positive. Higher
    scores come first, and the smaller id of equals. Components are multiplied by ``scale`` first.
    """
    rows = _rows(vectors, scale)
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    index = stored(_index(rows, width), "vector-index")
    anchors = stored(rows.where(is_anchor).distinct().withColumn("key", F.xxhash64("id", "label", "vector")), "anchors")
    anywhere = [(-_NONE, _NONE)]
    nearest = stored(
        _found(_packs(anchors.withColumn("positives", F.lit(None).cast("array<bigint>")), width, lambda _: anywhere), index, True, positives)
        .select("anchor", "key", (F.col("rank") - 1).cast("bigint").alias("slot"), F.col("id").alias("positive_id"),
                F.col("score").alias("positive_score")), "positives")
    scores = nearest.groupBy(F.col("anchor").alias("id"), "key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    within = lambda scores: [(-(-low * s // 100), high * s // 100) for s in scores]
    found = _found(_packs(anchors.join(scores, ["id", "key"]), width, within), index, False, negatives)
    return found.join(nearest, ["anchor", "key", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
