"""Find passages that occur more than once in a corpus, by factors that are cut by content.

A text is cut into factors. A factor reaches as far as the windows of ``WINDOW`` words go on
choosing the same anchor, the smallest hash of the eight-word runs in the window. The choice
depends on the window's words alone, so equal passages are cut in the same places and can only
match factors filed under the same anchor: these are the reference blocks. Relative Lempel-Ziv
parsing would cut where the longest match with a block ends instead, for which every task would
need the index of all blocks.

* An anchor found once has no partner, and its windows are unique.
* A factor that equals a reference block whole is a duplicate span.
* Where a passage begins or ends, factors differ outside it. So when an anchor has several
  different factors, each is checked window by window against the others.

The result is exact: a word is removed when a window that covers it occurs anywhere else, in
the same document or another. Only whole windows count, so shorter repeats stay. Words are what
white space separates. Null and empty texts have none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import as_bytes, map_batches, stored

WINDOW = 35
ANCHOR_WORDS = 8
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_OTHER_BASE = 0xC2B2AE3D27D4EB4F
DOC = ["doc_id", "version"]  # version tells apart rows that share a doc_id


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Hashes:
    """Rolling hashes of any run of a text's words, from prefix sums modulo 2**64."""

    def __init__(self, words: list[bytes], base: int):
        digest, n = xxhash.xxh64_intdigest, len(words)
        one = np.fromiter(map(digest, words), np.uint64, n)
        with np.errstate(over="ignore"):
            self.up = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])
            down = np.cumprod(np.full(n, pow(base, -1, 1 << 64), np.uint64))
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(one * down, dtype=np.uint64)])

    def runs(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``first`` up to, not including, ``end``."""
        with np.errstate(over="ignore"):
            return _mixed((self.sums[end] - self.sums[first]) * self.up[first])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def _factors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, hash of the factor's words, first window, last window) of a text's factors."""
    hashes = _Hashes(words, _BASE)
    at = np.arange(len(words) - ANCHOR_WORDS + 1)
    starts = hashes.runs(at, at + ANCHOR_WORDS)
    anchors = _lowest(starts, WINDOW - ANCHOR_WORDS + 1)
    # The next window has another anchor, or the same one further on when this window began with
    # it. In both cases a factor ends, so that two equal windows never share a factor.
    ends = (anchors[1:] != anchors[:-1]) | (starts[: len(anchors) - 1] == anchors[:-1])
    first = np.concatenate([[0], np.flatnonzero(ends) + 1])
    last = np.append(first[1:], len(anchors)) - 1
    return anchors[first], hashes.runs(first, last + WINDOW), first, last


def _versioned(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.hash(text).alias("version"), text.alias("text"))


def _with_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """The texts with the spans of the same document; a null doc_id equals another."""
    docs, spans = _versioned(documents), spans.withColumnsRenamed({c: f"{c}_of_spans" for c in DOC})
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of_spans")) for c in DOC]
    return docs.join(spans, same, how).select(*DOC, "text", "spans")


def factors(documents: DataFrame) -> DataFrame:
    """(anchor, factor, doc_id, version, first, last) for every text of a window or more."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, rows = [], []
        for row, text in enumerate(as_bytes(batch.column(2))):
            words = text.split()
            if len(words) >= WINDOW:
                parts.append(_factors(words))
                rows.append(np.full(len(parts[-1][0]), row))
        if not parts:
            parts, rows = [(np.empty(0, np.uint64),) * 4], [np.empty(0, np.int64)]
        anchor, factor, first, last = (np.concatenate(x) for x in zip(*parts, strict=True))
        own = batch.select([0, 1]).take(pa.array(np.concatenate(rows)))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(factor.view(np.int64)), own.column(0), own.column(1),
             pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
            ["anchor", "factor", *DOC, "first", "last"])

    return map_batches(
        _versioned(documents), make,
        "anchor bigint, factor bigint, doc_id bigint, version int, first int, last int")


def _windows(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """(h0, h1, doc_id, version, at, whole): the windows of the sampled factors."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, rows = [], []
        for row, (text, spans) in enumerate(zip(as_bytes(batch.column(2)), batch.column(3).to_pylist(), strict=True)):
            words = text.split()
            at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
            whole = np.concatenate([np.full(s["last"] + 1 - s["first"], s["whole"]) for s in spans])
            parts.append((_Hashes(words, _BASE).runs(at, at + WINDOW).view(np.int64),
                          _Hashes(words, _OTHER_BASE).runs(at, at + WINDOW).view(np.int64), at.astype(np.int32), whole))
            rows.append(np.full(len(at), row))
        h0, h1, at, whole = (pa.array(np.concatenate(x)) for x in zip(*parts, strict=True))
        own = batch.select([0, 1]).take(pa.array(np.concatenate(rows)))
        return pa.RecordBatch.from_arrays([h0, h1, own.column(0), own.column(1), at, whole],
                                          ["h0", "h1", *DOC, "at", "whole"])

    spans = samples.groupBy(*DOC).agg(F.collect_list(F.struct("first", "last", "whole")).alias("spans"))
    return map_batches(_with_spans(documents, spans, "inner"), make, "h0 bigint, h1 bigint, doc_id bigint, version int, at int, whole boolean")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, version, first, last): runs of windows that also occur elsewhere."""
    parsed = stored(factors(documents), "repeats-factors")
    # Stored before the join: Spark splits a frequent anchor only if neither side is aggregated just before.
    anchors = stored(parsed.groupBy("anchor").count().where("count > 1").select("anchor"), "repeats-anchors")
    shared = stored(parsed.join(anchors, "anchor"), "repeats-shared")
    kinds = stored(
        shared.groupBy("anchor", "factor")
        .agg(F.count("*").alias("copies"), F.min(F.struct(*DOC, "first", "last")).alias("sample")), "repeats-kinds")
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    samples = kinds.join(mixed, "anchor").select("sample.*", (F.col("copies") > 1).alias("whole"))
    windows = stored(_windows(documents, samples), "repeats-windows")
    again = windows.groupBy("h0", "h1").count().where("count > 1").select("h0", "h1")
    edges = windows.where("not whole").join(again, ["h0", "h1"]).select(*DOC, F.col("at").alias("first"), F.col("at").alias("last"))
    whole = shared.join(kinds.where("copies > 1").select("anchor", "factor"), ["anchor", "factor"])
    return whole.select(*DOC, "first", "last").unionByName(edges)


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed, spans) for every row of ``documents``.

    ``text`` has the words that no repeated window covers, joined by single spaces; ``spans``
    lists the removed runs of words as [first, end).
    """

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, n_words, n_removed, removed = [], [], [], []
        for text, spans in zip(as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            if spans:
                first, last = (np.array([s[k] for s in spans]) for k in ("first", "last"))
                np.add.at(edges, first, 1)
                np.add.at(edges, last + WINDOW, -1)
            gone = np.cumsum(edges)[:-1] > 0
            cuts = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
            keep = np.flatnonzero(~gone)
            kept.append(b" ".join(words[i] for i in keep) if spans else b" ".join(words))
            n_words.append(len(words))
            n_removed.append(len(words) - len(keep))
            removed.append([{"first": int(a), "end": int(b)} for a, b in cuts])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
            ["doc_id", "text", "n_words", "n_removed", "spans"])

    spans = repeated_spans(documents).groupBy(*DOC).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = _with_spans(documents, spans, "left").select("doc_id", "text", "spans")
    return map_batches(
        joined, make,
        "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<first:int,end:int>>")
