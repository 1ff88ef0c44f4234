"""Find test items in training text with a distributed positional inverted index.

``build`` cuts the documents into blocks and stores, for each block and term, the term's
positions in the block, so a frequent term has many short posting lists rather than one long
one. ``search`` takes each window of a test item, starts from the postings of its rarest term,
shifts them by the term's offset in the window and intersects them with the shifted postings of
the next rarest terms until the phrase is confirmed or ruled out. It also reports items whose
rarest terms all occur close together without forming the phrase.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. An item
shorter than a window is one window; an item or document without terms, or with a null text,
matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import as_bytes, stored, texts

WINDOW = 10
NEAR_TERMS = 6  # the item's rarest terms that must be close together
PART_CHARACTERS = 10_000_000  # of test items searched for at a time, which bounds what goes to every task
_CANDIDATES = 2_000_000  # phrase candidates checked at a time

_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
INDEX_SCHEMA = "block bigint, term binary, positions array<int>, doc_ids array<bigint>"


def terms(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def build(documents: DataFrame, vocabulary: set[bytes] | None = None) -> DataFrame:
    """The index: (block, term, positions, doc_ids).

    Rows with a term hold its positions in the block, in ascending order. One row a block has a
    null term and lists the block's documents with the position where each begins; an unused
    position separates them. ``vocabulary`` keeps the postings of these terms only, which is
    enough to search for texts made of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            if batch.num_rows:
                yield _block((TaskContext.get().partitionId() << 32) + number, batch, vocabulary)

    return stored(texts(documents).mapInArrow(run, INDEX_SCHEMA), "positional-index")


def _block(block: int, batch: pa.RecordBatch, vocabulary: set[bytes] | None) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {t: i for i, t in enumerate(sorted(vocabulary))} if vocabulary is not None else {}
    starts, found = [0], []  # each place of a term as one number, the term's number above the position
    for text in as_bytes(batch.column(1)):
        words = terms(text)
        if vocabulary is None:
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
        else:
            ids = np.fromiter((numbers.get(w, -1) for w in words), np.int32, len(words))
        at = np.flatnonzero(ids >= 0)
        found.append(ids[at].astype(np.int64) << 32 | at + starts[-1])
        starts.append(starts[-1] + len(words) + 1)
    places = np.concatenate(found)
    del found
    places.sort()
    names = list(numbers)
    ends = np.searchsorted(places, np.arange(len(names) + 1, dtype=np.int64) << 32).astype(np.int32)
    used = np.flatnonzero(np.diff(ends))
    ends = np.append(ends[used], len(places))
    rows = len(used) + 1
    positions = np.empty(len(places) + len(starts), np.int32)
    positions[: len(places)] = places  # the lower half
    positions[len(places) :] = starts
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(rows, block)),
        pa.array([*(names[i] for i in used), None], pa.binary()),
        pa.ListArray.from_arrays(pa.array(np.append(ends, len(positions)).astype(np.int32)), pa.array(positions)),
        pa.array([None] * (rows - 1) + [batch.column(0).to_pylist()], pa.list_(pa.int64())),
    ], ["block", "term", "positions", "doc_ids"])


@dataclass(frozen=True)
class TestItems:
    """Test items as one stream of term numbers, and their windows."""

    names: list[str]
    numbers: dict[bytes, int]
    stream: np.ndarray  # term numbers of all items, one after the other
    starts: np.ndarray  # where each window begins in the stream
    widths: np.ndarray
    item: np.ndarray  # each window's item
    by_rarity: np.ndarray  # each window's offsets, rarest term first; -1 beyond its width
    near: list[np.ndarray]  # each item's rarest distinct terms
    spans: np.ndarray  # each item's length in words


def _parts(items: DataFrame, id_column: str, most: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """(id, terms) of the test items, in parts of about ``most`` characters; an item stays whole."""
    named = items.select(F.col(id_column).cast("string").alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // most
    for part in range(parts):
        rows = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        yield [(name, terms(text.encode())) for name, text in rows]


def _windows(items: list[tuple[str, list[bytes]]], frequency: dict[bytes, int], window: int) -> TestItems:
    items = [(n, w) for n, w in items if w and n is not None]
    numbers = {t: i for i, t in enumerate(sorted({t for _, w in items for t in w}))}
    counts = np.array([frequency.get(t, 0) for t in numbers] or [0], np.int64)
    stream = np.array([numbers[t] for _, w in items for t in w], np.int32)
    begins = np.cumsum([0, *(len(w) for _, w in items)])
    starts = [np.arange(b, b + max(1, len(w) - window + 1)) for b, (_, w) in zip(begins[:-1], items, strict=True)]
    item = np.repeat(np.arange(len(items)), [len(s) for s in starts])
    widths = np.array([min(window, len(w)) for _, w in items], np.int64)[item]
    starts = np.concatenate([*starts, []]).astype(np.int64)
    offsets = np.arange(window)
    inside = offsets[None, :] < widths[:, None]
    rarity = np.where(inside, counts[stream[np.minimum(starts[:, None] + offsets, max(0, len(stream) - 1))]]
                      if len(stream) else 0, np.iinfo(np.int64).max)
    by_rarity = np.argsort(rarity, axis=1, kind="stable").astype(np.int16)
    by_rarity[~np.take_along_axis(inside, by_rarity, 1)] = -1
    near = []
    for b, (_, w) in zip(begins[:-1], items, strict=True):
        own = np.unique(stream[b : b + len(w)])
        near.append(own[np.argsort(counts[own], kind="stable")][:NEAR_TERMS])
    return TestItems([n for n, _ in items], numbers, stream, starts, widths, item, by_rarity, near,
                     np.array([len(w) for _, w in items], np.int64))


def _phrases(tests: TestItems, postings: dict[int, np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(window, position) of every occurrence of a window in a block of ``size`` positions."""
    text = np.full(size + int(tests.widths.max(initial=1)), -1, np.int32)
    for term, at in postings.items():
        text[at] = term
    rarest = tests.stream[tests.starts + tests.by_rarity[:, 0]]
    lengths = np.array([len(postings.get(int(t), ())) for t in rarest], np.int64)
    todo = np.flatnonzero(lengths)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[todo]) // _CANDIDATES)) + 1
    for part in np.split(todo, cuts):
        if not len(part):
            continue
        window = np.repeat(part, lengths[part])
        start = np.concatenate([postings[int(rarest[w])] - tests.by_rarity[w, 0] for w in part])
        for k in range(1, tests.by_rarity.shape[1]):
            offset = tests.by_rarity[window, k]
            keep = (start >= 0) & ((offset < 0) | (text[start + offset] == tests.stream[tests.starts[window] + offset]))
            window, start = window[keep], start[keep]
        keep = start >= 0
        yield window[keep], start[keep]


def _near(tests: TestItems, postings: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
    """(item, position) where all of an item's rarest terms lie within its own length."""
    for item, own in enumerate(tests.near):
        if len(own) < 2 or any(int(t) not in postings for t in own):
            continue
        at, reach = postings[int(own[0])], int(tests.spans[item])
        for term in own[1:]:
            other = postings[int(term)]
            after = np.searchsorted(other, at)
            close = np.minimum(np.abs(other[np.minimum(after, len(other) - 1)] - at),
                               np.abs(at - other[np.maximum(after - 1, 0)]))
            at = at[close <= reach]
        yield from ((item, int(p)) for p in at)


def search(index: DataFrame, items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> DataFrame:
    """Matches of the test items in every indexed document.

    Returns (doc_id, n_words, n_hit, items, near_items, spans): the document's words, those inside
    an occurrence of a window, the ids of the items with such windows and of the items whose
    rarest terms are close together, both sorted and distinct, and the runs of words that were
    hit as [first, end).
    """
    spark = index.sparkSession
    # As an Arrow table, it needs no Python workers of its own.
    wanted = spark.createDataFrame(pa.table({"term": pa.array({t for _, w in items for t in w}, pa.binary())}))
    frequency = {
        bytes(r[0]): r[1] for r in index.join(F.broadcast(wanted), "term").groupBy("term")
        .agg(F.sum(F.size("positions"))).collect()
    }
    tests = spark.sparkContext.broadcast(_windows(items, frequency, window))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        t = tests.value
        directory = rows[rows["term"].isna()].iloc[0]
        begins, doc_ids = np.asarray(directory["positions"], np.int64), directory["doc_ids"]
        postings = {
            t.numbers[bytes(term)]: np.asarray(at, np.int32)
            for term, at in zip(rows["term"], rows["positions"], strict=True) if term is not None and bytes(term) in t.numbers
        }
        edges = np.zeros(begins[-1] + 1, np.int32)  # short numbers, as a block has millions of places
        hits: list[set[str]] = [set() for _ in doc_ids]
        near: list[set[str]] = [set() for _ in doc_ids]
        for window_number, start in _phrases(t, postings, int(begins[-1])):
            np.add.at(edges, start, 1)
            np.add.at(edges, start + t.widths[window_number], -1)
            docs = np.searchsorted(begins, start, "right") - 1
            for doc, item in np.unique(np.stack([docs, t.item[window_number]], 1), axis=0):
                hits[doc].add(t.names[item])
        for item, at in _near(t, postings):
            near[np.searchsorted(begins, at, "right") - 1].add(t.names[item])
        hit = np.cumsum(edges[:-1], dtype=np.int32) > 0
        covered = np.zeros(len(edges), np.int32)
        np.cumsum(hit, out=covered[1:])
        spans: list[list[dict]] = [[] for _ in doc_ids]
        for first, end in np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2):
            doc = np.searchsorted(begins, first, "right") - 1
            spans[doc].append({"first": int(first - begins[doc]), "end": int(end - begins[doc])})
        return pd.DataFrame({
            "doc_id": pd.array(doc_ids, "Int64"), "n_words": np.diff(begins) - 1,
            "n_hit": (covered[begins[1:]] - covered[begins[:-1]]).astype(np.int64),
            "items": [sorted(x) for x in hits], "near_items": [sorted(x) for x in near],
            "spans": spans,
        })

    kept = index.join(F.broadcast(wanted), "term", "left_semi").unionByName(index.where("term is null"))
    return kept.groupBy("block").applyInPandas(
        find, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>, "
              "spans array<struct<first:int,end:int>>")


def contamination(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, id_column: str = "item_id", part_characters: int = PART_CHARACTERS,
) -> DataFrame:
    """``search`` for all ``items`` in ``documents``, through an index of the terms they use.

    Large test sets are searched for in parts, each through an index of its own terms, and the
    matches of the parts are united.
    """
    look = lambda docs, tests: search(build(docs, {t for _, w in tests for t in w}), tests, window)
    parts = _parts(items, id_column, part_characters)
    first, second = next(parts), next(parts, None)
    if second is None:
        return look(documents, first)
    # A number of their own tells rows apart whose doc_id is null or shared.
    numbered = stored(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-documents")
    texts_only = numbered.select(F.col("row").alias("doc_id"), "text")
    found = [stored(look(texts_only, tests), "part-matches") for tests in chain([first, second], parts)]
    joined = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    united = reduce(DataFrame.unionByName, found).groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), joined("items").alias("items"), joined("near_items").alias("near_items"),
        joined("spans").alias("spans"))
    # Spans of different parts may overlap; by their starts, each adds what lies beyond those before it.
    spans = F.aggregate(
        "spans", F.expr("array(named_struct('first', 0, 'end', 0))"),
        lambda done, s: F.when(
            s["first"] > F.element_at(done, -1)["end"], F.concat(done, F.array(s))
        ).otherwise(F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))))
    merged = united.withColumn("spans", F.filter(spans, lambda s: s["end"] > s["first"])).withColumn(
        "n_hit", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"]))
    return numbered.select("doc_id", "row").join(merged, "row").select(
        "doc_id", "n_words", "n_hit", "items", "near_items", "spans")
