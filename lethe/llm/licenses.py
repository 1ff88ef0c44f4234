"""Find the licenses that texts state, by diagonal voting over runs of words.

1. Every run of ``GRAM_WORDS`` words of every text is joined by its hash to the places where
   known license wordings have it.
2. Where a text repeats a wording, all matches lie on one diagonal: the place in the text less
   the place in the wording is the place where the wording would begin. Matches are counted by
   diagonal. Words left out or put in move the rest of a wording to a diagonal nearby, so
   neighbouring diagonals are merged.
3. Around each merged diagonal with enough votes, the text's words are compared with the
   wording's. A wording is found when all but a tenth of its words stand there in order; one of
   under ten words must stand there unchanged. Of wordings found in the same place the one with
   more words in common counts.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Null and
empty texts have none. Repeated rows each get their result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.frames import as_bytes, map_batches, stored
from lethe.llm.license_texts import all_notices

GRAM_WORDS = 4
ENOUGH_VOTES = 0.25  # of the runs of words of a wording

#: Phrases that name a license by themselves.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15


def terms(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _runs(words: list[bytes]) -> np.ndarray:
    """Hashes of every ``GRAM_WORDS`` consecutive words."""
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - GRAM_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(GRAM_WORDS):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(_BASE) + one[i : i + n]
    return out.view(np.int64)


def _allowed(n_words: int) -> int:
    """How many words of a wording of ``n_words`` may be missing."""
    return n_words // 10


def _in_common(wording: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """Length of the longest common subsequence, and how many of ``words`` it needs from the first on.

    ``left`` has one bit for each word of the wording, which is cleared when the sequence grows.
    """
    places: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(wording):
        places[word] |= 1 << i
    left = every = (1 << len(wording)) - 1
    length = end = 0
    for i, word in enumerate(words):
        if same := left & places.get(word, 0):
            left = ((left + same) | (left - same)) & every
            if (now := len(wording) - left.bit_count()) > length:
                length, end = now, i + 1
    return length, end


def _candidates(documents: DataFrame, wordings: list[list[bytes]]) -> DataFrame:
    """(doc_id, version, wording, low, high): merged diagonals with enough votes."""
    spark = documents.sparkSession
    # As Arrow tables, their small size is known, so that the runs of all texts need not be shuffled.
    runs_of = [(h, w, at) for w, words in enumerate(wordings) for at, h in enumerate(_runs(words).tolist())]
    known = spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in zip(*runs_of, strict=True)], ["run", "wording", "at"]))
    lengths = [len(words) for words in wordings]
    needed = spark.createDataFrame(pa.table({
        "wording": range(len(lengths)), "reach": map(_allowed, lengths), "needed": [ENOUGH_VOTES * (n - GRAM_WORDS + 1) for n in lengths]}))

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = [_runs(terms(text)) for text in as_bytes(batch.column(2))]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(runs, pa.list_(pa.int64()))],
                                          ["doc_id", "version", "runs"])

    runs = map_batches(_versioned(documents), make, "doc_id bigint, version bigint, runs array<bigint>")
    found = runs.select("doc_id", "version", F.posexplode("runs").alias("place", "run")).join(known, "run")
    votes = (  # distinct, as a row that is repeated finds every run again
        found.select("doc_id", "version", "wording", "place", (F.col("place") - F.col("at")).alias("diagonal")).distinct()
        .groupBy("doc_id", "version", "wording", "diagonal").agg(F.count("*").alias("votes"))
        .join(needed, "wording"))
    along = Window.partitionBy("doc_id", "version", "wording").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("reach"), F.lit(True))
    groups = votes.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(along))
    return groups.groupBy("doc_id", "version", "wording", "needed", "part").agg(
        F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"),
    ).where("votes >= needed").select("doc_id", "version", "wording", "low", "high")


def _versioned(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))


def _best(words: list[bytes], candidates: list[dict], wordings: list[list[bytes]]) -> tuple[list[tuple[int, int, int]], float]:
    """The wordings found as (wording, first word, end), and the highest share of a wording's words."""
    tried = []
    for c in candidates:
        wording = wordings[c["wording"]]
        slack = _allowed(len(wording))
        for at in range(c["low"], c["high"] + 1, slack + 1):
            first = max(0, at - slack)
            near = words[first : at + len(wording) + 2 * slack]
            common, end = _in_common(wording, near)
            _, back = _in_common(wording[::-1], near[end - 1 :: -1] if end else [])
            tried.append((common, len(wording), c["wording"], first + end - back, first + end))
    found: list[tuple[int, int, int]] = []
    free = bytearray(b"\1") * len(words)
    for common, length, wording, first, end in sorted(tried, key=lambda t: (-t[0], t[1], t[3])):
        if common >= length - _allowed(length) and all(free[first:end]):
            free[first:end] = bytes(end - first)
            found.append((wording, first, end))
    return sorted(found, key=lambda f: f[1]), max((common / length for common, length, *_ in tried), default=0.0)


def _named(words: list[bytes]) -> tuple[list[int], set[str]]:
    """Where the phrases of ``NAMES`` begin, and their labels."""
    places, labels = [], set()
    text = b" %b " % b" ".join(words)
    for phrase, label in NAMES.items():
        parts = phrase.encode().split()
        if b" %b " % phrase.encode() in text:
            labels.add(label)
            places += [i for i, w in enumerate(words) if w == parts[0] and words[i : i + len(parts)] == parts]
    return places, labels


def licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document with its ``labels`` and where each wording stands.

    ``base_labels``, ``n_base``, ``first_word`` and ``last_word`` tell of the phrases in ``NAMES``
    alone. ``score`` is the largest share of a wording's words that was found in order, 0 without
    any. ``found`` lists the wordings as (label, first word, end).
    """
    notices = all_notices() if notices is None else notices
    names, wordings = [n for n, _ in notices], [terms(t.encode()) for _, t in notices]
    candidates = stored(_candidates(documents, wordings), "license-candidates").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("wording", "low", "high")).alias("candidates")).withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"})
    runs = np.unique(np.concatenate([_runs(words) for words in wordings])) if wordings else np.empty(0, np.int64)

    def name(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in as_bytes(batch.column(2)):
            words = terms(text)
            places, base = _named(words)
            rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                         text if np.isin(_runs(words), runs).any() else None))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))],
            ["doc_id", "version", "n_words", "n_base", "first_word", "last_word", "base_labels", "text"])

    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels, scores, spans = [], [], []
        for base, text, tried in zip(*(batch.column(c).to_pylist() for c in ("base_labels", "text", "candidates")), strict=True):
            found, score = _best(terms(text), tried, wordings) if tried else ([], 0.0)
            labels.append(",".join(sorted({*filter(None, base.split(",")), *(names[w] for w, _, _ in found)})))
            scores.append(score)
            spans.append([{"label": names[w], "first": a, "end": b} for w, a, b in found])
        kept = batch.select(["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"])
        span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())])
        return pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
            [*kept.schema.names, "labels", "score", "found"])

    base = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string"
    # Only texts that share a run of words with a wording travel to their candidates.
    named = map_batches(_versioned(documents), name, f"doc_id bigint, version bigint, {base}, text binary")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    return map_batches(
        named.join(candidates, same, "left").drop("version", "found_id", "found_version"), verify,
        f"doc_id bigint, {base}, labels string, score double, found array<struct<label:string,first:bigint,end:bigint>>")
