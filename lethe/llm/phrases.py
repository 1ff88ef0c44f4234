"""Mine the phrases whose words belong together, by dynamic itemset counting.

The corpus is dealt into ``SHARDS`` shards, which are scanned in a cycle. A scan counts phrases
of several lengths at once. Words are counted from the start. A longer phrase is activated as
soon as both of its subphrases, the one without its last word and the one without its first,
have been found often enough in the shards so far, and it stays active until it has seen every
shard once. So long phrases need not wait for a full scan of the shorter ones, and phrases that
cannot be frequent are never counted.

Which phrases have been found often enough is told to the scans as a bitmap of fixed size, so
its size does not grow with the corpus. Two phrases may share a bit. Then a phrase may be
counted without need, but no count is lost or doubled: a scan leaves out a phrase exactly when
the bitmap of one cycle ago had already let it through, and that scan counted it.

These scans know phrases by their hashes alone, which keeps what is shuffled small. A last scan
counts the frequent ones by their words, so that no two phrases are ever mixed up.

Counts are kept per language; a null language is ``und``. Null and empty texts hold no words.
Rows that are repeated count as often as they occur. Phrases never cross a punctuation mark or
a line break.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.frames import stored
from lethe.sources import fs
from lethe.sources.store import new_run_root

LONGEST = 5
SHARDS = 3
FILTER_BITS = 1 << 26
BUNDLE_WORDS = 400_000  # words encoded together; bounds a task's memory
SUMMED_ROWS = 400_000  # counts that a task gathers before it sums them
HELD_ROWS = 200_000  # sums that a task holds; beyond them it passes on the smallest
HELD_PHRASES = 500_000  # the same for the last scan, where every phrase is found often
SALTS = 64
KEY_BITS = 36  # short keys keep the shuffles small; phrases that share one are told apart by the last scan
BROADCAST_KEYS = 1_000_000  # about 16 MB

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
_BASE = 0x9E3779B97F4A7C15


def _bundles(documents: DataFrame, bundle_words: int) -> DataFrame:
    """(shard, lang, n_words, words, keys, codes): the distinct words of at most about ``bundle_words``
    running words, their hashes, and the running words as places in that list; -1 ends a piece of text."""

    def bundle(lang: str, words: list[bytes], shard: int) -> pa.RecordBatch:
        coded = pa.array(words, pa.binary()).dictionary_encode()
        codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        codes = np.where(codes == distinct.index(b"\n"), -1, codes).astype("<i4")
        seed = xxhash.xxh32_intdigest(lang)
        keys = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in distinct), "<u8", len(distinct))
        return pa.RecordBatch.from_pylist([{
            "shard": shard, "lang": lang, "n_words": int((codes >= 0).sum()), "words": distinct, "keys": keys.tobytes(),
            "codes": codes.tobytes()}], pa.schema([
                ("shard", pa.int32()), ("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.list_(pa.binary())),
                ("keys", pa.binary()), ("codes", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running: dict[str, list[bytes]] = defaultdict(list)
        waiting, shards = 0, count(TaskContext.get().partitionId())
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                text = text.as_py().translate(_LOWER).translate(_MARKS).replace(b"\n", b" \n ")
                words = [w for w in text.split(b" ") if w]
                running[lang] += [*words, b"\n"]
                waiting += len(words) + 1
                if waiting >= bundle_words:
                    longest = max(running, key=lambda x: len(running[x]))
                    waiting -= len(running[longest])
                    yield bundle(longest, running.pop(longest), next(shards) % SHARDS)
        for lang, words in running.items():
            yield bundle(lang, words, next(shards) % SHARDS)

    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "shard int, lang string, n_words bigint, words array<binary>, keys binary, codes binary")


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _distinct(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One place and the number of places of each distinct phrase of ``size`` words at ``at``."""
    base = np.uint64(_BASE)
    while True:
        key = np.zeros(len(at), np.uint64)
        for i in range(size):
            key = (key + codes[at + i].astype(np.uint64) + np.uint64(1)) * base
            key ^= key >> np.uint64(29)
        _, first, group, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        if all(np.array_equal(codes[at + i], codes[at[first] + i][group]) for i in range(size)):
            return at[first], n
        base += np.uint64(2)  # two phrases shared a key


def _active(
    words: np.ndarray, codes: np.ndarray, now: np.ndarray, before: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size, (starts, keys, counted) of the phrases whose subphrases ``now`` lets through.

    ``counted`` tells whether ``before``, the bitmap of one cycle ago, let them through as well.
    """
    running = np.where(codes < 0, np.uint64(0), words[codes])
    at = np.flatnonzero(codes >= 0)
    keys, counted = running[at], np.full(len(at), before is not None)
    for size in range(1, LONGEST + 1):
        yield at, keys, counted
        found = _has(now, keys)
        at, keys, counted = at[found], keys[found], counted[found]
        if before is not None:
            counted &= _has(before, keys)
        both = np.flatnonzero(np.diff(at) == 1)  # the phrases without the last and without the first word
        counted = counted[both] & counted[both + 1]
        at, keys = at[both], keys[both]
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(_BASE) + running[at + size]


def _over_bundles(
    bundles: DataFrame, bitmaps: tuple[np.ndarray | None, ...], make: Callable[..., Iterator[pa.RecordBatch]], schema: str,
    held_rows: int,
) -> DataFrame:
    """What ``make`` counts in every bundle, given its columns and the bitmaps; summed in each task."""
    sent = [None if b is None else zlib.compress(b, 1) for b in bitmaps]

    def summed(counts: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(counts)
        keys = table.schema.names[:-1]
        sums = table.group_by(keys).aggregate([("n", "sum")])
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [None if b is None else np.frombuffer(zlib.decompress(b), np.uint8) for b in sent]
        held: list[pa.RecordBatch] = []
        limit = SUMMED_ROWS
        for batch in batches:
            for i in range(batch.num_rows):
                held += make(*(column[i] for column in batch.columns), *received)
                if sum(b.num_rows for b in held) >= limit:
                    sums = summed(held)
                    if sums.num_rows > held_rows:  # what was found most often is likely to be found again
                        rest = sums.num_rows - held_rows // 2
                        order = pc.partition_nth_indices(sums["n"].combine_chunks(), rest)
                        yield from sums.take(order[:rest]).to_batches()
                        sums = sums.take(order[rest:])
                    held = sums.to_batches()
                    limit = max(SUMMED_ROWS, 2 * sums.num_rows)
        if held:
            yield from summed(held).to_batches()

    return bundles.mapInArrow(run, schema)


def _counts(keys: pa.Scalar, codes: pa.Scalar, now: np.ndarray, before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(key, n) of the phrases that are active and were not counted one cycle ago."""
    for _, found, counted in _active(np.frombuffer(keys.as_buffer(), "<u8"), np.frombuffer(codes.as_buffer(), "<i4"), now, before):
        distinct, n = np.unique(found[~counted] & np.uint64((1 << KEY_BITS) - 1), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def _texts(keys: pa.Scalar, codes: pa.Scalar, lang: pa.Scalar, words: pa.Scalar, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, size, n) of the phrases that ``frequent`` lets through."""
    running = np.frombuffer(codes.as_buffer(), "<i4")
    for size, (at, found, _) in enumerate(_active(np.frombuffer(keys.as_buffer(), "<u8"), running, frequent, None), 1):
        places, n = _distinct(running, at[_has(frequent, found)], size)
        phrase = pc.binary_join_element_wise(*(words.values.take(pa.array(running[places + i])) for i in range(size)), b" ")
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(n)), phrase.cast(pa.string()), pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))],
            ["lang", "phrase", "size", "n"])


def _often(counts: DataFrame, at_least: int, steps: int) -> DataFrame:
    """The keys found ``at_least`` times in ``steps`` steps, each of which has a key once."""
    # Such a key has its share of the count in one step at least, and few keys do.
    likely = counts.where(F.col("n") >= -(-at_least // steps)).select("key").distinct()
    if likely.count() <= BROADCAST_KEYS:
        likely = F.broadcast(likely)
    return counts.join(likely, "key", "left_semi").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least)


def _with_bits(bitmap: np.ndarray, keys: DataFrame) -> np.ndarray:
    """The bitmap with the bits of ``keys``; no more rows reach the driver than it has words."""
    bit = F.col("key").bitwiseAND(F.lit(8 * len(bitmap) - 1))
    words = keys.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    out = bitmap.copy()
    out.view("<u8")[words.column("at").to_numpy()] |= words.column("bits").to_numpy().view(np.uint64)
    return out


def frequent_phrases(
    documents: DataFrame, at_least: int, bundle_words: int = BUNDLE_WORDS, filter_bits: int = FILTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words found ``at_least`` times, as (lang, phrase, size, n), and
    the number of words of each language, as (lang, n_words). ``filter_bits`` is a power of two."""
    spark = documents.sparkSession
    path = new_run_root(spark, "phrase-shards")
    _bundles(documents, bundle_words).write.partitionBy("shard").parquet(path, compression="zstd")
    bundles = spark.read.schema("lang string, n_words bigint, words array<binary>, keys binary, codes binary, shard int").parquet(path)
    # The bitmaps before each of the latest steps, from one cycle ago to now.
    bitmaps = deque([np.zeros(filter_bits // 8, np.uint8)], maxlen=SHARDS + 1)
    counts: deque[str] = deque()
    step = 0
    while step < SHARDS or not np.array_equal(bitmaps[-1], bitmaps[0]):
        shard = bundles.where(F.col("shard") == step % SHARDS)
        before = bitmaps[0] if step >= SHARDS else None
        found = _over_bundles(shard.select("keys", "codes"), (bitmaps[-1], before), _counts, "key bigint, n bigint", HELD_ROWS)
        counts.append(f"{path}-step-{step}")
        found.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(counts[-1], compression="zstd")
        # A phrase is counted in one cycle, so its count so far lies in the latest steps.
        if len(counts) > SHARDS:
            fs.delete_tree(spark, counts.popleft())
        so_far = spark.read.schema("key bigint, n bigint").parquet(*counts)
        bitmaps.append(_with_bits(bitmaps[-1], _often(so_far, at_least, len(counts))))
        step += 1
    for made in counts:
        fs.delete_tree(spark, made)
    # Each task gives nearly every frequent phrase. With a task for each core, not for each file, these rows grow as the
    # phrases do, and not with the files as well.
    few = bundles.select("keys", "codes", "lang", "words").coalesce(spark.sparkContext.defaultParallelism)
    found = _over_bundles(few, (bitmaps[-1],), _texts, "lang string, phrase string, size int, n bigint", HELD_PHRASES)
    phrases = stored(found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least), "phrases")
    return phrases, bundles.groupBy("lang").agg(F.sum("n_words").alias("n_words")).where("n_words > 0")


def collocations(documents: DataFrame, at_least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase. Cut after any of its words, its parts have the counts ``l`` and ``r``,
    and the score is 1000 * a * n / (l * r), rounded down, with ``n`` words in the language. The
    cut with the lowest score counts; of equals, the earliest. A phrase that always stands in the
    same longer phrase is left out.
    """
    phrases, totals = frequent_phrases(documents, at_least)
    counts = phrases.select("lang", "phrase", "n")
    longer = phrases.where("size > 2").select(
        "lang", "n", F.explode(F.array(
            F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    # If a phrase is always part of one two words longer, it is so of the one between them too.
    own = phrases.where("size > 1").join(longer.distinct(), ["lang", "phrase", "n"], "left_anti")
    cuts = own.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = (
        cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals.withColumnRenamed("n_words", "n"), "lang")
        .withColumn("score", F.expr("(cast(1000 as decimal(4, 0)) * a * n) div (cast(l as decimal(19, 0)) * r)")))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked in parts first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(SALTS))).orderBy(*best)
    first = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
