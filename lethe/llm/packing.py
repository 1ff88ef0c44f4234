"""Pack tokenized documents into sequences of a fixed length, cutting only what is longer.

``token_pieces`` encodes each document whole, adds an end token and cuts the result where it
exceeds a sequence. ``pack`` places the pieces. It deals them into groups of about
``GROUP_PIECES`` by a hash, so that each task packs a bounded, well-mixed share, fills each
group best-fit and then improves it by local search: documents move between underfull
sequences one for one, two for one or alone, always so that the sum of the squared fills
grows. That makes full sequences fuller and empty ones emptier until some can be dropped.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import as_bytes, map_batches, stored, texts
from lethe.llm.word_tokens import WordTokens

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
GROUP_PIECES = 50_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def token_pieces(
    documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
) -> DataFrame:
    """(doc_id, piece, start, length, ids): ``ids`` are little-endian unsigned 32-bit token ids.

    A null or empty text is the end token alone.
    """
    end, width = np.array([end_token], "<u4").tobytes(), 4 * sequence_tokens

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = WordTokens.of(tokenizer_file).encode
        ids = [encode(t) + end for t in as_bytes(batch.column(1))]
        rows = np.repeat(np.arange(len(ids)), [-(-len(x) // width) for x in ids])
        piece = np.arange(len(rows)) - np.searchsorted(rows, rows)
        parts = [ids[r][p * width : (p + 1) * width] for r, p in zip(rows, piece, strict=True)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(piece * sequence_tokens),
             pa.array(np.array([len(x) // 4 for x in parts], np.int64)), pa.array(parts, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])

    return map_batches(texts(documents), make, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Each piece's bin: longest piece first, each into the fullest bin that it fits."""
    at = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a bin has room r
    bins = 0
    for piece in np.argsort(-lengths, kind="stable"):
        need = int(lengths[piece])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, own = size, bins
            bins += 1
        at[piece] = own
        by_room[room - need].append(own)
        rooms |= 1 << (room - need)
    return at


def improve(at: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Empty bins by exchanges that increase the sum of squared fills.

    The emptiest bin gives to fuller ones with room: one or two pieces, alone or for a shorter
    one, taking the exchange that fills the other bin most. Once it is empty, or no exchange is
    left for it, the next bin follows. The search ends when the room in all bins together could not
    hold a whole one.
    """
    at = at.copy()
    fill = np.bincount(at, lengths).astype(np.int64)
    for victim in np.argsort(fill, kind="stable"):
        if np.where(fill > 0, size - fill, 0).sum() < size:
            break
        while fill[victim]:
            others = np.flatnonzero((fill[at] < size) & (fill[at] >= fill[victim]) & (at != victim))
            exchange = _exchange(np.flatnonzero(at == victim), others, lengths, size - fill[at[others]])
            if exchange is None:
                break
            give, take, gain = exchange
            to = at[take[0]]
            at[give] = to
            if take[1]:
                at[take[0]] = victim
            fill[to] += gain
            fill[victim] -= gain
    return np.unique(at, return_inverse=True)[1]


def _exchange(own: np.ndarray, others: np.ndarray, lengths: np.ndarray, room: np.ndarray):
    """(pieces to give, (a piece of the other bin, whether it comes back), gain) or None."""
    if not len(others):
        return None
    # Of pieces of equal length two are enough, so that a bin of many short ones has few pairs.
    own = own[np.argsort(lengths[own], kind="stable")]
    kept = np.ones(len(own), bool)
    kept[2:] = lengths[own[2:]] != lengths[own[:-2]]
    own = own[kept]
    i, j = np.triu_indices(len(own), 1)
    totals = np.concatenate([lengths[own], lengths[own[i]] + lengths[own[j]]])
    order = np.argsort(totals, kind="stable")
    # The most that may come for each piece of another bin, or for nothing.
    back = np.concatenate([lengths[others], np.zeros(len(others), np.int64)])
    fits = np.searchsorted(totals[order], back + np.tile(room, 2), "right") - 1
    gains = np.where(fits >= 0, totals[order[fits]] - back, 0)
    best = int(np.argmax(gains))
    if gains[best] <= 0:
        return None
    chosen = order[fits[best]]
    give = own[[chosen]] if chosen < len(own) else np.array([own[i[chosen - len(own)]], own[j[chosen - len(own)]]])
    return give, (others[best % len(others)], best < len(others)), int(gains[best])


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset added.

    Needs a ``length`` of 1 to ``sequence_tokens`` in each row; other columns are passed on, so
    leave out wide ones. Pieces of a sequence lie one after the other from offset 0.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        bins = improve(best_fit(lengths, sequence_tokens), lengths, sequence_tokens)
        order = np.argsort(bins, kind="stable")
        number = bins[order]
        ends = np.cumsum(lengths[order])
        begins = ends - lengths[order]
        first = begins[np.searchsorted(number, number)]
        out = rows.iloc[order][names].copy()
        out["sequence_id"] = number * groups + int(rows["_group"].iloc[0])
        out["offset"] = begins - first
        return out

    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.select(names).dtypes)
    dealt = pieces.select(*names, F.pmod(F.xxhash64(*names), F.lit(groups)).alias("_group"))
    return dealt.groupBy("_group").applyInPandas(place, f"{fields}, sequence_id bigint, offset bigint")


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for whole ``documents``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(documents, path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token-pieces"))
