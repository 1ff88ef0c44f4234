"""Token counts of the sections of a text, when the text is encoded once and whole.

Encoding sections one by one gives other tokens than encoding the text, so counts would not add
up to what a model reads. Here each document is encoded once; every token keeps the bytes it
stands for, and an interval join in each document finds the section they lie in. A token that
crosses a section's boundary is allocated by a rule:

* ``first``: to the section that holds its first byte;
* ``last``: to the section that holds its last byte;
* ``share``: to each section in proportion to its bytes.

For sections that cover a text without overlap, every rule makes the counts add up to the
text's tokens. Sections may also overlap or leave gaps.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import map_batches, texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")  # white space as SPLIT knows it
RULES = ("first", "last", "share")
COUNTS = "doc_id bigint, section string, start bigint, end bigint, n_tokens double, n_crossing bigint"


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the number of bytes of each of its tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding(rank_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text. Very long white space, on which the splitting pattern runs out of
    stack, is encoded as the one piece that the pattern makes of it: all but the last character,
    which goes with what follows."""
    out, done = [], 0
    for m in LONG_SPACE.finditer(text):
        end = m.end() if m.end() == len(text) else m.end() - 1
        out += [encoding.encode_ordinary(text[done : m.start()]), encoding._encode_single_piece(text[m.start() : end])]
        done = end
    return np.concatenate([np.array(x, np.int64) for x in [*out, encoding.encode_ordinary(text[done:])]])


def attributed(ends: np.ndarray, first: np.ndarray, end: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, crossing tokens) of the byte intervals [first, end), given where tokens end."""
    edges = np.concatenate([[0], ends])
    inside = [~np.isin(x, edges) for x in (first, end)]
    same = np.searchsorted(ends, first, "right") == np.searchsorted(ends, end, "right")
    crossing = inside[0].astype(np.int64) + inside[1] - (inside[0] & inside[1] & same)
    if rule == "share":
        before = [np.interp(x, edges, np.arange(len(edges))) for x in (first, end)]
    else:
        marks = edges[:-1] if rule == "first" else ends - 1
        before = [np.searchsorted(marks, x).astype(float) for x in (first, end)]
    return before[1] - before[0], crossing


def _lines(text: str) -> list[tuple[str, int, int]]:
    """Each line with its newline, as (number, start, end)."""
    ends = np.cumsum([len(x) + 1 for x in text.split("\n")])
    ends[-1] -= 1
    return [(str(i), int(a), int(b)) for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True))]


def section_tokens(
    documents: DataFrame, rank_file: str, sections: DataFrame | None = None, rule: str = "first",
) -> DataFrame:
    """(doc_id, section, start, end, n_tokens, n_crossing), one row for each section.

    ``sections`` names intervals of characters as (doc_id, section, start, end); parts beyond
    the text are ignored, and documents without a section have no rows. Without it, every line
    is a section, named by its number from 0. A null text is empty: one line without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, sizes = _encoding(rank_file)
        columns: list[list] = [[] for _ in range(6)]
        given = batch.column(2).to_pylist() if batch.num_columns > 2 else None
        for row, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            spans = _lines(text) if given is None else [(s["section"], s["start"], s["end"]) for s in given[row]]
            ends = np.cumsum(sizes[_ids(encoding, text)])
            raw = np.frombuffer(text.encode(), np.uint8)
            at = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))  # where each character begins
            start, end = (np.clip([s[k] for s in spans], 0, len(at) - 1) for k in (1, 2))
            tokens, crossing = attributed(ends, at[start], at[np.maximum(start, end)], rule)
            for column, values in zip(columns, (
                [doc_id] * len(spans), [s[0] for s in spans], start, end, tokens, crossing), strict=True):
                column.extend(values)
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"])

    source = texts(documents)
    if sections is not None:
        spans = sections.select("doc_id", F.struct(F.col("section").cast("string"), "start", "end").alias("s"))
        source = source.join(spans.groupBy("doc_id").agg(F.collect_list("s").alias("spans")), "doc_id")
        source = source.select("doc_id", "text", "spans")
    return map_batches(source, make, COUNTS)


def line_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of each line of whole ``documents`` under a public 50k byte-level vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(documents, path)
