"""What the operators offer beyond their packaged jobs, on rows made up for these tests."""

from __future__ import annotations

import base64
import json
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lethe.llm import divergence, line_dedup, packing, pii, positional_index, repeats, secret_scan, token_sections
from lethe.llm.cuckoo import CuckooFilter
from lethe.llm.frames import as_bytes


def _index_rows(index):
    return tuple(sorted(map(tuple, df.collect())) for df in (index.references.select("k0", "k1", "doc_id"), index.repeated.select("k0", "k1", "n_docs", "last_doc")))


def test_line_index_is_reversible(spark):
    lines = [f"This is line number {i} of those that documents share." for i in range(8)]
    rows = [(d, "\n".join(lines[: 1 + d % 8])) for d in range(40)]
    frame = lambda r: spark.createDataFrame(r, "doc_id bigint, text string")
    half = line_dedup.build(frame(rows[:20]))
    grown = line_dedup.insert(half, frame(rows[15:]))
    assert _index_rows(grown) == _index_rows(line_dedup.build(frame(rows)))
    back = line_dedup.delete(grown, frame(rows[20:]))
    assert _index_rows(back) == _index_rows(half)
    for index, some in ((grown, rows), (back, rows[:20])):
        new = line_dedup.build(frame(some))
        got, want = (sorted((r.doc_id, r.without.text) for r in line_dedup.without_repeated_lines(frame(some), i).collect())
                     for i in (index, new))
        assert got == want


def test_large_filters_meet_their_references(spark, monkeypatch):
    """Filters too large for every task rule out the same references, a frequent line's included."""
    lines = [f"This is line number {i} of those that some documents share." for i in range(400)]
    rows = [(d, "\n".join([lines[0], *lines[d % 40 :: 40], f"This line stands in document {d} and in no other one."])) for d in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (None, lines[0])], "doc_id bigint, text string")
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 50)
    index = line_dedup.build(docs)
    assert index.shards == index.filters.count() == 8
    some = lambda: sorted((str(r.doc_id), r.without) for r in line_dedup.without_repeated_lines(docs, index).collect())
    small = some()
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", 0)
    assert some() == small and sum(w.n_dropped for _, w in small) > 3_000
    repeated = index.references.join(index.repeated, line_dedup.KEY, "left_semi").count()
    left = line_dedup._maybe_repeated(index, index.references)
    assert left.join(index.repeated, line_dedup.KEY, "left_semi").count() == repeated
    assert left.count() <= repeated + 5 < index.references.count() - 300


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64)
    table = CuckooFilter(5_000)  # too small for them all, so some spill
    for k in keys[:6_000]:
        table.insert(int(k))
    table = CuckooFilter.from_bytes(table.to_bytes())
    assert table.contains(keys[:6_000]).all() and table.contains(keys[6_000:]).mean() < 0.01
    for k in keys[:3_000]:
        table.delete(int(k))
    assert table.contains(keys[3_000:6_000]).all() and table.contains(keys[:3_000]).mean() < 0.01


def _der(tag: int, body: bytes) -> bytes:
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body


def test_encoded_secrets():
    # Keys and tokens made up for this test: right in structure, random in content.
    number = lambda n: _der(2, b"\x01" * n)
    rsa = _der(0x30, _der(2, b"\0") + b"".join(number(30) for _ in range(8)))
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    key, token = base64.b64encode(rsa).decode(), f"{part({'alg': 'HS256'})}.{part({'sub': '1'})}.c2ln"
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{key[:64]}\n{key[64:]}\n-----END RSA PRIVATE KEY-----"
    for text, kind in ((key, "private_key"), (rsa.hex(), "private_key"), (token, "signed_token"), (pem, "private_key")):
        assert secret_scan.encoded_secrets(f"é {text} end") == [(kind, 2, 2 + len(text))]
    for text in (key[:-8], base64.b64encode(b"x" * 90).decode(), f"{part({'typ': 1})}.{part({})}.x", "word" * 30):
        assert secret_scan.encoded_secrets(text) == []


def test_wrapped_and_encrypted_keys():
    # Keys made up for this test: right in structure, constant in content.
    rsa = _der(0x30, _der(2, b"\0") + b"".join(_der(2, b"\x01" * 30) for _ in range(8)))
    method = _der(0x30, _der(6, bytes.fromhex("2a864886f70d01050d")) + _der(0x30, b""))
    locked = _der(0x30, method + _der(4, b"\x07" * 160))
    field = lambda b: len(b).to_bytes(4, "big") + b
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"k" * 136)
    even = ssh[:-140] + field(b"k" * (136 + -len(ssh) % 48))  # fills its last line
    wrap = lambda data, by: by.join(re.findall(".{1,64}", base64.b64encode(data).decode()))
    pem = lambda kind, body, by: f"-----BEGIN {kind}PRIVATE KEY-----{by}{body}{by}-----END {kind}PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED{0}DEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF{0}{0}"
    for by in ("\n", "\r\n", "\\n", "\\r\\n", "\n    "):
        found = [wrap(rsa, by), wrap(locked, by), wrap(ssh, by), wrap(even, by), pem("RSA ", wrap(rsa, by), by), pem("ENCRYPTED ", wrap(locked, by), by),
                 pem("RSA ", headers.format(by) + wrap(b"\x99" * 320, by), by)]
        for text in found:
            assert secret_scan.encoded_secrets(f"see:{by}{text}{by}end of it") == [("private_key", 4 + len(by), 4 + len(by) + len(text))]
        for text in (wrap(rsa[:-9], by), wrap(b"\x30\x82" + b"x" * 300, by), pem("RSA ", wrap(b"\x99" * 320, by), by)):
            assert secret_scan.encoded_secrets(f"see:{by}{text}") == []


@pytest.mark.parametrize("rule, want", [("first", [2, 1]), ("last", [1, 2]), ("share", [1.5, 1.5])])
def test_crossing_tokens(rule, want):
    # Tokens [0,2) [2,6) [6,8); sections meet in the middle of the second.
    counts, crossing = token_sections.attributed(np.array([2, 6, 8]), np.array([0, 4]), np.array([4, 8]), rule)
    assert counts.tolist() == want and crossing.tolist() == [1, 1]


def _field():
    typical = ["call +1 (555) 010-9999 now", "card 4111 1111 1111 1111 ok", "see page 12 of 340, v4.0, in 2024",
               "+1 (555) 010-9999, that is +1 (555) 010-9999", "4111 1111 1111 1111 and 4111 1111 1111 1111"] * 20
    counts = {}
    for text in typical:
        nodes = pii.tokens(text, pii.pattern_entities(text))
        for key in [(2, n.shape, n.label) for n in nodes] + [(k, nodes[i].label, nodes[j].label) for i, j, k in pii.edges(nodes)]:
            counts[key] = counts.get(key, 0) + 1
    return pii.fit([(*k, n) for k, n in counts.items()])


def test_repeated_tokens_share_labels():
    field = _field()
    far = " and much more text without numbers" * 5
    text = f"Call +1 (555) 010-9999.{far} Again, 555.010.9999{far}, page 12."
    base, more = pii.entities(text, field)
    assert [k for k, _, _ in base] == ["phone"]
    assert [(k, text[a:b]) for k, a, b in more] == [("phone", "555.010.9999")]


def test_evidence_reaches_all_repeats():
    far, full = " and much more text without numbers" * 2, "+1 (555) 010-9999"
    for text in (f"Call {full}." + f"{far} 555.010.9999" * 300, f"555.010.9999{far} " * 300 + full):
        base, more = pii.entities(text, _field())
        assert [k for k, _, _ in base] == ["phone"]
        assert [(k, text[a:b]) for k, a, b in more] == [("phone", "555.010.9999")] * 300


def test_rare_languages_have_references(spark):
    # Texts made up for this test: the odd one in the rare language is unlike the others.
    usual = " ".join(["mi estas tie kaj vi ne estas tie sed"] * 20)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(20_000)), "big") for i in range(200)]
    rows += [(1000 + i, usual, "rare") for i in range(20)] + [(2000, " ".join(f"QX{k}" for k in range(150)), "rare")]
    got = divergence.quality(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    odd = got.where("doc_id = 2000").first()
    assert odd.class_distance is not None and odd.word_distance is not None and not odd.kept


def test_repeats_without_ids(spark):
    word = lambda k: f"word{k}"
    passage = " ".join(map(word, range(50)))
    rows = [(None, f"{passage} first"), (None, f"before {passage}"), (None, "short")]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.text, r.n_removed) for r in got) == [("before", 50), ("first", 50), ("short", 0)]


def test_near_items(spark):
    docs = spark.createDataFrame([(1, "x y alpha z beta t u v w gamma q"), (2, "alpha " + "x " * 50 + "beta gamma"),
                                  (3, "x alpha y gamma beta")], "doc_id bigint, text string")
    items = spark.createDataFrame([("i", "gamma beta alpha")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r.near_items) for r in positional_index.contamination(docs, items).collect()}
    assert got == {1: (0, []), 2: (0, []), 3: (0, ["i"])}


def _most_held(work) -> int:
    """Bytes that Python and numpy hold at most while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_a_batch():
    """Texts are read a slice at a time, and indexing a block takes a few times its bytes."""
    words = [f"word{i}" for i in range(100)]
    rng = random.Random(2)
    texts = pa.array([" ".join(rng.choices(words, k=500)) for _ in range(6_000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    size = texts.nbytes
    assert _most_held(lambda: sum(map(len, as_bytes(texts)))) < size / 2
    assert _most_held(lambda: positional_index._block(0, batch, {w.encode() for w in words})) < 4 * size


def test_large_test_sets_are_searched_for_in_parts(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(some(30))) for i in range(40)] + [(40, None), (41, "w1")]
    docs = [(i % 20, " ".join(some(20) + items[i % 40][1].split()[:25] + items[i % 7][1].split()[5:] + some(9))) for i in range(60)]
    docs += [(None, items[3][1]), (None, items[4][1]), (5, None)]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string")
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    whole, parts = (sorted(map(repr, positional_index.contamination(documents, tests, part_characters=n).collect())) for n in (10**6, 700))
    assert whole == parts and len(parts) == len(docs)


def test_long_runs(spark):
    """Long runs of digits and of white space take seconds, and count as they do in parts."""
    began = time.monotonic()
    assert list(pii._numbers("0 1 " * 250_000)) == []
    docs = spark.createDataFrame([(1, "0 1 " * 250_000), (2, "call 0 1 22 3")], "doc_id bigint, text string")
    assert pii.personal_data(docs).count() == 2
    text = "a" + " " * 3_000_000 + "b" + "\n" * 3_000_000
    spaces = spark.createDataFrame([(1, text), (2, "x" + " " * 12_000 + "y\n" + "\t" * 11_000)], "doc_id bigint, text string")
    got = token_sections.line_tokens(spaces, os.environ["TOKENIZER_DIR"])
    assert got.where("doc_id = 1").count() == 3_000_001
    encoding, _ = token_sections._encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    short = spaces.where("doc_id = 2").first().text
    assert token_sections._ids(encoding, short).tolist() == encoding.encode_ordinary(short)
    assert got.where("doc_id = 2").agg({"n_tokens": "sum"}).first()[0] == len(encoding.encode_ordinary(short))
    assert time.monotonic() - began < 120


def test_local_search_saves_sequences():
    lengths = np.random.default_rng(0).integers(600, 800, 1000)
    first = packing.best_fit(lengths, 2048)
    better = packing.improve(first, lengths, 2048)
    assert np.bincount(better, lengths).max() <= 2048
    assert len(set(better)) <= 0.97 * len(set(first))
