"""Phrase counts with small shards and with bitmaps that many phrases share."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lethe.llm import phrases as mined
from lethe.llm.phrases import frequent_phrases


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_every_frequent_phrase_is_counted(spark, filter_bits):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choice(words[: rng.randrange(1, 40)]) + rng.choice(["", "", "", "."]) for _ in range(60)) for _ in range(150)]
    texts = [f"{t} w1 w2 w1 w2 w9 w3" if i % 15 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    want = Counter()
    for text in texts:
        for piece in text.split("."):
            w = re.findall(r"[^ ]+", piece)
            want.update(" ".join(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    phrases, totals = frequent_phrases(docs, 6, bundle_words=300, filter_bits=filter_bits)
    got = phrases.collect()
    assert {r.phrase: r.n for r in got} == {p: n for p, n in want.items() if n >= 6} and len(got) == len({r.phrase for r in got})
    assert max(r["size"] for r in got) == 5
    assert totals.first().n_words == 150 * 60 + 10 * 6


def test_no_rows(spark):
    phrases, totals = frequent_phrases(spark.createDataFrame([], "lang string, text string"), 1)
    assert phrases.count() == totals.count() == 0


def test_more_files_do_not_repeat_the_phrases(spark, monkeypatch):
    scans, scan = [], mined._over_bundles
    monkeypatch.setattr(mined, "_over_bundles", lambda *given: scans.append(scan(*given)) or scans[-1])
    docs = spark.createDataFrame([("en", "one two three four")] * 400, "lang string, text string").repartition(40)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # a task for each file
    try:
        phrases, _ = frequent_phrases(docs, 100, bundle_words=20, filter_bits=1 << 20)
        assert {r.n for r in phrases.collect()} == {400} and phrases.count() == 10
        assert scans[-1].count() <= 10 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_sums_beyond_those_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(mined, "SUMMED_ROWS", 50)
    monkeypatch.setattr(mined, "HELD_ROWS", 20)
    monkeypatch.setattr(mined, "HELD_PHRASES", 20)
    rng = random.Random(5)
    texts = [" ".join(f"w{min(rng.randrange(1, 60), rng.randrange(1, 60))}" for _ in range(50)) for _ in range(200)]
    want = Counter()
    for text in texts:
        w = text.split()
        want.update(" ".join(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    phrases, _ = frequent_phrases(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), 4, bundle_words=100)
    assert {r.phrase: r.n for r in phrases.collect()} == {p: n for p, n in want.items() if n >= 4}
