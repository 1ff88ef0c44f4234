"""Licenses found by their wording."""

from __future__ import annotations

from lethe.llm.license_texts import NOTICES
from lethe.llm.licenses import licenses

MIT = NOTICES[2][1]


def labels(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: r for r in licenses(docs).collect()}


def test_wordings(spark):
    words = MIT.split()
    some = " ".join(words[:40] + ["really"] + words[40:70] + words[72:])  # a word more, two fewer
    prose = "The weather was fine and nobody asked for permission to use, copy or modify anything. " * 30
    got = labels(
        spark, prose + MIT + prose, prose + some, " ".join(words[:50]), prose, None,
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under the BSD license. " + MIT,
        " ".join(text for label, text in NOTICES if label == "lgpl"), "Licensed under the Apache License, Version 2.0", MIT + MIT)
    assert [got[i].labels for i in range(11)] == ["mit", "mit", "", "", "", "cc-by-nc", "cc-by", "bsd,mit", "gpl,lgpl", "apache", "mit"]
    assert got[0].score == 1 and 0.9 < got[1].score < 1 and got[2].score < 0.9 and got[4].score == 0
    assert [f.label for f in got[10].found] == ["mit", "mit"]
    start = len(prose.replace(",", " ").replace(".", " ").split())
    assert (got[0].found[0].first, got[0].found[0].end) == (start, start + len(words) + 1)  # and/or is two words


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, MIT), (None, MIT), (None, "x"), (1, MIT)], "doc_id bigint, text string")
    assert sorted(r.labels for r in licenses(docs).collect()) == ["", "mit", "mit", "mit"]
    assert licenses(docs.limit(0)).count() == 0


def test_many_repeats_in_one_text(spark):
    got = labels(spark, "Released under the MIT License. " * 20_000)[0]
    assert len(got.found) == got.n_base == 20_000 and got.labels == "mit"
