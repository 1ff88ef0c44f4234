"""The stages in order on a small corpus made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from lethe.llm import jobs


def _corpus(spark, path: str) -> dict[str, list[int]]:
    rng = random.Random(3)
    some = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    passage, line = some(30), f"This line stands in many documents. {some(5)}"
    texts = [(f"{some(80)}", 0) for _ in range(300)]
    texts += [(f"{some(20)} dreadful {some(20)} horrid {some(10)}", 1) for _ in range(60)]
    kinds = {"toxic": list(range(300, 360))}
    kinds["lines"] = list(range(len(texts), len(texts) + 6))
    texts += [(f"{some(60)}\n{line}", 0) for _ in range(6)]
    copy = some(100)
    kinds["copies"] = list(range(len(texts), len(texts) + 4))
    texts += [(copy, 0)] * 4
    kinds["leaks"] = [len(texts)]
    texts += [(f"{some(40)} {passage} {some(10)}", 0), (None, 0), ("", 0)]
    rows = [(i, t, None, "x", 1, "extra") for i, (t, _) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return kinds | {"line": line, "all": list(range(len(texts)))}


def test_stages(spark, tmp_path):
    kinds = _corpus(spark, str(tmp_path))
    docs = jobs.table(spark, str(tmp_path), "documents")
    columns, left = docs.columns, set(kinds["all"])
    for (name, stage), gone in zip(corpus_pipeline.STAGES, (
        kinds["toxic"], [], [*kinds["copies"][1:], kinds["all"][-1]], kinds["leaks"], []), strict=True):
        docs = stage(spark, docs, str(tmp_path)).cache()
        left -= set(gone)
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left, name
        if name != "packing":
            assert docs.columns == columns
        if name == "line dedup":
            held = docs.where(docs.text.contains(kinds["line"])).select("doc_id").collect()
            assert [r.doc_id for r in held] == [kinds["lines"][-1]]
    assert docs.count() == len(left)


def test_missing_and_shared_ids(spark, tmp_path):
    # Texts made up for this test: all differ but the last, which repeats the first.
    rng = random.Random(4)
    some = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    passage = some(30)
    texts = [some(80) for _ in range(6)]
    rows = [*zip([None, None, None, 7, 7, 8], texts, strict=True), (None, f"{some(20)} {passage}"), (7, f"{some(20)} {passage}"), (9, texts[0])]
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).cache()
    assert sorted(map(str, docs.collect())) == sorted(map(str, spark.createDataFrame(rows[1:], docs.schema).collect()))
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.text for r in left.collect()) == sorted(texts)


def test_no_documents(spark, tmp_path):
    _corpus(spark, str(tmp_path))
    docs = jobs.table(spark, str(tmp_path), "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0
