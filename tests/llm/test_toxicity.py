"""The toxicity classifier on held-out documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from lethe.llm import jobs, toxicity
from tests.conftest import scale_dir


def test_held_out_accuracy(spark):
    path = scale_dir("sf0.1")
    scored = jobs.document_toxicity(spark, path).where("held_out").join(jobs.table(spark, path, "labels"), "doc_id")
    rows = scored.select("score", "predicted", "toxic").collect()
    toxic, clean = ([r for r in rows if r.toxic == y] for y in (1, 0))
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.05 * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


def test_no_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    got = docs.select(toxicity.score(toxicity.train(docs, labels)).alias("score")).collect()
    assert len(got) == 4 and len({r.score for r in got}) == 1
    assert docs.select(F.count(jobs.held_out())).first()[0] == 3
