"""Hard negatives against every pair of rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lethe.llm import hard_negatives as h
from tests.llm import plain

SCHEMA = "id bigint, label int, vector array<float>"


def vectors(n: int, clusters: int, size: int = 8) -> list[tuple]:
    """Rows around a few centres; every tenth is a copy of the one before it, under another id."""
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(clusters)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        vector = rows[-1][2] if i % 10 == 9 else [round(64 * (c + rng.gauss(0, 0.2))) / 64 for c in centre]
        rows.append((i, rng.randrange(3), vector))
    return rows


@pytest.mark.parametrize("rows", [vectors(600, 6), vectors(300, 1, 1), vectors(40, 2) * 3], ids=["clusters", "one number", "repeated"])
def test_against_every_pair(spark, rows, monkeypatch):
    monkeypatch.setattr(h, "BLOCK_ROWS", 100)
    monkeypatch.setattr(h, "PACK_ROWS", 7)
    odd = [(None, 1, rows[0][2]), (5000, None, rows[0][2]), (5050, 1, None), (5100, 1, [float("nan")] * 8), (5150, 1, [None, 1.0])]
    got = h.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), F.col("id") % 10 == 0)
    assert Counter(map(tuple, got.collect())) == plain.hard_negatives(rows, 10)


def test_no_rows_and_large_numbers(spark):
    assert h.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    big = [(1, 0, [3e6, 1.0]), (2, 0, [3e6, 0.5]), (3, 1, [2e6, 1.0]), (4, 1, [2e6, 2.0])]
    got = h.hard_negatives(spark.createDataFrame(big, SCHEMA), F.lit(True))
    assert Counter(map(tuple, got.collect())) == plain.hard_negatives(big, 1)


def test_search_leaves_out_far_cells(spark):
    """In clustered data a search stops before it has seen most rows."""
    rows = spark.createDataFrame(vectors(2000, 8), SCHEMA)
    packed = h._index(h._rows(rows, 256), 8).first()
    block = h._Block(packed.ids, packed.labels, packed.vectors, packed.cells)
    seen = []
    visited = block.visited
    block.visited = lambda anchor: (seen.append(cell) or (bound, cell) for bound, cell in visited(anchor))
    h._search(block, -1, 1, block.vectors[0], np.array([(-h._NONE, h._NONE)]), True, 5)
    assert 5 <= np.isin(block.cells, seen).sum() < len(block.ids) / 2


def test_search_broadcasts_no_anchors(spark):
    """Packs of anchors grow with the table, so they must not pass through Spark's driver."""
    rows = h._rows(spark.createDataFrame(vectors(300, 2), SCHEMA), 256)
    anchors = rows.withColumns({"key": F.col("id"), "positives": F.lit(None).cast("array<bigint>")})
    found = h._found(h._packs(anchors, 8, lambda _: [(-h._NONE, h._NONE)]), h.stored(h._index(rows, 8), "index"), True, 5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
