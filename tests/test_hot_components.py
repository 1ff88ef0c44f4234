"""A component that holds half of all nodes is spread over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lethe.operators import graph

# So low that a few hundred thousand rows count as a large table.
LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def large_tables(spark):
    before = {k: spark.conf.get(k, None) for k in LARGE}
    for k, v in LARGE.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def largest_share(df) -> float:
    """The share of the rows that the fullest task holds."""
    counts = [r[0] for r in df.select(F.spark_partition_id().alias("p"), *df.columns).checkpoint().groupBy("p").agg(F.count("*")).collect()]
    return max(counts) / sum(counts)


def test_giant_component_is_split(spark, large_tables):
    hub = "0" * 32
    ids = spark.range(200_000).select("id", F.md5(F.col("id").cast("string")).alias("name"))
    edges = ids.where("id % 2 = 0").select(F.lit(hub).alias("src"), F.col("name").alias("dst"))
    found = graph.connected_components(edges, ids.select(F.col("name").alias("node")))
    assert largest_share(found) < 0.35
    assert found.where((F.col("component") == hub) & (F.col("component_size") == 100_001)).count() == 100_001
    assert found.where("component = node and component_size = 1").count() == 100_000

    label = F.when(F.col("id") % 2 == 0, hub).otherwise(F.col("name"))
    step = ids.select(F.col("name").alias("node"), label.alias("label"), label.alias("_old")).repartition(8, "node")
    assert largest_share(graph._jumped(step.checkpoint())) < 0.35
