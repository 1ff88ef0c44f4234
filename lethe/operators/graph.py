"""Graph algorithms over user links, as iterative DataFrame jobs.

Each iteration is a join of the edge list with the current labels or ranks followed by a
grouped aggregate with map-side combine, so a hub with a third of all edges is reduced per
partition before the shuffle. Lineage is cut with ``checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.sources.store import new_run_root

ITERATIONS_PER_JOB = 10  # of the ranks; each job ends with a checkpoint and a test
LINKS_PER_TASK = 500_000


def _jumped(step: DataFrame) -> DataFrame:
    """Each node's label replaced by the label of its label, where that is smaller.

    ``step`` is checkpointed, so Spark shuffles both sides and can split the rows of a frequent
    label; straight from the aggregate, one task would get a giant component whole."""
    labels = step.select(F.col("node").alias("label"), F.col("label").alias("_l2"))
    return step.join(labels, "label", "left").select(
        "node", F.least("label", F.coalesce("_l2", "label")).alias("label"), "_old")


def connected_components(
    edges: DataFrame, nodes: DataFrame | None = None, max_iterations: int = 200,
) -> DataFrame:
    """(node, component, component_size) where ``component`` is the smallest node id (as
    text) in the node's connected component.

    ``edges`` has columns ``src`` and ``dst`` (direction ignored); ``nodes`` (column
    ``node``) adds isolated nodes. Min-label propagation with pointer jumping: each round a
    node takes the smallest label among itself and its neighbours, then the label of its
    label, which roughly halves the remaining distance per round.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    both = e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    verts = both.select(F.col("src").alias("node"))
    if nodes is not None:
        verts = verts.unionByName(nodes.select("node").where(F.col("node").isNotNull()))
    labels = verts.distinct().select("node", F.col("node").alias("label")).checkpoint()

    for _ in range(max_iterations):
        nb = both.join(labels.select(F.col("node").alias("src"), F.col("label").alias("_l")), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("_l").alias("_nl"))
        step = labels.join(nb, "node", "left").select(
            "node", F.least("label", F.coalesce("_nl", "label")).alias("label"),
            F.col("label").alias("_old"),
        )
        new = _jumped(step.checkpoint()).checkpoint()
        # The previous label travels with each row, so the test is a scan, not another join.
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_iterations} iterations")
    # Checkpointed, so that the join can split the rows of a giant component over many tasks.
    sizes = labels.groupBy(F.col("label")).agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component"), "component_size"
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 400,
) -> DataFrame:
    """(node, rank) for a weighted directed graph given as (src, dst, weight).

    r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D/N), where W(u) is u's
    total out-weight and D the rank held by nodes without out-edges. D/N is the same for every
    node, so the ranks are in proportion to x(v) = 1 - d + d * (sum over u->v of x(u) w(u,v) / W(u)),
    which needs no total while it is iterated; they are scaled to the sum 1 at the end. Iterates until
    the largest relative change is below ``tolerance``.

    The links are kept partitioned by their source, so an iteration shuffles only what the nodes
    receive. Each node also has a link of weight 0 to itself, which keeps it in the sums and brings
    its previous value. So an iteration reads the one before it once, and several run as one job.
    """
    spark = edges.sparkSession
    path = new_run_root(spark, "pagerank")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_W"))
    nodes = (
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
        .select("node", F.monotonically_increasing_id().alias("id")).checkpoint()
    )
    src, dst = (nodes.select(F.col("node").alias(c), F.col("id").alias(f"_{c}")) for c in ("src", "dst"))
    linked = edges.join(out_w, "src").join(src, "src").join(dst, "dst").select(
        F.col("_src").alias("src"), F.col("_dst").alias("dst"), (F.col("weight") / F.col("_W")).alias("_p"))
    loops = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("_p"))
    linked.unionByName(loops).write.parquet(f"{path}/links")

    # A session of its own has as many shuffle partitions as the links need: each iteration has all of them.
    own = spark.newSession()
    links = own.read.parquet(f"{path}/links")
    parts = max(spark.sparkContext.defaultParallelism, links.count() // LINKS_PER_TASK)
    own.conf.set("spark.sql.shuffle.partitions", str(parts))
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the ranks are where their links are
    own.conf.set("spark.sql.adaptive.enabled", "false")  # it would plan the rest of a job anew after each iteration
    links = links.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = links.where("src = dst").select(F.col("src").alias("id"), F.lit(1.0).alias("rank")).distinct()
    for _ in range(0, max_iterations, ITERATIONS_PER_JOB):
        for _ in range(ITERATIONS_PER_JOB):
            ranks = links.join(ranks.select(F.col("id").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("id")).agg(
                (F.lit(1.0 - damping) + F.lit(damping) * F.sum(F.col("rank") * F.col("_p"))).alias("rank"),
                F.max(F.when(F.col("src") == F.col("dst"), F.col("rank"))).alias("_prev"))
        ranks = ranks.checkpoint()
        delta, total = ranks.agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")), F.sum("rank")).first()
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_iterations} iterations")
    ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank")).write.parquet(f"{path}/ranks")
    links.unpersist()
    return nodes.join(spark.read.parquet(f"{path}/ranks"), "id").select("node", "rank")
