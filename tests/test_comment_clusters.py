"""Near-duplicate comments against exact similarities, and activity outliers."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from lethe.operators.clustering import activity_clusters
from lethe.plans import queries as q
from tests.conftest import scale_dir


def _exact(rows, similarity=0.8):
    """Clusters of comments by comparing all pairs, as {cluster: (comments, accounts)}."""
    norm = lambda t: re.sub(r"[^\w]|_", " ", t.lower()) and " ".join(re.findall(r"[^\W_]+", t.lower())) or t
    holders, grams = defaultdict(dict), {}
    for i, user, text in rows:
        holders[norm(text)][i] = user
    texts = list(holders)
    for t in texts:
        grams[t] = {t[i : i + 5] for i in range(max(1, len(t) - 4))}
    parent = {t: t for t in texts}

    def root(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for i, a in enumerate(texts):
        for b in texts[:i]:
            if len(grams[a] & grams[b]) >= similarity * len(grams[a] | grams[b]):
                parent[root(a)] = root(b)
    groups = defaultdict(dict)
    for t in texts:
        groups[root(t)] |= holders[t]
    return {min(g): (len(g), len({u for u in g.values() if u is not None})) for g in groups.values()
            if len({u for u in g.values() if u is not None}) >= 2}


def test_activity_outliers(spark):
    flagged = q.activity_clusters(spark, scale_dir("sf0.01")).where("automation_like").select("user_id").collect()
    assert [r[0] for r in flagged] == ["u1007"]
    tables = [spark.read.parquet(f"{scale_dir('sf0.01')}/{t}.parquet") for t in ("direct_messages", "user_articles", "user_engagements")]
    users = activity_clusters(tables[0], tables[1], tables[2].where(F.col("engaging_user_id") != "u1007"))
    assert users.where("automation_like").count() == 0
