"""Approximate answers with stated error, computed in one pass and bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_active_users(engagements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct engaging users per day, estimated with HyperLogLog++ (relative standard
    deviation ``rsd``; small days are counted exactly by its sparse mode)."""
    return engagements.where(F.col("engagement_timestamp").isNotNull()).groupBy(
        F.to_date("engagement_timestamp").alias("day")
    ).agg(F.approx_count_distinct("engaging_user_id", rsd).cast("bigint").alias("active_users"))


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most k counters by subtracting the (k+1)-th largest
    count from all and dropping those not above it."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:k] - cut
    return kept[kept > 0]


def _partition_summary(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            vc = batch["v"].value_counts()
            counters = _reduce_counters(counters.add(vc, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"v": counters.index.astype(str), "c": counters.values.astype("int64")})

    return summarize


def heavy_hitters(values: DataFrame, column: str, phi: float = 0.001) -> DataFrame:
    """Values holding at least a ``phi`` share of the non-NULL rows, with estimated counts.

    Mergeable Misra-Gries summaries (Agarwal et al., PODS 2012): each partition keeps at most
    k = ceil(2/phi) counters, the summaries are merged by summing and reduced once more, and
    every estimate is below the true count by at most N/(k+1) < phi*N/2. So every value with
    at least phi*N rows is reported, none with fewer than phi*N/2 is, and each estimate is
    within phi*N/2 of the truth. Memory per task is O(k), whatever the skew.
    """
    k = int(math.ceil(2.0 / phi))
    v = values.where(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    n = v.count()
    summaries = v.mapInPandas(_partition_summary(k), "v string, c long")
    merged = summaries.groupBy("v").agg(F.sum("c").alias("c"))
    kth = merged.orderBy(F.col("c").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("m"), F.min("c").alias("cut")
    ).first()
    cut = kth["cut"] if kth["m"] > k else 0
    return merged.select(F.col("v"), (F.col("c") - F.lit(cut)).alias("est")).where(
        F.col("est") >= F.lit(phi * n / 2.0)
    )


def approx_quantiles(values: DataFrame, column: str, probabilities=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """(p, value) from Spark's Greenwald-Khanna based ``percentile_approx``; rank error at most
    N/accuracy."""
    q = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(probabilities), accuracy).alias("_q")
    )
    rows = F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].cast("bigint").alias("length"))
        for i, p in enumerate(probabilities)
    ])
    return q.select(F.inline(rows))
