"""Grouping users by how they behave, to tell automation accounts from people before large
erasures (an automation account's erasure touches far more rows)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.specs import TOMBSTONE

FEATURES = ("log_actions", "log_per_day", "share_engagements", "share_messages", "night_share", "log_span_days")


def activity_features(messages: DataFrame, articles: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per user: activity volume, intensity, mix and timing, from one union of events."""
    ev = (
        messages.select(F.col("sender_id").alias("user_id"), F.col("message_timestamp").alias("at"),
                        F.lit("m").alias("kind"))
        .unionByName(articles.select(F.col("author_id").alias("user_id"), F.col("publish_timestamp").alias("at"),
                                     F.lit("a").alias("kind")))
        .unionByName(engagements.select(F.col("engaging_user_id").alias("user_id"),
                                        F.col("engagement_timestamp").alias("at"), F.lit("e").alias("kind")))
        .where(F.col("user_id").isNotNull() & F.col("at").isNotNull() & (F.col("user_id") != F.lit(TOMBSTONE)))
    )
    per_user = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(F.to_date("at")).alias("active_days"),
        F.count_if(F.col("kind") == "e").alias("engagements"),
        F.count_if(F.col("kind") == "m").alias("messages"),
        F.count_if(F.hour("at") < 6).alias("night"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
    span = F.timestamp_diff("DAY", F.col("first_at"), F.col("last_at")) + 1
    return per_user.select(
        "user_id", "actions", "active_days",
        F.log1p("actions").alias("log_actions"),
        F.log1p(F.col("actions") / F.col("active_days")).alias("log_per_day"),
        (F.col("engagements") / F.col("actions")).alias("share_engagements"),
        (F.col("messages") / F.col("actions")).alias("share_messages"),
        (F.col("night") / F.col("actions")).alias("night_share"),
        F.log1p(span.cast("double")).alias("log_span_days"),
    )


OUTLIER = 6.0


def activity_clusters(messages: DataFrame, articles: DataFrame, engagements: DataFrame,
                      k: int = 4, seed: int = 7) -> DataFrame:
    """K-means (Spark ML, distributed) over standardised activity features. Output per user:
    cluster, actions, actions per active day, and ``automation_like``: whether the account's
    volume is an outlier, which no user may be. Volumes are compared as logarithms: an outlier
    is ``OUTLIER`` standard deviations above the mean."""
    feats = activity_features(messages, articles, engagements).cache()
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled).select(
        "user_id", F.col("cluster").cast("int"), "actions",
        (F.col("actions") / F.col("active_days")).alias("actions_per_day"),
    )
    usual = out.agg(F.avg(F.log1p("actions")).alias("_mean"), F.stddev_pop(F.log1p("actions")).alias("_spread"))
    return out.join(F.broadcast(usual)).select(
        "user_id", "cluster", "actions", "actions_per_day",
        ((F.col("_spread") > 0) & (F.log1p("actions") > F.col("_mean") + OUTLIER * F.col("_spread"))).alias("automation_like"),
    )
