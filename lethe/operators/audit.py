"""The erasure audit log: building its rows, reading the evidence back, and checking that
requests were carried out in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.specs import AUDIT_SCHEMA

AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]


def audit_rows(report: DataFrame, run_time: dt.datetime | Column) -> DataFrame:
    """Audit rows for step counts (columns user_id, step, table, action, rows_affected): one row
    per step with a fresh UUID and the run time, zero counts included."""
    at = run_time if isinstance(run_time, Column) else F.lit(run_time)
    return report.select(
        F.expr("uuid()").alias("id"),
        F.col("action"),
        at.cast("timestamp_ntz").alias("timestamp"),
        F.col("user_id").alias("target_user_id"),
        F.col("rows_affected").cast("bigint"),
        F.col("table"),
        F.col("step").cast("int"),
    )


def conform_audit(df: DataFrame) -> DataFrame:
    """An audit DataFrame in the log's column order and types (``step`` NULL when absent)."""
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in AUDIT_SCHEMA.fields
        ]
    )


def audit_trail(audit: DataFrame, user_id: str | None = None) -> DataFrame:
    """Audit evidence, for everyone or one exact user id, ordered by time, then step (NULL
    last), then id. Nothing is aggregated or deduplicated."""
    rows = audit if user_id is None else audit.where(F.col("target_user_id") == F.lit(user_id))
    return rows.select(
        "id", "target_user_id", "action", "table", "rows_affected", "timestamp", "step"
    ).orderBy(F.col("timestamp"), F.col("step").asc_nulls_last(), F.col("id"))


def _is_profile_delete() -> Column:
    return (F.col("action") == "DELETE") & (F.col("table") == "dim_user_profile")


def audit_completeness(audit: DataFrame) -> DataFrame:
    """Per audited user: rows, first and last time, and whether a profile deletion (the last
    step) was ever recorded. Users with only partial runs need a rerun."""
    return (
        audit.where(F.col("target_user_id").isNotNull())
        .groupBy("target_user_id")
        .agg(
            F.count(F.lit(1)).alias("audit_rows"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.bool_or(_is_profile_delete()).alias("completed"),
        )
    )


def completions(requests: DataFrame, audit: DataFrame) -> DataFrame:
    """(request_seq, completed_at): the earliest profile-deletion audit row for the request's
    exact user id at or after the request time; NULL if none.

    The audit side is first reduced to the deletion rows and joined on the user id, so the
    join is an equi-join; the time condition is applied after it and the minimum taken per
    request with a map-side combine.
    """
    deletes = audit.where(_is_profile_delete()).select(
        F.col("target_user_id").alias("_uid"), F.col("timestamp").alias("_at")
    )
    return (
        requests.select("request_seq", "user_id", "requested_at")
        .join(deletes, F.col("user_id") == F.col("_uid"), "left")
        .groupBy("request_seq")
        .agg(F.min(F.when(F.col("_at") >= F.col("requested_at"), F.col("_at"))).alias("completed_at"))
    )


def sla_report(
    validated_requests: DataFrame, audit: DataFrame, as_of: dt.datetime, deadline_days: float = 30
) -> DataFrame:
    """For every runnable request: completion time, days open (until completion, or until
    ``as_of``) and whether that exceeds the deadline."""
    done = completions(validated_requests, audit)
    until = F.coalesce(F.col("completed_at"), F.lit(as_of).cast("timestamp_ntz"))
    days_open = F.timestamp_diff("MICROSECOND", F.col("requested_at"), until) / F.lit(86_400_000_000.0)
    return (
        validated_requests.join(done, "request_seq", "left")
        .select(
            "request_seq", "user_id", "requested_at", "completed_at",
            days_open.cast("double").alias("days_open"),
        )
        .withColumn("overdue", F.col("days_open") > F.lit(float(deadline_days)))
    )
