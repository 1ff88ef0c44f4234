"""Repair user ids and emails in the facts that differ from a profile's only in case or in the
white space around them. Erasure matches exactly, so it would miss them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.columns import normal_form
from lethe.specs import ARTICLES, ENGAGEMENTS, MESSAGES, TICKETS

# Per fact table: identity column and the profile column it refers to.
REFERENCES = {
    MESSAGES.table: {"sender_id": "user_id", "recipient_id": "user_id"},
    ARTICLES.table: {"author_id": "user_id"},
    ENGAGEMENTS.table: {"engaging_user_id": "user_id"},
    TICKETS.table: {"requester_email": "email"},
}


def find_repairs(facts: dict[str, DataFrame], profiles: DataFrame) -> DataFrame:
    """(kind, old_value, new_value) for each noisy value in the facts: one that no profile holds
    exactly, though some profile holds a value of the same normal form. ``new_value`` is that
    value, or NULL when several share the form. ``kind`` is the profile column.

    Every value is reduced to one row before the joins, so frequent users cost no more there."""
    known = reduce(DataFrame.unionByName, [
        profiles.where(F.col(kind).isNotNull()).select(F.lit(kind).alias("kind"), F.col(kind).alias("value"))
        for kind in ("user_id", "email")]).distinct()
    used = reduce(DataFrame.unionByName, [
        facts[table].where(F.col(column).isNotNull()).select(F.lit(kind).alias("kind"), F.col(column).alias("value"))
        for table, columns in REFERENCES.items() for column, kind in columns.items()]).distinct()
    by_form = known.groupBy("kind", normal_form(F.col("value")).alias("form")).agg(
        F.when(F.count(F.lit(1)) == 1, F.min("value")).alias("new_value"))
    return used.join(known, ["kind", "value"], "left_anti").withColumn("form", normal_form(F.col("value"))).join(
        by_form, ["kind", "form"]).select("kind", F.col("value").alias("old_value"), "new_value")


def _of_kind(repairs: DataFrame, kind: str) -> DataFrame:
    return repairs.where(F.col("kind") == kind).select("old_value", "new_value")


def repair_report(table: str, df: DataFrame, repairs: DataFrame) -> DataFrame:
    """(table, row_key, column, old_value, new_value) for each row and noisy column of ``df``."""
    return reduce(DataFrame.unionByName, [
        df.join(_of_kind(repairs, kind), F.col(column) == F.col("old_value")).select(
            F.lit(table).alias("table"), F.col(df.columns[0]).alias("row_key"), F.lit(column).alias("column"),
            "old_value", "new_value")
        for column, kind in REFERENCES[table].items()])


def repaired(table: str, df: DataFrame, repairs: DataFrame) -> DataFrame:
    """``df`` with the clear repairs made; all rows stay."""
    columns = df.columns
    for column, kind in REFERENCES[table].items():
        clear = _of_kind(repairs, kind).where(F.col("new_value").isNotNull())
        df = df.join(clear, F.col(column) == F.col("old_value"), "left").withColumn(
            column, F.coalesce("new_value", column)).select(columns)
    return df
