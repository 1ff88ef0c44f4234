"""Tables in which people can't be recognised but all joins still work."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.operators.erasure import _sized
from lethe.sources.store import TableStore
from lethe.specs import ALL_SPECS, PROFILES, TOMBSTONE, FeedSpec

EMAILS = ("email", "requester_email")
PAYLOADS = ("username", "message_text", "comment_text", "article_title", "ticket_subject")
GROUP = ("country", "signup_date")  # what is left that could tell a person apart


def _released(spec: FeedSpec, column: str, salt: str) -> Column:
    value = F.col(column)
    if column.endswith("_id") or column in EMAILS:
        # Erased identities keep the tombstone: it names nobody.
        return F.when(value == TOMBSTONE, value).otherwise(F.sha2(F.concat(F.lit(salt), value), 256))
    if column in PAYLOADS:
        return F.when(value.isNotNull(), F.lit(TOMBSTONE))
    if column == spec.time_col:
        return F.trunc(value, "year") if spec is PROFILES else value.cast("date")
    if column == "country":
        return F.nullif(F.lower(F.trim(value)), F.lit(""))
    return value


def release(tables: Mapping[str, DataFrame], target: TableStore, salt: str, k: int) -> None:
    """Write pseudonymous copies of the data tables to the store ``target``.

    Ids and emails become salted hashes, equal ones equal in every table. Free text and usernames
    become the tombstone. Times keep their date, sign-ups only their year. A country and sign-up
    year that fewer than ``k`` users share are both left out. NULL stays NULL, and every row is
    kept. Who knows the salt can test guesses, so it is not written; use a new one for each
    release that must not be joined with others."""
    copies = {s.table: tables[s.table].select(*[_released(s, c, salt).alias(c) for c in s.columns]) for s in ALL_SPECS}
    profiles = copies.pop(PROFILES.table)
    rare = profiles.groupBy(*GROUP).agg(F.count_distinct("user_id").alias("users")).where(F.col("users") < k)
    for table, copy in copies.items():
        target.overwrite(table, copy)
    with target.pinned(rare=rare.select(*[F.col(c).alias(f"rare_{c}") for c in GROUP], F.lit(True).alias("rare"))) as (few,):
        same = [F.col(c).eqNullSafe(F.col(f"rare_{c}")) for c in GROUP]
        hidden = {c: F.when(F.col("rare").isNull(), F.col(c)) for c in GROUP}
        target.overwrite(PROFILES.table, profiles.join(_sized(few), same, "left").withColumns(hidden).select(PROFILES.columns))
