"""Erased people whose data is back in the tables, after a reload or a merge restored it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.erasure import _sized, names_a_user
from lethe.specs import ARTICLES, ENGAGEMENTS, MESSAGES, PROFILES, TICKETS


def erasure_times(audit: DataFrame) -> DataFrame:
    """(user_id, erased_at): the latest completed erasure of each user, when the profile went."""
    done = (F.col("action") == "DELETE") & (F.col("table") == PROFILES.table) & names_a_user("target_user_id")
    return audit.where(done).groupBy(F.col("target_user_id").alias("user_id")).agg(
        F.max("timestamp").alias("erased_at"))


def profile_emails(profiles: DataFrame, erased: DataFrame) -> DataFrame:
    """(user_id, email): every email on the erased users' profile rows, once."""
    held = profiles.where(F.col("email").isNotNull()).select("user_id", "email")
    return held.join(_sized(erased.select("user_id")), "user_id").distinct()


def relapse_report(tables: dict[str, DataFrame], erased: DataFrame, emails: DataFrame) -> DataFrame:
    """One row per erased user with rows in ``tables``: their profile rows, and their fact rows
    from before the erasure (``restored_rows``, rows without a time included) and after it
    (``later_rows``).

    ``erased`` is as ``erasure_times`` gives it and ``emails`` as ``profile_emails`` does. A ticket
    counts for every erased user who holds its email, a message to oneself once."""
    messages = tables[MESSAGES.table]
    tickets = tables[TICKETS.table].join(_sized(emails), F.col("requester_email") == F.col("email"))
    owned = [
        (tables[ENGAGEMENTS.table], "engaging_user_id", ENGAGEMENTS.time_col),
        (tables[ARTICLES.table], "author_id", ARTICLES.time_col),
        (messages, "sender_id", MESSAGES.time_col),
        (messages.where(~F.col("sender_id").eqNullSafe(F.col("recipient_id"))), "recipient_id", MESSAGES.time_col),
        (tickets, "user_id", TICKETS.time_col),
    ]
    rows = [df.select(F.col(user).alias("user_id"), F.col(time).alias("at"), F.lit(False).alias("profile"))
            for df, user, time in owned]
    rows.append(tables[PROFILES.table].select(
        "user_id", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(True).alias("profile")))
    later = F.coalesce(F.col("at") > F.col("erased_at"), F.lit(False))
    return reduce(DataFrame.unionByName, rows).join(_sized(erased), "user_id").groupBy("user_id", "erased_at").agg(
        F.count_if("profile").alias("profile_rows"),
        F.count_if(~F.col("profile") & ~later).alias("restored_rows"),
        F.count_if(~F.col("profile") & later).alias("later_rows"))
