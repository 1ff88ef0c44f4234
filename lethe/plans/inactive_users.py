"""Erase the accounts that nobody has used for a set time, as if each had asked for it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.erasure import names_a_user
from lethe.plans.erasure_job import erase_requests
from lethe.sources.store import TableStore
from lethe.specs import ARTICLES, DATA_TABLES, ENGAGEMENTS, MESSAGES, PROFILES, TICKETS

ERASED_TABLE = "inactive_users_erased"  # evidence, like the audit log
STEPS = ("engagements", "articles", "tickets", "sent", "received", "profile_rows")


def last_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """(user_id, last_active_at) of every user with a profile: the latest sign-up, message sent,
    article, engagement or ticket. NULL without any time. Each source is reduced to one time a
    person before anything is joined, so a busy account costs no more than others."""
    profiles = tables[PROFILES.table].where(names_a_user("user_id"))

    def latest(df: DataFrame, who: str, at: str) -> DataFrame:
        return df.where(F.col(who).isNotNull()).groupBy(F.col(who).alias("user_id")).agg(F.max(at).alias("at"))

    tickets = latest(tables[TICKETS.table], "requester_email", TICKETS.time_col).withColumnRenamed("user_id", "email")
    own = latest(profiles, "user_id", PROFILES.time_col)
    seen = [
        latest(tables[MESSAGES.table], "sender_id", MESSAGES.time_col),
        latest(tables[ARTICLES.table], "author_id", ARTICLES.time_col),
        latest(tables[ENGAGEMENTS.table], "engaging_user_id", ENGAGEMENTS.time_col),
        profiles.select("user_id", "email").distinct().join(tickets, "email").select("user_id", "at"),
    ]
    others = reduce(DataFrame.unionByName, seen).groupBy("user_id").agg(F.max("at").alias("other"))
    return own.join(others, "user_id", "left").select("user_id", F.greatest("at", "other").alias("last_active_at"))


def erase_inactive_users(store: TableStore, run_time: dt.datetime, idle: dt.timedelta, run_id: str) -> DataFrame:
    """Erase all users last active before ``run_time`` less ``idle``, in the order of their ids.

    Returns (user_id, last_active_at, and the rows that each of the six steps changed). Users
    without any time stay. A second run finds nobody. After a failure, run it again with a new
    ``run_id``; facts that were anonymized before the failure then count as none."""
    spark = store.spark
    done = store.find_tag(ERASED_TABLE, run_id)
    if done:
        return spark.read.parquet(done)
    inactive = last_activity({t: store.read(t) for t in DATA_TABLES}).where(F.col("last_active_at") < F.lit(run_time - idle))
    # Sorted by range, so the numbers rise with the ids; pinned, so that they stay.
    numbered = inactive.orderBy("user_id").withColumn("request_seq", F.monotonically_increasing_id())
    with store.pinned(inactive=numbered) as (people,):
        report = erase_requests(store, people.select("request_seq", "user_id"), run_time, run_id)
        counts = report.groupBy("request_seq").agg(*(
            F.max(F.when(F.col("step") == step, F.col("rows_affected"))).cast("bigint").alias(name)
            for step, name in enumerate(STEPS, 1)))
        return spark.read.parquet(store.append(
            ERASED_TABLE, people.join(counts, "request_seq").select("user_id", "last_active_at", *STEPS), tag=run_id))
