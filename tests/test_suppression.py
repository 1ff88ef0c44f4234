"""Reloads and daily merges with suppression keep erased people out of the tables.

The store holds the audit log of past erasures and the email digests they stored; the
historical and daily feeds still hold the erased users' rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators import erasure, loading
from lethe.plans import daily_job
from lethe.plans import defaults as D
from lethe.plans import queries
from lethe.sources.store import TableStore, new_run_root
from lethe.specs import ALL_SPECS, AUDIT_TABLE, DIGEST_TABLE, ERASURE_STEPS, PROFILES
from tests.conftest import scale_dir

SALT = "test-salt"  # made up for the test


def _identity_values(df: DataFrame, col: str, value: str) -> int:
    return df.where(F.col(col) == F.lit(value)).count()


def test_suppressed_reload_and_daily_merge(spark):
    feed_dir = scale_dir("odd")
    store = TableStore(spark, new_run_root(spark, "t_suppress"))
    audit = queries.erasure_audit(spark, feed_dir)
    store.overwrite(AUDIT_TABLE, audit)
    feeds = queries.historical(spark, feed_dir)
    ids = erasure.erased_users_from_audit(audit)
    store.append(DIGEST_TABLE, erasure.email_digests(ids, feeds[PROFILES.feed], SALT))

    loading.full_reload(store, feeds, D.LOAD_TIME, suppress=True, salt=SALT)
    # Each step changed exactly the rows the suppression report counts for the feeds.
    report = {r.step: r.rows_affected for r in queries.suppress_erased(spark, feed_dir).collect()
              if r.source == "historical"}
    raw = {s.table: loading.prepare_for_table(s, feeds[s.feed], D.LOAD_TIME) for s in ALL_SPECS}
    for s in ERASURE_STEPS:
        if s.action == "DELETE":
            assert raw[s.table].count() - store.read(s.table).count() == report[s.step]
        else:
            added = _identity_values(store.read(s.table), s.identity, "DELETED") - _identity_values(
                raw[s.table], s.identity, "DELETED")
            assert added == report[s.step], s.step
    assert sum(report.values()) > 0

    daily_job.daily_merge(store, queries.daily_feeds(spark, feed_dir), D.DAILY_LOAD_TIME,
                          suppress=True, salt=SALT, tag="day1")
    # No identity column holds an erased id or an email any erased user ever had.
    profiles = reduce(DataFrame.unionByName, [
        feeds[PROFILES.feed].select("user_id", "email"),
        queries.daily_feeds(spark, feed_dir)[PROFILES.daily_feed].select("user_id", "email"),
    ])
    emails = profiles.where(F.col("email").isNotNull()).join(ids, "user_id").select("email")
    tables = {t: store.read(t) for t in (s.table for s in ALL_SPECS)}
    left = {r.step: r.rows_affected for r in erasure.count_suppressed(tables, ids, emails).collect()}
    assert left == {s.step: 0 for s in ERASURE_STEPS}
