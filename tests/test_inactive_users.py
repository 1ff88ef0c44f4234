"""Erasing idle accounts leaves none to erase, and records each."""

from __future__ import annotations

from lethe.plans import defaults as D
from lethe.plans import queries as q
from lethe.plans.inactive_users import erase_inactive_users
from lethe.specs import AUDIT_TABLE, PROFILES
from tests.conftest import scale_dir


def test_second_run_erases_nobody(spark):
    store = q.reloaded_store(spark, scale_dir("odd"), "t_inactive")
    audited = store.read(AUDIT_TABLE).count()
    first = erase_inactive_users(store, D.RUN_TIME, D.IDLE_TIME, "first").collect()
    assert first and store.read(AUDIT_TABLE).count() == audited + 6 * len(first)
    erased = {r.user_id for r in first}
    assert not erased & {r.user_id for r in store.read(PROFILES.table).select("user_id").distinct().collect()}
    assert erase_inactive_users(store, D.RUN_TIME, D.IDLE_TIME, "second").count() == 0
    assert erase_inactive_users(store, D.RUN_TIME, D.IDLE_TIME, "first").collect() == first
