"""Taking back one day's files leaves the tables as if they had never landed."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lethe.operators import erasure, loading
from lethe.plans import defaults as D
from lethe.plans import queries, withdrawal
from lethe.plans.daily_job import daily_merge
from lethe.sources.store import TableStore, new_run_root
from lethe.specs import ALL_SPECS, AUDIT_TABLE, PROFILES
from tests.conftest import scale_dir


def _rows(store: TableStore) -> Counter:
    text = loading.rows_as_text({s.table: store.read(s.table) for s in ALL_SPECS}, versions=True)
    return Counter((t, tuple(v)) for t, v in text.collect())


def _merged(spark, feed_dir, dailies) -> Counter:
    """The tables after a suppressed reload and daily merge, each a job of its own."""
    store = TableStore(spark, new_run_root(spark, "t_merged"))
    store.overwrite(AUDIT_TABLE, queries.erasure_audit(spark, feed_dir))
    feeds = queries.historical(spark, feed_dir)
    loading.full_reload(store, feeds, D.LOAD_TIME, suppress=True)
    ids, emails = erasure.suppression_maps(store.read(AUDIT_TABLE), [feeds[PROFILES.feed]])
    clean = erasure.suppress_incoming({s.table: dailies[s.daily_feed] for s in ALL_SPECS}, ids, emails)
    status = daily_merge(store, {s.daily_feed: clean[s.table] for s in ALL_SPECS}, D.DAILY_LOAD_TIME, scd2=True)
    assert {r.status for r in status.collect()} == {"merged"}
    return _rows(store)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_withdrawn_day(spark, scale):
    feed_dir = scale_dir(scale)
    dailies = queries.daily_feeds(spark, feed_dir)
    on_day = F.coalesce(F.to_date("landed_at") == F.lit(D.WITHDRAWN_DAY), F.lit(False))
    before = _merged(spark, feed_dir, dailies)
    after = _merged(spark, feed_dir, {n: df.where(~on_day) for n, df in dailies.items()})
    want = {(*row, before[row], after[row]) for row in before | after if before[row] != after[row]}
    got = [(r.table, tuple(r["values"]), r.copies_before, r.copies_after) for r in queries.withdraw_daily_files(spark, feed_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {t for t, *_ in want} == {s.table for s in ALL_SPECS} or scale != "odd"


def test_withdrawn_files_stay_away(spark):
    feed_dir = scale_dir("odd")
    feeds, dailies = queries.historical(spark, feed_dir), queries.daily_feeds(spark, feed_dir)
    store = TableStore(spark, new_run_root(spark, "t_withdrawn"))
    store.overwrite(AUDIT_TABLE, queries.erasure_audit(spark, feed_dir))
    withdrawal.rebuild(store, feeds, dailies, D.LOAD_TIME)
    full = _rows(store)
    assert withdrawal.withdraw_day(store, feeds, dailies, dt.date(1999, 1, 1), D.LOAD_TIME).count() == 0
    assert _rows(store) == full
    assert withdrawal.withdraw_day(store, feeds, dailies, D.WITHDRAWN_DAY, D.LOAD_TIME).count() > 0
    left = _rows(store)
    assert all(len(store.live_paths(s.table)) == 1 and not store.superseded(s.table) for s in ALL_SPECS)
    on_day = {n: df.where(F.to_date("landed_at") == F.lit(D.WITHDRAWN_DAY)) for n, df in dailies.items()}
    daily_merge(store, on_day, D.DAILY_LOAD_TIME, scd2=True)
    assert _rows(store) == left
