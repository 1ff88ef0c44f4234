"""Erasure and daily merges on a table store that an earlier process wrote."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from lethe.plans import defaults as D
from lethe.plans import queries as q
from lethe.plans.daily_job import daily_merge
from lethe.plans.erasure_job import LEFTOVERS_TABLE, erase_requests, erase_user
from lethe.sources.store import TableStore
from lethe.specs import DATA_TABLES
from tests.conftest import scale_dir

AT = dt.datetime(2025, 1, 15)


@pytest.fixture()
def loaded(spark):
    return q.reloaded_store(spark, scale_dir("sf0.001"), "t_existing").root


def _live(store):
    return {t: store.live_paths(t) for t in DATA_TABLES}


def test_erase_with_a_second_store(spark, loaded):
    user = q.default_user(spark, scale_dir("sf0.001"))
    emails = [r[0] for r in TableStore(spark, loaded).read("dim_user_profile").where(f"user_id = '{user}'")
              .select("email").distinct().collect() if r[0]]
    store = TableStore(spark, loaded)
    report = erase_user(store, user, AT, "first").collect()
    assert len(report) == 6 and sum(r.rows_affected for r in report) > 0
    # The old version belongs to the earlier store object: it stays and is listed.
    listed = {r.path for r in store.read(LEFTOVERS_TABLE).collect()}
    assert listed == {p for t in DATA_TABLES for p in store.superseded(t)} and listed
    staged = glob.glob(os.path.join(loaded.removeprefix("file:"), "_staging", "erasure", "**", "*.parquet"), recursive=True)
    assert staged
    for path in staged:
        held = str(spark.read.parquet(path).collect())
        assert not any(e in held for e in emails)

    before = _live(store)
    assert erase_user(TableStore(spark, loaded), user, AT, "first").collect() == report
    assert all(r.rows_affected == 0 for r in erase_user(store, user, AT, "again").collect())
    assert erase_user(store, " ", AT, "blank").count() == 0
    assert _live(store) == before


def test_reused_run_id(spark, loaded):
    store = TableStore(spark, loaded)
    one, two = (spark.createDataFrame([(i, f"u{i}")], "request_seq bigint, user_id string") for i in (1, 2))
    erase_requests(store, one, AT, "same")
    with pytest.raises(ValueError, match="other requests"):
        erase_requests(store, two, AT, "same")


def test_daily_merge_retry_and_failure(spark, loaded, caplog):
    feeds = q.daily_feeds(spark, scale_dir("sf0.001"))
    store = TableStore(spark, loaded)
    broken = feeds | {"daily_support_tickets": feeds["daily_support_tickets"].drop("ticket_id")}
    first = {r.table: r for r in daily_merge(store, broken, D.DAILY_LOAD_TIME, tag="day").collect()}
    assert [t for t, r in first.items() if r.status == "failed"] == ["fact_tickets"]
    assert "merging fact_tickets failed" in caplog.text
    again = {r.table: r for r in daily_merge(TableStore(spark, loaded), feeds, D.DAILY_LOAD_TIME, tag="day").collect()}
    assert {r.status for r in again.values()} == {"merged"}
    assert all(again[t] == r for t, r in first.items() if t != "fact_tickets")
