"""An erasure that fails at any point and is run again leaves nothing readable behind."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from lethe.plans import erasure_job
from lethe.plans import queries as q
from lethe.plans.erasure_job import LEFTOVERS_TABLE, erase_user
from lethe.sources.store import TableStore
from lethe.specs import AUDIT_TABLE, PROFILES
from tests.conftest import scale_dir

AT = dt.datetime(2025, 1, 15)


class FailingStore(TableStore):
    """A store whose write of one table fails."""

    fails = ""

    def _write(self, kind, table, df, tag):
        if table == self.fails:
            raise OSError("the disk is full")
        return super()._write(kind, table, df, tag)


@pytest.mark.parametrize("fails", ["fact_tickets", PROFILES.table, AUDIT_TABLE, "scan"])
def test_nothing_readable_is_left(spark, fails, monkeypatch):
    folder = scale_dir("sf0.001")
    root = q.reloaded_store(spark, folder, "t_retry").root
    user = q.default_user(spark, folder)
    emails = {r[0] for r in TableStore(spark, root).read(PROFILES.table).where(f"user_id = '{user}'").select("email").collect() if r[0]}
    broken = FailingStore(spark, root)
    broken.fails = fails
    with monkeypatch.context() as m:
        if fails == "scan":
            m.setattr(erasure_job, "residual_scan", lambda *a: (_ for _ in ()).throw(OSError("the disk is full")))
        with pytest.raises(OSError, match="disk is full"):
            erase_user(broken, user, AT, "again")

    store = TableStore(spark, root)
    report = erase_user(store, user, AT, "again").collect()
    assert len(report) == 6 and sum(r.rows_affected for r in report) > 0
    assert store.read(AUDIT_TABLE).where(f"target_user_id = '{user}'").count() == 6
    listed = [r.path for r in store.read(LEFTOVERS_TABLE).collect()]
    assert len(listed) == len(set(listed))

    local = root.removeprefix("file:")
    texts = {f"{c}" for c in emails} | {user}
    for path in glob.glob(os.path.join(local, "**", "*.parquet"), recursive=True):
        if f"/{AUDIT_TABLE}/" in path or any(path.startswith(p.removeprefix("file:") + "/") for p in listed):
            continue
        rows = spark.read.parquet(path).collect()
        # Free texts may name the person: that is what redaction is for.
        values = {v for r in rows for v in r if isinstance(v, str)}
        assert not values & texts, path
    people = glob.glob(os.path.join(local, "_staging", "erasure", "again", "people", "*"))
    assert all(any(p == x.removeprefix("file:") for x in listed) for p in people)
    assert bool(people) == (fails in (AUDIT_TABLE, "scan"))
    assert erase_user(TableStore(spark, root), user, AT, "again").collect() == report
