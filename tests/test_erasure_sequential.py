"""Batch erasure equals erasing the requests one by one in request order.

The expected result is computed here in plain Python, one request at a time, with exact
matching and the tombstone, straight from the rules; the batch job must give the same six
counts per request and the same final tables. Files are really written, purged and scanned.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lethe.operators import erasure
from lethe.plans import queries
from lethe.plans.erasure_job import erase_requests, residue_of
from tests.conftest import scale_dir

T = "DELETED"


def _rows(path):
    return pq.read_table(path).to_pylist()


def _status(requests, profile_ids):
    seen, out = set(), {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        u = r["user_id"]
        if u is None:
            s = "rejected_null"
        elif u.strip(" \t\n\r\f\v") == "":
            s = "rejected_blank"
        elif u == T:
            s = "rejected_tombstone"
        elif u in seen:
            s = "duplicate"
        elif u not in profile_ids:
            s = "unknown"
        else:
            s = "accepted"
        if not s.startswith("rejected"):
            seen.add(u)
        out[r["request_seq"]] = s
    return out


def sequential(feed_dir):
    eng = _rows(f"{feed_dir}/user_engagements.parquet")
    art = _rows(f"{feed_dir}/user_articles.parquet")
    tix = _rows(f"{feed_dir}/support_tickets.parquet")
    dms = _rows(f"{feed_dir}/direct_messages.parquet")
    prof = _rows(f"{feed_dir}/user_profiles.parquet")
    reqs = _rows(f"{feed_dir}/erasure_requests.parquet")
    status = _status(reqs, {p["user_id"] for p in prof if p["user_id"] is not None})
    report = []
    for r in sorted(reqs, key=lambda r: r["request_seq"]):
        if status[r["request_seq"]].startswith("rejected"):
            continue
        u, n = r["user_id"], {}
        emails = {p["email"] for p in prof if p["user_id"] == u and p["email"] is not None}
        n[1] = sum(1 for e in eng if e["engaging_user_id"] == u)
        for e in eng:
            if e["engaging_user_id"] == u:
                e["engaging_user_id"] = e["comment_text"] = T
        n[2] = sum(1 for a in art if a["author_id"] == u)
        for a in art:
            if a["author_id"] == u:
                a["author_id"] = a["article_title"] = T
        n[3] = sum(1 for t in tix if t["requester_email"] in emails)
        for t in tix:
            if t["requester_email"] in emails:
                t["requester_email"] = t["ticket_subject"] = T
        n[4] = sum(1 for m in dms if m["sender_id"] == u)
        for m in dms:
            if m["sender_id"] == u:
                m["sender_id"] = m["message_text"] = T
        n[5] = sum(1 for m in dms if m["recipient_id"] == u)
        for m in dms:
            if m["recipient_id"] == u:
                m["recipient_id"] = T
        n[6] = sum(1 for p in prof if p["user_id"] == u)
        prof = [p for p in prof if p["user_id"] != u]
        report += [(r["request_seq"], u, s, n[s]) for s in range(1, 7)]
    tables = {"fact_user_engagement": eng, "fact_user_articles": art, "fact_tickets": tix,
              "fact_dms": dms, "dim_user_profile": prof}
    return report, tables


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("scale,broadcast_rows", [("sf0.01", None), ("odd", None), ("odd", 0)])
def test_batch_equals_sequential(spark, scale, broadcast_rows, monkeypatch):
    if broadcast_rows is not None:  # 0 takes the plans used when the request maps are large
        monkeypatch.setattr(erasure, "BROADCAST_ROWS", broadcast_rows)
    feed_dir = scale_dir(scale)
    want_report, want_tables = sequential(feed_dir)
    store = queries.reloaded_store(spark, feed_dir, "test_batch")
    run_id = uuid.uuid4().hex
    got = erase_requests(store, queries.erasure_requests(spark, feed_dir), dt.datetime(2025, 1, 15), run_id)
    got_report = [(r.request_seq, r.user_id, r.step, r.rows_affected) for r in got.collect()]
    assert Counter(got_report) == Counter(want_report)
    for table, rows in want_tables.items():
        df = store.read(table)
        cols = [c for c in df.columns if c not in ("loadtime", "is_active")]
        assert _bag([r.asDict() for r in df.collect()], cols) == _bag(rows, cols), table
    # superseded files are gone and no identifier is left in any file
    assert all(r.residual_rows == 0 for r in residue_of(store, run_id).collect())
    audit = store.read("audit_log_gdpr")
    assert audit.where("step IS NOT NULL AND timestamp = TIMESTAMP_NTZ '2025-01-15 00:00:00'").count() == len(want_report)


def test_retry_reuses_counts_and_changes_nothing(spark):
    feed_dir = scale_dir("odd")
    store = queries.reloaded_store(spark, feed_dir, "test_retry")
    run_id = uuid.uuid4().hex
    reqs = queries.erasure_requests(spark, feed_dir)
    first = sorted(tuple(r) for r in erase_requests(store, reqs, dt.datetime(2025, 1, 15), run_id).collect())
    before = {t: store.live_paths(t) for t in ("fact_dms", "dim_user_profile", "audit_log_gdpr")}
    second = sorted(tuple(r) for r in erase_requests(store, reqs, dt.datetime(2025, 1, 15), run_id).collect())
    assert first == second
    assert before == {t: store.live_paths(t) for t in before}


def test_rerun_with_new_run_counts_zero(spark):
    feed_dir = scale_dir("odd")
    store = queries.reloaded_store(spark, feed_dir, "test_rerun")
    reqs = queries.erasure_requests(spark, feed_dir)
    erase_requests(store, reqs, dt.datetime(2025, 1, 15), uuid.uuid4().hex)
    again = erase_requests(store, reqs, dt.datetime(2025, 1, 16), uuid.uuid4().hex).collect()
    assert again and all(r.rows_affected == 0 for r in again)
