"""Redaction of people from free text, repaired identities and relapses of erased people."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from lethe.operators.redaction import redact
from lethe.operators.relapse import erasure_times, profile_emails, relapse_report
from lethe.plans import fact_repairs, queries
from lethe.specs import PROFILES
from tests.conftest import scale_dir

# Names, addresses and texts are made up for the test.
NAMES = ["ana@example.org", "ana@example.org.uk", "@ana", "@ana.b", "team", "o'hara x@example.org", "a@b@c", "(?)"]


def slow_redact(text: str, names: list[str]) -> tuple[str, int]:
    """The rule read literally: at every place try every identifier."""
    def inner(c):
        return unicodedata.category(c) in {"Lu", "Ll", "Lt", "Lm", "Lo", "Nd"} or c in "_-"

    def same(a, b):
        return len(a) == len(b) and all(x == y or (x.isascii() and y.isascii() and x.lower() == y.lower()) for x, y in zip(a, b))

    out, i, n = "", 0, 0
    while i < len(text):
        free = i == 0 or not (inner(text[i - 1]) or text[i - 1] in ".+")
        here = [x for x in names if free and same(text[i:i + len(x)], x)
                and (i + len(x) == len(text) or not inner(text[i + len(x)]))]
        if here:
            out, n, i = out + "DELETED", n + 1, i + max(map(len, here))
        else:
            out, i = out + text[i], i + 1
    return out, n


TEXTS = [
    "write to Ana@Example.org, or ana@example.org.uk.", "@ana @ana.b @ana.c @anab @@ana x@ana é@ana", "ana@example.org-x",
    "team, my.team TEAM. teams +team", "o'hara x@example.org", "a@b@c a@b@c@d", "why (?) x(?)y", "", "@", "@ana@ana",
    "ana@example.org@ana", "@ana\n@ana🚀@ana", "@anaé @ana٣ Kana", "@ana " * 3000, "@" * 5000 + "ana",
]


def test_second_identity_repair_finds_only_unclear_values(spark):
    feed_dir = scale_dir("odd")
    store = queries._loaded_facts(spark, feed_dir, "t_repair")
    profiles = queries.historical(spark, feed_dir)[PROFILES.feed]
    first = fact_repairs.repair_identities(store, profiles)
    unclear = first.where("new_value IS NULL").count()
    assert first.count() > unclear
    second = fact_repairs.repair_identities(store, profiles)
    assert second.where("new_value IS NOT NULL").count() == 0 and second.count() == unclear


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_relapses_match_a_plain_count(spark, scale):
    feed_dir = scale_dir(scale)
    tables = queries.loaded_tables(spark, feed_dir)
    audit = queries.erasure_audit(spark, feed_dir)
    erased = erasure_times(audit)
    got = relapse_report(tables, erased, profile_emails(tables[PROFILES.table], erased))

    at = {}
    for r in audit.collect():
        u = r.target_user_id
        if r.action == "DELETE" and r["table"] == PROFILES.table and u and u.strip() and u != "DELETED":
            at[u] = max(at.get(u, r.timestamp), r.timestamp)
    profiles = tables[PROFILES.table].collect()
    holders = {}
    for p in profiles:
        if p.user_id in at and p.email is not None:
            holders.setdefault(p.email, set()).add(p.user_id)
    counts = {u: [0, 0, 0] for u in at}
    for p in profiles:
        if p.user_id in at:
            counts[p.user_id][0] += 1
    events = [({r.sender_id, r.recipient_id}, r.message_timestamp) for r in tables["fact_dms"].collect()]
    events += [({r.author_id}, r.publish_timestamp) for r in tables["fact_user_articles"].collect()]
    events += [({r.engaging_user_id}, r.engagement_timestamp) for r in tables["fact_user_engagement"].collect()]
    events += [(holders.get(r.requester_email, ()), r.creation_timestamp) for r in tables["fact_tickets"].collect()]
    for users, time in events:
        for u in users:
            if u in at:
                counts[u][2 if time is not None and time > at[u] else 1] += 1
    want = {(u, at[u], *n) for u, n in counts.items() if any(n)}
    assert want and Counter(map(tuple, got.collect())) == Counter(want)
