"""Operator-level cases built in the test: time parsing, CSV round trips, the golden merge and
erasure cases, graph algorithms against brute force, and the sketches' error guarantees.
All names, emails and texts below are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F

from lethe.functions.timeparse import parse_event_time
from lethe.operators import daily, erasure, graph, sketches
from lethe.sources.feeds import csv_typed_scan, write_csv_feed
from lethe.specs import MESSAGES, PROFILES
from tests.conftest import scale_dir

DIM = "user_id string, username string, email string, signup_date timestamp_ntz, country string, loadtime timestamp_ntz, is_active int"


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02", dt.datetime(2024, 1, 2)),
    (" 2024-01-02T03:04:05 ", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02 03:04:05.5", dt.datetime(2024, 1, 2, 3, 4, 5, 500000)),
    ("2024-01-02T03:04:05.123456Z", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ("2024-13-01", None), ("2024-02-30 00:00:00", None), ("31/12/2024 10:00", None),
    ("n/a", None), ("2024-01-02T03:04:05.1234567", None), (None, None),
])
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("v")).first().v
    assert got == expected


def test_csv_round_trip_keeps_text(spark):
    rows = [("m1", "u1", "u2", "line one\nline two, \"quoted\"", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            ("m2", None, "u3", "  padded  ", None), ("m3", "u2", "u2", "ünïcödé 🚀", dt.datetime(2024, 5, 6))]
    df = spark.createDataFrame(rows, MESSAGES.schema)
    path = tempfile.mkdtemp(prefix="lethe-csv-") + "/direct_messages"
    write_csv_feed(df, path)
    back = csv_typed_scan(spark, path, MESSAGES.schema, escape='"')
    assert Counter(map(tuple, back.collect())) == Counter(rows)


@pytest.mark.parametrize("target,source,result", [
    ([("a", "1"), ("b", "1")], [("a", "2"), ("c", "2")], [("a", "2"), ("b", "1"), ("c", "2")]),
    ([("a", "1")], [("a", None)], [("a", None)]),
    ([(None, "1")], [(None, "2")], [(None, "1"), (None, "2")]),
    ([("a", "1"), ("a", "2")], [("a", "3")], [("a", "3"), ("a", "3")]),
    ([("a", "1")], [("b", "2"), ("b", "3")], [("a", "1"), ("b", "2"), ("b", "3")]),
])
def test_upsert_golden(spark, target, source, result):
    t = spark.createDataFrame(target, "k string, v string")
    s = spark.createDataFrame(source, "k string, v string")
    got = daily.upsert_facts(t, s, "k").drop("_origin")
    assert Counter(map(tuple, got.collect())) == Counter(result)


def _profile_target(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(u, n, e, None, "X", t0, 1) for u, n, e in
            [("u1", "ana", "ana@example.com"), ("u2", "bo", "bo@example.com"), ("u3", "cy", "cy@example.com"),
             ("u5", "ed", "ed@example.com")]]
    return spark.createDataFrame(rows, DIM)


def _profile_feed(spark, landed):
    rows = [("u1", "ana", "ana.new@example.com", None, "X"), ("u2", "bob", "bo@example.com", None, "X"),
            ("u3", "cy", "cy@example.com", None, "X"), ("u4", "di", "di@example.com", None, "X")]
    return spark.createDataFrame([r + (landed, "f.csv") for r in rows],
                                 "user_id string, username string, email string, signup_date string, country string, landed_at timestamp_ntz, source_file string")


def _totals(df):
    c = Counter()
    for r in df.collect():
        tot, act = c.get(r.user_id, (0, 0))
        c[r.user_id] = (tot + 1, act + (r.is_active or 0))
    return c


def test_profile_merge_golden_three_runs(spark):
    target = _profile_target(spark)
    expected = [
        {"u1": (1, 0), "u2": (2, 2), "u3": (1, 0), "u4": (1, 1), "u5": (1, 1)},
        {"u1": (2, 1), "u2": (2, 1), "u3": (2, 1), "u4": (1, 0), "u5": (1, 1)},
        {"u1": (2, 0), "u2": (3, 2), "u3": (2, 0), "u4": (2, 1), "u5": (1, 1)},
    ]
    for i, want in enumerate(expected):
        load = dt.datetime(2024, 2, 1 + i)
        src = daily.profile_source(_profile_feed(spark, load), load)
        target = spark.createDataFrame(daily.merge_profile_versions(target, src).drop("_origin").collect(), DIM)
        assert dict(_totals(target)) == want, i


def test_scd2_golden_any_run(spark):
    target = _profile_target(spark)
    want = {"u1": (2, 1), "u2": (2, 1), "u3": (1, 1), "u4": (1, 1), "u5": (1, 1)}
    for i in range(3):
        feed = _profile_feed(spark, dt.datetime(2024, 2, 1))
        target = spark.createDataFrame(daily.scd2_profiles(target, feed).drop("_origin").collect(), DIM)
        assert dict(_totals(target)) == want, i


def _golden_tables(spark):
    eng = spark.createDataFrame([("e1", "u1", "a1", "like", "nice", None), ("e2", "u1", "a1", "like", None, None),
                                 ("e3", "u2", "a1", "comment", "thanks ana", None), ("e4", None, "a1", "view", None, None)],
                                "engagement_id string, engaging_user_id string, target_article_id string, engagement_type string, comment_text string, engagement_timestamp timestamp_ntz")
    art = spark.createDataFrame([("a1", "u1", "First post", None), ("a2", "u2", "Second post", None)],
                                "article_id string, author_id string, article_title string, publish_timestamp timestamp_ntz")
    tix = spark.createDataFrame([("t1", "ana@example.com", "Login", None), ("t2", "ana.old@example.com", "Billing", None),
                                 ("t3", "ANA@example.com", "Export", None), ("t4", "team@example.com", "Seats", None),
                                 ("t5", None, "Unknown", None)],
                                "ticket_id string, requester_email string, ticket_subject string, creation_timestamp timestamp_ntz")
    dms = spark.createDataFrame([("m1", "u1", "u2", "hi", None), ("m2", "u2", "u1", "hello ana", None),
                                 ("m3", "u1", "u1", "note", None), ("m4", "u2", "u3", "lunch", None)], MESSAGES.schema)
    prof = spark.createDataFrame([("u1", "ana", "ana.old@example.com", None, None, None, 0),
                                  ("u1", "ana", "ana@example.com", None, None, None, 0),
                                  ("u1", "ana", "ana@example.com", None, None, None, 1),
                                  ("u2", "bo", "team@example.com", None, None, None, 1),
                                  ("u3", "cy", "team@example.com", None, None, None, 1),
                                  (None, "ghost", None, None, None, None, 1)], DIM)
    return {"fact_user_engagement": eng, "fact_user_articles": art, "fact_tickets": tix, "fact_dms": dms,
            "dim_user_profile": prof}


def test_golden_erasure_counts_and_tables(spark):
    tables = _golden_tables(spark)
    # made-up requests, including an injection-like id that must match nothing
    reqs = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3"), (4, "u1"), (5, "x' OR '1'='1")],
                                 "request_seq bigint, user_id string")
    v = erasure.validate_requests(reqs, tables["dim_user_profile"])
    ids, emails = erasure.erasure_maps(v, tables["dim_user_profile"])
    counts = {(r.request_seq, r.step): r.rows_affected for r in erasure.batch_counts(tables, v, ids, emails).collect()}
    want = {1: [2, 1, 2, 2, 2, 3], 2: [1, 1, 1, 2, 1, 1], 3: [0, 0, 0, 0, 1, 1], 4: [0] * 6, 5: [0] * 6}
    assert {s: [counts[(s, k)] for k in range(1, 7)] for s in want} == want
    out = erasure.tombstone_tables(tables, ids, emails)
    assert sorted(r.ticket_id for r in out["fact_tickets"].where("requester_email = 'DELETED'").collect()) == ["t1", "t2", "t4"]
    assert [r.username for r in out["dim_user_profile"].collect()] == ["ghost"]
    single = {r.step: r.rows_affected for r in erasure.affected_rows(tables, "u1").collect()}
    assert [single[k] for k in range(1, 7)] == [2, 1, 2, 2, 2, 3]


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")]
    cc = graph.connected_components(spark.createDataFrame(edges, "src string, dst string"),
                                    spark.createDataFrame([("g",), ("f",)], "node string"))
    got = {r.node: (r.component, r.component_size) for r in cc.collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1), "g": ("g", 1)}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("c", "e", 1.0)]
    got = {r.node: r.rank for r in graph.pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    out = {n: sum(w for s, _, w in edges if s == n) for n in nodes}
    r = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        dang = sum(r[n] for n in nodes if out[n] == 0)
        r = {v: 0.15 / len(nodes) + 0.85 * (sum(r[s] * w / out[s] for s, d, w in edges if d == v) + dang / len(nodes)) for v in nodes}
    assert all(math.isclose(got[n], r[n], rel_tol=1e-6) for n in nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_pagerank_runs_many_iterations_as_one_job(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    made, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, *a, **k: made.append(1) or checkpoint(df, *a, **k))
    assert graph.pagerank(edges).count() == 3
    assert len(made) < 20
    assert graph.pagerank(edges.limit(0)).count() == 0


def test_heavy_hitters_guarantee(spark):
    df = spark.read.parquet(scale_dir("sf0.01") + "/user_engagements.parquet").repartition(7)
    phi = 0.01
    exact = {r.engaging_user_id: r["count"] for r in df.where("engaging_user_id IS NOT NULL").groupBy("engaging_user_id").count().collect()}
    n = sum(exact.values())
    got = {r.v: r.est for r in sketches.heavy_hitters(df, "engaging_user_id", phi).collect()}
    assert {u for u, c in exact.items() if c >= phi * n} <= set(got)
    assert all(exact[u] >= phi * n / 2 and abs(exact[u] - e) <= phi * n / 2 for u, e in got.items())


def test_quantiles_rank_error(spark):
    m = spark.read.parquet(scale_dir("sf0.01") + "/direct_messages.parquet").select(F.char_length("message_text").alias("len"))
    lens = sorted(r.len for r in m.collect() if r.len is not None)
    n = len(lens)
    for r in sketches.approx_quantiles(m, "len").collect():
        lo = sum(1 for x in lens if x < r.length)
        hi = sum(1 for x in lens if x <= r.length)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_hash_draw_sample_size_and_stability(spark):
    from lethe.functions.columns import hash_draw

    f, m = 0.05, 40_000
    pairs = spark.range(m).select(F.lit("t").alias("table"), F.col("id").cast("string").alias("row_key"))
    population = pairs.unionByName(pairs.where(F.col("row_key").endswith("7")))  # repeated pairs
    drawn = population.where(hash_draw(11, "table", "row_key") < f).distinct()
    rows = drawn.collect()
    assert len(rows) == len({(r.table, r.row_key) for r in rows})
    assert abs(len(rows) - f * m) <= 4 * math.sqrt(f * (1 - f) * m)
    again = population.repartition(7).where(hash_draw(11, "table", "row_key") < f).distinct().collect()
    assert sorted(again) == sorted(rows)


def test_approx_daily_active_users_within_five_percent(spark):
    # Made-up engagements: three days of very different sizes, repeated rows, a hot account
    # holding a third of all rows, and NULL users and times.
    sizes = {dt.date(2025, 1, 1): 60_000, dt.date(2025, 1, 2): 7_000, dt.date(2025, 1, 3): 100}
    parts = [
        spark.range(n * 2).select(
            (F.col("id") % n).cast("string").alias("engaging_user_id"),
            F.lit(dt.datetime(d.year, d.month, d.day, 12)).cast("timestamp_ntz").alias("engagement_timestamp"))
        for d, n in sizes.items()
    ]
    hot = spark.range(80_000).select(F.lit("hot").alias("engaging_user_id"),
                                     F.lit(dt.datetime(2025, 1, 2, 9)).cast("timestamp_ntz").alias("engagement_timestamp"))
    odd = spark.createDataFrame([(None, dt.datetime(2025, 1, 3, 1)), ("x", None)],
                                "engaging_user_id string, engagement_timestamp timestamp_ntz")
    df = reduce(lambda a, b: a.unionByName(b), [*parts, hot, odd])
    got = {r.day: r.active_users for r in sketches.approx_daily_active_users(df).collect()}
    exact = {d: n for d, n in sizes.items()}
    exact[dt.date(2025, 1, 2)] += 1  # the hot account
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)
