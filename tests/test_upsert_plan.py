"""How a daily upsert is carried out: the loaded table stays where it is."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from lethe.operators.daily import merge_profile_versions, scd2_profiles, upsert_facts
from lethe.operators.erasure import _sized, fits_broadcast


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_source_does_not_shuffle_the_table(spark, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only what the merge asks for is broadcast
    try:
        spark.range(10_000).selectExpr("id AS k", "id AS v").write.parquet(f"{tmp_path}/loaded")
        spark.range(9_990, 10_010).selectExpr("id AS k", "-id AS v").write.parquet(f"{tmp_path}/daily")
        loaded, daily = (spark.read.parquet(f"{tmp_path}/{n}") for n in ("loaded", "daily"))
        merged = upsert_facts(loaded, _sized(daily), "k")
        plan = _plan(merged)
        kept = plan[: plan.index("_origin", plan.index("BroadcastHashJoin"))]
        assert "BroadcastHashJoin [k" in kept and "Exchange hashpartitioning" not in kept
        # Of the table's rows, only keys that the source has are ever shuffled.
        assert plan.count("LeftSemi, BuildRight") == 1
        assert merged.where("_origin = 1").count() == merged.where("_origin = 2").count() == 10
        assert merged.count() == 10_010
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_long_texts_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("lethe.operators.erasure.BROADCAST_BYTES", 1000)
    short, long = (spark.createDataFrame([(1, "x" * n, ["y" * n])], "a int, b string, c array<string>") for n in (10, 600))
    assert fits_broadcast(short) and not fits_broadcast(long) and not fits_broadcast(short, 0)


def test_many_short_rows_are_not_broadcast(spark):
    """Rows take memory beside their texts, and every broadcast passes through Spark's driver."""
    assert fits_broadcast(spark.range(1000)) and not fits_broadcast(spark.range(1_500_000))


def test_maps_of_a_few_megabytes_are_not_broadcast(spark):
    """A job joins dozens of maps, so each must be small."""
    assert not fits_broadcast(spark.range(400_000))


def test_found_keys_are_not_broadcast(spark):
    loaded, daily = (spark.createDataFrame([(1, n)], "k int, v string") for n in ("old", "new"))
    merged = upsert_facts(loaded, daily.hint("merge"), "k")
    assert "Broadcast" not in _plan(merged)
    assert [(r.v, r._origin) for r in merged.collect()] == [("new", 1)]


PROFILE = "user_id string, username string, email string, signup_date timestamp_ntz, country string"


def test_changed_profiles_are_not_broadcast(spark):
    at = dt.datetime(2024, 1, 1)
    loaded = spark.createDataFrame([("u", "a", "e", at, "c", at, 1)], f"{PROFILE}, loadtime timestamp_ntz, is_active int")
    daily = spark.createDataFrame(
        [("u", "b", "e", "2024-01-01 00:00:00", "c", dt.datetime(2024, 1, 2), "f")],
        f"{PROFILE.replace('timestamp_ntz', 'string')}, landed_at timestamp_ntz, source_file string")
    merged = scd2_profiles(loaded, daily)
    assert "Broadcast" not in _plan(merged)
    assert sorted((r.username, r.is_active) for r in merged.collect()) == [("a", 0), ("b", 1)]


def test_matched_profile_versions_are_not_broadcast(spark):
    at, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    loaded, daily = (spark.createDataFrame([("u", "a", "e", at, "c", t, 1)], f"{PROFILE}, loadtime timestamp_ntz, is_active int")
                     for t in (at, later))
    merged = merge_profile_versions(loaded, daily)
    assert "Broadcast" not in _plan(merged)
    assert [(r.username, r.is_active) for r in merged.collect()] == [("a", 0)]
