"""The daily job: merge every daily feed into its table, one table's failure not stopping
the others, and report a status row per table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lethe.operators.daily import (
    daily_source,
    merge_profile_versions,
    profile_source,
    scd2_profiles,
    upsert_facts,
    without_withdrawn,
)
from lethe.operators.erasure import _sized, suppress_incoming, suppression_maps
from lethe.sources import fs
from lethe.sources.store import TableStore
from lethe.specs import ALL_SPECS, AUDIT_TABLE, DIGEST_TABLE, PROFILES, TICKETS

log = logging.getLogger(__name__)

STATUS_SCHEMA = (
    "table string, status string, source_rows bigint, inserted bigint, updated bigint, "
    "row_count bigint"
)


def _write_counted(store: TableStore, table: str, merged: DataFrame, tag: str | None) -> dict:
    """Write a merge result (with ``_origin``) and return its counts, taken during the write. A
    repeated tag writes nothing and returns the first counts."""
    counts = store.staging_path("merge-counts", table, tag) if tag else None
    if tag and store.find_tag(table, tag):
        if fs.exists(store.spark, f"{counts}/_SUCCESS"):
            return store.spark.read.parquet(counts).first().asDict()
        return {"updated": None, "inserted": None, "row_count": store.read(table).count()}
    obs = Observation(f"merge_{table}")
    counted = merged.observe(
        obs,
        F.count_if(F.col("_origin") == 1).alias("updated"),
        F.count_if(F.col("_origin") == 2).alias("inserted"),
        F.count(F.lit(1)).alias("row_count"),
    )
    store.overwrite(table, counted.drop("_origin"), tag=tag)
    if tag:
        row = store.spark.createDataFrame([obs.get], "updated bigint, inserted bigint, row_count bigint")
        row.write.mode("overwrite").parquet(counts)
    return obs.get


def merge_fact_feed(store: TableStore, spec, raw: DataFrame, tag: str | None = None) -> dict:
    """Upsert a daily feed. Its rows are staged once, as the merge reads them three times, and
    broadcast when they are few, so that the loaded table is not shuffled."""
    with store.pinned(source=daily_source(spec, raw)) as (source,):
        merged = upsert_facts(store.read(spec.table), _sized(source), spec.key[0])
        return _write_counted(store, spec.table, merged, tag)


def merge_profile_feed(
    store: TableStore, raw: DataFrame, load_time: dt.datetime, scd2: bool = False,
    tag: str | None = None,
) -> dict:
    target = store.read(PROFILES.table)
    if scd2:
        merged = scd2_profiles(target, raw)
    else:
        merged = merge_profile_versions(target, profile_source(raw, load_time))
    return _write_counted(store, PROFILES.table, merged, tag)


def daily_merge(
    store: TableStore,
    daily_feeds: Mapping[str, DataFrame],
    load_time: dt.datetime,
    scd2: bool = False,
    tag: str | None = None,
    suppress: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Upsert the four fact feeds, then merge the profile feed (the original version merge by
    default, SCD type 2 with ``scd2=True``). A table whose merge fails keeps its old contents
    and reports ``failed``; the others go on. ``daily_feeds`` maps daily feed names to all-text
    DataFrames with ``landed_at`` and ``source_file``.

    With ``suppress``, the erasure rules are applied to the daily rows for every user in the
    store's audit log before they are merged. Their emails come from the daily profiles, the
    loaded dimension while it still holds them, and, with ``salt``, the stored digests."""
    incoming = {spec.table: daily_feeds[spec.daily_feed] for spec in ALL_SPECS}
    if not (suppress and store.exists(AUDIT_TABLE)):
        return _merge_all(store, daily_feeds, incoming, load_time, scd2, tag)
    sources = [daily_feeds[PROFILES.daily_feed]]
    if store.exists(PROFILES.table):
        sources.append(store.read(PROFILES.table).select("user_id", "email"))
    digests = store.read(DIGEST_TABLE) if store.exists(DIGEST_TABLE) else None
    ids, emails = suppression_maps(
        store.read(AUDIT_TABLE), [p.select("user_id", "email") for p in sources],
        daily_feeds[TICKETS.daily_feed], digests, salt)
    # Pinned before any table changes: the dimension being merged is one of the sources.
    with store.pinned(ids=ids, emails=emails) as (ids, emails):
        return _merge_all(store, daily_feeds, suppress_incoming(incoming, ids, emails), load_time, scd2, tag)


def _merge_all(
    store: TableStore, daily_feeds: Mapping[str, DataFrame], incoming: Mapping[str, DataFrame],
    load_time: dt.datetime, scd2: bool, tag: str | None,
) -> DataFrame:
    """Merge the ``incoming`` rows of every table; ``daily_feeds`` are the rows as they arrived."""

    def merge_one(spec) -> tuple:
        try:
            raw = without_withdrawn(store, spec, incoming[spec.table])
            source_rows = daily_feeds[spec.daily_feed].count()
            if spec is PROFILES:
                m = merge_profile_feed(store, raw, load_time, scd2=scd2, tag=tag)
            else:
                m = merge_fact_feed(store, spec, raw, tag=tag)
            return (spec.table, "merged", source_rows, m["inserted"], m["updated"], m["row_count"])
        except Exception:  # one table's failure must not stop the others
            log.exception("merging %s failed", spec.table)
            try:
                count = store.read(spec.table).count()
            except Exception:
                count = None
            return (spec.table, "failed", None, None, None, count)

    # The tables are independent, so their merges are submitted together and small tables
    # do not leave the cluster idle while a large one finishes.
    with ThreadPoolExecutor(max_workers=len(ALL_SPECS)) as pool:
        rows = list(pool.map(merge_one, ALL_SPECS))
    return store.spark.createDataFrame(rows, STATUS_SCHEMA)
