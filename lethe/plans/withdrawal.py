"""Take back daily files that turned out faulty, as if they had never landed.

Merges replace whole rows and close profile versions, and superseded table files are purged, so a
merge can't be undone in place. The tables are rebuilt from the landing feeds instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.daily import ARRIVAL, WITHDRAWN_FILES, daily_source, scd2_profiles, upsert_facts, without_withdrawn
from lethe.operators.erasure import _sized, suppress_incoming, suppression_maps
from lethe.operators.loading import prepare_for_table, rows_as_text
from lethe.sources.store import TableStore
from lethe.specs import ALL_SPECS, AUDIT_TABLE, PROFILES, FeedSpec


def rebuild(store: TableStore, historical: Mapping[str, DataFrame], daily: Mapping[str, DataFrame], load_time: dt.datetime) -> None:
    """Replace the data tables with the historical feeds and all daily files but the withdrawn ones,
    merged as ``incremental_ingest`` does. People in the audit log stay erased. Each table is written once."""
    ids, emails = suppression_maps(store.read(AUDIT_TABLE), [historical[PROFILES.feed]])
    with store.pinned(ids=ids, emails=emails) as (ids, emails):
        old = suppress_incoming({s.table: prepare_for_table(s, historical[s.feed], load_time) for s in ALL_SPECS}, ids, emails)
        new = suppress_incoming({s.table: without_withdrawn(store, s, daily[s.daily_feed]) for s in ALL_SPECS}, ids, emails)

        def write(spec: FeedSpec) -> None:
            target, rows = old[spec.table], new[spec.table]
            if spec is PROFILES:
                store.overwrite(spec.table, scd2_profiles(target, rows).drop("_origin"))
                return
            with store.pinned(source=daily_source(spec, rows)) as (source,):
                store.overwrite(spec.table, upsert_facts(target, _sized(source), spec.key[0]).drop("_origin"))

        with ThreadPoolExecutor(max_workers=len(ALL_SPECS)) as pool:
            list(pool.map(write, ALL_SPECS))


def withdraw_day(
    store: TableStore, historical: Mapping[str, DataFrame], daily: Mapping[str, DataFrame], day: dt.date, load_time: dt.datetime,
) -> DataFrame:
    """Withdraw the files that landed on ``day`` and rebuild the data tables without them.

    Returns (table, values, copies_before, copies_after) for each distinct row whose number of copies
    changed. Later merges into the store skip the files, which are listed in ``withdrawn_files``.
    Only rows with a key that the files hold can change, so only those are compared."""
    landed = {s.table: daily[s.daily_feed].where(F.to_date("landed_at") == F.lit(day)) for s in ALL_SPECS}
    store.append(WITHDRAWN_FILES, reduce(DataFrame.unionByName, [
        rows.select(F.lit(t).alias("table"), *ARRIVAL).distinct() for t, rows in landed.items()]))
    before = {s.table: store.read(s.table) for s in ALL_SPECS}
    rebuild(store, historical, daily, load_time)
    keys = {s.table: landed[s.table].select(F.col(s.key[0]).alias("touched")).distinct() for s in ALL_SPECS}
    with store.pinned(**keys) as touched:
        few = dict(zip(keys, map(_sized, touched), strict=True))

        def rows(tables: Mapping[str, DataFrame], copies: int) -> DataFrame:
            some = {s.table: tables[s.table].join(few[s.table], F.col(s.key[0]).eqNullSafe(F.col("touched")), "left_semi")
                    for s in ALL_SPECS}
            return rows_as_text(some, versions=True).withColumn("after", F.lit(copies))

        both = rows(before, 0).unionByName(rows({s.table: store.read(s.table) for s in ALL_SPECS}, 1))
        changes = store.append("withdrawal_changes", both.groupBy("table", "values").agg(
            F.count_if(F.col("after") == 0).alias("copies_before"), F.count_if(F.col("after") == 1).alias("copies_after"),
        ).where("copies_before != copies_after"))
    for spec in ALL_SPECS:
        store.purge(spec.table)
    return store.spark.read.parquet(changes)
