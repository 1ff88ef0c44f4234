"""Historical loads: stamp profile versions, append feeds to their tables, reload everything,
and count what each table holds."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.sources.store import TableStore
from lethe.operators.erasure import count_reached, suppress_incoming, suppression_maps
from lethe.specs import ALL_SPECS, AUDIT_TABLE, DIGEST_TABLE, PROFILES, TICKETS, FeedSpec


def _time_lit(t: dt.datetime | Column | None) -> Column:
    if t is None:
        return F.localtimestamp()  # one value per query: Spark folds it at planning time
    if isinstance(t, Column):
        return t.cast("timestamp_ntz")
    return F.lit(t).cast("timestamp_ntz")


def stamp_version(df: DataFrame, load_time: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``loadtime`` and ``is_active = 1``: every stamped row starts as an active version.

    Pass one load time per run: several queries in one run would otherwise each read the clock.
    """
    return df.withColumns(
        {"loadtime": _time_lit(load_time), "is_active": F.lit(1).cast("int")}
    )


def prepare_for_table(spec: FeedSpec, feed: DataFrame, load_time=None) -> DataFrame:
    """The rows a historical feed contributes to its table (profiles get a version stamp)."""
    rows = feed.select(spec.columns)
    return stamp_version(rows, load_time) if spec is PROFILES else rows


def load_feed(
    store: TableStore, spec: FeedSpec, feed: DataFrame, load_time=None, tag: str | None = None
) -> str:
    """Append a historical feed to its table, creating the table if absent. No deduplication:
    repeated rows, NULL keys and NULL values are loaded as they are."""
    return store.append(spec.table, prepare_for_table(spec, feed, load_time), tag=tag)


def full_reload(
    store: TableStore,
    feeds: Mapping[str, DataFrame],
    load_time=None,
    tag: str | None = None,
    suppress: bool = False,
    salt: str | None = None,
) -> DataFrame:
    """Replace the five data tables with the historical feeds and report every table's count.

    Each table is written as a new version beside the old one, so a failure part-way leaves
    every table either wholly old or wholly new. Tables outside the five, such as the audit
    log, are not touched. ``feeds`` maps feed names to DataFrames bound to their schemas.

    With ``suppress``, the erasure rules are applied to the feeds for every user in the
    store's audit log before anything is written, so a reload does not bring erased people
    back; ``salt`` lets ticket emails be recognised by the digests earlier erasures stored. The
    report then also counts the ``suppressed_rows``: feed rows that the rules changed or dropped.

    The five writes are independent Spark jobs submitted together, so small tables do not
    leave the cluster idle while a large one finishes; the first failure is raised.
    """
    tables = {spec.table: prepare_for_table(spec, feeds[spec.feed], load_time) for spec in ALL_SPECS}
    if not (suppress and store.exists(AUDIT_TABLE)):
        _replace(store, tables, tag)
        return table_row_counts(store)
    digests = store.read(DIGEST_TABLE) if store.exists(DIGEST_TABLE) else None
    ids, emails = suppression_maps(
        store.read(AUDIT_TABLE), [feeds[PROFILES.feed]], feeds[TICKETS.feed], digests, salt)
    with store.pinned(ids=ids, emails=emails) as (ids, emails):
        _replace(store, suppress_incoming(tables, ids, emails), tag)
        reached = reduce(DataFrame.unionByName, [
            count_reached(t, df, ids, emails).select(F.lit(t).alias("table"), "suppressed_rows")
            for t, df in tables.items()])
        suppressed = {r["table"]: r["suppressed_rows"] for r in reached.collect()}  # one row per table
    per_table = F.coalesce(*[F.when(F.col("table") == t, F.lit(n)) for t, n in suppressed.items()], F.lit(0))
    return table_row_counts(store).select(
        "table", "row_count", per_table.cast("bigint").alias("suppressed_rows"), "loaded")


def _replace(store: TableStore, tables: Mapping[str, DataFrame], tag: str | None) -> None:
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for written in [pool.submit(store.overwrite, t, df, tag) for t, df in tables.items()]:
            written.result()


def table_row_counts(store: TableStore, tables: list[str] | None = None) -> DataFrame:
    """One row per table in the store: its row count and whether it holds any rows.

    The counts run as one Spark job over a union of per-table aggregates, each reading only
    Parquet footers' row counts where the planner allows.
    """
    names = tables if tables is not None else store.tables()
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table"), "row_count"
        )
        for t in names
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.select("table", "row_count", (F.col("row_count") > 0).alias("loaded"))


def rows_as_text(tables: Mapping[str, DataFrame], versions: bool = False) -> DataFrame:
    """(table, values) for every row: its feed columns as text, times to the microsecond. With
    ``versions``, the load time and state of profiles follow."""
    def text(f) -> Column:
        if isinstance(f.dataType, T.TimestampNTZType):
            return F.date_format(f.name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.col(f.name).cast("string")

    def columns(spec: FeedSpec) -> list[Column]:
        schema = tables[spec.table].schema
        return [text(schema[c]) for c in (schema.names if versions else spec.columns)]

    return reduce(DataFrame.unionByName, [
        tables[s.table].select(F.lit(s.table).alias("table"), F.array(*columns(s)).alias("values")) for s in ALL_SPECS])
