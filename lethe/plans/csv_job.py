"""Load the data tables from CSV landing folders: ``<root>/historical/<feed>/*.csv``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from lethe.operators import loading
from lethe.operators.erasure import email_digests, erased_users_from_audit
from lethe.sources.feeds import csv_typed_scan
from lethe.sources.store import TableStore
from lethe.specs import ALL_SPECS, AUDIT_TABLE, DIGEST_TABLE, PROFILES


def reload_from_csv(
    store: TableStore, landing_root: str, load_time: dt.datetime, suppress_salt: str | None = None
) -> DataFrame:
    """Replace the five data tables with the historical CSV files, as ``loading.full_reload`` does.

    With ``suppress_salt``, people in the store's audit log are kept out. Digests of their emails,
    made with that salt, are stored, so that later daily files can be checked too."""
    feeds = {s.feed: csv_typed_scan(store.spark, f"{landing_root}/historical/{s.feed}", s.schema) for s in ALL_SPECS}
    if suppress_salt is not None:
        erased = erased_users_from_audit(store.read(AUDIT_TABLE))
        store.append(DIGEST_TABLE, email_digests(erased, feeds[PROFILES.feed], suppress_salt))
    return loading.full_reload(store, feeds, load_time, suppress=suppress_salt is not None)
