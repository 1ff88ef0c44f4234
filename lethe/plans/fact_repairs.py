"""Jobs that correct the loaded fact tables in place: repair noisy identities, and redact people
from free text. Each table is rewritten once, as a new version beside the old one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from lethe.operators.erasure import _sized
from lethe.operators.identity_repair import find_repairs, repair_report, repaired
from lethe.operators.redaction import find_redactions, identifiers_of, redacted, redaction_report
from lethe.operators.text_scan import TEXT_FIELDS
from lethe.sources.store import TableStore
from lethe.specs import FACT_SPECS

REPAIRS_TABLE = "identity_repairs"
REDACTIONS_TABLE = "text_redactions"


def _facts(store: TableStore) -> dict[str, DataFrame]:
    return {s.table: store.read(s.table) for s in FACT_SPECS}


def repair_identities(store: TableStore, profiles: DataFrame) -> DataFrame:
    """Give noisy user ids and emails in the facts their profile's spelling, and report every row
    and column concerned. Values that fit several profile values stay, with a NULL ``new_value``."""
    facts = _facts(store)
    with store.pinned(repairs=find_repairs(facts, profiles)) as (repairs,):
        repairs = _sized(repairs)
        report = store.overwrite(REPAIRS_TABLE, reduce(
            DataFrame.unionByName, [repair_report(t, df, repairs) for t, df in facts.items()]))
        for table, df in facts.items():
            store.overwrite(table, repaired(table, df, repairs))
    return store.spark.read.parquet(report)


def redact_mentions(store: TableStore, profiles: DataFrame, people: DataFrame) -> DataFrame:
    """Take the emails and @-mentions of ``people`` (user_id) out of every free text of the facts,
    remove the superseded files, and report each changed row."""
    facts = _facts(store)
    with store.pinned(redactions=find_redactions(facts, identifiers_of(profiles, people))) as (redactions,):
        redactions = _sized(redactions)
        report = store.overwrite(REDACTIONS_TABLE, redaction_report(facts, redactions))
        for table, _, column in TEXT_FIELDS:
            store.overwrite(table, redacted(facts[table], column, redactions))
            store.purge(table)
    return store.spark.read.parquet(report)
