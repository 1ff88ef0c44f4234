"""Erasure jobs over a table store: one request, a table of requests, or a stream batch.

Order of work, chosen so that a failure at any point can be retried with the same run id:

1. Stage the step counts under ``<store>/_staging/erasure/<run id>``, which a retry reuses, since
   counting again after a partial run would give zeros. Stage the validated requests and the
   users' identities (user id and every profile email) in a folder of this attempt, which pins
   the emails before the profile rows that hold them are deleted.
2. Rewrite each data table that holds a match once (facts first, profiles last), each write
   tagged with the run id so a retry skips tables already done.
3. Append six audit rows per runnable request, and the rejected requests with their reason.
4. Purge the table files that this run wrote and superseded, then scan for the identifiers; any
   residue fails the job. Superseded files of earlier runs are not this job's to delete: they
   are left out of the scan and listed in the table ``files_to_delete`` for the store's owner.
5. Delete this attempt's identities, also when it fails. Only when it fails after the profiles
   were rewritten do they stay, as nothing else tells a retry which emails to look for. Identities
   that an earlier attempt left are listed in ``files_to_delete`` by the retry. The step counts
   stay, so a repeated run id returns them.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.audit import audit_rows, conform_audit
from lethe.operators.erasure import (
    REJECTED,
    _sized,
    batch_counts,
    count_matches,
    email_digests,
    first_request_per_user,
    fits_broadcast,
    runnable,
    tombstone_tables,
    validate_requests,
)
from lethe.sources import fs
from lethe.sources.store import TableStore
from lethe.specs import AUDIT_TABLE, DATA_TABLES, DIGEST_TABLE, ERASURE_STEPS, PROFILES

REJECTIONS_TABLE = "erasure_rejections"
LEFTOVERS_TABLE = "files_to_delete"  # table, path: files of earlier runs that may hold erased data

log = logging.getLogger(__name__)


class ResidualIdentifiersError(RuntimeError):
    """Raised when an erased identifier is still present in some table file."""


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fingerprint(requests: DataFrame) -> tuple[int, int]:
    """The number of requests and an order-free hash of them."""
    n, digest = requests.agg(
        F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("request_seq", "user_id")), F.lit(0))).first()
    return n, digest


def residual_scan(
    store: TableStore, ids: DataFrame, emails: DataFrame, leftovers: Collection[str] = (),
) -> DataFrame:
    """(table, column, residual_rows): rows in *all* files under each table whose identity
    column equals an erased user id or email exactly. The audit log is not scanned, and of the
    tables in ``leftovers`` only the current files are."""
    small = {False: fits_broadcast(ids), True: fits_broadcast(emails)}
    parts = []
    for s in ERASURE_STEPS:
        values = (emails.select(F.col("email").alias("_v")) if s.by_email
                  else ids.select(F.col("user_id").alias("_v"))).distinct()
        files = store.read(s.table) if s.table in leftovers else store.scan_all_files(s.table)
        matched = count_matches(files, s.identity,
                                values.withColumn("_all", F.lit(0)), "_v", "_all", small[s.by_email])
        parts.append(
            matched.agg(F.sum("_n").alias("_n")).select(
                F.lit(s.table).alias("table"), F.lit(s.identity).alias("column"),
                F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("residual_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erase_requests(
    store: TableStore,
    requests: DataFrame,
    run_time: dt.datetime,
    run_id: str,
    salt: str | None = None,
    purge: bool = True,
    verify: bool = True,
) -> DataFrame:
    """Erase every runnable request in ``requests`` (request_seq, user_id) with one rewrite per
    table; the tables and counts equal running the requests one by one in ``request_seq``
    order. Returns six rows per runnable request (request_seq, user_id, step, table, action,
    rows_affected).

    Use a new ``run_id`` for new requests; the same one retries a run, and raises ValueError
    when its requests have changed."""
    spark = store.spark
    stage = store.staging_path("erasure", run_id)
    requests = requests.select("request_seq", "user_id")
    _check_requests(store, f"{stage}/requests", requests, run_id)
    if fs.exists(spark, f"{stage}/done"):
        return reported(spark.read.parquet(f"{stage}/report"), requests)

    earlier = [f"{stage}/people/{name}" for name in fs.list_dirs(spark, f"{stage}/people")]
    usable = [p for p in earlier if fs.exists(spark, f"{p}/emails/_SUCCESS")]
    own = None
    if store.find_tag(PROFILES.table, run_id) and usable:  # the profiles no longer hold the emails
        people = usable[-1]
    else:
        people = own = f"{stage}/people/{uuid.uuid4().hex}"
    finished = False
    try:
        if own:
            _stage_people(store, requests, own)
        report = _erase(store, stage, people, run_time, run_id, salt, purge, verify, earlier)
        fs.mark(spark, f"{stage}/done")
        finished = True
    finally:
        if own and (finished or not store.find_tag(PROFILES.table, run_id)):
            fs.delete_tree(spark, own)
    return reported(report, requests)


def reported(report: DataFrame, requests: DataFrame) -> DataFrame:
    """The staged step counts, which name requests only by number, with the user ids."""
    return report.join(requests.select("request_seq", "user_id"), "request_seq").select(
        "request_seq", "user_id", "step", "table", "action", "rows_affected")


def _check_requests(store: TableStore, path: str, requests: DataFrame, run_id: str) -> None:
    """Remember the requests of a run by their number and hash, in the name of an empty file."""
    name = "{}_{}".format(*_fingerprint(requests))
    known = fs.list_dirs(store.spark, path)
    if known and known != [name]:
        raise ValueError(f"run id {run_id!r} was used for other requests")
    fs.mark(store.spark, f"{path}/{name}/_SUCCESS")


def _stage_people(store: TableStore, requests: DataFrame, path: str) -> None:
    """Write the validated requests and the identities of the people to erase."""
    profiles = store.read(PROFILES.table)
    validated = _stage(validate_requests(requests, profiles), f"{path}/validated")
    ids = _stage(first_request_per_user(runnable(validated)), f"{path}/ids")
    identities = _stage(
        profiles.where(F.col("email").isNotNull()).select("user_id", "email")
        .join(ids.select("user_id"), "user_id").distinct(),
        f"{path}/identities",
    )
    _stage(identities.join(ids, "user_id").groupBy("email").agg(F.min("first_seq").alias("first_seq")), f"{path}/emails")


def _erase(
    store: TableStore, stage: str, people: str, run_time: dt.datetime, run_id: str, salt: str | None, purge: bool,
    verify: bool, earlier: list[str],
) -> DataFrame:
    """Steps 2 to 4 for the ``people`` staged; ``earlier`` are folders that other attempts left."""
    spark = store.spark
    validated, ids, identities, emails = (
        spark.read.parquet(f"{people}/{name}") for name in ("validated", "ids", "identities", "emails"))
    tables = {t: store.read(t) for t in DATA_TABLES}
    if not fs.exists(spark, f"{stage}/report/_SUCCESS"):
        _stage(batch_counts(tables, validated, ids, emails).drop("user_id"), f"{stage}/report")
    report = spark.read.parquet(f"{stage}/report")

    erased = tombstone_tables(tables, _sized(ids), _sized(emails))
    # The fact tables are independent and rewritten together; the profile dimension goes
    # last, only once every fact table is done.
    matched = {r[0] for r in report.where("rows_affected > 0").select("table").distinct().collect()}
    facts = [t for t in DATA_TABLES if t != PROFILES.table and t in matched]
    with ThreadPoolExecutor(max_workers=len(DATA_TABLES)) as pool:
        for f in [pool.submit(store.overwrite, t, erased[t], run_id) for t in facts]:
            f.result()
    if salt is not None:
        store.append(DIGEST_TABLE, email_digests(ids, identities, salt), tag=run_id)
    if PROFILES.table in matched:
        store.overwrite(PROFILES.table, erased[PROFILES.table], tag=run_id)

    store.append(AUDIT_TABLE, conform_audit(audit_rows(reported(report, validated), run_time)), tag=run_id)
    rejected = validated.where(F.col("status").isin(*REJECTED)).withColumn(
        "recorded_at", F.lit(run_time).cast("timestamp_ntz")
    )
    store.append(REJECTIONS_TABLE, rejected, tag=run_id)

    leftovers = [("_staging", path) for path in earlier]
    if purge:
        for t in DATA_TABLES:
            store.purge(t)
            leftovers += [(t, path) for path in store.superseded(t)]
    if leftovers:
        log.warning("%d folders of earlier runs may hold erased data; see the table %s", len(leftovers), LEFTOVERS_TABLE)
        listed = spark.createDataFrame(leftovers, "table string, path string")
        if store.exists(LEFTOVERS_TABLE):
            listed = listed.join(store.read(LEFTOVERS_TABLE).select("path"), "path", "left_anti").select("table", "path")
        store.append(LEFTOVERS_TABLE, listed)
    if verify:
        residue = _stage(residual_scan(store, ids, emails, {t for t, _ in leftovers}), f"{stage}/residue")
        left = residue.where(F.col("residual_rows") > 0).count()
        if left:
            raise ResidualIdentifiersError(
                f"{left} identity columns still hold erased identifiers; see {stage}/residue"
            )
    return report


def residue_of(store: TableStore, run_id: str) -> DataFrame:
    """The verification scan written by ``erase_requests`` for a run."""
    return store.spark.read.parquet(store.staging_path("erasure", run_id, "residue"))


def erase_user(
    store: TableStore, user_id: str | None, run_time: dt.datetime, run_id: str, **kw
) -> DataFrame:
    """One request. A NULL, blank or tombstone id is refused: no table changes and no rows.
    Returns the six (step, table, action, rows_affected) rows."""
    spark = store.spark
    request = spark.createDataFrame([(1, user_id)], "request_seq bigint, user_id string")
    return erase_requests(store, request, run_time, run_id, **kw).select(
        "step", "table", "action", "rows_affected"
    )
