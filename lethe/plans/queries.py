"""Packaged jobs: each takes a SparkSession and the folder holding the landing feeds (one
Parquet table per feed) and returns a DataFrame.

Jobs that write tables (loads, merges, erasures) do so in a fresh folder under the session's
shared ``spark.checkpoint.dir``; the returned DataFrame reads what they wrote, so it stays
valid after the job returns. Read-only reports read the feeds directly: after a full reload
the loaded tables equal the feeds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.columns import hash_draw
from lethe.operators import audit, daily, erasure, graph, loading, pseudonyms, quality, relapse, sketches
from lethe.plans import defaults as D
from lethe.plans import fact_repairs, inactive_users, withdrawal
from lethe.plans.daily_job import daily_merge as run_daily_merge
from lethe.plans.daily_job import merge_fact_feed, merge_profile_feed
from lethe.plans.erasure_job import erase_requests, erase_user as run_erase_user, residue_of
from lethe.sources.feeds import read_feed, read_historical
from lethe.sources.store import TableStore, new_run_root
from lethe.specs import (
    ALL_SPECS, ARTICLES, AUDIT_TABLE, DIGEST_TABLE, ENGAGEMENTS, FACT_SPECS, MESSAGES, PROFILES,
    TICKETS,
)


# ---------------------------------------------------------------------------- inputs
def historical(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """Historical feeds bound to their fixed schemas, by feed name."""
    return {s.feed: read_historical(spark, feed_dir, s) for s in ALL_SPECS}


def daily_feeds(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """All-text daily feeds with arrival columns, by daily feed name."""
    return {s.daily_feed: read_feed(spark, feed_dir, s.daily_feed) for s in ALL_SPECS}


def loaded_tables(spark: SparkSession, feed_dir: str, load_time=D.LOAD_TIME) -> dict[str, DataFrame]:
    """The data tables as a full reload leaves them, by table name (no write needed)."""
    h = historical(spark, feed_dir)
    return {s.table: loading.prepare_for_table(s, h[s.feed], load_time) for s in ALL_SPECS}


def erasure_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.conform_audit(read_feed(spark, feed_dir, "erasure_audit"))


def erasure_requests(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "erasure_requests")


def reloaded_store(spark: SparkSession, feed_dir: str, name: str, load_time=D.LOAD_TIME) -> TableStore:
    """A fresh store holding the five data tables after a full reload, and the audit log
    holding the past erasures."""
    store = TableStore(spark, new_run_root(spark, name))
    store.overwrite(AUDIT_TABLE, erasure_audit(spark, feed_dir))
    loading.full_reload(store, historical(spark, feed_dir), load_time)
    return store


def default_user(spark: SparkSession, feed_dir: str) -> str | None:
    """The user of the first accepted erasure request: the person single-user jobs act on
    when no user is given."""
    return first_accepted(erasure_requests(spark, feed_dir), read_feed(spark, feed_dir, "user_profiles"))


def first_accepted(requests: DataFrame, profiles: DataFrame) -> str | None:
    validated = erasure.validate_requests(requests, profiles)
    row = validated.where(F.col("status") == "accepted").orderBy("request_seq").select("user_id").first()
    return row[0] if row else None


# ---------------------------------------------------------------------------- loads
def _load_one(spark: SparkSession, feed_dir: str, spec) -> DataFrame:
    store = TableStore(spark, new_run_root(spark, f"load_{spec.table}"))
    loading.load_feed(store, spec, read_historical(spark, feed_dir, spec), D.LOAD_TIME)
    return store.read(spec.table)


def load_messages(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _load_one(spark, feed_dir, MESSAGES)


def load_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _load_one(spark, feed_dir, TICKETS)


def load_articles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _load_one(spark, feed_dir, ARTICLES)


def load_engagements(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _load_one(spark, feed_dir, ENGAGEMENTS)


def load_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _load_one(spark, feed_dir, PROFILES)


def full_reload(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_root(spark, "full_reload"))
    store.overwrite(AUDIT_TABLE, erasure_audit(spark, feed_dir))
    return loading.full_reload(store, historical(spark, feed_dir), D.LOAD_TIME)


def table_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = reloaded_store(spark, feed_dir, "row_counts")
    return loading.table_row_counts(store)


def stamp_version(spark: SparkSession, feed_dir: str) -> DataFrame:
    raw = read_feed(spark, feed_dir, PROFILES.daily_feed)
    return loading.stamp_version(
        raw.select(*PROFILES.columns, "landed_at", "source_file"), D.DAILY_LOAD_TIME
    )


# ---------------------------------------------------------------------------- daily feeds
def _align(spark, feed_dir, spec) -> DataFrame:
    return daily.align_daily(spec, read_feed(spark, feed_dir, spec.daily_feed))


def align_daily_messages(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _align(spark, feed_dir, MESSAGES)


def align_daily_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _align(spark, feed_dir, TICKETS)


def align_daily_articles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _align(spark, feed_dir, ARTICLES)


def align_daily_engagements(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _align(spark, feed_dir, ENGAGEMENTS)


def align_daily_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _align(spark, feed_dir, PROFILES)


def daily_feed_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quarantined daily rows, written to their own table; the clean rows are what a merge
    should take (see ``lethe.operators.daily.split_quarantine``)."""
    store = TableStore(spark, new_run_root(spark, "quarantine"))
    store.overwrite("daily_quarantine", quality.quarantine_report(daily_feeds(spark, feed_dir)))
    return store.read("daily_quarantine")


def daily_batch_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.daily_batch_dedup(daily_feeds(spark, feed_dir))


def merge_conflict_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.merge_conflict_keys(daily_feeds(spark, feed_dir), historical(spark, feed_dir))


def late_arrivals_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.late_arrivals_report(daily_feeds(spark, feed_dir), D.LATE_DELAY_HOURS)


def feed_freshness(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.feed_freshness(daily_feeds(spark, feed_dir))


def _upsert(spark: SparkSession, feed_dir: str, spec) -> DataFrame:
    store = TableStore(spark, new_run_root(spark, f"upsert_{spec.table}"))
    store.overwrite(spec.table, read_historical(spark, feed_dir, spec))
    merge_fact_feed(store, spec, read_feed(spark, feed_dir, spec.daily_feed))
    return store.read(spec.table)


def upsert_messages(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _upsert(spark, feed_dir, MESSAGES)


def upsert_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _upsert(spark, feed_dir, TICKETS)


def upsert_articles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _upsert(spark, feed_dir, ARTICLES)


def upsert_engagements(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _upsert(spark, feed_dir, ENGAGEMENTS)


def _profile_merge(spark: SparkSession, feed_dir: str, scd2: bool) -> DataFrame:
    store = TableStore(spark, new_run_root(spark, "profiles"))
    store.overwrite(PROFILES.table, loading.prepare_for_table(
        PROFILES, read_historical(spark, feed_dir, PROFILES), D.LOAD_TIME))
    merge_profile_feed(store, read_feed(spark, feed_dir, PROFILES.daily_feed), D.DAILY_LOAD_TIME, scd2=scd2)
    return store.read(PROFILES.table)


def merge_profile_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _profile_merge(spark, feed_dir, scd2=False)


def scd2_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _profile_merge(spark, feed_dir, scd2=True)


def daily_merge(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = reloaded_store(spark, feed_dir, "daily_merge")
    return run_daily_merge(store, daily_feeds(spark, feed_dir), D.DAILY_LOAD_TIME)


def daily_upsert_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.daily_upsert_summary(daily_feeds(spark, feed_dir), loaded_tables(spark, feed_dir))


def profile_change_detection(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.profile_change_detection(
        read_feed(spark, feed_dir, PROFILES.daily_feed), read_historical(spark, feed_dir, PROFILES)
    )


# ---------------------------------------------------------------------------- erasure, one user
def anonymize_engagements(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _rewrite_one(spark, feed_dir, ENGAGEMENTS, erasure.anonymize_engagements)


def anonymize_articles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _rewrite_one(spark, feed_dir, ARTICLES, erasure.anonymize_articles)


def anonymize_sent_messages(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _rewrite_one(spark, feed_dir, MESSAGES, erasure.anonymize_sent_messages)


def anonymize_received_messages(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _rewrite_one(spark, feed_dir, MESSAGES, erasure.anonymize_received_messages)


def anonymize_tickets(spark: SparkSession, feed_dir: str) -> DataFrame:
    profiles = read_historical(spark, feed_dir, PROFILES)
    return _rewrite_one(spark, feed_dir, TICKETS,
                        lambda df, u: erasure.anonymize_tickets(df, profiles, u))


def delete_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _rewrite_one(spark, feed_dir, PROFILES, erasure.delete_profile)


def _rewrite_one(spark: SparkSession, feed_dir: str, spec, op) -> DataFrame:
    """Load one table, apply a single-user erasure step as a staged rewrite, read it back."""
    user = default_user(spark, feed_dir)
    store = TableStore(spark, new_run_root(spark, f"erase_{spec.table}"))
    store.overwrite(spec.table, loading.prepare_for_table(spec, read_historical(spark, feed_dir, spec), D.LOAD_TIME))
    store.overwrite(spec.table, op(store.read(spec.table), user))
    store.purge(spec.table)
    return store.read(spec.table)


def affected_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return erasure.affected_rows(loaded_tables(spark, feed_dir), default_user(spark, feed_dir))


def erase_user(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = reloaded_store(spark, feed_dir, "erase_user")
    return run_erase_user(store, default_user(spark, feed_dir), D.RUN_TIME, uuid.uuid4().hex,
                          salt=D.DIGEST_SALT)


def append_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    user = default_user(spark, feed_dir)
    store = TableStore(spark, new_run_root(spark, "append_audit"))
    store.overwrite(AUDIT_TABLE, erasure_audit(spark, feed_dir))
    counts = erasure.affected_rows(loaded_tables(spark, feed_dir), user).withColumn(
        "user_id", F.lit(user))
    store.append(AUDIT_TABLE, audit.conform_audit(audit.audit_rows(counts, D.RUN_TIME)))
    return store.read(AUDIT_TABLE)


def audit_trail(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.audit_trail(erasure_audit(spark, feed_dir))


def audit_completeness(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.audit_completeness(erasure_audit(spark, feed_dir))


def _validated(spark: SparkSession, feed_dir: str) -> DataFrame:
    return erasure.validate_requests(
        erasure_requests(spark, feed_dir), read_feed(spark, feed_dir, "user_profiles")
    )


def validate_requests(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _validated(spark, feed_dir)


def erasure_sla_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    requests = erasure_requests(spark, feed_dir)
    runnable = _validated(spark, feed_dir).where(~F.col("status").isin(*erasure.REJECTED)).join(
        requests.select("request_seq", "requested_at"), "request_seq")
    return audit.sla_report(runnable, erasure_audit(spark, feed_dir), D.AS_OF, D.DEADLINE_DAYS)


def erasure_request_backlog(spark: SparkSession, feed_dir: str) -> DataFrame:
    requests = erasure_requests(spark, feed_dir)
    v = _validated(spark, feed_dir).join(requests.select("request_seq", "requested_at"), "request_seq")
    done = audit.completions(v, erasure_audit(spark, feed_dir))
    rejected = F.col("status").isin(*erasure.REJECTED)
    return v.join(done, "request_seq", "left").groupBy(
        F.trunc(F.to_date("requested_at"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(~rejected & F.col("completed_at").isNotNull()).alias("completed"),
    ).withColumn("open", F.col("requests") - F.col("rejected") - F.col("completed"))


def erasure_dry_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    runnable = erasure.runnable(_validated(spark, feed_dir))
    fp = erasure.user_footprint(loaded_tables(spark, feed_dir), runnable)
    counts = erasure.steps_frame(runnable).join(fp, "user_id", "left")
    pick = F.coalesce(*[
        F.when(F.col("step") == s.step, F.col(f"s{s.step}")) for s in erasure.ERASURE_STEPS
    ])
    return counts.select(
        "request_seq", "user_id", "step", "table", "action",
        F.coalesce(pick, F.lit(0)).cast("bigint").alias("rows_affected"),
    )


def user_data_footprint(spark: SparkSession, feed_dir: str) -> DataFrame:
    tables = loaded_tables(spark, feed_dir)
    users = tables["dim_user_profile"].select("user_id")
    fp = erasure.user_footprint(tables, users)
    names = ["engagements", "articles", "tickets", "sent", "received", "profile_rows"]
    return fp.select("user_id", *[F.col(f"s{i + 1}").cast("bigint").alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------------------- erasure, batches
def erase_requests_batch(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = reloaded_store(spark, feed_dir, "erase_batch")
    return erase_requests(store, erasure_requests(spark, feed_dir), D.RUN_TIME, uuid.uuid4().hex,
                          salt=D.DIGEST_SALT)


def purge_and_verify(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = reloaded_store(spark, feed_dir, "purge_verify")
    run_id = uuid.uuid4().hex
    erase_requests(store, erasure_requests(spark, feed_dir), D.RUN_TIME, run_id)
    return residue_of(store, run_id)


def erasure_spot_check_sample(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = reloaded_store(spark, feed_dir, "spot_check")
    erase_requests(store, erasure_requests(spark, feed_dir), D.RUN_TIME, uuid.uuid4().hex)
    parts = []
    for spec in FACT_SPECS:
        df = store.read(spec.table)
        any_tomb = F.lit(False)
        for name, dtype in df.dtypes:
            if dtype == "string":
                any_tomb = any_tomb | F.coalesce(F.col(name) == F.lit("DELETED"), F.lit(False))
        parts.append(df.where(any_tomb).select(
            F.lit(spec.table).alias("table"), F.col(spec.key[0]).alias("row_key")))
    population = parts[0]
    for p in parts[1:]:
        population = population.unionByName(p)
    # The draw depends only on (table, row_key), so sampling before the distinct keeps pairs
    # whole and shuffles only the sampled rows.
    drawn = population.where(hash_draw(D.SPOT_CHECK_SEED, "table", "row_key") < D.SPOT_CHECK_FRACTION)
    return drawn.distinct()


def erase_inactive_users(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Erase everybody whose account has been idle for a year, with the rows each step changed."""
    store = reloaded_store(spark, feed_dir, "inactive_users")
    return inactive_users.erase_inactive_users(store, D.RUN_TIME, D.IDLE_TIME, uuid.uuid4().hex)


def pseudonymous_release(spark: SparkSession, feed_dir: str) -> DataFrame:
    """A copy of the data tables for analysts, without anything that tells people apart."""
    copy = TableStore(spark, new_run_root(spark, "release"))
    pseudonyms.release(loaded_tables(spark, feed_dir), copy, D.RELEASE_SALT, D.RELEASE_K)
    return loading.rows_as_text({s.table: copy.read(s.table) for s in ALL_SPECS})


def withdraw_daily_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Take back one day's daily files after all were merged, and list the rows that changed."""
    store = TableStore(spark, new_run_root(spark, "withdrawal"))
    store.overwrite(AUDIT_TABLE, erasure_audit(spark, feed_dir))
    feeds, dailies = historical(spark, feed_dir), daily_feeds(spark, feed_dir)
    withdrawal.rebuild(store, feeds, dailies, D.LOAD_TIME)
    return withdrawal.withdraw_day(store, feeds, dailies, D.WITHDRAWN_DAY, D.LOAD_TIME)


def suppress_erased(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reload the tables and merge the daily feeds without the people erased before, and count
    the incoming rows that each erasure rule changed or dropped."""
    ids = erasure.erased_users_from_audit(erasure_audit(spark, feed_dir))
    feeds, dailies = historical(spark, feed_dir), daily_feeds(spark, feed_dir)
    profiles = feeds[PROFILES.feed]
    emails = profiles.where(F.col("email").isNotNull()).join(ids, "user_id").select("email").distinct()
    store = TableStore(spark, new_run_root(spark, "suppress_erased"))
    store.overwrite(AUDIT_TABLE, erasure_audit(spark, feed_dir))
    with store.pinned(ids=ids, emails=emails) as (ids, emails):
        old = {s.table: feeds[s.feed] for s in ALL_SPECS}
        new = {s.table: dailies[s.daily_feed] for s in ALL_SPECS}
        report = store.overwrite("suppressed_rows", (
            erasure.count_suppressed(old, ids, emails).withColumn("source", F.lit("historical"))
            .unionByName(erasure.count_suppressed(new, ids, emails).withColumn("source", F.lit("daily")))
            .select("source", "step", "table", "action", "rows_affected")))
        old = erasure.suppress_incoming(old, ids, emails)
        new = erasure.suppress_incoming(new, ids, emails)
        loading.full_reload(store, {s.feed: old[s.table] for s in ALL_SPECS}, D.LOAD_TIME)
        run_daily_merge(store, {s.daily_feed: new[s.table] for s in ALL_SPECS}, D.DAILY_LOAD_TIME)
    return spark.read.parquet(report)


def suppressed_reload(spark: SparkSession, feed_dir: str) -> DataFrame:
    """A full reload that keeps erased people out, with the rows changed or dropped per table."""
    store = TableStore(spark, new_run_root(spark, "suppressed_reload"))
    store.overwrite(AUDIT_TABLE, erasure_audit(spark, feed_dir))
    return loading.full_reload(store, historical(spark, feed_dir), D.LOAD_TIME, suppress=True)


def erasure_relapse_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Erased people who have rows again after a reload and a daily merge without suppression."""
    store = reloaded_store(spark, feed_dir, "erasure_relapse")
    run_daily_merge(store, daily_feeds(spark, feed_dir), D.DAILY_LOAD_TIME)
    tables = {s.table: store.read(s.table) for s in ALL_SPECS}
    erased = relapse.erasure_times(store.read(AUDIT_TABLE))
    with store.pinned(erased=erased, emails=relapse.profile_emails(tables[PROFILES.table], erased)) as (erased, emails):
        report = store.overwrite("erasure_relapses", relapse.relapse_report(tables, erased, emails))
    return spark.read.parquet(report)


def _loaded_facts(spark: SparkSession, feed_dir: str, name: str) -> TableStore:
    store = TableStore(spark, new_run_root(spark, name))
    for spec in FACT_SPECS:
        store.overwrite(spec.table, read_historical(spark, feed_dir, spec))
    return store


def repair_identities(spark: SparkSession, feed_dir: str) -> DataFrame:
    return fact_repairs.repair_identities(
        _loaded_facts(spark, feed_dir, "repair_identities"), read_historical(spark, feed_dir, PROFILES))


def redact_mentions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Redact everybody with an accepted erasure request or a past erasure from the free texts."""
    people = _validated(spark, feed_dir).where(F.col("status") == "accepted").select("user_id").unionByName(
        erasure.erased_users_from_audit(erasure_audit(spark, feed_dir)))
    return fact_repairs.redact_mentions(
        _loaded_facts(spark, feed_dir, "redact_mentions"), read_historical(spark, feed_dir, PROFILES), people)


def erased_identity_digests(spark: SparkSession, feed_dir: str) -> DataFrame:
    ids = erasure.erased_users_from_audit(erasure_audit(spark, feed_dir))
    store = TableStore(spark, new_run_root(spark, "digests"))
    store.overwrite(AUDIT_TABLE, erasure_audit(spark, feed_dir))
    store.append(DIGEST_TABLE, erasure.email_digests(ids, read_historical(spark, feed_dir, PROFILES), D.DIGEST_SALT))
    return store.read(DIGEST_TABLE)


# ---------------------------------------------------------------------------- analytics
def _feed(spark, feed_dir, spec) -> DataFrame:
    return read_historical(spark, feed_dir, spec)


def activity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    from lethe.operators.clustering import activity_clusters as run

    return run(_feed(spark, feed_dir, MESSAGES), _feed(spark, feed_dir, ARTICLES), _feed(spark, feed_dir, ENGAGEMENTS))


# ---------------------------------------------------------------------------- quality
def _fact_feeds(spark, feed_dir) -> dict[str, DataFrame]:
    return {s.feed: read_feed(spark, feed_dir, s.feed) for s in FACT_SPECS}


def duplicate_rows_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.duplicate_rows_report({s.feed: read_feed(spark, feed_dir, s.feed) for s in ALL_SPECS})


def duplicate_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_fact_feeds(spark, feed_dir))


def fact_dedupe(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rewrite each loaded fact table with one copy per distinct row, and report per table
    which rows remain and how many copies each stood for."""
    store = TableStore(spark, new_run_root(spark, "fact_dedupe"))
    for spec in FACT_SPECS:
        store.overwrite(spec.table, read_historical(spark, feed_dir, spec))
        loaded = store.read(spec.table)
        # One aggregation gives both the distinct rows and their copies; it is pinned so the
        # table keeps its own columns and the report reads the same rows.
        with store.pinned(grouped=quality.fact_dedupe(loaded)) as (grouped,):
            store.overwrite(spec.table, grouped.select(*loaded.columns))
            store.purge(spec.table)
            store.append("removed_copies", grouped.select(
                F.lit(spec.table).alias("table"), F.col(spec.key[0]).alias("key_value"), "copies"))
    return store.read("removed_copies")


def orphan_user_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.orphan_user_references(_fact_feeds(spark, feed_dir), read_feed(spark, feed_dir, "user_profiles"))


def identity_noise_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = _fact_feeds(spark, feed_dir)
    checks = [
        ("direct_messages", "sender_id", f["direct_messages"], "user_id"),
        ("direct_messages", "recipient_id", f["direct_messages"], "user_id"),
        ("user_articles", "author_id", f["user_articles"], "user_id"),
        ("user_engagements", "engaging_user_id", f["user_engagements"], "user_id"),
        ("erasure_requests", "user_id", erasure_requests(spark, feed_dir), "user_id"),
        ("support_tickets", "requester_email", f["support_tickets"], "email"),
    ]
    return quality.identity_noise_report(checks, read_feed(spark, feed_dir, "user_profiles"))


def shared_email_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.shared_email_report(_feed(spark, feed_dir, PROFILES), _feed(spark, feed_dir, TICKETS))


def profile_version_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.profile_version_conflicts(loaded_tables(spark, feed_dir)["dim_user_profile"])


# ---------------------------------------------------------------------------- graphs and sketches
def dm_graph_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = _feed(spark, feed_dir, MESSAGES)
    nodes = m.select(F.col("sender_id").alias("node")).unionByName(m.select(F.col("recipient_id").alias("node")))
    edges = m.where(F.col("sender_id").isNotNull() & F.col("recipient_id").isNotNull()).select(
        F.least("sender_id", "recipient_id").alias("src"), F.greatest("sender_id", "recipient_id").alias("dst")
    ).distinct()
    cc = graph.connected_components(edges, nodes.where(F.col("node").isNotNull()).distinct())
    return cc.select(F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size")


def shared_email_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    p = _feed(spark, feed_dir, PROFILES).where(F.col("user_id").isNotNull())
    pairs = p.where(F.col("email").isNotNull()).select("email", "user_id").distinct()
    # Link each holder of an email to the email's smallest holder: a star, never all pairs.
    hub = pairs.groupBy("email").agg(F.min("user_id").alias("_hub"))
    edges = pairs.join(hub, "email").select(F.col("user_id").alias("src"), F.col("_hub").alias("dst"))
    nodes = p.select(F.col("user_id").alias("node")).distinct()
    cc = graph.connected_components(edges, nodes)
    return cc.where(F.col("component_size") >= 2).select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"))


def user_pagerank(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = _feed(spark, feed_dir, MESSAGES).where(
        F.col("sender_id").isNotNull() & F.col("recipient_id").isNotNull()
        & (F.col("sender_id") != F.col("recipient_id"))
    ).distinct()
    edges = m.groupBy(F.col("sender_id").alias("src"), F.col("recipient_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    return graph.pagerank(edges).select(F.col("node").alias("user_id"), "rank")


def approx_daily_active_users(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sketches.approx_daily_active_users(_feed(spark, feed_dir, ENGAGEMENTS))


def approx_heavy_engagers(spark: SparkSession, feed_dir: str) -> DataFrame:
    hh = sketches.heavy_hitters(_feed(spark, feed_dir, ENGAGEMENTS), "engaging_user_id", D.HEAVY_PHI)
    return hh.select(F.col("v").alias("user_id"), F.col("est").cast("bigint").alias("est_engagements"))


def approx_message_length_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = _feed(spark, feed_dir, MESSAGES).select(F.char_length("message_text").alias("len"))
    return sketches.approx_quantiles(m, "len")
