"""Data-quality reports: repeated rows and keys, identifiers erasure cannot reach, profile
conflicts, and the health of the daily feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.columns import normal_form
from lethe.functions.timeparse import parse_event_time
from lethe.operators.daily import ARRIVAL, align_daily, daily_source, latest_per_key
from lethe.specs import FACT_SPECS, PROFILES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: rows, distinct rows (NULL equal to NULL), repeated rows and the number of
    distinct rows occurring more than once."""
    parts = []
    for name, df in feeds.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_n") > 1).alias("repeated_groups"),
        ).select(
            F.lit(name).alias("table"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            "distinct_rows",
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            "repeated_groups",
        ))
    return _union(parts)


def duplicate_key_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Keys (first column, NULL ignored) on two or more rows: rows, and distinct full rows."""
    parts = []
    for name, df in feeds.items():
        key = df.columns[0]
        groups = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("rows") >= 2)
            .select(F.lit(name).alias("table"), "key_value", "rows", "variants")
        )
    return _union(parts)


def fact_dedupe(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equal to NULL), with ``copies``, the input rows it stood
    for. Rows sharing a key but differing elsewhere are all kept."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


# Identity references in the facts: (feed, column).
USER_REFERENCES = (
    ("direct_messages", "sender_id"),
    ("direct_messages", "recipient_id"),
    ("user_articles", "author_id"),
    ("user_engagements", "engaging_user_id"),
)


def _values(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def orphan_user_references(feeds: Mapping[str, DataFrame], profiles: DataFrame) -> DataFrame:
    """User references (exact) that match no profile's user id, with their row counts."""
    known = profiles.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_v")).distinct()
    parts = [
        _values(feeds[table], col).join(known, "_v", "left_anti").select(
            F.lit(table).alias("table"), F.lit(col).alias("column"),
            F.col("_v").alias("user_ref"), "rows",
        )
        for table, col in USER_REFERENCES
    ]
    return _union(parts)


def identity_noise_report(
    checks: list[tuple[str, str, DataFrame, str]], profiles: DataFrame
) -> DataFrame:
    """Values that equal no profile value exactly but whose normal form (trimmed, lower-cased)
    equals one's. ``checks`` holds (table, column, frame, profile column); ``canonical`` is the
    smallest matching profile value."""
    parts = []
    for table, col, df, pcol in checks:
        pvals = profiles.where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("_p")).distinct()
        canon = pvals.groupBy(normal_form(F.col("_p")).alias("_nf")).agg(F.min("_p").alias("canonical"))
        vals = _values(df, col).join(pvals.withColumnRenamed("_p", "_v"), "_v", "left_anti")
        parts.append(
            vals.join(canon, normal_form(F.col("_v")) == F.col("_nf")).select(
                F.lit(table).alias("table"), F.lit(col).alias("column"),
                F.col("_v").alias("raw_value"), "canonical", "rows",
            )
        )
    return _union(parts)


def shared_email_report(profiles: DataFrame, tickets: DataFrame) -> DataFrame:
    """Emails on profiles of two or more users: the sorted users, their number, and the
    tickets filed from the email."""
    pairs = profiles.where(F.col("email").isNotNull() & F.col("user_id").isNotNull()).select(
        "email", "user_id"
    ).distinct()
    shared = pairs.groupBy("email").agg(
        F.count(F.lit(1)).alias("user_count"), F.array_sort(F.collect_list("user_id")).alias("users")
    ).where(F.col("user_count") >= 2)
    tix = tickets.where(F.col("requester_email").isNotNull()).groupBy(
        F.col("requester_email").alias("email")
    ).agg(F.count(F.lit(1)).alias("tickets"))
    return shared.join(tix, "email", "left").select(
        "email", "user_count", "users", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets")
    )


def profile_version_conflicts(dim: DataFrame) -> DataFrame:
    """Users with two or more distinct rows in the loaded dimension (all active after a
    reload): rows, distinct rows, distinct emails and usernames."""
    groups = dim.where(F.col("user_id").isNotNull()).groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct("username").alias("usernames"),
    ).where(F.col("distinct_rows") >= 2)


# ---------------------------------------------------------------------------- daily feeds
def daily_batch_dedup(daily: Mapping[str, DataFrame]) -> DataFrame:
    """Per (feed, key): the winning file and arrival time by the latest-file rule, and the
    number of rows sent with the key."""
    parts = []
    for spec in (*FACT_SPECS, PROFILES):
        raw = daily[spec.daily_feed]
        key = raw.columns[0]
        parts.append(latest_per_key(raw, [key]).select(
            F.lit(spec.daily_feed).alias("feed"), F.col(key).alias("key_value"),
            "source_file", "landed_at", "versions",
        ))
    return _union(parts)


def merge_conflict_keys(daily: Mapping[str, DataFrame], historical: Mapping[str, DataFrame]) -> DataFrame:
    """Keys sent more than once in a daily fact feed: rows, distinct versions (ignoring
    arrival columns), files, and whether the key is already loaded, which is what makes a
    single merge over the whole folder fail."""
    parts = []
    for spec in FACT_SPECS:
        raw = daily[spec.daily_feed]
        key = raw.columns[0]
        data_cols = [c for c in raw.columns if c not in ARRIVAL]
        per_version = raw.where(F.col(key).isNotNull()).groupBy(*data_cols).agg(
            F.count(F.lit(1)).alias("_n")
        )
        versions = per_version.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
        ).where(F.col("rows") >= 2)
        files = raw.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
            F.count_distinct("source_file").alias("files")
        )
        hist = historical[spec.feed]
        loaded = hist.select(F.col(hist.columns[0]).alias("key_value")).where(
            F.col("key_value").isNotNull()).distinct().withColumn("_loaded", F.lit(True))
        parts.append(
            versions.join(files, "key_value").join(loaded, "key_value", "left").select(
                F.lit(spec.daily_feed).alias("feed"), "key_value", "rows", "versions", "files",
                F.coalesce("_loaded", F.lit(False)).alias("matches_loaded"),
            )
        )
    return _union(parts)


def feed_freshness(daily: Mapping[str, DataFrame]) -> DataFrame:
    """Per arrived file: arrival time, rows, NULL keys, distinct keys and the parsed
    event-time range."""
    parts = []
    for spec in (*FACT_SPECS, PROFILES):
        raw = daily[spec.daily_feed]
        key = F.col(raw.columns[0])
        ev = parse_event_time(F.col(spec.time_col))
        parts.append(raw.groupBy("source_file").agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(key.isNull()).alias("null_keys"),
            F.count_distinct(key).alias("distinct_keys"),
            F.min(ev).alias("min_event"),
            F.max(ev).alias("max_event"),
        ).select(F.lit(spec.daily_feed).alias("feed"), "source_file", "landed_at", "rows",
                 "null_keys", "distinct_keys", "min_event", "max_event"))
    return _union(parts)


def late_arrivals_report(daily: Mapping[str, DataFrame], delay_hours: float = 24) -> DataFrame:
    """Per (feed, landing day): rows, rows with a parsed event time, rows whose event time is
    more than ``delay_hours`` before the landing day's midnight, and the largest such lag."""
    parts = []
    for spec in FACT_SPECS:
        raw = daily[spec.daily_feed]
        ev = parse_event_time(F.col(spec.time_col))
        midnight = F.to_date("landed_at").cast("timestamp_ntz")
        lag_us = F.timestamp_diff("MICROSECOND", F.col("_ev"), midnight)
        parts.append(
            raw.select("landed_at", ev.alias("_ev"))
            .groupBy(F.to_date("landed_at").alias("landing_date")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count("_ev").alias("timed_rows"),
                F.count_if(lag_us > F.lit(int(delay_hours * 3_600_000_000))).alias("late_rows"),
                F.max(lag_us / F.lit(3_600_000_000.0)).alias("max_late_hours"),
            ).select(F.lit(spec.daily_feed).alias("feed"), "landing_date", "rows", "timed_rows",
                     "late_rows", F.col("max_late_hours").cast("double"))
        )
    return _union(parts)


def daily_upsert_summary(daily: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Preview of each fact upsert: keys that are new, changed (some loaded row differs) or
    unchanged (every loaded row equal, NULL equal to NULL), and NULL-key source rows."""
    parts = []
    for spec in FACT_SPECS:
        src = daily_source(spec, daily[spec.daily_feed])
        key = spec.key[0]
        others = [c for c in spec.columns if c != key]
        keyed = src.where(F.col(key).isNotNull())
        t = loaded[spec.table].select(
            key, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_present")
        )
        same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_t_{c}")), others, F.lit(True))
        present = F.col("_present").isNotNull()
        per_key = keyed.join(t, key, "left").groupBy(key).agg(
            F.count_if(present).alias("_loaded"),
            F.count_if(present & ~same).alias("_diff"),
        )
        summary = per_key.agg(
            F.count_if(F.col("_loaded") == 0).alias("new_keys"),
            F.count_if((F.col("_loaded") > 0) & (F.col("_diff") > 0)).alias("changed_keys"),
            F.count_if((F.col("_loaded") > 0) & (F.col("_diff") == 0)).alias("unchanged_keys"),
        ).withColumn("feed", F.lit(spec.daily_feed))
        nulls = src.where(F.col(key).isNull()).agg(
            F.count(F.lit(1)).alias("null_key_rows")
        ).withColumn("feed", F.lit(spec.daily_feed))
        parts.append(summary.join(nulls, "feed").select(
            "feed", "new_keys", "changed_keys", "unchanged_keys", "null_key_rows"))
    return _union(parts)


def profile_change_detection(daily_profiles: DataFrame, loaded: DataFrame) -> DataFrame:
    """Classify each daily profile row against the loaded profiles: invalid, new_user,
    username_changed, unchanged, email_changed or other_changed (first that applies)."""
    src = align_daily(PROFILES, daily_profiles, keep_arrival=True)
    prof = loaded.select("user_id", "username", "email", "signup_date", "country")

    def flag(cols: list[str], name: str) -> DataFrame:
        return prof.select(*[F.col(c).alias(f"_{name}_{c}") for c in cols]).distinct().withColumn(name, F.lit(True))

    out = src
    for cols, name in (
        (["user_id"], "_has_user"),
        (["user_id", "username"], "_has_name"),
        (["user_id", "username", "email"], "_has_email"),
        (["user_id", "username", "email", "signup_date", "country"], "_same"),
    ):
        f = flag(cols, name)
        cond = F.col("user_id") == F.col(f"_{name}_user_id")
        for c in cols[1:]:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_{name}_{c}"))
        out = out.join(f, cond, "left").drop(*[f"_{name}_{c}" for c in cols])
    change = (
        F.when(F.col("user_id").isNull(), "invalid")
        .when(F.col("_has_user").isNull(), "new_user")
        .when(F.col("_has_name").isNull(), "username_changed")
        .when(F.col("_same").isNotNull(), "unchanged")
        .when(F.col("_has_email").isNull(), "email_changed")
        .otherwise("other_changed")
    )
    return out.select("user_id", "username", "source_file", change.alias("change"))


def quarantine_report(daily: Mapping[str, DataFrame]) -> DataFrame:
    """Every daily row that cannot be merged as it is, with its reason."""
    from lethe.operators.daily import split_quarantine

    return _union([split_quarantine(spec, daily[spec.daily_feed])[1] for spec in (*FACT_SPECS, PROFILES)])
