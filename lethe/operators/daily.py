"""Daily feeds: bind them to their tables, set aside rows that cannot be merged, reduce each
feed to one row per key, and merge it into the loaded tables.

Daily files are all text and named by their header. ``landed_at`` (the arrival time of the
file) and ``source_file`` travel with every row and decide which copy of a key wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.timeparse import parse_event_time
from lethe.operators.erasure import _sized
from lethe.operators.loading import stamp_version
from lethe.sources.store import TableStore
from lethe.specs import PROFILES, FeedSpec

ARRIVAL = ("landed_at", "source_file")
WITHDRAWN_FILES = "withdrawn_files"  # table, landed_at, source_file


# ---------------------------------------------------------------------------- binding
def align_daily(spec: FeedSpec, raw: DataFrame, keep_arrival: bool | None = None) -> DataFrame:
    """Bind an all-text daily feed to the spec's schema by column name.

    Text columns are copied unchanged; the event-time column is parsed with
    ``parse_event_time``. Arrival columns are kept for profiles (their merge needs them), or
    when ``keep_arrival`` says so.
    """
    keep = (spec is PROFILES) if keep_arrival is None else keep_arrival
    cols = []
    for f in spec.schema.fields:
        if f.name == spec.time_col:
            cols.append(parse_event_time(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    if keep:
        cols += [F.col(c) for c in ARRIVAL]
    return raw.select(cols)


def without_withdrawn(store: TableStore, spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """The rows of a daily feed but those of files that were taken back. A file of the same name
    that lands at another time is a new file."""
    if not store.exists(WITHDRAWN_FILES):
        return raw
    files = store.read(WITHDRAWN_FILES).where(F.col("table") == spec.table).select(*[F.col(c).alias(f"_w_{c}") for c in ARRIVAL]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in ARRIVAL]
    return raw.join(_sized(files), same, "left_anti")


# ---------------------------------------------------------------------------- quarantine
def quarantine_reason(spec: FeedSpec) -> Column:
    """'null_key' for a NULL or blank key, 'bad_time' for time text that does not parse,
    NULL for a clean row. A NULL time alone is not a fault."""
    key = F.col(spec.key[0])
    raw_time = F.col(spec.time_col)
    return (
        F.when(key.isNull() | key.rlike(r"^\s*$"), F.lit("null_key"))
        .when(raw_time.isNotNull() & parse_event_time(raw_time).isNull(), F.lit("bad_time"))
    )


def split_quarantine(spec: FeedSpec, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean raw rows, quarantined rows) of one daily feed; both come from one pass per use."""
    tagged = raw.withColumn("_reason", quarantine_reason(spec))
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(spec.daily_feed).alias("feed"),
        "source_file",
        F.col(spec.key[0]).alias("key_value"),
        F.col(spec.time_col).alias("raw_time"),
        F.col("_reason").alias("reason"),
    )
    return clean, bad


# ---------------------------------------------------------------------------- latest file wins
def latest_per_key(raw: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per non-NULL key: the latest ``landed_at``, then the greatest ``source_file``,
    then the greatest remaining columns compared in column order as text, NULL lowest.

    Written as a ``max`` over a struct, so it is a hash-partitioned aggregate with a map-side
    partial step: a key repeated many times is reduced inside each input partition before the
    shuffle. The result also carries ``versions``, the number of input rows with the key.
    """
    key = list(key)
    others = [c for c in raw.columns if c not in key and c not in ARRIVAL]
    packed = F.struct(
        *[F.col(c) for c in ARRIVAL], *[F.col(c).cast("string").alias(c) for c in others]
    )
    keyed = raw.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    agg = keyed.groupBy(*key).agg(
        F.max(packed).alias("_w"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(*key, *[F.col(f"_w.{c}").alias(c) for c in ARRIVAL + tuple(others)],
                      "versions").select(*raw.columns, "versions")


def daily_source(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """The merge source of a daily fact feed: one parsed row per non-NULL key by the
    latest-file rule, plus every NULL-key row."""
    winners = latest_per_key(raw, spec.key[:1]).drop("versions")
    nulls = raw.where(F.col(spec.key[0]).isNull())
    return align_daily(spec, winners.unionByName(nulls), keep_arrival=False)


# ---------------------------------------------------------------------------- fact upsert
def upsert_facts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``: matched target rows (every copy) are
    replaced whole by the source row, other target rows stay, unmatched source rows and all
    NULL-key source rows are inserted. Nothing is deleted.

    ``source`` must hold at most one row per non-NULL key (see ``daily_source``). The result has
    an ``_origin`` column: 0 kept, 1 replaced, 2 inserted, for counting; drop it before writing.

    Plan: the target is read twice, once whole for the replacement join and once as its key
    column only, semi-joined to the source keys to find which keys already exist. Both joins
    can build on the source side: when the caller broadcasts a source of checked size, the target
    is not shuffled. With a large source they are sort-merge joins. The keys found are never broadcast:
    they are as many as the source's and would pass through Spark's driver.
    """
    cols = target.columns
    keyed = source.where(F.col(key).isNotNull()).select(cols)
    s = keyed.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    hit = F.col(f"_s_{key}").isNotNull()
    replaced = target.join(s, F.col(key) == F.col(f"_s_{key}"), "left").select(
        *[F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        F.when(hit, 1).otherwise(0).alias("_origin"),
    )
    existing = target.select(key).join(keyed.select(key), key, "left_semi").distinct()
    inserted = keyed.join(existing.hint("merge"), key, "left_anti")
    nulls = source.where(F.col(key).isNull()).select(cols)
    return (
        replaced.unionByName(inserted.withColumn("_origin", F.lit(2)))
        .unionByName(nulls.withColumn("_origin", F.lit(2)))
    )


# ---------------------------------------------------------------------------- profile merges
def profile_source(raw: DataFrame, load_time) -> DataFrame:
    """Daily profiles for the version merge: one row per (user_id, username) by the
    latest-file rule, rows with a NULL user_id or username kept; parsed and stamped."""
    winners = latest_per_key(raw, ["user_id", "username"]).drop("versions")
    loose = raw.where(F.col("user_id").isNull() | F.col("username").isNull())
    aligned = align_daily(PROFILES, winners.unionByName(loose), keep_arrival=False)
    return stamp_version(aligned, load_time)


def merge_profile_versions(target: DataFrame, source: DataFrame) -> DataFrame:
    """The legacy version merge, kept so existing dimensions can be maintained as before.

    Match on equal ``user_id`` and ``username`` against an active target row. A matched
    target row is closed (``is_active = 0``, ``loadtime`` kept) when the source is newer; a
    matched source row is never inserted, so its new email or country is dropped; unmatched
    source rows are inserted. A new username for a known user therefore adds a second active
    row. Result has ``_origin`` (0 kept, 1 closed, 2 inserted).
    """
    cols = target.columns
    keyed = source.where(F.col("user_id").isNotNull() & F.col("username").isNotNull())
    s = keyed.select(
        F.col("user_id").alias("_s_uid"), F.col("username").alias("_s_un"),
        F.col("loadtime").alias("_s_lt"),
    )
    cond = (
        (F.col("user_id") == F.col("_s_uid"))
        & (F.col("username") == F.col("_s_un"))
        & (F.col("is_active") == 1)
    )
    close = F.col("_s_uid").isNotNull() & F.coalesce(F.col("_s_lt") > F.col("loadtime"), F.lit(False))
    merged = target.join(s.hint("merge"), cond, "left").select(
        *[
            (F.when(close, F.lit(0)).otherwise(F.col(c)).cast("int") if c == "is_active" else F.col(c)).alias(c)
            for c in cols
        ],
        F.when(close, 1).otherwise(0).alias("_origin"),
    )
    active = target.where(F.col("is_active") == 1).select("user_id", "username")
    matched = active.join(keyed.select("user_id", "username").hint("merge"), ["user_id", "username"], "left_semi").distinct()
    inserted = keyed.join(matched.hint("merge"), ["user_id", "username"], "left_anti").select(cols)
    loose = source.where(F.col("user_id").isNull() | F.col("username").isNull()).select(cols)
    return merged.unionByName(inserted.unionByName(loose).withColumn("_origin", F.lit(2)))


ATTRS = ("username", "email", "signup_date", "country")


def scd2_profiles(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Slowly changing dimension, type 2, for the profile feed.

    Source rows are applied per user in order of ``landed_at``, ``source_file`` and then the
    remaining columns as text (NULL lowest). A row changes the user unless an active row has
    the same username, email, signup_date and country (NULL equal to NULL). A change closes
    every active row of the user (``loadtime`` kept) and adds the row with ``loadtime`` = its
    ``landed_at`` and ``is_active = 1``. NULL user ids are always added.

    The sequential rule is evaluated without a loop: until the first change the active set
    is the target's, so a row is a no-op exactly when the target holds its attributes; after
    the first change the active row always equals the previous source row, so a row changes
    exactly when it differs from its predecessor. One window per user (ordered by arrival)
    gives both. Result has ``_origin`` (0 kept, 1 closed, 2 inserted).
    """
    cols = target.columns
    src = _with_raw_order(raw)
    keyed = src.where(F.col("user_id").isNotNull())

    active_attrs = (
        target.where(F.col("is_active") == 1)
        .select(F.col("user_id").alias("_t_uid"), *[F.col(a).alias(f"_t_{a}") for a in ATTRS])
        .distinct()
        .withColumn("_in_active", F.lit(True))
    )
    cond = F.col("user_id") == F.col("_t_uid")
    for a in ATTRS:
        cond = cond & F.col(a).eqNullSafe(F.col(f"_t_{a}"))
    flagged = keyed.join(active_attrs.hint("merge"), cond, "left").select(
        *keyed.columns, F.coalesce(F.col("_in_active"), F.lit(False)).alias("_in_active")
    )

    order = [F.col(c).asc_nulls_first() for c in ("landed_at", "source_file", "_o_username",
                                                 "_o_email", "_o_signup_date", "_o_country")]
    w = Window.partitionBy("user_id").orderBy(*order)
    whole = Window.partitionBy("user_id")
    same_as_prev = reduce(
        lambda acc, a: acc & F.col(a).eqNullSafe(F.lag(a).over(w)), ATTRS, F.lit(True)
    )
    seq = flagged.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_same_prev", same_as_prev
    )
    seq = seq.withColumn(
        "_first_change", F.min(F.when(~F.col("_in_active"), F.col("_pos"))).over(whole)
    )
    changed = (F.col("_pos") == F.col("_first_change")) | (
        (F.col("_pos") > F.col("_first_change")) & ~F.col("_same_prev")
    )
    seq = seq.withColumn("_changed", F.coalesce(changed, F.lit(False)))
    adds = seq.where("_changed").withColumn(
        "_last", F.max("_pos").over(whole)
    )
    added = adds.select(
        *[F.col(c) for c in PROFILES.columns],
        F.col("landed_at").alias("loadtime"),
        F.when(F.col("_pos") == F.col("_last"), 1).otherwise(0).cast("int").alias("is_active"),
    )
    changed_users = adds.select(F.col("user_id").alias("_c_uid")).distinct()
    close = F.col("_c_uid").isNotNull() & (F.col("is_active") == 1)
    kept = target.join(changed_users.hint("merge"), F.col("user_id") == F.col("_c_uid"), "left").select(
        *[
            (F.when(close, F.lit(0)).otherwise(F.col(c)).cast("int") if c == "is_active" else F.col(c)).alias(c)
            for c in cols
        ],
        F.when(close, 1).otherwise(0).alias("_origin"),
    )
    loose = src.where(F.col("user_id").isNull()).select(
        *[F.col(c) for c in PROFILES.columns],
        F.col("landed_at").alias("loadtime"),
        F.lit(1).cast("int").alias("is_active"),
    )
    return kept.unionByName(added.unionByName(loose).withColumn("_origin", F.lit(2)))


def _with_raw_order(raw: DataFrame) -> DataFrame:
    """Parsed daily profiles plus the raw text of the ordering columns (``_o_*``)."""
    parsed = {f.name: (parse_event_time(F.col(f.name)) if f.name == PROFILES.time_col
                       else F.col(f.name).cast(f.dataType)) for f in PROFILES.schema.fields}
    return raw.select(
        *[parsed[c].alias(c) for c in PROFILES.columns],
        *[F.col(c) for c in ARRIVAL],
        *[F.col(a).cast("string").alias(f"_o_{a}") for a in ATTRS],
    )
