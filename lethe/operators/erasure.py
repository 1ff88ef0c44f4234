"""Right-to-be-forgotten: anonymize a person's activity, delete their profile, count what each
step touches, and do the same for a whole table of requests at once.

A person is found through five identity columns. Four hold the user id; the fifth,
``requester_email`` on tickets, holds one of the emails on any version of the user's profile.
Matching is exact: no trimming or case folding, and NULL never matches. Fact rows are never
removed; their identity and payload columns become the tombstone ``'DELETED'``.

Batch semantics. Running requests one by one in ``request_seq`` order is equivalent to one
pass per table in which each row is attributed to the *first* request that reaches it:

* a user id is reached by the first accepted request naming it; later requests for the same id
  find only tombstones and count zero;
* a user's emails are those on its profile rows, which only that user's own first request
  deletes, so a ticket is reached by the smallest first-request sequence among the users
  holding its email.

So every table is rewritten once, and counts come from per-identity pre-aggregates joined to
small maps (user id -> first request, email -> first request). A user holding a third of a
table collapses to a few partial counts before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.columns import tombstone_where
from lethe.specs import ERASURE_STEPS, TOMBSTONE, ErasureStep, steps_for

# Largest identifier map broadcast to every task; larger maps are joined by shuffle, where
# adaptive execution splits partitions of hot identities.
# A job may broadcast some twenty maps, and all of them pass through Spark's driver.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 4 << 20


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Whether a count proves ``df`` small enough to broadcast: ``limit`` rows (``BROADCAST_ROWS`` by
    default) that take ``BROADCAST_BYTES``: their texts and nested values, and 8 bytes for each row and column."""
    texts = [F.col(f.name) if isinstance(f.dataType, T.StringType) else F.to_json(F.struct(f.name)) for f in df.schema
             if isinstance(f.dataType, (T.StringType, T.ArrayType, T.MapType, T.StructType))]
    size = sum((F.coalesce(F.octet_length(t), F.lit(0)) for t in texts), F.lit(0).cast("bigint"))
    rows, held = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    held += 8 * rows * (1 + len(df.columns))
    return rows <= (BROADCAST_ROWS if limit is None else limit) and held <= BROADCAST_BYTES


def _sized(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast ``df`` when a count proves it small, otherwise have it shuffled: Spark would judge by
    the size of compressed files, and broadcast several times as much."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df.hint("merge")


def count_matches(
    df: DataFrame, column: str, values: DataFrame, value_col: str, group_col: str, small: bool
) -> DataFrame:
    """(group_col, _n): rows of ``df`` whose ``column`` equals a ``value_col`` of ``values``,
    counted per ``group_col`` of the matching value.

    When ``values`` is proven small it is broadcast and the join filters the scan itself, so
    only matched rows reach the aggregation, whose map-side combine collapses a hot identity
    before the one shuffle over groups. Otherwise every identity is first reduced to one
    partial count per value, so the shuffle join sees each value once however skewed the
    table is.
    """
    m = values.select(F.col(value_col).alias("_v"), group_col)
    if small:
        matched = df.select(F.col(column).alias("_v")).join(F.broadcast(m), "_v")
        return matched.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    per_value = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_value.join(m, "_v").groupBy(group_col).agg(F.sum("_n").alias("_n"))


# ---------------------------------------------------------------------------- one user
def _exact(col: str, user_id: str) -> Column:
    return F.coalesce(F.col(col) == F.lit(user_id), F.lit(False))


def anonymize_engagements(df: DataFrame, user_id: str) -> DataFrame:
    """Tombstone ``engaging_user_id`` and ``comment_text`` on the user's engagements."""
    s = ERASURE_STEPS[0]
    return df.withColumns(tombstone_where(_exact(s.identity, user_id), s.redact))


def anonymize_articles(df: DataFrame, user_id: str) -> DataFrame:
    """Tombstone ``author_id`` and ``article_title`` on the user's articles."""
    s = ERASURE_STEPS[1]
    return df.withColumns(tombstone_where(_exact(s.identity, user_id), s.redact))


def user_emails(profiles: DataFrame, user_id: str) -> DataFrame:
    """Distinct non-NULL emails on every version of the user's profile."""
    return (
        profiles.where(_exact("user_id", user_id) & F.col("email").isNotNull())
        .select("email")
        .distinct()
    )


def _email_hit(tickets: DataFrame, emails: DataFrame) -> DataFrame:
    e = emails.select(F.col("email").alias("_e"), F.lit(True).alias("_hit")).distinct()
    return tickets.join(e, F.col("requester_email") == F.col("_e"), "left").drop("_e")


def anonymize_tickets(df: DataFrame, profiles: DataFrame, user_id: str) -> DataFrame:
    """Tombstone ``requester_email`` and ``ticket_subject`` on tickets filed from any email the
    user's profile has ever had. A shared email erases the other holders' tickets too."""
    s = ERASURE_STEPS[2]
    flagged = _email_hit(df, _sized(user_emails(profiles, user_id)))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return flagged.withColumns(tombstone_where(hit, s.redact)).select(df.columns)


def anonymize_sent_messages(df: DataFrame, user_id: str) -> DataFrame:
    """Tombstone ``sender_id`` and ``message_text`` on messages the user sent."""
    s = ERASURE_STEPS[3]
    return df.withColumns(tombstone_where(_exact(s.identity, user_id), s.redact))


def anonymize_received_messages(df: DataFrame, user_id: str) -> DataFrame:
    """Tombstone only ``recipient_id`` on messages the user received; the text stays."""
    s = ERASURE_STEPS[4]
    return df.withColumns(tombstone_where(_exact(s.identity, user_id), s.redact))


def delete_profile(df: DataFrame, user_id: str) -> DataFrame:
    """Remove every version of the user's profile; NULL user ids and variants are kept."""
    return df.where(~F.col("user_id").eqNullSafe(F.lit(user_id)))


def affected_rows(tables: dict[str, DataFrame], user_id: str) -> DataFrame:
    """Six rows (step, table, action, rows_affected): the rows each erasure step would change
    for ``user_id`` on ``tables``, zero counts included."""
    emails = _sized(user_emails(tables["dim_user_profile"], user_id))
    parts = []
    for s in ERASURE_STEPS:
        df = tables[s.table]
        if s.by_email:
            hit = F.coalesce(F.col("_hit"), F.lit(False))
            df = _email_hit(df, emails)
        else:
            hit = _exact(s.identity, user_id)
        parts.append(
            df.agg(F.count_if(hit).alias("rows_affected")).select(
                F.lit(s.step).alias("step"), F.lit(s.table).alias("table"),
                F.lit(s.action).alias("action"), "rows_affected",
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------- requests
REJECTED = ("rejected_null", "rejected_blank", "rejected_tombstone")


def validate_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Status of every request, first rule that applies: ``rejected_null``,
    ``rejected_blank`` (empty or white space), ``rejected_tombstone`` (``'DELETED'``),
    ``duplicate`` (an earlier accepted-or-flagged request has the same id), ``unknown`` (no
    profile has the id) or ``accepted``. Only ``rejected_*`` requests are refused."""
    uid = F.col("user_id")
    rejection = (
        F.when(uid.isNull(), F.lit("rejected_null"))
        .when(uid.rlike(r"^\s*$"), F.lit("rejected_blank"))
        .when(uid == F.lit(TOMBSTONE), F.lit("rejected_tombstone"))
    )
    base = requests.select("request_seq", "user_id", rejection.alias("_rej"))
    first = (
        base.where(F.col("_rej").isNull())
        .groupBy("user_id")
        .agg(F.min("request_seq").alias("_first_seq"))
    )
    # Only the requested ids are looked up: a semi-join that can broadcast the (size-checked)
    # request ids keeps the profile dimension from being shuffled.
    asked = _sized(first.select(F.col("user_id").alias("_asked")))
    known = (
        profiles.select(F.col("user_id").alias("_known"))
        .join(asked, F.col("_known") == F.col("_asked"), "left_semi")
        .distinct()
    )
    joined = base.join(first, "user_id", "left").join(known, F.col("user_id") == F.col("_known"), "left")
    status = (
        F.when(F.col("_rej").isNotNull(), F.col("_rej"))
        .when(F.col("request_seq") > F.col("_first_seq"), F.lit("duplicate"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select("request_seq", "user_id", status.alias("status"))


def runnable(validated: DataFrame) -> DataFrame:
    """Requests that run: every status except the rejections."""
    return validated.where(~F.col("status").isin(*REJECTED)).select("request_seq", "user_id")


def first_request_per_user(runnable_requests: DataFrame) -> DataFrame:
    """(user_id, first_seq): the request that reaches each user's rows."""
    return runnable_requests.groupBy("user_id").agg(F.min("request_seq").alias("first_seq"))


def first_request_per_email(ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """(email, first_seq): for every email on the profiles of requested users, the smallest
    first request among the users holding it."""
    return (
        profiles.where(F.col("email").isNotNull())
        .select("user_id", "email")
        .join(ids, "user_id")
        .groupBy("email")
        .agg(F.min("first_seq").alias("first_seq"))
    )


def _step_counts(tables: dict[str, DataFrame], ids: DataFrame, emails: DataFrame) -> DataFrame:
    """(request_seq, step, rows_affected) for every request and step with a match.

    Each identity column is matched against the request map (user id or email to its first
    request) with ``count_matches``; each map's size is checked once.
    """
    small = {False: fits_broadcast(ids), True: fits_broadcast(emails)}
    parts = []
    for s in ERASURE_STEPS:
        m = emails if s.by_email else ids
        key = "email" if s.by_email else "user_id"
        parts.append(
            count_matches(tables[s.table], s.identity, m, key, "first_seq", small[s.by_email])
            .select(F.col("first_seq").alias("request_seq"), F.col("_n").alias("rows_affected"),
                    F.lit(s.step).alias("step"))
        )
    return reduce(DataFrame.unionByName, parts)


def steps_frame(df: DataFrame) -> DataFrame:
    """Expand each row into the six erasure steps, labelled with table and action (a
    generator over a literal array, not a join)."""
    labels = F.array(*[
        F.struct(F.lit(s.step).alias("step"), F.lit(s.table).alias("table"),
                 F.lit(s.action).alias("action"))
        for s in ERASURE_STEPS
    ])
    return df.withColumn("_s", F.explode(labels)).select(*df.columns, "_s.*")


def request_report(runnable_requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Six rows per runnable request: request_seq, user_id, step, table, action,
    rows_affected (zero where nothing matched)."""
    return (
        steps_frame(runnable_requests)
        .join(counts, ["request_seq", "step"], "left")
        .select(
            "request_seq", "user_id", "step", "table", "action",
            F.coalesce(F.col("rows_affected"), F.lit(0)).cast("bigint").alias("rows_affected"),
        )
    )


def _flag(df: DataFrame, col: str, values: DataFrame, value_col: str, flag: str) -> DataFrame:
    """Mark the rows whose ``col`` is among ``values``, which must not repeat. They are joined as
    they are: Spark splits a hot identity only where neither side is aggregated just before."""
    v = values.select(F.col(value_col).alias(f"_k_{flag}")).withColumn(flag, F.lit(True))
    return df.join(v, F.col(col) == F.col(f"_k_{flag}"), "left").drop(f"_k_{flag}")


def _flag_steps(table: str, df: DataFrame, ids: DataFrame, emails: DataFrame) -> DataFrame:
    """``df`` with a column ``_hit<step>`` for each erasure step of ``table``, NULL on other rows."""
    for s in steps_for(table):
        values, key = (emails, "email") if s.by_email else (ids, "user_id")
        df = _flag(df, s.identity, values, key, f"_hit{s.step}")
    return df


def count_reached(
    table: str, df: DataFrame, ids: DataFrame, emails: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """``source_rows`` and ``suppressed_rows`` of ``df``, per value of ``by``: all rows, and those
    that some erasure step changes or drops, each counted once."""
    reached = reduce(lambda a, b: a | b, [F.col(f"_hit{s.step}").isNotNull() for s in steps_for(table)])
    return _flag_steps(table, df, ids, emails).groupBy(*by).agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_if(reached).alias("suppressed_rows"))


def tombstone_tables(
    tables: dict[str, DataFrame], ids: DataFrame, emails: DataFrame
) -> dict[str, DataFrame]:
    """Every table after erasing all users in ``ids`` (column ``user_id``) and tickets filed
    from ``emails`` (column ``email``), neither with repeated values; one pass per table."""
    out = {}
    for table, df in tables.items():
        steps = steps_for(table)
        if not steps:
            out[table] = df
            continue
        flagged = _flag_steps(table, df, ids, emails)
        if any(s.action == "DELETE" for s in steps):
            s = steps[0]
            out[table] = flagged.where(F.col(f"_hit{s.step}").isNull()).select(df.columns)
            continue
        # Several steps on one table (sent and received messages) fold into one projection;
        # a column redacted by any matching step becomes the tombstone.
        redact: dict[str, Column] = {}
        for s in steps:
            hit = F.coalesce(F.col(f"_hit{s.step}"), F.lit(False))
            for c in s.redact:
                redact[c] = hit if c not in redact else (redact[c] | hit)
        out[table] = flagged.withColumns(
            {c: F.when(h, F.lit(TOMBSTONE)).otherwise(F.col(c)) for c, h in redact.items()}
        ).select(df.columns)
    return out


def erasure_maps(validated: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids, emails) maps for a batch of validated requests; size-checked for broadcast."""
    ids = first_request_per_user(runnable(validated))
    emails = first_request_per_email(ids, profiles)
    return ids, emails


def batch_counts(
    tables: dict[str, DataFrame], validated: DataFrame, ids: DataFrame, emails: DataFrame
) -> DataFrame:
    """Six rows per runnable request, equal to what sequential erasure would audit."""
    return request_report(runnable(validated), _step_counts(tables, ids, emails))


def count_suppressed(
    tables: dict[str, DataFrame], ids: DataFrame, emails: DataFrame
) -> DataFrame:
    """(step, table, action, rows_affected) over ``tables`` for all users in ``ids`` and
    emails in ``emails`` at once: the rows the erasure rules change or drop. The erased set
    grows with the audit log, so each is size-checked before it is broadcast."""
    maps = {
        False: ids.select(F.col("user_id").alias("_v")).distinct().withColumn("_all", F.lit(0)),
        True: emails.select(F.col("email").alias("_v")).distinct().withColumn("_all", F.lit(0)),
    }
    small = {k: fits_broadcast(m) for k, m in maps.items()}
    parts = []
    for s in ERASURE_STEPS:
        if s.table not in tables:
            continue
        matched = count_matches(tables[s.table], s.identity, maps[s.by_email], "_v", "_all",
                                small[s.by_email])
        parts.append(
            matched.agg(F.sum("_n").alias("_n")).select(
                F.lit(s.step).alias("step"), F.lit(s.table).alias("table"),
                F.lit(s.action).alias("action"),
                F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rows_affected"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def suppression_maps(
    audit: DataFrame,
    profile_sources: list[DataFrame],
    incoming_tickets: DataFrame | None = None,
    digests: DataFrame | None = None,
    salt: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(ids, emails) that keep erased people out of incoming rows.

    ``ids`` are the users named in the audit log. ``emails`` are the non-NULL emails those
    users have on any of ``profile_sources`` (incoming profiles, or the loaded dimension while
    it still holds them), plus every incoming ticket email whose salted digest is among the
    stored ``digests``: the emails themselves are gone once a profile is erased, so they are
    recognised by digest and never stored in plain.
    """
    ids = erased_users_from_audit(audit)
    emails = reduce(DataFrame.unionByName, [
        p.where(F.col("email").isNotNull()).join(ids, "user_id").select("email") for p in profile_sources
    ])
    if digests is not None and incoming_tickets is not None and salt is not None:
        emails = emails.unionByName(digested_emails(incoming_tickets, digests, salt))
    return ids, emails.distinct()


def digested_emails(incoming_tickets: DataFrame, digests: DataFrame, salt: str) -> DataFrame:
    """(email): the distinct requester emails whose salted digest is among ``digests``."""
    seen = incoming_tickets.where(F.col("requester_email").isNotNull()).select(
        F.col("requester_email").alias("email")).distinct()
    hashed = seen.withColumn("email_digest", F.sha2(F.concat(F.lit(salt), F.col("email")), 256))
    return hashed.join(digests.select("email_digest"), "email_digest", "left_semi").select("email")


def suppress_incoming(
    tables: dict[str, DataFrame], ids: DataFrame, emails: DataFrame
) -> dict[str, DataFrame]:
    """Incoming rows (by table name) with the erasure rules applied for ``ids`` and
    ``emails``: identities and payloads tombstoned, profile rows of erased users dropped.
    Extra columns, such as arrival times, are kept."""
    return tombstone_tables(tables, _sized(ids), _sized(emails))


def user_footprint(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """For each user in ``users`` (column ``user_id``): the rows each erasure step would touch,
    each user counted independently on ``tables``. Columns: user_id and one count per step
    (s1..s6)."""
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    emails = (
        tables["dim_user_profile"].where(F.col("email").isNotNull())
        .select("user_id", "email").distinct().join(ids, "user_id")
    )
    # A few requested users are broadcast into each table scan; all users are matched by a
    # shuffle join after a per-identity pre-aggregation (see ``count_matches``).
    small_ids, small_emails = fits_broadcast(ids), fits_broadcast(emails)
    out = ids
    for s in ERASURE_STEPS:
        if s.by_email:
            per_user = count_matches(tables[s.table], s.identity, emails, "email", "user_id", small_emails)
        else:
            per_user = count_matches(tables[s.table], s.identity, ids, "user_id", "user_id", small_ids)
        out = out.join(per_user.withColumnRenamed("_n", f"s{s.step}"), "user_id", "left")
    return out.fillna(0, subset=[f"s{s.step}" for s in ERASURE_STEPS])


def email_digests(ids: DataFrame, profiles: DataFrame, salt: str) -> DataFrame:
    """(target_user_id, email_digest): lower-case hex SHA-256 of the salt followed by each
    distinct non-NULL email on the users' profiles. Digests let later feeds be suppressed
    without keeping the emails; they are pseudonymous, not anonymous."""
    return (
        profiles.where(F.col("email").isNotNull())
        .select("user_id", "email")
        .join(ids.select("user_id").distinct(), "user_id")
        .select(
            F.col("user_id").alias("target_user_id"),
            F.sha2(F.concat(F.lit(salt), F.col("email")), 256).alias("email_digest"),
        )
        .distinct()
    )


def erased_users_from_audit(audit: DataFrame) -> DataFrame:
    """Distinct user ids named in the audit log, leaving out NULL, blank and tombstone ids."""
    return audit.where(names_a_user("target_user_id")).select(F.col("target_user_id").alias("user_id")).distinct()


def names_a_user(column: str) -> Column:
    """The value is not NULL, blank or the tombstone."""
    uid = F.col(column)
    return uid.isNotNull() & ~uid.rlike(r"^\s*$") & (uid != F.lit(TOMBSTONE))


__all__ = [
    "ErasureStep",
    "affected_rows",
    "anonymize_articles",
    "anonymize_engagements",
    "anonymize_received_messages",
    "anonymize_sent_messages",
    "anonymize_tickets",
    "batch_counts",
    "count_reached",
    "count_suppressed",
    "suppress_incoming",
    "suppression_maps",
    "delete_profile",
    "email_digests",
    "erased_users_from_audit",
    "erasure_maps",
    "request_report",
    "runnable",
    "steps_frame",
    "tombstone_tables",
    "user_footprint",
    "validate_requests",
]
