"""Table specifications and erasure rules.

A feed spec ties a landing feed to the table it loads, its fixed schema, its merge key and its
event-time column. Erasure rules say, per step, which table is touched, which identity column
identifies the person, which columns become the tombstone and whether rows are updated or
deleted. Operators take these specs instead of hard-coding names, so they also work on other
schemas.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The value written over erased identities and payloads.
TOMBSTONE = "DELETED"


@dataclass(frozen=True)
class FeedSpec:
    """One landing feed and the table it loads."""

    feed: str  # historical feed name, e.g. "direct_messages"
    table: str  # target table name, e.g. "fact_dms"
    schema: T.StructType  # fixed schema, bound by position on historical loads
    key: tuple[str, ...]  # merge key columns
    time_col: str  # event-time column parsed from text in daily feeds

    @property
    def daily_feed(self) -> str:
        return f"daily_{self.feed}"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        dtype = {
            "string": T.StringType(),
            "timestamp": T.TimestampNTZType(),
            "int": T.IntegerType(),
            "bigint": T.LongType(),
        }[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


MESSAGES = FeedSpec(
    "direct_messages",
    "fact_dms",
    _schema(
        "message_id string, sender_id string, recipient_id string, "
        "message_text string, message_timestamp timestamp"
    ),
    ("message_id",),
    "message_timestamp",
)
TICKETS = FeedSpec(
    "support_tickets",
    "fact_tickets",
    _schema(
        "ticket_id string, requester_email string, ticket_subject string, "
        "creation_timestamp timestamp"
    ),
    ("ticket_id",),
    "creation_timestamp",
)
ARTICLES = FeedSpec(
    "user_articles",
    "fact_user_articles",
    _schema(
        "article_id string, author_id string, article_title string, "
        "publish_timestamp timestamp"
    ),
    ("article_id",),
    "publish_timestamp",
)
ENGAGEMENTS = FeedSpec(
    "user_engagements",
    "fact_user_engagement",
    _schema(
        "engagement_id string, engaging_user_id string, target_article_id string, "
        "engagement_type string, comment_text string, engagement_timestamp timestamp"
    ),
    ("engagement_id",),
    "engagement_timestamp",
)
PROFILES = FeedSpec(
    "user_profiles",
    "dim_user_profile",
    _schema("user_id string, username string, email string, signup_date timestamp, country string"),
    ("user_id", "username"),
    "signup_date",
)

# Fact feeds in the order the daily job merges them; the profile dimension comes last.
FACT_SPECS: tuple[FeedSpec, ...] = (MESSAGES, TICKETS, ARTICLES, ENGAGEMENTS)
ALL_SPECS: tuple[FeedSpec, ...] = FACT_SPECS + (PROFILES,)
SPEC_BY_TABLE = {s.table: s for s in ALL_SPECS}
SPEC_BY_FEED = {s.feed: s for s in ALL_SPECS}

# Version columns the dimension adds to the profile feed.
DIM_SCHEMA = T.StructType(
    PROFILES.schema.fields
    + [
        T.StructField("loadtime", T.TimestampNTZType(), True),
        T.StructField("is_active", T.IntegerType(), True),
    ]
)

AUDIT_TABLE = "audit_log_gdpr"
AUDIT_SCHEMA = _schema(
    "id string, action string, timestamp timestamp, target_user_id string, "
    "rows_affected bigint, table string, step int"
)
DIGEST_TABLE = "erased_email_digests"

# The five data tables a full reload replaces; the audit log is never among them.
DATA_TABLES = tuple(s.table for s in ALL_SPECS)


@dataclass(frozen=True)
class ErasureStep:
    """One erasure statement: match a table's identity column against the person."""

    step: int
    table: str
    identity: str  # column compared with the user id, or with the user's emails
    redact: tuple[str, ...] = field(default=())  # columns set to the tombstone
    action: str = "UPDATE"  # UPDATE keeps the row; DELETE removes it
    by_email: bool = False  # identity holds an email looked up on the profile


# The six steps of one erasure, in the order they run.
ERASURE_STEPS: tuple[ErasureStep, ...] = (
    ErasureStep(1, "fact_user_engagement", "engaging_user_id", ("engaging_user_id", "comment_text")),
    ErasureStep(2, "fact_user_articles", "author_id", ("author_id", "article_title")),
    ErasureStep(3, "fact_tickets", "requester_email", ("requester_email", "ticket_subject"), by_email=True),
    ErasureStep(4, "fact_dms", "sender_id", ("sender_id", "message_text")),
    ErasureStep(5, "fact_dms", "recipient_id", ("recipient_id",)),
    ErasureStep(6, "dim_user_profile", "user_id", (), action="DELETE"),
)


def steps_for(table: str) -> list[ErasureStep]:
    return [s for s in ERASURE_STEPS if s.table == table]
