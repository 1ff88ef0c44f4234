"""Remove people's emails and @-mentions from free text that others wrote.

An identifier occurs where the text holds it, ASCII letters in either case, and no longer name or
address surrounds it: the character before is no letter, digit or one of ``. _ + -``, the one
behind no letter, digit, ``_`` or ``-``. From left to right, the longest identifier occurring at a
place becomes the tombstone.

Texts and identifiers meet in a join, not by trying every identifier on every text. The characters
around an '@' (the run of name characters before it and the run of letters and digits behind it)
are the same in an identifier and wherever it occurs, because of those boundaries, so they are the
join key. An identifier without an '@' is found by its first run of letters and digits. Only texts
that share a key with an identifier are then searched, each distinct text once.
"""

from __future__ import annotations

import re
import string
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.operators.erasure import _sized
from lethe.operators.text_scan import TEXT_FIELDS
from lethe.specs import TOMBSTONE

INNER = r"\p{L}\p{Nd}_-"  # characters that may not follow an identifier
OUTER = ".+" + INNER  # characters that may not precede one
AT_KEY = f"[{OUTER}]*@[{INNER}]*"
WORD_KEY = f"[{INNER}]+"
_REDACTION = T.StructType().add("new_text", T.StringType()).add("replaced", T.LongType())
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def identifiers_of(profiles: DataFrame, people: DataFrame) -> DataFrame:
    """(identifier): every email and '@' + username on the people's profile rows, without spaces
    around them and in lower case; NULL and blank ones are left out."""
    rows = profiles.join(_sized(people.select("user_id").distinct()), "user_id", "left_semi")
    email, name = F.trim("email"), F.trim("username")
    return rows.where(email.rlike(r"\S")).select(_lower(email).alias("identifier")).unionByName(
        rows.where(name.rlike(r"\S")).select(_lower(F.concat(F.lit("@"), name)).alias("identifier"))).distinct()


def _is_inner(char: str) -> bool:
    return char.isalpha() or char.isdecimal() or char in "_-"


def redact(text: str, identifiers: list[str]) -> tuple[str, int]:
    """``text`` without the identifiers (given in lower case), and the number of replacements."""
    low = text.translate(_LOWER)
    longest_first = sorted(identifiers, key=len, reverse=True)
    pattern = re.compile("(?=(" + "|".join(map(re.escape, longest_first)) + "))")
    out, done, count = [], 0, 0
    for place in pattern.finditer(low):
        start = place.start()
        if start < done or (start and (_is_inner(low[start - 1]) or low[start - 1] in ".+")):
            continue
        for identifier in longest_first:
            end = start + len(identifier)
            if low.startswith(identifier, start) and not (end < len(low) and _is_inner(low[end])):
                out += [text[done:start], TOMBSTONE]
                done, count = end, count + 1
                break
    return "".join([*out, text[done:]]), count


@F.pandas_udf(_REDACTION)
def _redacted(texts: pd.Series, identifiers: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([redact(t, list(i)) for t, i in zip(texts, identifiers)], columns=["new_text", "replaced"])


def find_redactions(facts: dict[str, DataFrame], identifiers: DataFrame) -> DataFrame:
    """(text, new_text, replaced) for each distinct free text in ``facts`` that holds one of the
    ``identifiers``."""
    texts = reduce(DataFrame.unionByName, [
        facts[table].where(F.col(column).isNotNull()).select(F.col(column).alias("text"))
        for table, _, column in TEXT_FIELDS])
    has_at = F.col("identifier").contains("@")

    def matched(texts: DataFrame, keys: Column, wanted: DataFrame, key: Column) -> DataFrame:
        wanted = wanted.select("identifier", key.alias("key"))
        return texts.select("text", F.explode(F.array_distinct(keys)).alias("key")).join(_sized(wanted), "key")

    # Each run of name characters is tried from its start only; the lookahead lets the runs of
    # neighbouring '@' signs overlap.
    at_keys = F.regexp_extract_all(_lower(F.col("text")), F.lit(f"(?<![{OUTER}])(?=({AT_KEY}))"), F.lit(1))
    found = matched(texts.where(F.col("text").contains("@")), at_keys, identifiers.where(has_at),
                    F.regexp_extract("identifier", AT_KEY, 0))
    plain = identifiers.where(~has_at)
    if not plain.isEmpty():
        # The empty key stands for identifiers without any letter or digit, which any text may hold.
        words = F.regexp_extract_all(_lower(F.col("text")), F.lit(WORD_KEY), F.lit(0))
        found = found.unionByName(matched(texts, F.concat(words, F.array(F.lit(""))), plain,
                                          F.regexp_extract("identifier", WORD_KEY, 0)))
    per_text = found.groupBy("text").agg(F.collect_set("identifier").alias("identifiers"))
    return per_text.select("text", _redacted("text", "identifiers").alias("r")).select("text", "r.*").where("replaced > 0")


def redaction_report(facts: dict[str, DataFrame], redactions: DataFrame) -> DataFrame:
    """(table, row_key, new_text, replaced) for each row whose free text changes."""
    return reduce(DataFrame.unionByName, [
        facts[table].join(redactions, F.col(column) == F.col("text")).select(
            F.lit(table).alias("table"), F.col(key).alias("row_key"), "new_text", "replaced")
        for table, key, column in TEXT_FIELDS])


def redacted(df: DataFrame, column: str, redactions: DataFrame) -> DataFrame:
    """``df`` with the redactions made in ``column``; all rows stay."""
    return df.join(redactions.select("text", "new_text"), F.col(column) == F.col("text"), "left").withColumn(
        column, F.coalesce("new_text", column)).select(df.columns)
