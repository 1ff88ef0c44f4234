"""Small column builders used across operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lethe.specs import TOMBSTONE


def tombstone_where(hit: Column, columns: Iterable[str]) -> dict[str, Column]:
    """Map each column to the tombstone where ``hit`` holds, NULL payloads included.

    ``hit`` must be a definite boolean (never NULL); use ``F.coalesce(hit, F.lit(False))`` when
    it comes from an outer join.
    """
    return {c: F.when(hit, F.lit(TOMBSTONE)).otherwise(F.col(c)) for c in columns}


def normal_form(c: Column) -> Column:
    """Trimmed of white space and lower-cased; used to spot near-miss identifiers."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def email_domain(c: Column) -> Column:
    """Part after the last '@', trimmed and lower-cased; NULL when absent."""
    return F.when(c.contains("@"), F.lower(F.trim(F.substring_index(c, "@", -1))))


def hash_draw(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) fixed by the seed and the values of ``cols``.

    Filtering on ``hash_draw(...) < f`` keeps each distinct value independently with
    probability ``f``. Unlike ``DataFrame.sample``, the draw does not depend on row order or
    partitioning, so a task recomputed after a lost executor keeps the same rows, and copies
    of a value are kept or dropped together.
    """
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return bits.cast("double") / F.lit(float(2**63))
