"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from lethe.functions.columns import (
    email_domain,
    normal_form,
    tombstone_where,
)
from lethe.functions.timeparse import parse_event_time

__all__ = [
    "email_domain",
    "normal_form",
    "parse_event_time",
    "tombstone_where",
]
