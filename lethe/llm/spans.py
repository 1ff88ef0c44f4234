"""Spans found in a text, as (kind, start, end) in code points with the end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

Span = tuple[str, int, int]


def listed(spans: list[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of each span by start, then by the order of ``kinds``, comma-joined."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
