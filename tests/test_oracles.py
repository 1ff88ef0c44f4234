"""Every job that has a SQL statement of its result returns exactly that result, at a small
scale and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from lethe.plans import queries
from lethe.plans.sql import oracle_queries
from tests.compare import diff, duckdb_rows, normalized
from tests.conftest import scale_dir

ORACLES = oracle_queries()


# Jobs that choose between a broadcast and a shuffle join by counting their identity maps.
SIZED = ["erasure_dry_run", "user_data_footprint", "suppress_erased", "affected_rows", "validate_requests",
         ]


@pytest.mark.parametrize("name", SIZED)
def test_shuffle_plans_match_sql(spark, name, monkeypatch):
    from lethe.operators import erasure

    monkeypatch.setattr(erasure, "BROADCAST_ROWS", 0)  # every map counts as large
    feed_dir = scale_dir("odd")
    got_rows = getattr(queries, name)(spark, feed_dir).collect()
    want = duckdb_rows(feed_dir, ORACLES[name])
    assert normalized(got_rows) == normalized(want), diff(got_rows, want)
