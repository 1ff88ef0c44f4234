"""The audit log after an erasure is recorded, and the population of the spot-check sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from lethe.plans import defaults as D
from lethe.plans import queries as q
from lethe.plans.erasure_job import erase_requests
from lethe.specs import FACT_SPECS
from tests.conftest import scale_dir


def test_audit_log_keeps_its_rows_and_gains_six(spark):
    folder = scale_dir("odd")
    old = {r.id: tuple(r) for r in q.erasure_audit(spark, folder).collect()}
    got = q.append_audit(spark, folder).collect()
    assert {r.id: tuple(r) for r in got if r.id in old} == old and len(got) == len(old) + 6
    new = sorted((r for r in got if r.id not in old), key=lambda r: r.step)
    counts = sorted(q.affected_rows(spark, folder).collect(), key=lambda r: r.step)
    assert [(r.step, r.table, r.action, r.rows_affected) for r in new] == [(r.step, r.table, r.action, r.rows_affected) for r in counts]
    assert {r.target_user_id for r in new} == {q.default_user(spark, folder)} and {r.timestamp for r in new} == {D.RUN_TIME}
    assert any(r.rows_affected == 0 for r in new) and len({r.id for r in new}) == 6


def test_sample_is_drawn_from_the_erased_rows(spark):
    folder = scale_dir("sf0.01")
    store = q.reloaded_store(spark, folder, "t_sample")
    erase_requests(store, q.erasure_requests(spark, folder), D.RUN_TIME, "sample")
    population = set()
    for spec in FACT_SPECS:
        df = store.read(spec.table)
        erased = F.exists(F.array(*[F.col(c).cast("string") for c in df.columns]), lambda v: v.eqNullSafe(F.lit("DELETED")))
        population |= {(spec.table, r[0]) for r in df.where(erased).select(spec.key[0]).distinct().collect()}
    sample = [(r.table, r.row_key) for r in q.erasure_spot_check_sample(spark, folder).collect()]
    assert len(sample) == len(set(sample)) and set(sample) <= population
    expected = 0.01 * len(population)
    assert abs(len(sample) - expected) <= 4 * (expected * 0.99) ** 0.5
