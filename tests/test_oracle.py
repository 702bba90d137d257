"""Spark jobs against DuckDB reference SQL over the shipped test tables."""

import pytest

from oracle import diff, duck
from stockcost.plans import costing, costing_sql, restatement

CASES = {
    "fifo_cost": (lambda s, p: costing.fifo_cost(s, p, on_error="null"), costing_sql.FIFO_COST_SQL),
    "fifo_cost_period": (lambda s, p: costing.fifo_cost_period(s, p, on_error="null"), costing_sql.FIFO_COST_PERIOD_SQL),
    "fifo_cost_batch": (costing.fifo_cost_batch, costing_sql.FIFO_COST_BATCH_SQL),
    "fifo_cost_batch_period": (costing.fifo_cost_batch_period, costing_sql.FIFO_COST_BATCH_PERIOD_SQL),
    "fifo_cost_all_counts": (costing.fifo_cost_all_counts, costing_sql.FIFO_COST_ALL_COUNTS_SQL),
    "fifo_cost_period_all_counts": (costing.fifo_cost_period_all_counts, costing_sql.FIFO_COST_PERIOD_ALL_COUNTS_SQL),
    "fifo_cost_all_units": (lambda s, p: costing.fifo_cost_all_units(s, p, on_error="null"), costing_sql.FIFO_COST_ALL_UNITS_SQL),
    "fifo_cost_as_known_at": (
        lambda s, p: costing.fifo_cost_as_known_at(s, p, on_error="null"),
        costing_sql.FIFO_COST_AS_KNOWN_AT_SQL,
    ),
    "restatement_after_late_documents": (
        restatement.restatement_after_late_documents,
        costing_sql.RESTATEMENT_AFTER_LATE_DOCUMENTS_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    job, sql = CASES[name]
    missing, extra, n_want, n_got = diff(job(spark, path), duck(path), sql)
    assert not missing and not extra, (name, missing[:3], extra[:3])
    assert n_want == n_got


def _sql_cases():
    from stockcost.plans import analytics, analytics_sql, closing, closing_sql, purchasing, purchasing_sql, quality, quality_sql, review, review_sql, steps, steps_sql

    cases = {}
    for jobs, sqls in ((closing, closing_sql), (purchasing, purchasing_sql), (quality, quality_sql), (analytics, analytics_sql), (review, review_sql), (steps, steps_sql)):
        for const in dir(sqls):
            name = const[:-4].lower()
            if const.endswith("_SQL") and getattr(getattr(jobs, name, None), "__module__", None) == jobs.__name__:
                cases[name] = (getattr(jobs, name), getattr(sqls, const))
    return cases


REPORTS = _sql_cases()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_match_reference_sql(spark, data_dir, name):
    path = f"{data_dir}/sf0.001"
    job, sql = REPORTS[name]
    missing, extra, n_want, n_got = diff(job(spark, path), duck(path), sql)
    assert not missing and not extra, (name, missing[:3], extra[:3])
