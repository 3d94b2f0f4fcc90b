"""Queries compared with plain SQL of the same results, run in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.helpers import rows_of, sql_rows
from vigil.plans import ( history_jobs,
                         reconcile_jobs, reconcile_sql)


RECONCILE_CASES = [
    (reconcile_jobs.notices, reconcile_sql.REJECT_NOTICES_SQL),
    (reconcile_jobs.resolutions, reconcile_sql.RESOLVE_REJECTIONS_SQL),
    (reconcile_jobs.acks, reconcile_sql.ACK_ALERTS_SQL),
    (history_jobs.ops_failures, reconcile_sql.OPS_FAILURES_SQL),
    (history_jobs.upserted_customers, reconcile_sql.UPSERT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", RECONCILE_CASES, ids=[c[0].__name__ for c in RECONCILE_CASES])
def test_fold_equals_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert rows_of(df) == sql_rows(duck(path, sql), df.columns)
