"""Every report job equals its independent SQL, run independently in DuckDB over the same files."""

from __future__ import annotations

import pytest

from shoplake.plans import report_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_for

JOBS = sorted(n[:-4].lower() for n in dir(report_jobs) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, dataset):
    base = data_dir(dataset)
    df = getattr(report_jobs, name)(spark, base)
    sql = getattr(report_jobs, name.upper() + "_SQL")
    rows = duckdb_for(base).execute(sql).fetchall()
    assert_same_rows(df, rows)
