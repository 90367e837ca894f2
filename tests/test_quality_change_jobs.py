"""Data-quality and change jobs equal their independent SQL in DuckDB."""

from __future__ import annotations

import pytest

from shoplake.plans import change_jobs, quality_jobs, removal_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_for

CASES = [(m, n[:-4].lower()) for m in (quality_jobs, change_jobs, removal_jobs)
         for n in sorted(dir(m)) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, module, name, dataset, out_dir):
    base = data_dir(dataset)
    fn = getattr(module, name)
    try:
        df = fn(spark, base, out_dir=out_dir)
    except TypeError:
        df = fn(spark, base)
    rows = duckdb_for(base).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert_same_rows(df, rows)
