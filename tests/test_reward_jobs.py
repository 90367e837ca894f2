"""Reward jobs equal their independent SQL in DuckDB, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from shoplake.plans import reward_jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_for

JOBS = sorted(n[:-4].lower() for n in dir(reward_jobs) if n.endswith("_SQL") and not n.startswith("_"))
WRITERS = {"seller_bonus", "customer_cashback", "apply_cashback_updates",
           "cashback_balance_changes"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, dataset, out_dir):
    base = data_dir(dataset)
    fn = getattr(reward_jobs, name)
    df = fn(spark, base, out_dir=out_dir) if name in WRITERS else fn(spark, base)
    rows = duckdb_for(base).execute(getattr(reward_jobs, name.upper() + "_SQL")).fetchall()
    assert_same_rows(df, rows)
