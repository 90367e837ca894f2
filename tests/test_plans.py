"""Physical plans of the read-only jobs: no Cartesian products or nested-loop joins, no
row-at-a-time or vectorized Python evaluation, and column pruning at the scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from shoplake.operators.ids import assign_ids
from shoplake.plans import mining_jobs, report_jobs, reward_jobs, sketch_jobs
from tests.conftest import data_dir

READ_ONLY = [(m, n) for m in (report_jobs, reward_jobs, sketch_jobs, mining_jobs)
             for n, f in sorted(vars(m).items())
             if inspect.isfunction(f) and f.__module__ == m.__name__ and not n.startswith("_")
             and list(inspect.signature(f).parameters)[:2] == ["spark", "base"]
             and "out_dir" not in inspect.signature(f).parameters
             and n not in ("frequent_product_sets",)]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", READ_ONLY, ids=[n for _, n in READ_ONLY])
def test_plan_shape(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name}: {bad}"
    # every scan reads a pruned column list, never a whole wide table by accident
    for line in plan.splitlines():
        if line.strip().startswith("ReadSchema:") and "description" in line:
            assert name in ("list_products", "top_product_by_sale_count",
                            "bottom_product_by_sale_count", "top_description_by_sale_count",
                            "top_description_loose"), f"{name} reads descriptions"


def test_statistics_read_the_lines_twice(spark):
    plan = _plan(report_jobs.sales_statistics(spark, data_dir("sf0.01"))).split("\n\n")
    assert sum("sale_items.parquet" in node for node in plan) <= 2


def test_numbering_moves_no_row_after_it_is_placed(spark):
    rows = spark.range(50_000).select((F.col("id") * 7919 % 50_021).alias("k"), F.col("id").alias("value"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = assign_ids(rows, spark.createDataFrame([(5,)], "n bigint"), "n", "k")
        plan = _plan(numbered)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    got = [(r["k"], r["n"], r["value"]) for r in numbered.collect()]
    want = sorted((i * 7919 % 50_021, i) for i in range(50_000))
    assert sorted(got) == [(k, place + 6, i) for place, (k, i) in enumerate(want)]
