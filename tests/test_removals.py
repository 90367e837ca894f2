"""Tables that are published together, and what cancellations and erasures leave behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import models
from shoplake.operators.quality import refusal_reason
from shoplake.plans import removal_jobs
from shoplake.schema import SPECS
from shoplake.sources import ShopTables, commit_tables, committed_tables
from tests.conftest import data_dir
from tests.fixtures import frames


def test_a_stopped_job_leaves_the_tables_of_the_last_commit(spark, out_dir):
    assert committed_tables(spark, out_dir) == {}
    first = commit_tables(spark, out_dir, {"a": spark.range(3), "b": spark.range(4)})
    fails = spark.range(5).withColumn("x", F.raise_error(F.lit("stopped on purpose")))
    with pytest.raises(Exception, match="stopped on purpose"):
        commit_tables(spark, out_dir, {"a": spark.range(9), "b": fails})
    assert committed_tables(spark, out_dir) == first
    assert [spark.read.parquet(first[n]).count() for n in "ab"] == [3, 4]
    second = commit_tables(spark, out_dir, {"a": spark.range(1)})
    assert committed_tables(spark, out_dir) == second


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cancelled_sales_leave_headers_lines_and_stock_that_agree(spark, dataset, out_dir):
    base = data_dir(dataset)
    refunds = removal_jobs.cancel_sales(spark, base, out_dir)
    before = ShopTables(spark, base)
    after = ShopTables(spark, base, replaced=committed_tables(spark, out_dir))
    total = refunds.agg(F.count_if(F.col("reason").isNull()), F.sum("n_lines")).first()
    assert before.sale_headers.count() - after.sale_headers.count() == total[0] > 0
    assert before.sale_items.count() - after.sale_items.count() == total[1]
    gone = before.sale_headers.join(after.sale_headers, "sale_id", "left_anti")
    assert after.sale_items.join(gone, "sale_id", "left_semi").isEmpty()
    back = before.sale_items.join(gone, "sale_id", "left_semi").join(
        before.products.where("stock IS NOT NULL"), "product_id", "left_semi").agg(F.sum("quantity")).first()[0]
    stock = lambda t: t.products.agg(F.sum("stock")).first()[0]
    assert stock(after) - stock(before) == back


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_erased_customers_are_named_nowhere_and_sales_stay(spark, dataset, out_dir):
    base = data_dir(dataset)
    report = removal_jobs.erase_customers(spark, base, out_dir)
    before = ShopTables(spark, base)
    after = ShopTables(spark, base, replaced=committed_tables(spark, out_dir))
    for name in ("customers", "special_customers", "sale_headers", "cashback_updates"):
        assert after.get(name).join(report, "customer_id", "left_semi").isEmpty()
    for name in ("sale_headers", "sale_requests", "cashback_updates"):
        rest = [c for c in before.get(name).columns if c != "customer_id"]
        assert before.get(name).select(rest).exceptAll(after.get(name).select(rest)).isEmpty()
        assert before.get(name).count() == after.get(name).count()


def test_repeated_parents_do_not_double_their_children(spark):
    t = frames(spark)
    parents = {"customers": t["customers"].union(t["customers"]), "employees": t["employees"]}
    assert refusal_reason(t["sale_headers"], SPECS["sale_headers"], parents).count() == t["sale_headers"].count()


def test_few_buyers_give_few_segments(spark):
    rows = [(1, 10, 2, 50.0), (2, 10, 2, 50.0), (3, 400, 1, 9.0)]
    for n, segments in ((0, 0), (1, 1), (2, 1), (3, 2)):
        features = spark.createDataFrame(rows[:n], "customer_id long, recency_days int, frequency long, monetary double")
        assigned, centres = models.customer_segments(features)
        assert assigned.count() == n and centres.count() == segments
