"""Sales registered together with their lines and stock, and lookups that leave stored tables in place."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shoplake.operators import mutations as M
from shoplake.plans import change_jobs
from shoplake.schema import SCHEMAS
from shoplake.sources import ShopTables
from tests.compare import normalize
from tests.conftest import data_dir
from tests.fixtures import frames


def test_refused_sale_refused_line_and_missing_stock(spark):
    t = frames(spark)
    requests = [(10, 1, "1", "2024-05-01"), (11, 99, None, None), (12, 2, None, None)]  # 99 is no employee
    lines = [(1, 10, 1, 7, None), (2, 11, 1, 1, None), (3, 10, 1, 1, None), (4, 12, 1, 5, None), (5, 12, 1, 3, None),
             (6, 12, 77, 1, None), (7, 12, 2, None, None), (8, 10, 2, -2, None), (9, 12, 2, 7, None)]
    accepted, rejected = M.register_sales(t["sale_headers"], spark.createDataFrame(requests, SCHEMAS["sale_requests"]),
                                          t["customers"], t["employees"])
    sold = M.sell_new_sales(accepted, spark.createDataFrame(lines, SCHEMAS["till_lines"]), t["products"])
    assert [(r["request_id"], r["reason"]) for r in rejected.collect()] == [(11, "seller")]
    assert sorted((r["line_id"], r["sale_id"], r["reason"], r["stock_left"]) for r in sold.collect()) == [
        (1, 7, None, 3), (2, None, "refused_sale", 3), (3, 7, "duplicate_line", 3), (4, 8, "out_of_stock", 3),
        (5, 8, None, 0), (6, 8, "unknown_product", None), (7, 8, "out_of_stock", 5), (8, 7, None, 7), (9, 8, None, 0)]


def _registered_one_by_one(t, sale_of: dict):
    stock = {r["product_id"]: r["stock"] for r in t.products.collect()}
    sold = set()
    for r in t.till_lines.orderBy("line_id").collect():
        sale, product, quantity = sale_of.get(r["request_id"]), r["product_id"], r["quantity"]
        have, reason = stock.get(product), None
        if sale is None:
            reason = "refused_sale"
        elif product not in stock:
            reason = "unknown_product"
        elif (sale, product) in sold:
            reason = "duplicate_line"
        elif have is None or quantity is None or have < quantity:
            reason = "out_of_stock"
        else:
            stock[product] -= quantity
            sold.add((sale, product))
        yield r["line_id"], sale, reason, stock.get(product)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_new_sales_lines_and_stock_agree(spark, dataset, out_dir):
    base = data_dir(dataset)
    t = ShopTables(spark, base)
    got = normalize(change_jobs.register_sales_with_lines(spark, base, out_dir).collect())
    sales = change_jobs.register_sale_requests(spark, base, f"{out_dir}/sales_alone").collect()
    assert got == normalize(_registered_one_by_one(t, {r["request_id"]: r["sale_id"] for r in sales}))
    after = ShopTables(spark, base, {n: f"{out_dir}/appended/{n}" for n in ("sale_headers", "sale_items")})
    assert after.sale_headers.count() == t.sale_headers.count() + len(sales)
    new = spark.read.parquet(f"{out_dir}/appended/sale_items")
    assert new.join(after.sale_headers, "sale_id", "left_anti").isEmpty()
    stock = lambda path: spark.read.parquet(path).agg({"stock": "sum"}).first()[0]
    assert stock(f"{base}/products.parquet") - stock(f"{out_dir}/products") == new.agg({"quantity": "sum"}).first()[0]
    assert normalize(change_jobs.register_sales_with_lines(spark, base, out_dir).collect()) == got


def test_stored_sales_are_filtered_where_they_are_read(spark):
    """With broadcasts by size switched off, no stored table is shuffled before the batch's keys have filtered it."""
    t = ShopTables(spark, data_dir("sf0.01"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accepted, _ = M.append_sale_items(t.sale_items, t.line_requests.limit(100), t.sale_headers, t.products)
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            accepted.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = text.getvalue().splitlines()
    for table in ("sale_items", "sale_headers"):
        scans = [k for k, line in enumerate(lines) if f"/{table}.parquet" in line]
        assert scans
        for k in scans:  # climb from the scan to the operators above it
            depth = re.search(r"\w", lines[k]).start()
            for line in reversed(lines[:k]):
                if re.search(r"\w", line).start() >= depth:
                    continue
                depth = re.search(r"\w", line).start()
                if "BroadcastHashJoin" in line and "LeftSemi" in line:
                    break
                assert "Exchange" not in line, f"{table} is shuffled whole"
            assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sale_id", lines[k])
