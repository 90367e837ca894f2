"""Sales against stock, compared with a plain loop, and the closing of a shop day."""

from __future__ import annotations

import pytest

from shoplake.plans import change_jobs, day_jobs
from shoplake.sources import ShopTables, committed_tables
from tests.compare import normalize
from tests.conftest import data_dir


def _sold_one_by_one(t):
    stock = {r["product_id"]: r["stock"] for r in t.products.collect()}
    sales = {r["sale_id"] for r in t.sale_headers.select("sale_id").collect()}
    taken = {(r["sale_id"], r["product_id"]) for r in t.sale_items.collect()}
    for r in t.line_requests.orderBy("request_id").collect():
        sale, product, quantity = r["sale_id"], r["product_id"], r["quantity"]
        have, reason = stock.get(product), None
        if sale not in sales:
            reason = "unknown_sale"
        elif product not in stock:
            reason = "unknown_product"
        elif (sale, product) in taken:
            reason = "duplicate_line"
        elif have is None or quantity is None or have < quantity:
            reason = "out_of_stock"
        else:
            stock[product] -= quantity
            taken.add((sale, product))
        yield r["request_id"], reason is None, reason, stock.get(product)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lines_are_sold_in_request_order(spark, dataset, out_dir):
    base = data_dir(dataset)
    t = ShopTables(spark, base)
    got = change_jobs.sell_lines_from_stock(spark, base, out_dir=out_dir)
    assert normalize(got.collect()) == normalize(_sold_one_by_one(t))
    left = {r["product_id"]: r["stock"] for r in spark.read.parquet(f"{out_dir}/products").collect()}
    last = {}
    for r in spark.read.parquet(f"{out_dir}/decisions").orderBy("request_id").collect():
        last[r["product_id"]] = r["stock_left"]
    assert all(left[p] == stock for p, stock in last.items() if p in left)


def test_closing_a_day_carries_changes_forward(spark, out_dir):
    base = data_dir("odd")
    t = ShopTables(spark, base)
    counts = {r["dataset"]: r["rows_written"] for r in day_jobs.close_shop_day(spark, base, out_dir).collect()}
    for table, requests in (("products", "product_requests"), ("sale_headers", "sale_requests"),
                            ("sale_items", "line_requests")):
        assert counts[f"appended/{table}"] + counts[f"rejected/{requests}"] == t.get(requests).count()
    assert counts["products"] == t.products.count() + counts["appended/products"]
    paths = committed_tables(spark, out_dir)
    assert set(paths) == set(counts)
    units = spark.read.parquet(paths["reports/product_sales_totals"]).agg({"units": "sum"}).first()[0]
    lines = ShopTables(spark, base, {"sale_items": paths["appended/sale_items"]}).sale_items
    known = lines.join(spark.read.parquet(paths["products"]).select("product_id"), "product_id")
    assert units == known.agg({"quantity": "sum"}).first()[0]
    again = {r["dataset"]: r["rows_written"] for r in day_jobs.close_shop_day(spark, base, out_dir).collect()}
    assert again == counts
    assert committed_tables(spark, out_dir).keys() == paths.keys() and committed_tables(spark, out_dir) != paths
