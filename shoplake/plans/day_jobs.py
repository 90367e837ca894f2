"""Closing of a shop day: all waiting requests applied in turn, then the reports over the result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import mutations as M
from shoplake.operators import reports as R
from shoplake.operators import rewards as W
from shoplake.session import job_dir
from shoplake.sources import ShopTables, publish, write_table


def close_shop_day(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the day's requests, each batch seeing what the earlier ones changed, and draw the reports.

    The order is: new products, new sales, new lines, stock decrements, bonuses and cashback of the
    new lines, balance updates.  Growing tables are not copied: their new rows lie under
    ``appended/<table>`` and are read behind the stored ones.  ``products`` and
    ``special_customers`` are written anew, rejected requests go to ``rejected/<table>``, and the
    reports to ``reports/<name>``.  All of it is published at once when it is complete: until then, and if
    the job is stopped, ``committed_tables(spark, out_dir)`` names the tables of the run before.  Returns
    ``dataset, rows_written``; a rerun starts from the same stored tables and takes the place of the last one.
    """
    root = (out_dir or job_dir(spark, "close_shop_day", base)).rstrip("/")
    out = f"{root}/versions/{uuid.uuid4().hex}"
    t = ShopTables(spark, base)
    written = []

    def put(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        written.append(name)
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    accepted, rejected = M.register_products(t.products, t.product_requests, t.employees)
    new_products = put(accepted, "appended/products")
    put(rejected, "rejected/product_requests")
    accepted, rejected = M.register_sales(t.sale_headers, t.sale_requests, t.customers, t.employees)
    put(accepted, "appended/sale_headers")
    put(rejected, "rejected/sale_requests")
    products = t.products.unionByName(new_products.select(*t.products.columns))
    heads = ShopTables(spark, base, {"sale_headers": f"{out}/appended/sale_headers"}).sale_headers
    # stored once, since looking up the requested lines costs more than writing them
    decided = M.classify_line_requests(t.sale_items, t.line_requests, heads, products)
    write_table(decided, f"{out}/decisions/line_requests")
    accepted, rejected = M.split_line_requests(spark.read.schema(decided.schema).parquet(f"{out}/decisions/line_requests"))
    new_lines = put(accepted, "appended/sale_items")
    put(rejected, "rejected/line_requests")
    lines = ShopTables(spark, base, {"sale_items": f"{out}/appended/sale_items"}).sale_items

    stock = M.decrement_stock(products, t.stock_requests).select("product_id", "stock")
    products = put(products.drop("stock").join(stock, "product_id").select(*products.columns), "products")

    totals = put(W.stored_party_state(heads, t.sale_items), "party_totals")
    events = put(W.continue_rewards(new_lines, heads, totals), "reward_events")
    put(W.grants_of(events, t.employees, t.special_employees), "appended/special_employees")
    put(W.notices_of(events), "reports/reward_notices")
    spend = (events.where("kind = 'cashback'").groupBy(F.col("party_id").alias("customer_id"))
             .agg(F.max_by("total", "request_id").alias("total")))
    members = put(W.upsert_members(t.special_customers, t.customers, spend), "members_after_sales")
    members = put(W.apply_cashback_updates(members, t.cashback_updates), "special_customers")

    put(R.product_sales_totals(products, lines), "reports/product_sales_totals")
    put(R.seller_sales_totals(t.employees, heads, lines), "reports/seller_sales_totals")
    put(R.special_customer_spend(t.customers, heads, lines, members), "reports/special_customer_spend")
    put(R.stock_value_by_category(products), "reports/stock_value_by_category")
    counts = [spark.read.parquet(f"{out}/{n}").agg(F.lit(n).alias("dataset"), F.count(F.lit(1)).alias("rows_written"))
              for n in written]
    publish(spark, root, {n: f"{out}/{n}" for n in written})
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
