"""Change jobs: request batches applied to the shop tables.

Each job writes the new table (or the rows to append), the rejected requests with their
reason, and returns the accepted rows read back from storage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import amount, money_sum
from shoplake.operators import mutations as M
from shoplake.session import job_dir
from shoplake.sources import ShopTables, write_table


def _out(spark: SparkSession, name: str, out_dir: str | None, base: str) -> str:
    return (out_dir or job_dir(spark, name, base)).rstrip("/")


def register_product_requests(spark: SparkSession, base: str,
                              out_dir: str | None = None) -> DataFrame:
    t = ShopTables(spark, base)
    out = _out(spark, "register_product_requests", out_dir, base)
    accepted, rejected = M.register_products(t.products, t.product_requests, t.employees)
    write_table(accepted, f"{out}/accepted")
    write_table(rejected, f"{out}/rejected")
    acc = spark.read.parquet(f"{out}/accepted")
    write_table(t.products.unionByName(acc.drop("request_id")), f"{out}/products")
    return acc


def register_sale_requests(spark: SparkSession, base: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the accepted sale headers and the rejected requests.  The stored table is not copied: the accepted
    rows are read behind it with ``ShopTables(spark, base, appended={"sale_headers": f"{out_dir}/accepted"})``."""
    t = ShopTables(spark, base)
    out = _out(spark, "register_sale_requests", out_dir, base)
    accepted, rejected = M.register_sales(t.sale_headers, t.sale_requests, t.customers,
                                          t.employees)
    write_table(accepted, f"{out}/accepted")
    write_table(rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/accepted")


def append_line_requests(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the accepted sale lines and the rejected requests.  The stored table is not copied: the accepted
    rows are read behind it with ``ShopTables(spark, base, appended={"sale_items": f"{out_dir}/accepted"})``."""
    t = ShopTables(spark, base)
    out = _out(spark, "append_line_requests", out_dir, base)
    accepted, rejected = M.append_sale_items(t.sale_items, t.line_requests, t.sale_headers,
                                             t.products)
    write_table(accepted, f"{out}/accepted")
    write_table(rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/accepted")


APPEND_LINE_REQUESTS_SQL = """
WITH v AS (
  SELECT r.* FROM line_requests r
  WHERE r.sale_id IN (SELECT sale_id FROM sale_headers)
    AND r.product_id IN (SELECT product_id FROM products)
    AND NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = r.sale_id
                    AND i.product_id = r.product_id))
SELECT request_id, sale_id, product_id, quantity, unit_price FROM v
QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY request_id) = 1"""

REGISTER_SALE_REQUESTS_SQL = """
WITH p AS (
  SELECT r.*, regexp_replace(r.customer_id, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS c_txt,
         regexp_replace(r.sale_date, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS d_txt
  FROM sale_requests r),
q AS (
  SELECT p.*,
         CASE WHEN regexp_full_match(c_txt, '[+]?[0-9]+') THEN TRY_CAST(c_txt AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(d_txt, '%Y-%m-%d') AS DATE) END AS d
  FROM p),
ok AS (
  SELECT * FROM q
  WHERE seller_id IN (SELECT employee_id FROM employees)
    AND (customer_id IS NULL OR cid IN (SELECT customer_id FROM customers))
    AND (sale_date IS NULL OR d IS NOT NULL))
SELECT request_id, (SELECT COALESCE(MAX(sale_id), 0) FROM sale_headers)
                   + row_number() OVER (ORDER BY request_id) AS sale_id,
       cid AS customer_id, seller_id, d AS sale_date
FROM ok"""


def adjust_salaries(spark: SparkSession, base: str, role: str = "seller",
                    percent: Decimal | str = Decimal("3.33"),
                    out_dir: str | None = None) -> DataFrame:
    t = ShopTables(spark, base)
    out = _out(spark, "adjust_salaries", out_dir, base)
    write_table(M.adjust_salaries(t.employees, role, percent), f"{out}/employees")
    return spark.read.parquet(f"{out}/employees")


ADJUST_SALARIES_SQL = """
SELECT employee_id, name, age, sex, role,
       CASE WHEN lower(strip_accents(regexp_replace(role, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) = 'seller'
            THEN CAST(ROUND(salary + salary * 3.33 * 0.01, 2) AS DECIMAL(10,2))
            ELSE salary END AS salary,
       birth_date
FROM employees"""


def decrement_stock(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stock requests; writes the updated products table and returns per product
    the final stock and the applied and skipped counts."""
    t = ShopTables(spark, base)
    out = _out(spark, "decrement_stock", out_dir, base)
    write_table(M.decrement_stock(t.products, t.stock_requests), f"{out}/stock_result")
    result = spark.read.parquet(f"{out}/stock_result")
    write_table(t.products.drop("stock").join(result.select("product_id", "stock"), "product_id")
                .select(*t.products.columns), f"{out}/products")
    return result


def sell_lines_from_stock(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Record each requested line only if the stock covers it.  Writes every decision, the accepted
    lines to append to ``sale_items``, the rejected requests and the products with the stock left;
    a rerun starts from the same stored tables and replaces them all."""
    t = ShopTables(spark, base)
    out = _out(spark, "sell_lines_from_stock", out_dir, base)
    write_table(M.sell_from_stock(t.sale_items, t.line_requests, t.sale_headers, t.products), f"{out}/decisions")
    decided = spark.read.parquet(f"{out}/decisions")
    write_table(decided.where("accepted").select(*t.sale_items.columns), f"{out}/sale_items_appended")
    write_table(decided.where("NOT accepted").drop("accepted", "stock_left"), f"{out}/rejected")
    write_table(M.stock_after_sales(t.products, decided), f"{out}/products")
    return decided.select("request_id", "accepted", "reason", "stock_left")


def register_sales_with_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Register the sales typed at the till together with their products, and take these from stock.

    Writes the new rows of ``sale_headers`` and ``sale_items`` under ``appended/``, the products with the stock
    left, and the refused sales and lines with their reason under ``rejected/``.  The growing tables are
    not copied: ``ShopTables(spark, base, appended={...})`` reads the new rows behind the stored ones.  A
    rerun starts from the same stored tables and replaces all outputs.  Returns one row for each line.
    """
    t = ShopTables(spark, base)
    out = _out(spark, "register_sales_with_lines", out_dir, base)
    accepted, rejected = M.register_sales(t.sale_headers, t.sale_requests, t.customers, t.employees)
    write_table(accepted, f"{out}/appended/sale_headers")
    write_table(rejected, f"{out}/rejected/sale_requests")
    write_table(M.sell_new_sales(spark.read.parquet(f"{out}/appended/sale_headers"), t.till_lines, t.products),
                f"{out}/decisions")
    lines = spark.read.parquet(f"{out}/decisions")
    write_table(lines.where("accepted").select(*t.sale_items.columns), f"{out}/appended/sale_items")
    write_table(lines.where("NOT accepted").drop("accepted", "stock_left"), f"{out}/rejected/till_lines")
    write_table(M.stock_after_sales(t.products, lines), f"{out}/products")
    return lines.select("line_id", "sale_id", "reason", "stock_left")


def daily_sales_partitions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write joined sale lines into a folder partitioned by sale date and return per-day totals.

    Every run rewrites every date of the input, so the folder is replaced as a whole (a
    rerun never duplicates rows); ``write_table(..., partition_by=...)`` with dynamic
    overwrite is the form for jobs that rewrite only some dates."""
    t = ShopTables(spark, base)
    out = _out(spark, "daily_sales_partitions", out_dir, base)
    lines = t.sale_items.join(t.sale_headers, "sale_id").select(
        "sale_id", "product_id", "quantity", "unit_price", "customer_id", "seller_id", "sale_date")
    # cluster by date before writing so each task writes few partition files
    # contiguous date ranges per task: each date lands in one or two tasks (few files), and a
    # very busy date is split between tasks by sale_id instead of landing in a single one
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines.repartitionByRange(n, "sale_date", "sale_id").write.mode("overwrite") \
        .partitionBy("sale_date").parquet(f"{out}/lines")
    # the schema is given, so that dates stay dates and an empty folder can be read
    written = spark.read.schema(lines.schema).parquet(f"{out}/lines")
    return written.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(amount()).alias("revenue"))


DAILY_SALES_PARTITIONS_SQL = """
SELECT h.sale_date, CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id GROUP BY h.sale_date"""
