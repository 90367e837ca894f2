"""Removal jobs: cancelled sales and erased customers, each written as one set of tables that agree.

``ShopTables(spark, base, replaced=committed_tables(spark, out_dir))`` reads the shop as it is afterwards.
Every run starts from the stored tables of ``base``, so repeating one changes nothing further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import removals as D
from shoplake.session import job_dir, reliable_checkpoint
from shoplake.sources import ShopTables, commit_tables


def cancel_sales(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cancel the requested sales: remove their header and lines, put the goods back into stock and state
    the refund of each request.  Refused requests are written with their reason."""
    t = ShopTables(spark, base)
    decided = reliable_checkpoint(D.decide_cancellations(t.removal_requests, t.employees, t.sale_headers))
    removed = reliable_checkpoint(D.lines_of_cancelled(decided, t.sale_items))
    paths = commit_tables(spark, out_dir or job_dir(spark, "cancel_sales", base), {
        "sale_headers": D.without_sales(t.sale_headers, decided), "sale_items": D.without_sales(t.sale_items, decided),
        "products": D.stock_with_returns(t.products, removed), "refunds": D.refunds(decided, removed),
        "rejected_requests": decided.where("reason IS NOT NULL")})
    return spark.read.parquet(paths["refunds"])


CANCEL_SALES_SQL = """
WITH c AS (
  SELECT r.request_id, r.sale_id,
         CASE WHEN NOT EXISTS (
                SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id AND
                lower(strip_accents(regexp_replace(e.role, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) IN ('manager', 'ceo'))
              THEN 'not_allowed'
              WHEN r.sale_id NOT IN (SELECT sale_id FROM sale_headers) THEN 'unknown_sale' END AS reason
  FROM removal_requests r WHERE r.sale_id IS NOT NULL),
d AS (
  SELECT request_id, sale_id,
         CASE WHEN reason IS NULL AND row_number() OVER (PARTITION BY sale_id, reason ORDER BY request_id) > 1
              THEN 'already_cancelled' ELSE reason END AS reason
  FROM c)
SELECT d.request_id, d.reason, COUNT(i.sale_id) AS n_lines, CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(i.quantity * i.unit_price), 0) AS DECIMAL(18,2)) AS refund
FROM d LEFT JOIN sale_items i ON i.sale_id = d.sale_id AND d.reason IS NULL
GROUP BY d.request_id, d.reason"""


def erase_customers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Erase the personal data of the customers who asked for it from all tables; sales and stock stay as they are.

    Returns how many rows named each of them before.  Fails, before anything is published, if a table
    would still name one.
    """
    t = ShopTables(spark, base)
    erased = reliable_checkpoint(t.removal_requests.where("customer_id IS NOT NULL").select("customer_id").distinct())
    tables = {name: t.get(name) for name in D.PERSONAL}
    cleaned = {name: D.erase(df, name, erased) for name, df in tables.items()}
    for name, df in cleaned.items():
        if not df.select(D.named_customer(name).alias("customer_id")).join(erased, "customer_id", "left_semi").isEmpty():
            raise RuntimeError(f"{name} still names an erased customer")
    report = D.erasure_report(erased, tables)
    paths = commit_tables(spark, out_dir or job_dir(spark, "erase_customers", base), cleaned | {"report": report})
    return spark.read.parquet(paths["report"])


ERASE_CUSTOMERS_SQL = """
WITH e AS (SELECT DISTINCT customer_id AS id FROM removal_requests WHERE customer_id IS NOT NULL),
q AS (SELECT regexp_replace(customer_id, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS c FROM sale_requests)
SELECT id AS customer_id,
       (SELECT COUNT(*) FROM customers WHERE customer_id = id) AS n_customers,
       (SELECT COUNT(*) FROM special_customers WHERE customer_id = id) AS n_members,
       (SELECT COUNT(*) FROM sale_headers WHERE customer_id = id) AS n_sales,
       (SELECT COUNT(*) FROM q WHERE regexp_full_match(c, '[+]?[0-9]+') AND TRY_CAST(c AS BIGINT) = id) AS n_sale_requests,
       (SELECT COUNT(*) FROM cashback_updates WHERE customer_id = id) AS n_updates
FROM e"""
