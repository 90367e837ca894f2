"""Streaming jobs: each runs its streaming queries over the request table read as a stream
until every available file is processed, then returns the final result.

State, checkpoints and outputs live under the job's folder in the session's shared folder,
one sub-folder per input folder (and ``run_tag``), so a rerun resumes from its checkpoints and
processes only new request files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import to_balance
from shoplake.operators import rewards as W
from shoplake.operators.reports import sales_statistics_of
from shoplake.plans import report_jobs
from shoplake.plans.ledger import SalesLedger
from shoplake.session import job_dir
from shoplake.sources import ShopTables
from shoplake.sources.tables import table_path
from shoplake.streaming import lines as L
from shoplake.streaming import stock as S


# Version of the layout of stream state and outputs.  A release that changes the layout bumps
# it, so a restarted job never resumes from checkpoints it cannot read.
STATE_LAYOUT = 6


def _run_dir(spark: SparkSession, base: str, requests_path: str | None,
             run_tag: str = "") -> str:
    key = f"{base}|{requests_path}|{run_tag}|layout{STATE_LAYOUT}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{job_dir(spark, 'streams')}/{tag}"


def run_line_pipeline(spark: SparkSession, base: str, requests_path: str | None = None,
                      files_per_batch: int | None = None, run_tag: str = "",
                      compact_every: int = 16) -> str:
    """Run the line stream over every available request file; returns the run folder.
    ``requests_path`` defaults to the folder's ``line_requests`` table; the party state is
    compacted every ``compact_every`` micro-batches."""
    t = ShopTables(spark, base)
    src = requests_path or table_path(base, "line_requests")
    run = _run_dir(spark, base, requests_path, run_tag)
    proc = L.LineBatchProcessor(spark, run, t.sale_items, t.sale_headers, t.products,
                                t.customers, t.employees, t.special_employees,
                                compact_every)
    L.start_line_stream(L.read_request_stream(spark, src, files_per_batch=files_per_batch),
                        proc, f"{run}/_checkpoints/lines").awaitTermination()
    return run


def stream_append_line_requests(spark: SparkSession, base: str, run_tag: str = "") -> DataFrame:
    run = run_line_pipeline(spark, base, run_tag=run_tag)
    return spark.read.parquet(f"{run}/decisions").select(
        "request_id", "sale_id", "product_id", "accepted", "reason")


STREAM_APPEND_LINE_REQUESTS_SQL = """
WITH f AS (
  SELECT r.*, r.sale_id IN (SELECT sale_id FROM sale_headers) AS s_ok,
         r.product_id IN (SELECT product_id FROM products) AS p_ok,
         EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = r.sale_id
                 AND i.product_id = r.product_id) AS stored
  FROM line_requests r),
g AS (SELECT *, row_number() OVER (PARTITION BY sale_id, product_id ORDER BY request_id) AS rn
      FROM f)
SELECT request_id, sale_id, product_id,
       s_ok AND p_ok AND NOT stored AND rn = 1 AS accepted,
       CASE WHEN NOT s_ok THEN 'unknown_sale' WHEN NOT p_ok THEN 'unknown_product'
            WHEN stored OR rn > 1 THEN 'duplicate_line' END AS reason
FROM g"""


def _events(spark: SparkSession, base: str, run_tag: str = "") -> DataFrame:
    run = run_line_pipeline(spark, base, run_tag=run_tag)
    return spark.read.parquet(f"{run}/events")


def stream_reward_notices(spark: SparkSession, base: str, run_tag: str = "") -> DataFrame:
    return W.notices_of(_events(spark, base, run_tag))


def stream_seller_bonus(spark: SparkSession, base: str, run_tag: str = "") -> DataFrame:
    """The grants that the stream appended to ``special_employees``."""
    run = run_line_pipeline(spark, base, run_tag=run_tag)
    return spark.read.parquet(f"{run}/special_employees_appended").drop("batch")


def stream_customer_cashback(spark: SparkSession, base: str, run_tag: str = "") -> DataFrame:
    t = ShopTables(spark, base)
    run = run_line_pipeline(spark, base, run_tag=run_tag)
    return L.members(spark, run, t.special_customers, t.customers)


def stream_product_sales_totals(spark: SparkSession, base: str, run_tag: str = "") -> DataFrame:
    t = ShopTables(spark, base)
    run = run_line_pipeline(spark, base, run_tag=run_tag)
    return (L.product_totals(spark, run).join(t.products.select("product_id"), "product_id", "left_semi")
            .select("product_id", F.col("units").cast("bigint").alias("units"),
                    to_balance(F.col("revenue")).alias("revenue")))


STREAM_PRODUCT_SALES_TOTALS_SQL = """
WITH acc AS (
  SELECT * FROM line_requests r
  WHERE r.sale_id IN (SELECT sale_id FROM sale_headers)
    AND r.product_id IN (SELECT product_id FROM products)
    AND NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = r.sale_id
                    AND i.product_id = r.product_id)
  QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY request_id) = 1),
l AS (SELECT product_id, quantity, unit_price FROM sale_items
      UNION ALL SELECT product_id, quantity, unit_price FROM acc)
SELECT p.product_id, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(18,2)) AS revenue
FROM l JOIN products p ON p.product_id = l.product_id GROUP BY p.product_id"""


def stream_sales_statistics(spark: SparkSession, base: str, requests_path: str | None = None,
                            files_per_batch: int | None = None, run_tag: str = "") -> DataFrame:
    """The sales statistics after all streamed lines, read from totals that every micro-batch brings up to date.

    The stream records into a :class:`shoplake.plans.ledger.SalesLedger`, whose members, grants and
    notices are current after every micro-batch as well."""
    src = requests_path or table_path(base, "line_requests")
    run = _run_dir(spark, base, src, run_tag) + "-ledger"
    t, ledger = ShopTables(spark, base), SalesLedger(spark, base, run)
    (L.read_request_stream(spark, src, files_per_batch=files_per_batch).writeStream.foreachBatch(ledger.record)
     .option("checkpointLocation", f"{run}/_checkpoints").trigger(availableNow=True).start().awaitTermination())
    return sales_statistics_of(ledger.parts("sales_totals"), t.products, t.employees)


def stream_stock_decrement(spark: SparkSession, base: str, requests_path: str | None = None,
                           files_per_batch: int | None = None, run_tag: str = "") -> DataFrame:
    t = ShopTables(spark, base)
    src = requests_path or table_path(base, "stock_requests")
    run = _run_dir(spark, base, src, run_tag) + "-stock"
    L_req = L.read_request_stream(spark, src, "stock_requests", files_per_batch)
    S.start_stock_decrement(L_req, t.products, f"{run}/stock",
                            f"{run}/_checkpoints/stock").awaitTermination()
    return S.current_stock(spark, t.products, f"{run}/stock")


_ACCEPTED = """
acc AS (
  SELECT * FROM line_requests r
  WHERE r.sale_id IN (SELECT sale_id FROM sale_headers)
    AND r.product_id IN (SELECT product_id FROM products)
    AND NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = r.sale_id
                    AND i.product_id = r.product_id)
  QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY request_id) = 1)"""

_STREAM_RUN = """
steps_{p} AS (
  SELECT h.{p} AS party, 0 AS src, i.sale_id AS k1, i.product_id AS k2,
         CAST(NULL AS BIGINT) AS request_id, SUM(i.quantity * i.unit_price) AS amt
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.{p} IS NOT NULL GROUP BY h.{p}, i.sale_id, i.product_id
  UNION ALL
  SELECT h.{p}, 1, a.request_id, 0, a.request_id, a.quantity * a.unit_price
  FROM acc a JOIN sale_headers h ON h.sale_id = a.sale_id WHERE h.{p} IS NOT NULL),
run_{p} AS (
  SELECT *, SUM(COALESCE(amt, 0)) OVER (PARTITION BY party ORDER BY src, k1, k2
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM steps_{p})"""

STREAM_SALES_STATISTICS_SQL = f"""
WITH {_ACCEPTED},
all_lines AS (SELECT sale_id, product_id, quantity, unit_price FROM sale_items
              UNION ALL SELECT sale_id, product_id, quantity, unit_price FROM acc)
SELECT * FROM ({report_jobs.SALES_STATISTICS_SQL.replace("sale_items", "all_lines")}) s"""

STREAM_REWARD_NOTICES_SQL = f"""
WITH {_ACCEPTED}, {_STREAM_RUN.format(p='seller_id')}, {_STREAM_RUN.format(p='customer_id')}
SELECT request_id, 'bonus' AS kind, party AS party_id,
       CAST(ROUND(running * 0.05, 2) AS DECIMAL(18,2)) AS amount,
       'Bonus due: R$ ' || CAST(CAST(ROUND(running * 0.05, 2) AS DECIMAL(18,2)) AS VARCHAR) AS message
FROM run_seller_id WHERE src = 1 AND running > 1000
UNION ALL
SELECT request_id, 'cashback', party, CAST(ROUND(running * 0.02, 2) AS DECIMAL(18,2)),
       'Cashback due: R$ ' || CAST(CAST(ROUND(running * 0.02, 2) AS DECIMAL(18,2)) AS VARCHAR)
FROM run_customer_id WHERE src = 1 AND running > 500"""

STREAM_SELLER_BONUS_SQL = f"""
WITH {_ACCEPTED}, {_STREAM_RUN.format(p='seller_id')},
first AS (SELECT * FROM run_seller_id WHERE running > 1000
          QUALIFY row_number() OVER (PARTITION BY party ORDER BY src, k1, k2) = 1)
SELECT e.name, e.role, e.employee_id, CAST(ROUND(f.running * 0.05, 2) AS DECIMAL(18,2)) AS bonus
FROM first f JOIN employees e ON e.employee_id = f.party
WHERE f.src = 1 AND e.employee_id NOT IN (SELECT employee_id FROM special_employees)"""

STREAM_CUSTOMER_CASHBACK_SQL = f"""
WITH {_ACCEPTED},
touched AS (SELECT DISTINCT h.customer_id FROM acc a JOIN sale_headers h ON h.sale_id = a.sale_id
            WHERE h.customer_id IS NOT NULL),
lines AS (SELECT sale_id, quantity, unit_price FROM sale_items
          UNION ALL SELECT sale_id, quantity, unit_price FROM acc),
spend AS (SELECT h.customer_id, COALESCE(SUM(l.quantity * l.unit_price), 0) AS total
          FROM lines l JOIN sale_headers h ON h.sale_id = l.sale_id
          WHERE h.customer_id IN (SELECT customer_id FROM touched) GROUP BY 1),
q AS (SELECT s.customer_id, CAST(ROUND(s.total * 0.02, 2) AS DECIMAL(18,2)) AS cashback
      FROM spend s JOIN customers c ON c.customer_id = s.customer_id WHERE s.total > 500)
SELECT m.special_id, m.name, m.sex, m.age, m.customer_id,
       CAST(COALESCE(q.cashback, m.cashback) AS DECIMAL(18,2)) AS cashback
FROM special_customers m LEFT JOIN q ON q.customer_id = m.customer_id
UNION ALL
SELECT (SELECT COALESCE(MAX(special_id), 0) FROM special_customers)
         + row_number() OVER (ORDER BY q.customer_id), c.name, c.sex, c.age, q.customer_id, q.cashback
FROM q JOIN customers c ON c.customer_id = q.customer_id
WHERE q.customer_id NOT IN (SELECT customer_id FROM special_customers WHERE customer_id IS NOT NULL)"""
