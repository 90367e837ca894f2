"""Reward jobs: bonuses, cashback, notices and balance updates over a folder of shop tables.

Jobs whose purpose is a new table write it under ``out_dir`` (by default the job's folder under
the session's shared folder) and return the written rows read back, so the result is computed
once and the returned DataFrame does not recompute the job.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import balances as B
from shoplake.operators import rewards as W
from shoplake.plans.ledger import SalesLedger
from shoplake.session import job_dir
from shoplake.sources import ShopTables, write_table


def _out(spark: SparkSession, name: str, out_dir: str | None, base: str) -> str:
    return (out_dir or job_dir(spark, name, base)).rstrip("/")


def seller_bonus(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """New bonus grants; appends them to a new ``special_employees`` table (existing rows never
    change)."""
    t = ShopTables(spark, base)
    out = _out(spark, "seller_bonus", out_dir, base)
    grants = W.seller_bonus(t.employees, t.sale_headers, t.sale_items, t.special_employees)
    write_table(grants, f"{out}/bonus_grants")
    new = spark.read.parquet(f"{out}/bonus_grants")
    write_table(t.special_employees.unionByName(new), f"{out}/special_employees")
    return new


_STEPS = """
steps_{p} AS (
  SELECT h.{p} AS party_id, i.sale_id, i.product_id, SUM(i.quantity * i.unit_price) AS amt,
         COUNT(*) AS n_rows
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.{p} IS NOT NULL GROUP BY 1, 2, 3),
run_{p} AS (
  SELECT *, SUM(COALESCE(amt, 0)) OVER (PARTITION BY party_id ORDER BY sale_id, product_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM steps_{p})"""

_FIRST_BONUS = """
first_bonus AS (
  SELECT party_id, running FROM run_seller_id WHERE running > 1000
  QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY sale_id, product_id) = 1)"""

SELLER_BONUS_SQL = f"""
WITH {_STEPS.format(p='seller_id')}, {_FIRST_BONUS}
SELECT e.name, e.role, e.employee_id, CAST(ROUND(f.running * 0.05, 2) AS DECIMAL(18,2)) AS bonus
FROM first_bonus f JOIN employees e ON e.employee_id = f.party_id
WHERE e.employee_id NOT IN (SELECT employee_id FROM special_employees)"""


def customer_cashback(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The upserted ``special_customers`` table, written and returned."""
    t = ShopTables(spark, base)
    out = _out(spark, "customer_cashback", out_dir, base)
    table = W.customer_cashback(t.customers, t.sale_headers, t.sale_items, t.special_customers)
    write_table(table, f"{out}/special_customers")
    return spark.read.parquet(f"{out}/special_customers")


_SPEND = """
spend AS (
  SELECT h.customer_id, COALESCE(SUM(i.quantity * i.unit_price), 0) AS total
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.customer_id IS NOT NULL GROUP BY 1)"""

CUSTOMER_CASHBACK_SQL = f"""
WITH {_SPEND},
q AS (SELECT s.customer_id, CAST(ROUND(s.total * 0.02, 2) AS DECIMAL(18,2)) AS cashback
      FROM spend s JOIN customers c ON c.customer_id = s.customer_id WHERE s.total > 500)
SELECT m.special_id, m.name, m.sex, m.age, m.customer_id,
       CAST(COALESCE(q.cashback, m.cashback) AS DECIMAL(18,2)) AS cashback
FROM special_customers m LEFT JOIN q ON q.customer_id = m.customer_id
UNION ALL
SELECT (SELECT COALESCE(MAX(special_id), 0) FROM special_customers)
         + row_number() OVER (ORDER BY q.customer_id),
       c.name, c.sex, c.age, q.customer_id, q.cashback
FROM q JOIN customers c ON c.customer_id = q.customer_id
WHERE q.customer_id NOT IN (SELECT customer_id FROM special_customers
                            WHERE customer_id IS NOT NULL)"""


def reward_notices(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return W.reward_notices(t.sale_headers, t.sale_items)


_NOTICE = """
SELECT '{kind}' AS kind, i.sale_id, i.product_id, r.party_id,
       CAST(ROUND(r.running * {rate}, 2) AS DECIMAL(18,2)) AS amount,
       '{prefix}' || CAST(CAST(ROUND(r.running * {rate}, 2) AS DECIMAL(18,2)) AS VARCHAR) AS message
FROM run_{p} r JOIN sale_items i ON i.sale_id = r.sale_id AND i.product_id = r.product_id
WHERE r.running > {threshold}"""

REWARD_NOTICES_SQL = (
    f"WITH {_STEPS.format(p='seller_id')}, {_STEPS.format(p='customer_id')}"
    + _NOTICE.format(kind="bonus", rate="0.05", prefix="Bonus due: R$ ", p="seller_id",
                     threshold=1000)
    + "\nUNION ALL"
    + _NOTICE.format(kind="cashback", rate="0.02", prefix="Cashback due: R$ ", p="customer_id",
                     threshold=500))


def apply_cashback_updates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = ShopTables(spark, base)
    out = _out(spark, "apply_cashback_updates", out_dir, base)
    write_table(W.apply_cashback_updates(t.special_customers, t.cashback_updates),
                f"{out}/special_customers")
    return spark.read.parquet(f"{out}/special_customers")


APPLY_CASHBACK_UPDATES_SQL = """
WITH w AS (SELECT customer_id, cashback FROM cashback_updates WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY request_id DESC) = 1)
SELECT m.special_id, m.name, m.sex, m.age, m.customer_id,
       CAST(CASE WHEN w.customer_id IS NOT NULL THEN w.cashback ELSE m.cashback END
            AS DECIMAL(18,2)) AS cashback
FROM special_customers m LEFT JOIN w ON w.customer_id = m.customer_id
WHERE NOT (w.customer_id IS NOT NULL AND w.cashback IS NOT NULL AND w.cashback = 0)"""


def cashback_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return W.cashback_reconciliation(t.special_customers, t.sale_headers, t.sale_items)


CASHBACK_RECONCILIATION_SQL = f"""
WITH {_SPEND},
d AS (SELECT m.special_id, m.customer_id, CAST(m.cashback AS DECIMAL(18,2)) AS stored,
             CASE WHEN COALESCE(s.total, 0) > 500
                  THEN CAST(ROUND(s.total * 0.02, 2) AS DECIMAL(18,2)) END AS due
      FROM special_customers m LEFT JOIN spend s ON s.customer_id = m.customer_id)
SELECT special_id, customer_id, stored, due,
       CASE WHEN due IS NULL THEN 'not_qualified'
            WHEN stored IS NOT NULL AND stored = due THEN 'match' ELSE 'differs' END AS status
FROM d"""


def bonus_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return W.bonus_reconciliation(t.special_employees, t.employees, t.sale_headers, t.sale_items)


BONUS_RECONCILIATION_SQL = f"""
WITH {_STEPS.format(p='seller_id')}, {_FIRST_BONUS},
ids AS (SELECT employee_id FROM employees UNION SELECT employee_id FROM special_employees),
g AS (SELECT employee_id, MIN(bonus) AS granted FROM special_employees GROUP BY 1),
x AS (SELECT ids.employee_id, CAST(g.granted AS DECIMAL(18,2)) AS granted,
             CAST(ROUND(f.running * 0.05, 2) AS DECIMAL(18,2)) AS due
      FROM ids LEFT JOIN g ON g.employee_id = ids.employee_id
      LEFT JOIN first_bonus f ON f.party_id = ids.employee_id)
SELECT employee_id, granted, due,
       CASE WHEN granted IS NULL AND due IS NULL THEN 'ok' WHEN granted = due THEN 'ok'
            WHEN granted IS NULL THEN 'missing' WHEN due IS NULL THEN 'unearned'
            ELSE 'differs' END AS status
FROM x"""


def record_lines_and_rewards(spark: SparkSession, base: str, out_dir: str | None = None,
                             requests: DataFrame | None = None, batch: int = 0) -> DataFrame:
    """Record a batch of line requests and bring every reward up to date.

    Accepted lines follow the stored ones in ``request_id`` order, and every reward continues from
    the totals so far.  With ``out_dir`` the next batch, under a higher number, continues from the totals
    that this one leaves there and reads no earlier line for them; without it a run starts anew from the
    stored lines.  ``requests`` defaults to the folder's ``line_requests``.  The tables are those of
    :class:`shoplake.plans.ledger.SalesLedger`: accepted and rejected lines, bonus grants, reward
    notices and ``special_customers``.  Returns one row for each with its row count after the batch.
    """
    t = ShopTables(spark, base)
    ledger = SalesLedger(spark, base, out_dir or f"{job_dir(spark, 'record_lines_and_rewards', base)}/{uuid.uuid4().hex}")
    ledger.record(t.line_requests if requests is None else requests, batch)
    parts = [ledger.read(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
             for n in ("accepted_lines", "rejected_lines", "bonus_grants", "special_customers", "reward_notices")]
    return reduce(DataFrame.unionByName, parts)


def seller_bonus_history(spark: SparkSession, base: str) -> DataFrame:
    """Where each seller first crossed the bonus threshold, and whether the grant exists."""
    t = ShopTables(spark, base)
    return W.seller_bonus_history(t.employees, t.sale_headers, t.sale_items, t.special_employees)


SELLER_BONUS_HISTORY_SQL = f"""
WITH {_STEPS.format(p='seller_id')},
fb AS (SELECT * FROM run_seller_id WHERE running > 1000
       QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY sale_id, product_id) = 1)
SELECT f.party_id AS employee_id, e.name, f.sale_id, f.product_id,
       CAST(f.running AS DECIMAL(18,2)) AS total_at_crossing,
       CAST(ROUND(f.running * 0.05, 2) AS DECIMAL(18,2)) AS bonus,
       f.party_id IN (SELECT employee_id FROM special_employees) AS already_granted
FROM fb f LEFT JOIN employees e ON e.employee_id = f.party_id"""


def cashback_balance_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every cashback balance that a purchase or a posted update set, in order per customer, to
    settle disputes.  The ordered purchases and updates are written first and read back."""
    t = ShopTables(spark, base)
    out = _out(spark, "cashback_balance_changes", out_dir, base)
    write_table(B.cashback_events(t.sale_headers, t.sale_items, t.line_requests, t.products,
                                  t.cashback_updates, t.cashback_postings), f"{out}/events")
    return B.cashback_balance_changes(spark.read.parquet(f"{out}/events"), t.customers, t.special_customers)


CASHBACK_BALANCE_CHANGES_SQL = """
WITH bought AS (
  SELECT 0 AS phase, NULL::TIMESTAMP AS happened, sale_id, product_id, NULL::BIGINT AS request_id,
         SUM(quantity * unit_price) AS amount
  FROM sale_items GROUP BY sale_id, product_id
  UNION ALL
  SELECT 1, received_at, sale_id, product_id, request_id, quantity * unit_price
  FROM (SELECT * FROM line_requests
        QUALIFY row_number() OVER (PARTITION BY sale_id, product_id ORDER BY request_id) = 1) r
  WHERE sale_id IN (SELECT sale_id FROM sale_headers) AND product_id IN (SELECT product_id FROM products)
    AND NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = r.sale_id AND i.product_id = r.product_id)),
e AS (
  SELECT h.customer_id, 'purchase' AS source, b.*, NULL::DECIMAL(18,2) AS set_to
  FROM bought b JOIN sale_headers h ON h.sale_id = b.sale_id WHERE h.customer_id IS NOT NULL
  UNION ALL
  SELECT u.customer_id, 'update', 1, p.posted_at, NULL, NULL, u.request_id, NULL, u.cashback
  FROM cashback_updates u JOIN cashback_postings p ON p.request_id = u.request_id
  WHERE u.customer_id IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY phase, happened, source, request_id, sale_id, product_id) AS n FROM e),
s AS (
  SELECT *, COALESCE(SUM(amount) OVER (PARTITION BY customer_id ORDER BY n), 0) AS spent FROM o),
r AS (
  SELECT *, source = 'purchase' AND spent > 500
            AND customer_id IN (SELECT customer_id FROM customers) AS rewarded FROM s),
m AS (
  SELECT *, COALESCE(last_value(CASE WHEN rewarded THEN TRUE WHEN set_to = 0 THEN FALSE END IGNORE NULLS)
                       OVER (PARTITION BY customer_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     customer_id IN (SELECT customer_id FROM special_customers WHERE customer_id IS NOT NULL)) AS member
  FROM r)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY n) AS seq, source, sale_id, product_id,
       request_id, CAST(CASE WHEN rewarded THEN ROUND(spent * 0.02, 2) ELSE set_to END AS DECIMAL(18,2)) AS cashback
FROM m WHERE rewarded OR (source = 'update' AND member)"""
