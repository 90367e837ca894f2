"""Report jobs over a folder of shop tables.

Each ``NAME(spark, base)`` returns a lazy DataFrame.  ``NAME_SQL`` beside a job states the same
result in plain SQL over views named after the tables; the tests run it in DuckDB as an
independent check of the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import reports as R
from shoplake.sources import ShopTables

AS_OF = "2026-06-30"


def _t(spark: SparkSession, base: str) -> ShopTables:
    return ShopTables(spark, base)


# -- listings ------------------------------------------------------------------------------------

def list_customers(spark: SparkSession, base: str) -> DataFrame:
    return R.list_customers(_t(spark, base).customers)


LIST_CUSTOMERS_SQL = "SELECT customer_id, name, sex, age, birth_date FROM customers"


def list_products(spark: SparkSession, base: str) -> DataFrame:
    return R.list_products(_t(spark, base).products)


LIST_PRODUCTS_SQL = """
SELECT product_id, description, stock, price,
       'R$ ' || CAST(price AS VARCHAR) AS price_label
FROM products"""


def lookup_employees(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.lookup_employees(t.product_requests, t.employees)


LOOKUP_EMPLOYEES_SQL = """
SELECT r.employee_id, e.employee_id IS NOT NULL AS found, e.name, upper(e.role) AS role_label
FROM (SELECT DISTINCT employee_id FROM product_requests) r
LEFT JOIN employees e ON e.employee_id = r.employee_id"""


# -- the sales views -------------------------------------------------------------------------------

def product_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.product_sales_totals(t.products, t.sale_items)


PRODUCT_SALES_TOTALS_SQL = """
SELECT p.product_id, p.name, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM sale_items i JOIN products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.name"""


def special_customer_spend(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.special_customer_spend(t.customers, t.sale_headers, t.sale_items,
                                    t.special_customers)


SPECIAL_CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, c.name, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS total_spent
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN customers c ON c.customer_id = h.customer_id
WHERE c.customer_id IN (SELECT customer_id FROM special_customers WHERE customer_id IS NOT NULL)
GROUP BY c.customer_id, c.name"""


def seller_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.seller_sales_totals(t.employees, t.sale_headers, t.sale_items)


SELLER_SALES_TOTALS_SQL = """
SELECT e.employee_id, e.name, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS total_sales
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN employees e ON e.employee_id = h.seller_id
GROUP BY e.employee_id, e.name"""


# -- best and worst --------------------------------------------------------------------------------

_UNITS = "SELECT product_id, SUM(quantity) AS units FROM sale_items GROUP BY product_id"
_BEST = f"({_UNITS} ORDER BY units DESC NULLS LAST, product_id LIMIT 1)"
_WORST = f"({_UNITS} ORDER BY units ASC NULLS FIRST, product_id LIMIT 1)"


def top_product_by_units(spark: SparkSession, base: str) -> DataFrame:
    return R.top_product_by_units(_t(spark, base).sale_items)


TOP_PRODUCT_BY_UNITS_SQL = f"SELECT product_id, CAST(units AS BIGINT) AS units FROM {_BEST} b"


def bottom_product_by_units(spark: SparkSession, base: str) -> DataFrame:
    return R.bottom_product_by_units(_t(spark, base).sale_items)


BOTTOM_PRODUCT_BY_UNITS_SQL = f"SELECT product_id, CAST(units AS BIGINT) AS units FROM {_WORST} w"

_MONTHLY = """
SELECT '{label}' AS label, p.product_id, p.name, CAST(month(h.sale_date) AS INTEGER) AS month,
       CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM sale_items i JOIN {pick} x ON x.product_id = i.product_id
JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.name, month(h.sale_date)"""


def extreme_products_monthly(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.extreme_products_monthly(t.products, t.sale_headers, t.sale_items)


EXTREME_PRODUCTS_MONTHLY_SQL = (_MONTHLY.format(label="best", pick=_BEST) + "\nUNION ALL\n"
                                + _MONTHLY.format(label="worst", pick=_WORST))

_TOP_SELLER = f"""
SELECT e.employee_id, e.name, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM sale_items i JOIN {_BEST} b ON b.product_id = i.product_id
JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN employees e ON e.employee_id = h.seller_id
GROUP BY e.employee_id, e.name
ORDER BY units DESC NULLS LAST, e.employee_id LIMIT 1"""


def top_seller_of_top_product(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.top_seller_of_top_product(t.employees, t.sale_headers, t.sale_items)


TOP_SELLER_OF_TOP_PRODUCT_SQL = _TOP_SELLER


def sales_statistics(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.sales_statistics(t.products, t.employees, t.sale_headers, t.sale_items)


SALES_STATISTICS_SQL = f"""
SELECT label AS result, product_id AS id, name, month, units, revenue
FROM ({EXTREME_PRODUCTS_MONTHLY_SQL}) m
UNION ALL
SELECT 'top_seller', employee_id, name, CAST(NULL AS INTEGER), units, CAST(NULL AS DECIMAL(18,2))
FROM ({_TOP_SELLER}) s"""


def top_product_by_sale_count(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.top_product_by_sale_count(t.products, t.sale_items)


TOP_PRODUCT_BY_SALE_COUNT_SQL = """
SELECT p.product_id, p.description, CAST(COUNT(DISTINCT i.sale_id) AS BIGINT) AS sale_count
FROM sale_items i JOIN products p ON p.product_id = i.product_id
GROUP BY p.product_id, p.description
ORDER BY sale_count DESC, p.product_id LIMIT 1"""


def bottom_product_by_sale_count(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.bottom_product_by_sale_count(t.products, t.sale_items)


BOTTOM_PRODUCT_BY_SALE_COUNT_SQL = """
SELECT p.product_id, p.description, CAST(COUNT(DISTINCT i.sale_id) AS BIGINT) AS sale_count
FROM products p LEFT JOIN sale_items i ON p.product_id = i.product_id
GROUP BY p.product_id, p.description
ORDER BY sale_count ASC, p.product_id LIMIT 1"""


def top_description_by_sale_count(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.top_description_by_sale_count(t.products, t.sale_items)


TOP_DESCRIPTION_BY_SALE_COUNT_SQL = """
SELECT p.description, CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_items i JOIN products p ON p.product_id = i.product_id
GROUP BY p.description
ORDER BY sale_count DESC, p.description COLLATE "binary" ASC NULLS LAST LIMIT 1"""


def top_description_loose(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.top_description_loose(t.products, t.sale_items)


_WS = "[\\s\\p{{Z}}]"  # braces doubled: the pattern goes through str.format
_LOOSE = ("lower(strip_accents(regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')))")

TOP_DESCRIPTION_LOOSE_SQL = f"""
SELECT {_LOOSE.format(c='p.description')} AS description_key, CAST(COUNT(*) AS BIGINT) AS sale_count
FROM sale_items i JOIN products p ON p.product_id = i.product_id
GROUP BY 1
ORDER BY sale_count DESC, description_key ASC NULLS LAST LIMIT 1"""


# -- rankings and catalogue -----------------------------------------------------------------------

def seller_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.seller_leaderboard(t.employees, t.sale_headers, t.sale_items)


SELLER_LEADERBOARD_SQL = """
WITH s AS (
  SELECT e.employee_id, e.name, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue,
         CAST(SUM(i.quantity) AS BIGINT) AS units
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  JOIN employees e ON e.employee_id = h.seller_id
  GROUP BY e.employee_id, e.name)
SELECT employee_id, name, revenue, units,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS sales_rank
FROM s"""


def top_k_products_by_revenue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = _t(spark, base)
    return R.top_k_products_by_revenue(t.products, t.sale_items, k)


TOP_K_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS position,
       product_id, name, revenue
FROM ({PRODUCT_SALES_TOTALS_SQL}) t
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10"""


def product_units_ranking(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.product_units_ranking(t.products, t.sale_items)


PRODUCT_UNITS_RANKING_SQL = """
WITH u AS (
  SELECT p.product_id, CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units
  FROM products p LEFT JOIN sale_items i ON i.product_id = p.product_id
  GROUP BY p.product_id)
SELECT product_id, units, CAST(rank() OVER (ORDER BY units DESC) AS BIGINT) AS units_rank,
       CASE WHEN SUM(units) OVER () = 0 THEN NULL
            ELSE CAST(units AS DOUBLE) / CAST(SUM(units) OVER () AS DOUBLE) END AS share
FROM u"""


def unsold_products(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.unsold_products(t.products, t.sale_items)


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, name, category, stock FROM products p
WHERE NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.product_id = p.product_id)"""

_CATEGORY = ("CASE {k} WHEN 'fish' THEN 'fish' WHEN 'plant' THEN 'plant' "
             "WHEN 'accessory' THEN 'accessory' ELSE 'unknown' END").format(
    k=_LOOSE.format(c="p.category"))


def category_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.category_sales_totals(t.products, t.sale_items)


CATEGORY_SALES_TOTALS_SQL = f"""
SELECT {_CATEGORY} AS category, CAST(COUNT(DISTINCT p.product_id) AS BIGINT) AS n_products,
       CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM sale_items i JOIN products p ON p.product_id = i.product_id
GROUP BY 1"""


def stock_value_by_category(spark: SparkSession, base: str) -> DataFrame:
    return R.stock_value_by_category(_t(spark, base).products)


STOCK_VALUE_BY_CATEGORY_SQL = f"""
SELECT {_CATEGORY} AS category, CAST(COUNT(*) AS BIGINT) AS n_products,
       CAST(COALESCE(SUM(p.stock), 0) AS BIGINT) AS units_in_stock,
       CAST(COALESCE(SUM(p.price * p.stock), 0) AS DECIMAL(18,2)) AS stock_value
FROM products p GROUP BY 1"""


def price_deviation_by_product(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.price_deviation_by_product(t.products, t.sale_items)


PRICE_DEVIATION_BY_PRODUCT_SQL = """
SELECT p.product_id, p.price, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(*) FILTER (WHERE i.unit_price < p.price) AS BIGINT) AS n_below,
       CAST(COUNT(*) FILTER (WHERE i.unit_price > p.price) AS BIGINT) AS n_above,
       CAST(COALESCE(SUM(CASE WHEN i.unit_price < p.price
                              THEN (p.price - i.unit_price) * i.quantity END), 0)
            AS DECIMAL(18,2)) AS discount
FROM sale_items i JOIN products p ON p.product_id = i.product_id
WHERE p.price IS NOT NULL AND i.unit_price IS NOT NULL
GROUP BY p.product_id, p.price"""


# -- time series -----------------------------------------------------------------------------------

def monthly_sales_by_year(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.monthly_sales_by_year(t.sale_headers, t.sale_items)


MONTHLY_SALES_BY_YEAR_SQL = """
SELECT CAST(year(h.sale_date) AS INTEGER) AS year, CAST(month(h.sale_date) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT h.sale_id) AS BIGINT) AS n_sales, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
GROUP BY 1, 2"""


def seller_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.seller_monthly_totals(t.sale_headers, t.sale_items)


SELLER_MONTHLY_TOTALS_SQL = """
SELECT h.seller_id, CAST(year(h.sale_date) AS INTEGER) AS year,
       CAST(month(h.sale_date) AS INTEGER) AS month, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(18,2)) AS revenue
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
GROUP BY 1, 2, 3"""


# -- customers -----------------------------------------------------------------------------------

def customer_lifetime_spend(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.customer_lifetime_spend(t.customers, t.sale_headers, t.sale_items)


CUSTOMER_LIFETIME_SPEND_SQL = """
WITH b AS (
  SELECT h.customer_id, COUNT(DISTINCT h.sale_id) AS n_sales, SUM(i.quantity) AS units,
         SUM(i.quantity * i.unit_price) AS spend, MIN(h.sale_date) AS first_sale,
         MAX(h.sale_date) AS last_sale
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  GROUP BY h.customer_id)
SELECT c.customer_id, CAST(COALESCE(b.n_sales, 0) AS BIGINT) AS n_sales,
       CAST(COALESCE(b.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(b.spend, 0) AS DECIMAL(18,2)) AS spend, b.first_sale, b.last_sale
FROM customers c LEFT JOIN b ON b.customer_id = c.customer_id"""


def customer_rfm(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, base)
    return R.customer_rfm(t.sale_headers, t.sale_items, as_of)


CUSTOMER_RFM_SQL = f"""
WITH b AS (
  SELECT h.customer_id, CAST(DATE '{AS_OF}' - MAX(h.sale_date) AS INTEGER) AS recency_days,
         CAST(COUNT(DISTINCT h.sale_id) AS BIGINT) AS frequency,
         CAST(COALESCE(SUM(i.quantity * i.unit_price), 0) AS DECIMAL(18,2)) AS monetary
  FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.customer_id IS NOT NULL GROUP BY h.customer_id),
s AS (
  SELECT *, COUNT(*) OVER () AS n,
         COUNT(recency_days) OVER () AS nr,
         rank() OVER (ORDER BY frequency) - 1 AS f_below,
         rank() OVER (ORDER BY monetary) - 1 AS m_below,
         CASE WHEN recency_days IS NOT NULL
              THEN rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1 END AS r_above
  FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * r_above / nr) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * f_below / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * m_below / n) AS INTEGER) AS m_score
FROM s"""


def sales_without_lines(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.sales_without_lines(t.sale_headers, t.sale_items)


SALES_WITHOUT_LINES_SQL = """
SELECT sale_id, customer_id, seller_id, sale_date FROM sale_headers h
WHERE NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = h.sale_id)"""


def inactive_customers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.inactive_customers(t.customers, t.sale_headers, t.sale_items)


INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, name, sex, age FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM sale_headers h JOIN sale_items i ON i.sale_id = h.sale_id
                  WHERE h.customer_id = c.customer_id)"""


def customer_demographic_spend(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.customer_demographic_spend(t.customers, t.sale_headers, t.sale_items)


CUSTOMER_DEMOGRAPHIC_SPEND_SQL = f"""
SELECT CASE {_LOOSE.format(c='c.sex')} WHEN 'm' THEN 'M' WHEN 'f' THEN 'F' ELSE 'unknown' END AS sex,
       CASE WHEN c.age BETWEEN 18 AND 24 THEN '18-24' WHEN c.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN c.age BETWEEN 35 AND 44 THEN '35-44' WHEN c.age BETWEEN 45 AND 54 THEN '45-54'
            WHEN c.age BETWEEN 55 AND 64 THEN '55-64' WHEN c.age BETWEEN 65 AND 120 THEN '65+'
            ELSE 'unknown' END AS age_band,
       CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS n_customers,
       CAST(COALESCE(SUM(i.quantity * i.unit_price), 0) AS DECIMAL(18,2)) AS spend
FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
JOIN customers c ON c.customer_id = h.customer_id
GROUP BY 1, 2"""


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.basket_size_distribution(t.sale_headers, t.sale_items)


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(n_lines AS BIGINT) AS n_lines, CAST(COUNT(*) AS BIGINT) AS n_sales FROM (
  SELECT h.sale_id, COUNT(i.sale_id) AS n_lines
  FROM sale_headers h LEFT JOIN sale_items i ON i.sale_id = h.sale_id GROUP BY h.sale_id) x
GROUP BY 1"""


def age_birth_date_mismatch(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return R.age_birth_date_mismatch(_t(spark, base).customers, as_of)


AGE_BIRTH_DATE_MISMATCH_SQL = f"""
SELECT customer_id, age, birth_date, implied_age FROM (
  SELECT customer_id, age, birth_date,
         CAST(year(DATE '{AS_OF}') - year(birth_date)
              - CASE WHEN month(DATE '{AS_OF}') * 100 + day(DATE '{AS_OF}')
                          < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END
              AS INTEGER) AS implied_age
  FROM customers WHERE age IS NOT NULL AND birth_date IS NOT NULL) x
WHERE age <> implied_age"""


def duplicate_customer_names(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_customer_names(_t(spark, base).customers)


_NAME_KEY = ("lower(strip_accents(regexp_replace(regexp_replace({c}, '^" + _WS + "+|" + _WS
             + "+$', '', 'g'), '" + _WS + "+', ' ', 'g')))")

DUPLICATE_CUSTOMER_NAMES_SQL = f"""
SELECT {_NAME_KEY.format(c='name')} AS name_key, CAST(COUNT(*) AS BIGINT) AS n_customers,
       list_sort(list(customer_id)) AS customer_ids
FROM customers WHERE name IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2"""


def duplicate_product_names(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_product_names(_t(spark, base).products)


DUPLICATE_PRODUCT_NAMES_SQL = f"""
SELECT {_NAME_KEY.format(c='name')} AS name_key, CAST(COUNT(*) AS BIGINT) AS n_products,
       list_sort(list(product_id)) AS product_ids
FROM products WHERE name IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2"""


# -- stock and staff --------------------------------------------------------------------------------

def stock_shortfall(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.stock_shortfall(t.products, t.stock_requests)


STOCK_SHORTFALL_SQL = """
SELECT p.product_id, p.stock, CAST(r.requested AS BIGINT) AS requested,
       CAST(r.requested - COALESCE(p.stock, 0) AS BIGINT) AS shortfall
FROM products p JOIN (SELECT product_id, SUM(quantity) AS requested FROM stock_requests
                      WHERE quantity > 0 GROUP BY product_id) r ON r.product_id = p.product_id
WHERE r.requested > COALESCE(p.stock, 0)"""


def low_stock_products(spark: SparkSession, base: str, level: int = 5, as_of: str = AS_OF,
                       days: int = 90) -> DataFrame:
    t = _t(spark, base)
    return R.low_stock_products(t.products, t.sale_headers, t.sale_items, level, as_of, days)


LOW_STOCK_PRODUCTS_SQL = f"""
SELECT p.product_id, p.name, p.stock, CAST(COALESCE(SUM(x.quantity), 0) AS BIGINT) AS recent_units
FROM products p LEFT JOIN (
  SELECT i.product_id, i.quantity FROM sale_items i JOIN sale_headers h ON h.sale_id = i.sale_id
  WHERE h.sale_date > DATE '{AS_OF}' - INTERVAL 90 DAY AND h.sale_date <= DATE '{AS_OF}') x
  ON x.product_id = p.product_id
WHERE p.stock IS NOT NULL AND p.stock <= 5
GROUP BY p.product_id, p.name, p.stock"""


def payroll_by_role(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.payroll_by_role(t.employees, t.special_employees)


PAYROLL_BY_ROLE_SQL = f"""
SELECT CASE {_LOOSE.format(c='e.role')} WHEN 'seller' THEN 'seller' WHEN 'manager' THEN 'manager'
            WHEN 'ceo' THEN 'ceo' ELSE 'unknown' END AS role,
       CAST(COUNT(*) AS BIGINT) AS n_employees,
       CAST(COALESCE(SUM(e.salary), 0) AS DECIMAL(18,2)) AS total_salary,
       CAST(COALESCE(SUM(b.bonus), 0) AS DECIMAL(18,2)) AS total_bonus
FROM employees e LEFT JOIN (SELECT employee_id, SUM(bonus) AS bonus
                            FROM (SELECT DISTINCT * FROM special_employees) GROUP BY employee_id) b
  ON b.employee_id = e.employee_id
GROUP BY 1"""


# -- request logs ----------------------------------------------------------------------------------

def late_line_requests(spark: SparkSession, base: str, lag_seconds: int = 3600) -> DataFrame:
    return R.late_line_requests(_t(spark, base).line_requests, lag_seconds)


LATE_LINE_REQUESTS_SQL = """
SELECT request_id, sale_id, product_id, sent_at, received_at,
       CAST(floor(epoch_us(received_at - sent_at) / 1000000) AS BIGINT) AS delay_seconds
FROM line_requests
WHERE sent_at IS NOT NULL AND epoch_us(received_at - sent_at) > CAST(3600 AS BIGINT) * 1000000"""


def repeated_line_requests(spark: SparkSession, base: str) -> DataFrame:
    return R.repeated_line_requests(_t(spark, base).line_requests)


REPEATED_LINE_REQUESTS_SQL = """
SELECT a.request_id, MIN(b.request_id) AS first_request_id
FROM line_requests a JOIN line_requests b
  ON a.sale_id IS NOT DISTINCT FROM b.sale_id AND a.product_id IS NOT DISTINCT FROM b.product_id
 AND a.quantity IS NOT DISTINCT FROM b.quantity AND a.unit_price IS NOT DISTINCT FROM b.unit_price
 AND a.sent_at IS NOT DISTINCT FROM b.sent_at AND b.request_id < a.request_id
GROUP BY a.request_id"""


# -- returning customers ---------------------------------------------------------------------------

def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return R.customer_retention(t.sale_headers, t.sale_items)


CUSTOMER_RETENTION_SQL = """
WITH p AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS m FROM sale_headers
  WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND sale_id IN (SELECT sale_id FROM sale_items)),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM p GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_after, cohort_size,
       COUNT(*) AS n_buyers, COUNT(*) / cohort_size AS share
FROM p JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, m, cohort_size"""


# -- voucher draw ----------------------------------------------------------------------------------

def voucher_raffle(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    t = _t(spark, base)
    return R.voucher_raffle(t.customers, t.special_customers, seed)


VOUCHER_RAFFLE_SQL = """
SELECT w.customer_id, CAST(CASE WHEN m.customer_id IS NOT NULL THEN 200 ELSE 100 END AS INTEGER) AS voucher,
       'Customer ' || w.customer_id || ' won a R$' ||
       (CASE WHEN m.customer_id IS NOT NULL THEN 200 ELSE 100 END) || ' voucher' AS message
FROM (SELECT customer_id FROM customers ORDER BY md5('42:' || customer_id), customer_id LIMIT 1) w
LEFT JOIN (SELECT DISTINCT customer_id FROM special_customers WHERE customer_id IS NOT NULL) m
  ON m.customer_id = w.customer_id"""
