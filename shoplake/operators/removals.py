"""What leaves the shop's tables on request: cancelled sales, and the personal data of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import amount, money_sum
from shoplake.functions.parse import parse_int_text
from shoplake.functions.text import canonical_label
from shoplake.operators.lookup import SMALL_BATCH, key_ranges, rows_named_by
from shoplake.schema import CATALOGUE_ROLES, EMPLOYEE_ROLE


def decide_cancellations(requests: DataFrame, employees: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """``request_id, sale_id, reason`` of every request that names a sale, in ``request_id`` order.

    Reasons: ``not_allowed`` (only managers and the ceo may delete), ``unknown_sale`` and
    ``already_cancelled`` (by an earlier accepted request); NULL when the sale is cancelled.
    """
    asked = requests.where("sale_id IS NOT NULL").select("request_id", "employee_id", "sale_id")
    allowed = (employees.where(canonical_label("role", EMPLOYEE_ROLE).isin(*CATALOGUE_ROLES))
               .select("employee_id", F.lit(True).alias("_allowed")).distinct())
    known = rows_named_by(sale_headers.select("sale_id"), asked, ["sale_id"], key_ranges(asked, "sale_id")) \
        .distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("_allowed").isNull(), "not_allowed").when(F.col("_known").isNull(), "unknown_sale")
    checked = asked.join(allowed, "employee_id", "left").join(known, "sale_id", "left").withColumn("reason", reason)
    first = F.min(F.when(F.col("reason").isNull(), F.col("request_id"))).over(Window.partitionBy("sale_id"))
    again = F.col("reason").isNull() & (F.col("request_id") > first)
    return checked.select("request_id", "sale_id", F.when(again, "already_cancelled").otherwise(F.col("reason")).alias("reason"))


def lines_of_cancelled(decided: DataFrame, sale_items: DataFrame) -> DataFrame:
    """The stored lines of the sales that ``decided`` cancels, repeated ones too."""
    cancelled = decided.where("reason IS NULL")
    return rows_named_by(sale_items, cancelled, ["sale_id"], key_ranges(cancelled, "sale_id"))


def refunds(decided: DataFrame, removed: DataFrame) -> DataFrame:
    """``request_id, reason, n_lines, units, refund`` of each request; refused ones refund nothing."""
    sums = removed.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
                                          money_sum(amount()).alias("refund"), F.lit(True).alias("_any"))
    accepted = F.col("reason").isNull()
    zero = F.lit(0).cast("bigint")
    return decided.join(sums, "sale_id", "left").select(
        "request_id", "reason", *[F.coalesce(F.when(accepted, F.col(c)), zero).cast("bigint").alias(c) for c in ("n_lines", "units")],
        F.coalesce(F.when(accepted, F.col("refund")), F.lit(0)).cast("decimal(18,2)").alias("refund"))


def without_sales(table: DataFrame, decided: DataFrame) -> DataFrame:
    """``table`` without the rows of cancelled sales."""
    return table.join(_small(decided.where("reason IS NULL").select("sale_id")), "sale_id", "left_anti").select(*table.columns)


def stock_with_returns(products: DataFrame, removed: DataFrame) -> DataFrame:
    """The products with the quantities of removed lines put back; NULL stock stays NULL."""
    back = removed.groupBy("product_id").agg(F.sum("quantity").alias("_back"))
    stock = (F.col("stock") + F.coalesce("_back", F.lit(0))).cast("int")
    return products.join(back, "product_id", "left").withColumn("stock", stock).select(*products.columns)


def _small(keys: DataFrame) -> DataFrame:
    """Distinct keys, sent to every executor if there are few."""
    return F.broadcast(keys.distinct()) if keys.limit(SMALL_BATCH + 1).count() <= SMALL_BATCH else keys.distinct()


#: How each table with personal data names a customer, and whether its rows go or only lose the name.
PERSONAL = {"customers": ("n_customers", True), "special_customers": ("n_members", True), "sale_headers": ("n_sales", False),
            "sale_requests": ("n_sale_requests", False), "cashback_updates": ("n_updates", False)}


def named_customer(table: str) -> Column:
    """The customer that a row names; the requests typed at the till hold it as text."""
    return parse_int_text(F.col("customer_id"), "bigint", signed=False) if table == "sale_requests" else F.col("customer_id")


def erase(table: DataFrame, name: str, erased: DataFrame) -> DataFrame:
    """``table`` without the customers in ``erased`` (``customer_id``): their own rows go, sales and requests stay
    but no longer say whose they were."""
    gone = _small(erased.select(F.col("customer_id").alias("_gone")))
    if PERSONAL[name][1]:
        return table.join(gone, named_customer(name) == F.col("_gone"), "left_anti")
    kept = F.when(F.col("_gone").isNull(), F.col("customer_id")).alias("customer_id")
    return table.join(gone, named_customer(name) == F.col("_gone"), "left").select(
        *[kept if c == "customer_id" else c for c in table.columns])


def erasure_report(erased: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """For each customer in ``erased``, how many rows of each table name it."""
    found = erased.select("customer_id").distinct()
    for name, (column, _) in PERSONAL.items():
        named = tables[name].select(named_customer(name).alias("customer_id"))
        counts = named.join(_small(erased.select("customer_id")), "customer_id", "left_semi").groupBy("customer_id").agg(
            F.count(F.lit(1)).alias(column))
        found = found.join(counts, "customer_id", "left").withColumn(column, F.coalesce(column, F.lit(0)).cast("bigint"))
    return found
