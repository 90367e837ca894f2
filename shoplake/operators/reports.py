"""Sales reports over the shop tables.

Every report follows the same plan shape, chosen for skewed data (one product sits on about a
tenth of all lines, one seller and one customer on a few percent):

- lines are aggregated by their own key first (per product, per sale, per (product, price)),
  with map-side partial aggregation, and only the aggregates are joined to dimension tables;
- joins from lines to headers go through ``sale_id``, which is never hot;
- a single winner is picked with ``orderBy(...).limit(1)``, which plans as a per-partition
  top-1 (``TakeOrderedAndProject``), never a full sort;
- ranks come from :mod:`shoplake.operators.ranking`, not from a single-partition window.

``amount`` is ``quantity * unit_price``; every ``sale_items`` row counts, repeats included; sums
skip NULLs and are NULL when every term is NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import amount, money_sum, to_balance
from shoplake.functions.text import canonical_label, fold_key
from shoplake.operators.ranking import count_ahead
from shoplake.operators.spread import spread
from shoplake.schema import CUSTOMER_SEX, EMPLOYEE_ROLE, PRODUCT_CATEGORY
from shoplake.session import reliable_checkpoint

# ---------------------------------------------------------------------------------------------
# building blocks


def product_line_totals(sale_items: DataFrame) -> DataFrame:
    """``product_id, units, revenue, n_lines`` per product_id that has lines."""
    return sale_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(amount()).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"))


def sale_line_totals(sale_items: DataFrame) -> DataFrame:
    """``sale_id, units, revenue, n_lines`` per sale that has lines."""
    return sale_items.groupBy("sale_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(amount()).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"))


def sales_with_totals(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Headers of sales with at least one line, with their line totals (unknown sales drop)."""
    return sale_line_totals(sale_items).join(sale_headers, "sale_id")


def _units_per_product(sale_items: DataFrame) -> DataFrame:
    return sale_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def best_product(sale_items: DataFrame) -> DataFrame:
    """One row ``product_id, units``: most units, NULL sums last, ties to the smaller id."""
    return (_units_per_product(sale_items)
            .orderBy(F.col("units").desc_nulls_last(), F.col("product_id").asc())
            .limit(1))


def worst_product(sale_items: DataFrame) -> DataFrame:
    """One row ``product_id, units``: fewest units among products with lines, a NULL sum first,
    ties to the smaller id."""
    return (_units_per_product(sale_items)
            .orderBy(F.col("units").asc_nulls_first(), F.col("product_id").asc())
            .limit(1))


# ---------------------------------------------------------------------------------------------
# listings


def list_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "name", "sex", "age", "birth_date")


def list_products(products: DataFrame) -> DataFrame:
    """Products with a display label of the price: ``R$ 1234.50``."""
    return products.select(
        "product_id", "description", "stock", "price",
        F.concat(F.lit("R$ "), F.col("price").cast("string")).alias("price_label"))


def lookup_employees(ids: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per distinct id: whether it names an employee, its name and upper-cased role."""
    emp = employees.select("employee_id", "name", F.upper("role").alias("role_label"),
                           F.lit(True).alias("_hit"))
    return (ids.select("employee_id").distinct()
            .join(emp, "employee_id", "left")
            .select("employee_id", F.coalesce("_hit", F.lit(False)).alias("found"),
                    "name", "role_label"))


# ---------------------------------------------------------------------------------------------
# the three sales views


def product_sales_totals(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Units and revenue per catalogue product with lines; equal names stay apart."""
    totals = product_line_totals(sale_items)
    return totals.join(products.select("product_id", "name"), "product_id").select(
        "product_id", "name", F.col("units").cast("bigint").alias("units"),
        to_balance(F.col("revenue")).alias("revenue"))


def special_customer_spend(customers: DataFrame, sale_headers: DataFrame, sale_items: DataFrame,
                           special_customers: DataFrame) -> DataFrame:
    """Total spend of each member who bought something."""
    members = special_customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    per_customer = (sales_with_totals(sale_headers.select("sale_id", "customer_id"), sale_items)
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("revenue").alias("total_spent")))
    return (per_customer.join(members, "customer_id", "left_semi")
            .join(customers.select("customer_id", "name"), "customer_id")
            .select("customer_id", "name", to_balance(F.col("total_spent")).alias("total_spent")))


def seller_sales_totals(employees: DataFrame, sale_headers: DataFrame,
                        sale_items: DataFrame) -> DataFrame:
    """Total sales value per employee who sold anything; no role filter."""
    per_seller = _per_seller(sale_headers, sale_items)
    return (per_seller.join(employees.select(F.col("employee_id").alias("seller_id"), "name"),
                            "seller_id")
            .select(F.col("seller_id").alias("employee_id"), "name",
                    to_balance(F.col("revenue")).alias("total_sales")))


def _per_seller(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    return (sales_with_totals(sale_headers.select("sale_id", "seller_id"), sale_items)
            .where(F.col("seller_id").isNotNull())
            .groupBy("seller_id").agg(F.sum("revenue").alias("revenue"),
                                      F.sum("units").alias("units")))


# ---------------------------------------------------------------------------------------------
# best and worst sellers (the statistics procedure and the client reports)


def top_product_by_units(sale_items: DataFrame) -> DataFrame:
    return best_product(sale_items).select("product_id", F.col("units").cast("bigint"))


def bottom_product_by_units(sale_items: DataFrame) -> DataFrame:
    return worst_product(sale_items).select("product_id", F.col("units").cast("bigint"))


def _monthly_for(picked: DataFrame, label: str, products: DataFrame, sale_headers: DataFrame,
                 sale_items: DataFrame) -> DataFrame:
    # ``picked`` holds exactly one row, so broadcasting it is bounded by construction
    lines = sale_items.join(F.broadcast(picked.select("product_id")), "product_id", "left_semi")
    per_sale = lines.groupBy("sale_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(amount()).alias("revenue"))
    return (per_sale.join(sale_headers.select("sale_id", "sale_date"), "sale_id")
            .join(products.select("product_id", "name"), "product_id")
            .groupBy("product_id", "name", F.month("sale_date").alias("month"))
            .agg(F.sum("units").cast("bigint").alias("units"),
                 money_sum(F.col("revenue")).alias("revenue"))
            .select(F.lit(label).alias("label"), "product_id", "name", "month", "units",
                    "revenue"))


def extreme_products_monthly(products: DataFrame, sale_headers: DataFrame,
                             sale_items: DataFrame) -> DataFrame:
    """Monthly units and revenue of the best and worst products; years merge into months 1-12
    and a NULL date forms month NULL."""
    best = _monthly_for(best_product(sale_items), "best", products, sale_headers, sale_items)
    worst = _monthly_for(worst_product(sale_items), "worst", products, sale_headers, sale_items)
    return best.unionByName(worst)


def top_seller_of_top_product(employees: DataFrame, sale_headers: DataFrame,
                              sale_items: DataFrame) -> DataFrame:
    """Whoever sold the most units of the overall best product."""
    best = best_product(sale_items).select("product_id")
    lines = sale_items.join(F.broadcast(best), "product_id", "left_semi")
    per_sale = lines.groupBy("sale_id").agg(F.sum("quantity").alias("units"))
    return (per_sale.join(sale_headers.select("sale_id", "seller_id"), "sale_id")
            .join(employees.select(F.col("employee_id").alias("seller_id"), "name"), "seller_id")
            .groupBy("seller_id", "name").agg(F.sum("units").cast("bigint").alias("units"))
            .orderBy(F.col("units").desc_nulls_last(), F.col("seller_id").asc())
            .limit(1)
            .select(F.col("seller_id").alias("employee_id"), "name", "units"))


def sales_statistics(products: DataFrame, employees: DataFrame, sale_headers: DataFrame,
                     sale_items: DataFrame) -> DataFrame:
    """The statistics procedure as one result: monthly rows of the best and worst products and
    one ``top_seller`` row.

    The lines are read twice: to find the two products, and for the lines of these two alone.  One
    aggregate of those lines gives the months and the sellers."""
    picked = _best_and_worst(product_line_totals(sale_items))
    # ``picked`` holds exactly two rows, so broadcasting it is bounded by construction
    per_sale = sale_items.join(F.broadcast(picked), "product_id").groupBy("sale_id", "result", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(amount()).alias("revenue"))
    dated = per_sale.join(sale_headers.select("sale_id", "seller_id", F.month("sale_date").alias("month")), "sale_id")
    return _statistics(dated, products, employees)


#: What kept totals of sales are told apart by; ``in_sale`` is false for lines whose sale is unknown.
SALES_TOTAL_KEYS = ("product_id", "seller_id", "year", "month", "in_sale")
#: Lines whose totals are added up together.
PIECE_LINES = 16_000
#: Spark's setting that tables are joined only where they are dealt out by all keys of the join.
ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def sales_totals(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Units, revenue and number of lines per product, seller and month, enough for every report on them.

    Lines are added up within pieces of some ``PIECE_LINES``: a key has one row for each piece that it occurs in.
    :func:`add_sales_totals` adds these up, with those of later lines."""
    rows = sale_items.count()
    piece = F.pmod(F.xxhash64("sale_id"), F.lit(1 + rows // PIECE_LINES)).alias("piece")
    heads = sale_headers.select(piece, "sale_id", "seller_id", F.year("sale_date").alias("year"),
                                F.month("sale_date").alias("month"), F.lit(True).alias("known"))
    lines = sale_items.select(piece, "sale_id", "product_id", "quantity", "unit_price")
    # dealt out by piece alone, they are not moved again to be added up, but Spark must accept that for the join
    dealt = ["piece"] if sale_items.sparkSession.conf.get(ALL_JOIN_KEYS) == "false" else ["piece", "sale_id"]
    # several pieces come to one task, not evenly, so there are twice as many tasks
    lines, heads = (spread(side, *dealt, rows=2 * rows) for side in (lines, heads))
    return (lines.join(heads, ["piece", "sale_id"], "left").withColumn("in_sale", F.coalesce("known", F.lit(False)))
            .groupBy("piece", *SALES_TOTAL_KEYS)
            .agg(F.sum("quantity").alias("units"), F.sum(amount()).cast("decimal(38,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines")).drop("piece"))


def add_sales_totals(totals: DataFrame) -> DataFrame:
    """One row per key of several :func:`sales_totals` put together."""
    return totals.groupBy(*SALES_TOTAL_KEYS).agg(
        F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("n_lines").alias("n_lines"))


def sales_statistics_of(totals: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    """:func:`sales_statistics` from kept :func:`sales_totals`, without reading a line.  A key may have several rows."""
    picked = _best_and_worst(totals.groupBy("product_id").agg(F.sum("units").alias("units")))
    # two rows, as above
    return _statistics(totals.where("in_sale").join(F.broadcast(picked), "product_id"), products, employees)


def _best_and_worst(per_product: DataFrame) -> DataFrame:
    """``result, product_id``: the products with the most and the fewest ``units``, as ``best`` and ``worst``."""
    # the bits of an id turned over sort the other way round, so equal units go to the smaller id
    ends = per_product.agg(
        F.max(F.struct("units", F.bitwise_not("product_id").alias("turned"))).alias("best"),
        F.min(F.struct("units", "product_id")).alias("worst"))
    return ends.select(F.explode(F.create_map(
        F.lit("best"), F.bitwise_not("best.turned"), F.lit("worst"), F.col("worst.product_id"))).alias("result", "product_id"))


def _statistics(dated: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    """Months of both products and the best one's top seller, from their dated units and revenue."""
    totals = (dated.groupingSets([["result", "product_id", "month"], ["result", "seller_id"]],
                                 "result", "product_id", "month", "seller_id")
              .agg(F.sum("units").cast("bigint").alias("units"), money_sum(F.col("revenue")).alias("revenue"),
                   F.grouping("product_id").alias("of_seller")))
    of_seller = F.col("of_seller") == 1
    rows = totals.where(~of_seller | (F.col("result") == "best")).select(
        F.when(of_seller, "top_seller").otherwise(F.col("result")).alias("result"), "of_seller", "month", "units",
        F.when(~of_seller, F.col("revenue")).alias("revenue"), F.when(of_seller, F.col("seller_id")).otherwise(F.col("product_id")).alias("id"))
    names = (products.select(F.col("product_id").alias("id"), "name", F.lit(0).cast("tinyint").alias("of_seller"))
             .unionByName(employees.select(F.col("employee_id").alias("id"), "name", F.lit(1).cast("tinyint").alias("of_seller"))))
    first = F.max(F.struct("units", F.bitwise_not("id").alias("turned"), "name", "revenue")).alias("first")
    return (rows.join(names, ["id", "of_seller"]).groupBy("result", "month").agg(first)
            .select("result", F.bitwise_not("first.turned").alias("id"), "first.name", "month", "first.units", "first.revenue"))


def _distinct_sales_per_product(sale_items: DataFrame) -> DataFrame:
    # dedupe (product, sale) pairs first; the count per product is then map-side combined
    return (sale_items.select("product_id", "sale_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("sale_count")))


def top_product_by_sale_count(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    counts = _distinct_sales_per_product(sale_items)
    return (counts.join(products.select("product_id", "description"), "product_id")
            .orderBy(F.col("sale_count").desc(), F.col("product_id").asc())
            .limit(1)
            .select("product_id", "description", "sale_count"))


def bottom_product_by_sale_count(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Fewest distinct sales; never-sold products take part at zero."""
    counts = _distinct_sales_per_product(sale_items)
    return (products.select("product_id", "description")
            .join(counts, "product_id", "left")
            .select("product_id", "description",
                    F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"))
            .orderBy(F.col("sale_count").asc(), F.col("product_id").asc())
            .limit(1))


def _lines_per_description(products: DataFrame, sale_items: DataFrame, key) -> DataFrame:
    per_product = sale_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_product.join(products.select("product_id", key.alias("_key")), "product_id")
            .groupBy("_key").agg(F.sum("n").cast("bigint").alias("sale_count")))


def top_description_by_sale_count(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """The description on the most line rows, equal descriptions pooled exactly; ties to the
    smallest description by code point, NULL last."""
    return (_lines_per_description(products, sale_items, F.col("description"))
            .orderBy(F.col("sale_count").desc(), F.col("_key").asc_nulls_last())
            .limit(1)
            .select(F.col("_key").alias("description"), "sale_count"))


def top_description_loose(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """As :func:`top_description_by_sale_count`, comparing descriptions without edge white
    space, accents or case."""
    return (_lines_per_description(products, sale_items, fold_key("description"))
            .orderBy(F.col("sale_count").desc(), F.col("_key").asc_nulls_last())
            .limit(1)
            .select(F.col("_key").alias("description_key"), "sale_count"))


# ---------------------------------------------------------------------------------------------
# rankings and catalogue reports


def seller_leaderboard(employees: DataFrame, sale_headers: DataFrame,
                       sale_items: DataFrame) -> DataFrame:
    """Every employee who sold, ranked by revenue (1 + sellers with strictly more; NULL last)."""
    per_seller = (_per_seller(sale_headers, sale_items)
                  .join(employees.select(F.col("employee_id").alias("seller_id"), "name"),
                        "seller_id")
                  .select(F.col("seller_id").alias("employee_id"), "name",
                          to_balance(F.col("revenue")).alias("revenue"),
                          F.col("units").cast("bigint").alias("units")))
    ranked = count_ahead(per_seller, "revenue", descending=True, nulls_last=True)
    return ranked.select("employee_id", "name", "revenue", "units",
                         (F.col("_ahead") + 1).cast("bigint").alias("sales_rank"))


def top_k_products_by_revenue(products: DataFrame, sale_items: DataFrame, k: int = 10) -> DataFrame:
    """The k catalogue products with the largest revenue, positions 1..k."""
    totals = product_sales_totals(products, sale_items)
    top = (totals.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
           .limit(k))
    # at most k rows remain, so numbering them in one partition is bounded
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    return (top.withColumn("position", F.row_number().over(order).cast("int"))
            .select("position", "product_id", "name", "revenue"))


def product_units_ranking(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Every catalogue product ranked by units (unsold at zero) with its share of all units."""
    units = (products.select("product_id")
             .join(_units_per_product(sale_items), "product_id", "left")
             .select("product_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))
    ranked = count_ahead(units, "units", descending=True, with_sum=True)
    return ranked.select(
        "product_id", "units", (F.col("_ahead") + 1).cast("bigint").alias("units_rank"),
        F.when(F.col("_sum") != 0, F.col("units").cast("double") / F.col("_sum").cast("double"))
        .alias("share"))


def unsold_products(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    # each task first drops its repeated ids, so a product on many lines stays small
    return (products.join(sale_items.select("product_id").distinct(), "product_id", "left_anti")
            .select("product_id", "name", "category", "stock"))


def category_sales_totals(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Units, revenue and products sold per canonical category (``unknown`` otherwise)."""
    cat = F.coalesce(canonical_label("category", PRODUCT_CATEGORY), F.lit("unknown"))
    return (product_line_totals(sale_items)
            .join(products.select("product_id", cat.alias("category")), "product_id")
            .groupBy("category").agg(
                F.count(F.lit(1)).alias("n_products"),
                F.sum("units").cast("bigint").alias("units"),
                money_sum(F.col("revenue")).alias("revenue")))


def stock_value_by_category(products: DataFrame) -> DataFrame:
    cat = F.coalesce(canonical_label("category", PRODUCT_CATEGORY), F.lit("unknown"))
    return (products.groupBy(cat.alias("category")).agg(
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("units_in_stock"),
        F.coalesce(money_sum(F.col("price") * F.col("stock")),
                   F.lit(0).cast("decimal(18,2)")).alias("stock_value")))


def price_deviation_by_product(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Lines sold below or above the catalogue price, and the discount given.

    Lines are first folded per (product, unit price), which is exact because every comparison
    depends only on that pair, and which shrinks a hot product to its few distinct prices before
    the join to the catalogue.
    """
    per_price = (sale_items.where(F.col("unit_price").isNotNull())
                 .groupBy("product_id", "unit_price")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")))
    cat = products.where(F.col("price").isNotNull()).select("product_id", "price")
    j = per_price.join(cat, "product_id")
    below = F.col("unit_price") < F.col("price")
    return j.groupBy("product_id", "price").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(below, F.col("n"))), F.lit(0)).cast("bigint").alias("n_below"),
        F.coalesce(F.sum(F.when(F.col("unit_price") > F.col("price"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("n_above"),
        F.coalesce(money_sum(F.when(below, (F.col("price") - F.col("unit_price")) * F.col("q"))),
                   F.lit(0).cast("decimal(18,2)")).alias("discount"))


# ---------------------------------------------------------------------------------------------
# time series


def monthly_sales_by_year(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    s = sales_with_totals(sale_headers.select("sale_id", "sale_date"), sale_items)
    return s.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum(F.col("revenue")).alias("revenue"))


def seller_monthly_totals(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    s = sales_with_totals(sale_headers.select("sale_id", "seller_id", "sale_date"), sale_items)
    return s.groupBy("seller_id", F.year("sale_date").alias("year"),
                     F.month("sale_date").alias("month")).agg(
        F.sum("units").cast("bigint").alias("units"),
        money_sum(F.col("revenue")).alias("revenue"))


# ---------------------------------------------------------------------------------------------
# customers


def _per_customer(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    s = sales_with_totals(sale_headers.select("sale_id", "customer_id", "sale_date"), sale_items)
    return (s.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("n_sales"),
                F.sum("units").alias("units"),
                F.sum("revenue").alias("spend"),
                F.min("sale_date").alias("first_sale"),
                F.max("sale_date").alias("last_sale")))


def customer_lifetime_spend(customers: DataFrame, sale_headers: DataFrame,
                            sale_items: DataFrame) -> DataFrame:
    per = _per_customer(sale_headers, sale_items)
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce(to_balance(F.col("spend")),
                               F.lit(0).cast("decimal(18,2)")).alias("spend"),
                    "first_sale", "last_sale"))


def customer_rfm(sale_headers: DataFrame, sale_items: DataFrame,
                 as_of: str | _dt.date = "2026-06-30") -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by rank among buyers."""
    per = _per_customer(sale_headers, sale_items)
    # the buyer table feeds three rankings; a reliable checkpoint computes it once
    base = reliable_checkpoint(per.select(
        "customer_id",
        F.datediff(F.lit(str(as_of)).cast("date"), F.col("last_sale")).alias("recency_days"),
        F.col("n_sales").cast("bigint").alias("frequency"),
        F.coalesce(to_balance(F.col("spend")), F.lit(0).cast("decimal(18,2)")).alias("monetary")))

    def score(df: DataFrame, col: str, out: str, descending: bool, skip_nulls: bool) -> DataFrame:
        r = count_ahead(df, col, descending=descending, skip_nulls=skip_nulls)
        return r.withColumn(out, (F.floor(F.lit(5) * F.col("_ahead") / F.col("_total")) + 1)
                            .cast("int")).drop("_ahead", "_total")

    out = score(base, "frequency", "f_score", descending=False, skip_nulls=False)
    out = score(out, "monetary", "m_score", descending=False, skip_nulls=False)
    out = score(out, "recency_days", "r_score", descending=True, skip_nulls=True)
    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


def sales_without_lines(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    return (sale_headers.join(sale_items.select("sale_id"), "sale_id", "left_anti")
            .select("sale_id", "customer_id", "seller_id", "sale_date"))


def inactive_customers(customers: DataFrame, sale_headers: DataFrame,
                       sale_items: DataFrame) -> DataFrame:
    buyers = (sale_headers.select("sale_id", "customer_id")
              .where(F.col("customer_id").isNotNull())
              .join(sale_items.select("sale_id"), "sale_id", "left_semi")
              # deduplicated map-side, so a customer with many sales is one row
              .select("customer_id").distinct())
    return (customers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", "name", "sex", "age"))


def age_band(age) -> F.Column:
    return (F.when((age >= 18) & (age <= 24), "18-24")
            .when((age >= 25) & (age <= 34), "25-34")
            .when((age >= 35) & (age <= 44), "35-44")
            .when((age >= 45) & (age <= 54), "45-54")
            .when((age >= 55) & (age <= 64), "55-64")
            .when((age >= 65) & (age <= 120), "65+")
            .otherwise("unknown"))


def customer_demographic_spend(customers: DataFrame, sale_headers: DataFrame,
                               sale_items: DataFrame) -> DataFrame:
    per = _per_customer(sale_headers, sale_items).select("customer_id", "spend")
    demo = customers.select(
        "customer_id",
        F.coalesce(canonical_label("sex", CUSTOMER_SEX), F.lit("unknown")).alias("sex"),
        age_band(F.col("age")).alias("age_band"))
    return (per.join(demo, "customer_id")
            .groupBy("sex", "age_band").agg(
                F.count(F.lit(1)).alias("n_customers"),
                F.coalesce(money_sum(F.col("spend")),
                           F.lit(0).cast("decimal(18,2)")).alias("spend")))


def basket_size_distribution(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    per = sale_items.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n"))
    return (sale_headers.select("sale_id").join(per, "sale_id", "left")
            .groupBy(F.coalesce("n", F.lit(0)).cast("bigint").alias("n_lines"))
            .agg(F.count(F.lit(1)).alias("n_sales")))


def age_birth_date_mismatch(customers: DataFrame,
                            as_of: str | _dt.date = "2026-06-30") -> DataFrame:
    d = F.lit(str(as_of)).cast("date")
    bd = F.col("birth_date")
    before_birthday = (F.month(d) < F.month(bd)) | (
        (F.month(d) == F.month(bd)) & (F.dayofmonth(d) < F.dayofmonth(bd)))
    implied = (F.year(d) - F.year(bd) - F.when(before_birthday, 1).otherwise(0)).cast("int")
    return (customers.where(F.col("age").isNotNull() & bd.isNotNull())
            .select("customer_id", "age", "birth_date", implied.alias("implied_age"))
            .where(F.col("age") != F.col("implied_age")))


def duplicate_names(df: DataFrame, id_col: str, count_col: str, ids_col: str) -> DataFrame:
    """Names held by two or more rows, compared loosely (trimmed, inner white space collapsed,
    accents removed, lower case)."""
    named = (df.where(F.col("name").isNotNull())
             .select(fold_key("name", collapse=True).alias("name_key"), id_col))
    # only ids of repeated names are gathered
    repeated = named.groupBy("name_key").count().where("count > 1").select("name_key")
    return (named.join(repeated, "name_key", "left_semi")
            .groupBy("name_key").agg(F.count(F.lit(1)).alias(count_col),
                                     F.sort_array(F.collect_list(id_col)).alias(ids_col)))


def duplicate_customer_names(customers: DataFrame) -> DataFrame:
    return duplicate_names(customers, "customer_id", "n_customers", "customer_ids")


def duplicate_product_names(products: DataFrame) -> DataFrame:
    return duplicate_names(products, "product_id", "n_products", "product_ids")


# ---------------------------------------------------------------------------------------------
# stock and staff


def stock_shortfall(products: DataFrame, stock_requests: DataFrame) -> DataFrame:
    req = (stock_requests.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
           .groupBy("product_id").agg(F.sum("quantity").alias("requested")))
    stock0 = F.coalesce(F.col("stock"), F.lit(0))
    return (products.select("product_id", "stock").join(req, "product_id")
            .where(F.col("requested") > stock0)
            .select("product_id", "stock", F.col("requested").cast("bigint"),
                    (F.col("requested") - stock0).cast("bigint").alias("shortfall")))


def low_stock_products(products: DataFrame, sale_headers: DataFrame, sale_items: DataFrame,
                       level: int = 5, as_of: str | _dt.date = "2026-06-30",
                       days: int = 90) -> DataFrame:
    end = F.lit(str(as_of)).cast("date")
    start = F.date_sub(end, days - 1)
    recent_sales = sale_headers.where(F.col("sale_date").between(start, end)).select("sale_id")
    low = products.where(F.col("stock").isNotNull() & (F.col("stock") <= level))
    recent = (sale_items.join(low.select("product_id"), "product_id", "left_semi")
              .join(recent_sales, "sale_id", "left_semi")
              .groupBy("product_id").agg(F.sum("quantity").alias("recent_units")))
    return (low.select("product_id", "name", "stock").join(recent, "product_id", "left")
            .select("product_id", "name", "stock",
                    F.coalesce("recent_units", F.lit(0)).cast("bigint").alias("recent_units")))


def payroll_by_role(employees: DataFrame, special_employees: DataFrame) -> DataFrame:
    role = F.coalesce(canonical_label("role", EMPLOYEE_ROLE), F.lit("unknown"))
    # rows of special_employees that share an employee_id are copies of one grant
    bonus = (special_employees.dropDuplicates()
             .groupBy("employee_id").agg(F.sum("bonus").alias("bonus")))
    return (employees.select("employee_id", role.alias("role"), "salary")
            .join(bonus, "employee_id", "left")
            .groupBy("role").agg(
                F.count(F.lit(1)).alias("n_employees"),
                F.coalesce(money_sum(F.col("salary")),
                           F.lit(0).cast("decimal(18,2)")).alias("total_salary"),
                F.coalesce(money_sum(F.col("bonus")),
                           F.lit(0).cast("decimal(18,2)")).alias("total_bonus")))


# ---------------------------------------------------------------------------------------------
# request logs


def late_line_requests(line_requests: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Requests that arrived more than ``lag_seconds`` after the till sent them.

    The stored times carry no zone, so they are subtracted as they are: a session's zone and its
    clock changes have no say in the delay."""
    gap = F.col("received_at") - F.col("sent_at")
    part = {unit: F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    delay = ((part["DAY"].cast("bigint") * 24 + part["HOUR"]) * 60 + part["MINUTE"]) * 60 + part["SECOND"]
    return (line_requests.where(delay > int(lag_seconds))
            .select("request_id", "sale_id", "product_id", F.col("sent_at").cast("timestamp").alias("sent_at"),
                    F.col("received_at").cast("timestamp").alias("received_at"),
                    F.floor(delay).cast("bigint").alias("delay_seconds")))


PAYLOAD = ("sale_id", "product_id", "quantity", "unit_price", "sent_at")


def repeated_line_requests(line_requests: DataFrame) -> DataFrame:
    """Requests repeating an earlier request's payload (NULL equals NULL), with the first id.

    Grouping treats NULLs as equal, so the first id per payload is one map-side-combined
    aggregate, joined back with null-safe equality."""
    first = line_requests.groupBy(*PAYLOAD).agg(F.min("request_id").alias("first_request_id"))
    lr = line_requests.alias("r")
    f = first.alias("f")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in PAYLOAD]
    return (lr.join(f, cond)
            .where(F.col("r.request_id") > F.col("f.first_request_id"))
            .select(F.col("r.request_id").alias("request_id"), "first_request_id"))


# ---------------------------------------------------------------------------------------------
# returning customers


def customer_retention(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    """For the customers who first bought in a month, how many bought again in each later month.

    A purchase is a dated sale of a known customer with at least one line.  Returns ``cohort_month`` (its
    first day), ``months_after``, ``cohort_size``, ``n_buyers`` and ``share``; months without purchases
    have no row.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    bought = (sale_headers.where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
              .join(sale_items.select("sale_id").distinct(), "sale_id", "left_semi")
              .groupBy("customer_id").agg(F.collect_set(month).alias("months")))  # one entry for each month
    counts = (bought.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("n_buyers")))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("n_buyers"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_after"), "cohort_size", "n_buyers",
        (F.col("n_buyers") / F.col("cohort_size")).alias("share"))


# ---------------------------------------------------------------------------------------------
# voucher draw


def voucher_raffle(customers: DataFrame, special_customers: DataFrame, seed: int) -> DataFrame:
    """Draw one customer reproducibly: the smallest MD5 of ``'<seed>:<customer_id>'`` wins (ties
    to the smaller id).  Members of ``special_customers`` win 200, others 100.  The order is a
    per-partition top-1, so the draw is the same under any partitioning."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("customer_id").cast("string")))
    winner = (customers.select("customer_id", digest.alias("_d"))
              .orderBy(F.col("_d").asc(), F.col("customer_id").asc()).limit(1))
    members = (special_customers.where(F.col("customer_id").isNotNull())
               .select("customer_id").distinct().withColumn("_m", F.lit(True)))
    voucher = F.when(F.col("_m"), F.lit(200)).otherwise(F.lit(100)).cast("int")
    return (winner.join(members, "customer_id", "left")
            .select("customer_id", voucher.alias("voucher"))
            .withColumn("message", F.concat(F.lit("Customer "), F.col("customer_id").cast("string"),
                                            F.lit(" won a R$"), F.col("voucher").cast("string"),
                                            F.lit(" voucher"))))
