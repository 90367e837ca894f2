"""Changes to the shop tables as pure functions: old table + request batch -> new rows.

Nothing is updated in place.  Each function returns the rows to append (or the new table) and
the rejected requests with the first failing reason, so accepted plus rejected always equals
the batch.  The ``request_id`` of a batch fixes its order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.parse import parse_date_text, parse_int_text, parse_price_text
from shoplake.functions.text import canonical_label, fold_key, fold_text, trim_ws
from shoplake.operators.ids import assign_ids, current_max
from shoplake.operators.lookup import key_ranges, rows_named_by
from shoplake.operators.spread import spread
from shoplake.operators.stock_flow import BLOCK_IDS, take_in_order
from shoplake.schema import CATALOGUE_ROLES, EMPLOYEE_ROLE, NAME_MAX_CHARS, PRODUCT_CATEGORY


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, NULL when all pass."""
    out = None
    for name, ok in checks:
        fail = ~F.coalesce(ok, F.lit(False))
        out = F.when(fail, F.lit(name)) if out is None else out.when(fail, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def register_products(products: DataFrame, requests: DataFrame,
                      employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalogue entries requested by a manager or the ceo.

    Returns ``(accepted, rejected)``.  Accepted rows carry the stored values and new consecutive
    product ids in ``request_id`` order; rejected rows carry the first failing reason among
    ``role, name, stock, price, category``.
    """
    role = canonical_label("role", EMPLOYEE_ROLE)
    staff = employees.select("employee_id", role.alias("_role"), F.lit(True).alias("_known"))
    r = requests.join(staff, "employee_id", "left")
    name = trim_ws("name")
    stock = parse_int_text(F.col("stock"), "int")
    price = parse_price_text(F.col("price"))
    category = F.when(F.col("category").isNull(), F.lit("fish")) \
        .otherwise(canonical_label("category", PRODUCT_CATEGORY))
    checked = r.select(
        "request_id", "employee_id", "name", "description", "stock", "price", "category",
        _first_reason([
            ("role", F.col("_known") & F.col("_role").isin(*CATALOGUE_ROLES)),
            ("name", (F.length(name) > 0) & (F.length(name) <= NAME_MAX_CHARS)),
            ("stock", stock.isNotNull()),
            ("price", price.isNotNull()),
            ("category", category.isNotNull()),
        ]).alias("reason"),
        name.alias("_name"), stock.alias("_stock"), price.alias("_price"),
        category.alias("_category"),
        F.when(F.col("description").isNotNull(), trim_ws("description")).alias("_description"))
    ok = checked.where(F.col("reason").isNull())
    accepted = assign_ids(ok, products, "product_id", "request_id").select(
        "request_id", "product_id", F.col("_name").alias("name"),
        F.col("_category").alias("category"), F.col("_price").alias("price"),
        F.col("_stock").alias("stock"), F.col("_description").alias("description"))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "request_id", "employee_id", "name", "description", "stock", "price", "category",
        "reason")
    return accepted, rejected


def register_sales(sale_headers: DataFrame, requests: DataFrame, customers: DataFrame,
                   employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sale headers typed at the till.  Any employee may sell.  A NULL customer is a walk-in and
    a NULL date stays NULL; other text must parse (reasons ``seller, customer, date``)."""
    sellers = employees.select(F.col("employee_id").alias("seller_id"), F.lit(True).alias("_s"))
    known = customers.select(F.col("customer_id").alias("_cid"), F.lit(True).alias("_c"))
    cust = parse_int_text(F.col("customer_id"), "bigint", signed=False)
    r = (requests.withColumn("_cust", cust)
         .join(sellers, "seller_id", "left")
         .join(known, F.col("_cust") == F.col("_cid"), "left"))
    date = parse_date_text(F.col("sale_date"))
    checked = r.select(
        "request_id", "seller_id", "customer_id", "sale_date",
        _first_reason([
            ("seller", F.col("seller_id").isNotNull() & F.col("_s")),
            ("customer", F.col("customer_id").isNull() | F.col("_c")),
            ("date", F.col("sale_date").isNull() | date.isNotNull()),
        ]).alias("reason"),
        F.col("_cust"), date.alias("_date"))
    ok = checked.where(F.col("reason").isNull())
    accepted = assign_ids(ok, sale_headers, "sale_id", "request_id").select(
        "request_id", "sale_id", F.col("_cust").alias("customer_id"), "seller_id",
        F.col("_date").alias("sale_date"))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "request_id", "seller_id", "customer_id", "sale_date", "reason")
    return accepted, rejected


def _looked_up(sale_items: DataFrame, requests: DataFrame, sale_headers: DataFrame,
               products: DataFrame) -> DataFrame:
    """Line requests with ``_sale``, ``_prod`` and ``_stored``: true when the sale, the product and
    a stored line of the pair exist, else NULL.  Of the stored tables only the rows that the batch
    names are moved."""
    ranges = key_ranges(requests, "sale_id", "product_id")

    def known(stored: DataFrame, keys: list[str], flag: str) -> DataFrame:
        named = rows_named_by(stored.select(*keys), requests, keys, ranges)
        return named.dropDuplicates(keys).withColumn(flag, F.lit(True))

    n = ranges[""][0]
    checked = (spread(requests, "sale_id", rows=n).join(known(sale_headers, ["sale_id"], "_sale"), "sale_id", "left")
               .join(known(products, ["product_id"], "_prod"), "product_id", "left"))
    return spread(checked, "sale_id", "product_id", rows=n).join(
        known(sale_items, ["sale_id", "product_id"], "_stored"), ["sale_id", "product_id"], "left")


def _refused(duplicate: Column) -> Column:
    return (F.when(F.col("_sale").isNull(), "unknown_sale").when(F.col("_prod").isNull(), "unknown_product")
            .when(duplicate, "duplicate_line"))


def classify_line_requests(sale_items: DataFrame, requests: DataFrame, sale_headers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Every line request with ``accepted`` and ``reason`` (``unknown_sale``,
    ``unknown_product``, ``duplicate_line``; NULL when accepted).  The first valid request for a
    (sale, product) pair wins unless the pair is already stored."""
    # validity depends only on the pair, so all requests of a pair share it
    pair = Window.partitionBy("sale_id", "product_id").orderBy("request_id")
    reason = _refused(F.col("_stored").isNotNull() | (F.row_number().over(pair) > 1))
    return _looked_up(sale_items, requests, sale_headers, products).select(
        "request_id", "sale_id", "product_id", "quantity", "unit_price",
        *[c for c in ("sent_at", "received_at") if c in requests.columns],
        reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def append_sale_items(sale_items: DataFrame, requests: DataFrame, sale_headers: DataFrame,
                      products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` line requests; accepted rows are the lines to append."""
    return split_line_requests(classify_line_requests(sale_items, requests, sale_headers, products))


def split_line_requests(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` of the result of :func:`classify_line_requests`."""
    accepted = classified.where("accepted").select("request_id", "sale_id", "product_id", "quantity",
                                                   "unit_price")
    rejected = classified.where(~F.col("accepted")).drop("accepted")
    return accepted, rejected


def adjust_salaries(employees: DataFrame, role: str, percent) -> DataFrame:
    """Every employee whose role equals ``role`` (ignoring edge white space, case and accents)
    gets ``salary + salary * percent / 100`` rounded half away from zero to cents.  A NULL
    percent is refused; a result outside DECIMAL(10,2) fails the job (ANSI overflow)."""
    if percent is None:
        raise ValueError("percent must not be NULL")
    pct = F.lit(str(Decimal(str(percent)))).cast("decimal(5,2)")
    match = fold_key("role") == F.lit(fold_text(role))
    raised = F.round(F.col("salary") + F.col("salary") * pct * F.lit("0.01").cast("decimal(3,2)"), 2)
    salary = F.when(match, raised.cast("decimal(10,2)")).otherwise(F.col("salary"))
    return employees.select("employee_id", "name", "age", "sex", "role", salary.alias("salary"),
                            "birth_date")


# ---------------------------------------------------------------------------------------------
# guarded stock decrements

def decrement_stock(products: DataFrame, stock_requests: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Apply stock decrements in ``request_id`` order per product; each subtracts only when the
    current stock covers it, otherwise it is skipped and later ones still run.

    Returns ``product_id, stock, n_applied, n_skipped`` for every product.

    Most products never reach a skip: when the stock covers the sum of a product's positive
    requests, every non-NULL request applies (the stock always covers what is still to come),
    so the result is a plain aggregate.  Products with NULL stock skip everything.  The requests of
    the others are followed in order, in blocks of ``block_ids`` request ids side by side.
    """
    req = stock_requests.where(F.col("product_id").isNotNull())
    summary = req.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).alias("_pos"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("_sum"),
        F.count("quantity").alias("_nn"),
        F.count(F.lit(1)).alias("_n"))
    p = products.select("product_id", "stock").join(summary, "product_id", "left")
    no_req = F.col("_n").isNull()
    easy_stock = F.col("stock").isNull() | (F.col("stock") >= F.col("_pos"))
    easy = p.where(no_req | easy_stock).select(
        "product_id",
        F.when(no_req | F.col("stock").isNull(), F.col("stock"))
        .otherwise((F.col("stock") - F.col("_sum")).cast("int")).alias("stock"),
        F.when(no_req | F.col("stock").isNull(), F.lit(0)).otherwise(F.col("_nn"))
        .cast("bigint").alias("n_applied"),
        F.when(no_req, F.lit(0)).when(F.col("stock").isNull(), F.col("_n"))
        .otherwise(F.col("_n") - F.col("_nn")).cast("bigint").alias("n_skipped"))
    hard = p.where(~no_req & ~easy_stock).select("product_id", "stock")
    open_requests = (req.join(hard.select("product_id"), "product_id", "left_semi")
                     .select("product_id", "request_id", "quantity", F.lit(None).cast("string").alias("reason")))
    followed = take_in_order(open_requests, hard, "request_id", block_ids=block_ids).groupBy("product_id").agg(
        F.max_by("stock_left", "request_id").cast("int").alias("stock"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_applied"), F.count("reason").alias("n_skipped"))
    return easy.unionByName(followed)


# ---------------------------------------------------------------------------------------------
# sales against stock


LINE_REQUEST = ("request_id", "sale_id", "product_id", "quantity", "unit_price")


def sell_from_stock(sale_items: DataFrame, requests: DataFrame, sale_headers: DataFrame,
                    products: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Every line request with ``reason``, ``stock_left`` and ``accepted``, taken in ``request_id`` order.

    A line is recorded only if its product's remaining stock covers it, and its quantity leaves the
    stock in the same step.  Reasons: ``unknown_sale``, ``unknown_product``, ``duplicate_line`` (a
    stored line or an earlier accepted request has the pair) and ``out_of_stock``; a line that was
    out of stock may succeed when requested again.  ``stock_left`` is the product's stock after the
    request, NULL for unknown products.
    """
    r = _looked_up(sale_items, requests, sale_headers, products).select(
        *LINE_REQUEST, _refused(F.col("_stored").isNotNull()).alias("reason"))
    return take_in_order(r, products, "request_id", pair="sale_id", block_ids=block_ids).withColumn(
        "accepted", F.col("reason").isNull())


def sell_new_sales(new_sales: DataFrame, till_lines: DataFrame, products: DataFrame,
                   block_ids: int = BLOCK_IDS) -> DataFrame:
    """Every line typed in with a new sale, with its ``sale_id``, ``reason``, ``stock_left`` and ``accepted``.

    Such lines name the sale by the ``request_id`` that it was requested with, since a sale gets its id
    only once it is accepted; ``new_sales`` (``request_id, sale_id``) holds the accepted ones.  Lines are
    taken in ``line_id`` order.  Reasons: ``refused_sale`` (its sale was not accepted; ``sale_id`` is then NULL),
    ``unknown_product``, ``duplicate_line`` (the sale has an accepted line of the product) and
    ``out_of_stock``.  ``stock_left`` is the product's stock after the line, NULL for unknown products.
    """
    known = products.select("product_id", F.lit(True).alias("_prod")).dropDuplicates(["product_id"])
    reason = F.when(F.col("sale_id").isNull(), "refused_sale").when(F.col("_prod").isNull(), "unknown_product")
    lines = (till_lines.join(new_sales.select("request_id", "sale_id"), "request_id", "left")
             .join(known, "product_id", "left")
             .select("line_id", "request_id", "sale_id", "product_id", "quantity", "unit_price", reason.alias("reason")))
    return take_in_order(lines, products, "line_id", pair="sale_id", block_ids=block_ids).withColumn(
        "accepted", F.col("reason").isNull())


def stock_after_sales(products: DataFrame, decided: DataFrame) -> DataFrame:
    """The products table with the quantities of accepted lines taken off."""
    sold = decided.where("accepted").groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    left = (F.col("stock") - F.coalesce("_sold", F.lit(0))).cast("int")
    return products.join(sold, "product_id", "left").withColumn("stock", left).select(*products.columns)
