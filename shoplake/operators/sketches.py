"""Approximate reports with stated error bounds, on Spark's built-in sketches.

- distinct counts use HyperLogLog sketches, merged map-side, so a hot product costs one small
  sketch per task instead of a shuffle of its customers;
- quantiles use Greenwald-Khanna summaries (``percentile_approx``) with a relative rank error
  of 1/accuracy;
- heavy hitters are found with an exact, map-side-combined aggregate, whose error is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.money import amount
from shoplake.operators.spread import spread

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_buyers_per_product(sale_headers: DataFrame, sale_items: DataFrame, log_size: int = 14) -> DataFrame:
    """Buyers of each product from a sketch of at most ``2 ** log_size`` registers (14: error about 0.8 %).

    A sketch starts as a short list and grows with the buyers it has seen, so a large catalogue of
    products that few people buy takes little room."""
    return (spread(sale_items.select("sale_id", "product_id"), "sale_id")
            .join(sale_headers.select("sale_id", "customer_id"), "sale_id")
            .groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).cast("bigint").alias("est_buyers")))


def approx_distinct_customers_per_month(sale_headers: DataFrame, sale_items: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    buying = sale_headers.join(sale_items.select("sale_id"), "sale_id", "left_semi")
    return (buying.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("est_customers")))


def approx_line_amount_quantiles(sale_items: DataFrame, quantiles=QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """One row per requested quantile; no rows when no line has an amount."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    amounts = sale_items.select(amount().alias("amount")).where(F.col("amount").isNotNull())
    est = amounts.agg(F.percentile_approx("amount", qs, accuracy).alias("v"),
                      F.count(F.lit(1)).alias("n"))
    return (est.where(F.col("n") > 0)
            .select(F.posexplode("v").alias("i", "amount"))
            .select(F.element_at(qs, F.col("i") + 1).alias("quantile"),
                    F.col("amount").cast("decimal(21,2)").alias("amount")))


def approx_top_products_by_units(sale_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units, with their units (exact)."""
    total = sale_items.agg(F.sum("quantity")).first()[0] or 0
    per = sale_items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (per.where(F.col("units") >= F.lit(share) * F.lit(total))
            .select("product_id", F.col("units").cast("bigint").alias("est_units")))
