"""Products bought together.

Pair counts prune by single-product support first: a pair can only reach ``min_sales`` when both
of its products do, so baskets are cut to frequent products before the self-join on
``sale_id``.  Frequent sets of any size use Spark's parallel FP-Growth, which partitions the
conditional trees by item and never materializes all subsets of a basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(sale_items: DataFrame) -> DataFrame:
    """``sale_id, product_id`` with repeated rows counted once."""
    return sale_items.select("sale_id", "product_id").distinct()


def product_pair_counts(sale_items: DataFrame, min_sales: int = 5) -> DataFrame:
    b = baskets(sale_items)
    frequent = (b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_sales).select("product_id"))
    kept = b.join(frequent, "product_id", "left_semi")
    a = kept.select("sale_id", F.col("product_id").alias("product_a"))
    c = kept.select("sale_id", F.col("product_id").alias("product_b"))
    return (a.join(c, "sale_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_sales"))
            .where(F.col("n_sales") >= min_sales))


def frequent_product_sets(sale_items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ``ceil(min_support * baskets)`` baskets."""
    from pyspark.ml.fpm import FPGrowth

    items = baskets(sale_items).groupBy("sale_id").agg(F.collect_list("product_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(items)
    return model.freqItemsets.select(F.sort_array("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("n_sales"))
