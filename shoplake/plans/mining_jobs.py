"""Basket mining jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import mining
from shoplake.sources import ShopTables


def product_pair_counts(spark: SparkSession, base: str, min_sales: int = 5) -> DataFrame:
    return mining.product_pair_counts(ShopTables(spark, base).sale_items, min_sales)


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM sale_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS n_sales
FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5"""


def frequent_product_sets(spark: SparkSession, base: str, min_support: float = 0.001) -> DataFrame:
    return mining.frequent_product_sets(ShopTables(spark, base).sale_items, min_support)
