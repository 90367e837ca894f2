"""Approximate report jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import sketches as S
from shoplake.sources import ShopTables


def approx_distinct_buyers_per_product(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return S.approx_distinct_buyers_per_product(t.sale_headers, t.sale_items)


def approx_distinct_customers_per_month(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return S.approx_distinct_customers_per_month(t.sale_headers, t.sale_items)


def approx_line_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_line_amount_quantiles(ShopTables(spark, base).sale_items)


def approx_top_products_by_units(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_top_products_by_units(ShopTables(spark, base).sale_items)
