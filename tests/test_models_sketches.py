"""Models by their purpose (coverage, held-out quality) and sketches within their stated error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions.money import amount
from shoplake.operators import models, reports, sketches
from shoplake.schema import SCHEMAS
from shoplake.sources import ShopTables
from tests.conftest import data_dir


def test_segments_cover_every_buyer_once(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    feats = models.rfm_features(t.sale_headers, t.sale_items, "2026-06-30")
    assigned, centres = models.customer_segments(feats, k=4)
    assert assigned.count() == feats.count() == assigned.select("customer_id").distinct().count()
    assert {r["segment"] for r in assigned.select("segment").distinct().collect()} == {0, 1, 2, 3}
    means = [r["avg_monetary"] for r in centres.orderBy("segment").collect()]
    assert means == sorted(means)


def test_propensity_beats_chance_on_held_out_customers(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    scores, metrics = models.special_customer_propensity(t.customers, t.sale_headers, t.sale_items)
    m = metrics.first()
    assert m["holdout_auc"] > 0.6
    assert scores.count() == t.customers.count()
    bad = scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0


def test_sketches_within_stated_error(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    est = {r["product_id"]: r["est_buyers"] for r in
           sketches.approx_distinct_buyers_per_product(t.sale_headers, t.sale_items).collect()}
    exact = {r["product_id"]: r["n"] for r in
             t.sale_items.join(t.sale_headers, "sale_id").groupBy("product_id")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[p] - n) / n if n else float(est[p] != 0) for p, n in exact.items()]
    assert max(errs) <= 0.2 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    amounts = sorted(r["a"] for r in t.sale_items.select(amount().alias("a"))
                     .where("a IS NOT NULL").collect())
    n = len(amounts)
    for r in sketches.approx_line_amount_quantiles(t.sale_items).collect():
        ranks = [i for i, a in enumerate(amounts, 1) if a == r["amount"]]
        assert ranks and min(abs(k - r["quantile"] * n) for k in ranks) <= 0.001 * n + 1

    total = t.sale_items.agg(F.sum("quantity")).first()[0]
    units = {r["product_id"]: r["u"] for r in
             t.sale_items.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    heavy = {r["product_id"]: r["est_units"] for r in
             sketches.approx_top_products_by_units(t.sale_items).collect()}
    assert {p for p, u in units.items() if u is not None and u >= 0.01 * total} <= set(heavy)
    assert all(units[p] >= 0.009 * total for p in heavy)


def test_delays_ignore_clock_changes(spark):
    sent, received = dt.datetime(2026, 3, 29, 0, 30), dt.datetime(2026, 3, 29, 3, 30, 0, 500_000)
    rows = spark.createDataFrame([(1, 1, 1, 1, None, sent, received), (2, 1, 1, 1, None, None, received)],
                                 SCHEMAS["line_requests"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r["delay_seconds"] for r in reports.late_line_requests(rows).collect()] == [3 * 3600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
