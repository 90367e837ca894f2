"""Operators against brute-force models on small generated rows."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.functions.parse import parse_date_text, parse_int_text, parse_price_text
from shoplake.functions.text import fold_key
from shoplake.operators import mining
from shoplake.operators import mutations as M
from shoplake.operators import rewards as W
from shoplake.operators.ids import assign_ids
from shoplake.operators.stock_flow import take_in_order


@pytest.mark.parametrize("block_ids", [1 << 20, 40])
def test_decrement_stock_equals_sequential_model(spark, block_ids):
    """Product 1 has most of the requests; small blocks decide it and others in parallel."""
    rnd = random.Random(5)
    products = [(p, None if p == 7 else rnd.choice([0, 3, 10, 40, 1000])) for p in range(1, 12)]
    products[0] = (1, 300)
    reqs = []
    for rid in range(1, 600):
        p = 1 if rnd.random() < 0.4 else rnd.choice([None, 99] + list(range(1, 12)))
        q = rnd.choice([None, 0, -2, 1, 2, 3, 5, 8, 20])
        reqs.append((rid, p, q))
    pdf = spark.createDataFrame([(p, f"p{p}", "fish", D("1.00"), s, None) for p, s in products],
                                "product_id long, name string, category string, "
                                "price decimal(10,2), stock int, description string")
    rdf = spark.createDataFrame(reqs, "request_id long, product_id long, quantity int") \
        .repartition(5)
    got = {r["product_id"]: (r["stock"], r["n_applied"], r["n_skipped"])
           for r in M.decrement_stock(pdf, rdf, block_ids).collect()}
    want = {}
    for p, s in products:
        stock, a, k = s, 0, 0
        for _, rp, q in sorted(reqs):
            if rp != p:
                continue
            if q is None or stock is None or stock < q:
                k += 1
            else:
                stock, a = stock - q, a + 1
        want[p] = (stock, a, k)
    assert got == want


def _taken_one_by_one(stocks: dict, requests: list[tuple]) -> dict:
    """``reason, stock_left`` of each request by a plain loop over ``number, product, sale, quantity, reason``."""
    stock, sold, out = dict(stocks), set(), {}
    for number, product, sale, quantity, reason in sorted(requests):
        have = stock.get(product)
        if product in stock and reason is None:
            if (sale, product) in sold:
                reason = "duplicate_line"
            elif have is None or quantity is None or have < quantity:
                reason = "out_of_stock"
            else:
                stock[product] = have - quantity
                sold.add((sale, product))
        out[number] = (reason, stock.get(product))
    return out


@pytest.mark.parametrize("block_ids", [1 << 20, 100, 7])
def test_blocks_of_requests_equal_a_plain_loop(spark, block_ids):
    """Product 1 has most requests, with retries many blocks later; 2 is refilled by returns; 3 never runs out."""
    rnd = random.Random(block_ids)
    stocks = {1: 700, 2: 5, 3: 10**6, 4: None, 5: -3}
    n = 600 if block_ids > 7 else 90
    requests = []
    for number in range(n):
        product = rnd.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 99])
        quantity = rnd.choice([None, 0, 1, 2, 3, 5, 8] + ([-60, 9] if product == 2 else [20]))
        requests.append((number * 3, product, rnd.randrange(n // 2), quantity, rnd.choice([None] * 9 + ["refused"])))
    df = spark.createDataFrame(requests, "number long, product_id long, sale long, quantity int, reason string")
    products = spark.createDataFrame(list(stocks.items()), "product_id long, stock int")
    got = take_in_order(df.repartition(4), products, "number", pair="sale", block_ids=block_ids)
    assert got.columns == [*df.columns, "stock_left"]
    assert {r["number"]: (r["reason"], r["stock_left"]) for r in got.collect()} == _taken_one_by_one(stocks, requests)


def test_a_busy_product_is_spread_over_tasks(spark):
    requests = spark.range(20_000).select("id", F.lit(1).cast("long").alias("product_id"), F.lit(1).alias("quantity"),
                                          F.lit(None).cast("string").alias("reason"))
    products = spark.createDataFrame([(1, 5000)], "product_id long, stock int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # tiny partitions would be merged
    try:
        taken = take_in_order(requests, products, "id", block_ids=1000)
        assert taken.where("reason IS NULL").count() == 5000
        sizes = [r["count"] for r in taken.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 3 and max(sizes) < 10_000


def test_running_totals_equal_prefix_sums_across_buckets(spark):
    rnd = random.Random(3)
    steps = [(rnd.choice([1, 1, 1, 2, 3]), sid, pid,
              None if rnd.random() < 0.1 else D(rnd.randint(-500, 5000)) / 100)
             for sid in range(1, 300) for pid in range(rnd.randint(1, 3))]
    df = spark.createDataFrame(steps, "party_id long, sale_id long, product_id long, "
                                      "step_amount decimal(21,2)")
    got = {(r["party_id"], r["sale_id"], r["product_id"]): r["running"]
           for r in W.running_totals(df, width=17).collect()}
    want, acc = {}, {}
    for party, sid, pid, amt in sorted(steps, key=lambda s: (s[1], s[2])):
        acc[party] = acc.get(party, D(0)) + (amt or D(0))
        want[(party, sid, pid)] = acc[party]
    assert got == want


def test_assign_ids_are_consecutive_above_max(spark):
    existing = spark.createDataFrame([(5,), (17,)], "product_id long")
    batch = spark.createDataFrame([(r,) for r in (40, 3, 12, 99)], "request_id long")
    got = {r["request_id"]: r["product_id"] for r in
           assign_ids(batch, existing, "product_id", "request_id").collect()}
    assert got == {3: 18, 12: 19, 40: 20, 99: 21}
    empty = existing.where(F.lit(False))
    got = {r["request_id"]: r["product_id"] for r in
           assign_ids(batch, empty, "product_id", "request_id").collect()}
    assert got == {3: 1, 12: 2, 40: 3, 99: 4}


def test_text_parsing(spark):
    # made-up till input, including malformed values
    cases = [(" 7 ", 7, D("7.00")), ("1.5", None, D("1.50")), ("-3", -3, D("-3.00")), ("+5", 5, D("5.00")),
             ("007", 7, D("7.00")), ("ten", None, None), ("", None, None), ("12,90", None, None),
             ("100000000.00", None, None), ("99999999.994", None, D("99999999.99")),
             ("1.999", None, D("2.00")), ("0.005", None, D("0.01")), ("-0.005", None, D("-0.01")),
             (".5", None, D("0.50")), ("5.", None, D("5.00")),
             ("1e3", None, None), ("R$ 5,00", None, None), ("１２", None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    out = df.select("s", parse_int_text(F.col("s"), "int").alias("i"),
                    parse_price_text(F.col("s")).alias("p")).collect()
    got = {r["s"]: (r["i"], r["p"]) for r in out}
    for s, i, p in cases:
        assert got[s] == (i, p), s
    dates = spark.createDataFrame([("2024-02-30",), ("2024",), (" 2026-6-3 ",), ("2026-13-01",),
                                   ("03/06/2026",), ("2024-02-29",)], "s string")
    got = {r["s"]: r["d"] for r in dates.select("s", parse_date_text(F.col("s")).alias("d")).collect()}
    assert got["2024-02-30"] is None and got["2024"] is None and got["2026-13-01"] is None
    assert got["03/06/2026"] is None
    assert str(got[" 2026-6-3 "]) == "2026-06-03" and str(got["2024-02-29"]) == "2024-02-29"


def test_fold_key(spark):
    # made-up values: decomposed accents, tabs, no-break spaces
    vals = ["  Peixe\t", "PEIXE", "Acessório", "Acessório", " plant", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r["k"] for r in df.select(fold_key("s").alias("k")).collect()]
    assert got == ["peixe", "peixe", "acessorio", "acessorio", "plant", None]


def test_frequent_product_sets_equal_enumeration(spark):
    rnd = random.Random(2)
    lines = []
    for sid in range(1, 120):
        items = rnd.sample(range(1, 9), rnd.randint(1, 4))
        lines += [(sid, p, 1, D("1.00")) for p in items]
        if rnd.random() < 0.2:
            lines.append((sid, items[0], 2, D("1.00")))   # a repeated row counts once
    df = spark.createDataFrame(lines, "sale_id long, product_id long, quantity int, "
                                      "unit_price decimal(10,2)")
    support = 0.08
    got = {tuple(r["items"]): r["n_sales"] for r in
           mining.frequent_product_sets(df, support).collect()}
    baskets = {}
    for sid, p, _, _ in lines:
        baskets.setdefault(sid, set()).add(p)
    need = math.ceil(support * len(baskets))
    want = {}
    for k in range(1, 9):
        for combo in itertools.combinations(range(1, 9), k):
            n = sum(1 for b in baskets.values() if set(combo) <= b)
            if n >= need:
                want[combo] = n
    assert got == want
    pairs = {(r["product_a"], r["product_b"]): r["n_sales"]
             for r in mining.product_pair_counts(df, need).collect()}
    assert pairs == {c: n for c, n in want.items() if len(c) == 2}


def test_forecast_is_least_squares_line(spark):
    from shoplake.operators.models import forecast_monthly_units
    from tests.fixtures import frames

    t = frames(spark)
    out = {r["product_id"]: r for r in forecast_monthly_units(
        t["products"], t["sale_headers"], t["sale_items"], as_of="2024-03-31", months=4).collect()}
    # product 1 from December 2023 to March 2024: sale 3 (January, 5 units), sale 5
    # (February, 1 unit); sale 4 has no date and sale 1 is older than the window
    y = np.array([0.0, 5.0, 1.0, 0.0])
    slope, intercept = np.polyfit(np.arange(4.0), y, 1)
    assert out[1]["trend"] == pytest.approx(slope)
    assert out[1]["forecast_units"] == pytest.approx(max(0.0, intercept + slope * 4))
    assert out[1]["next_month"] == 4 and out[1]["next_year"] == 2024
