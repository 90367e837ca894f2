"""Hand-checked results on the small shop of tests/fixtures.py."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplake.operators import mutations as M
from shoplake.operators import reports as R
from shoplake.operators import rewards as W
from tests.fixtures import frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_product_sales_totals(t):
    out = R.product_sales_totals(t["products"], t["sale_items"])
    assert rows(out, "product_id", "units", "revenue") == [
        (1, 13, D("1280.00")), (2, 1, D("0.25")), (3, 1, D("50.00"))]


def test_seller_sales_totals(t):
    out = R.seller_sales_totals(t["employees"], t["sale_headers"], t["sale_items"])
    assert rows(out, "employee_id", "total_sales") == [(1, D("1100.25")), (2, D("230.00"))]


def test_best_and_worst(t):
    assert rows(R.top_product_by_units(t["sale_items"]), "product_id", "units") == [(1, 13)]
    # product 2 ties with product 3 at one unit; the unsold product 4 takes no part
    assert rows(R.bottom_product_by_units(t["sale_items"]), "product_id", "units") == [(2, 1)]


def test_extreme_products_monthly(t):
    out = R.extreme_products_monthly(t["products"], t["sale_headers"], t["sale_items"])
    assert rows(out, "label", "month", "units", "revenue") == [
        ("best", 1, 10, D("1000.00")), ("best", 2, 1, D("100.00")), ("best", None, 2, D("180.00")),
        ("worst", 1, 1, D("0.25")), ("worst", 2, None, None)]


def test_top_seller_and_sale_counts(t):
    assert rows(R.top_seller_of_top_product(t["employees"], t["sale_headers"], t["sale_items"]),
                "employee_id", "units") == [(1, 11)]
    assert rows(R.top_product_by_sale_count(t["products"], t["sale_items"]),
                "product_id", "sale_count") == [(1, 4)]
    assert rows(R.bottom_product_by_sale_count(t["products"], t["sale_items"]),
                "product_id", "sale_count") == [(4, 0)]
    assert rows(R.top_description_by_sale_count(t["products"], t["sale_items"]),
                "description", "sale_count") == [("small", 5)]


def test_seller_bonus_frozen_at_first_crossing(t):
    out = W.seller_bonus(t["employees"], t["sale_headers"], t["sale_items"], t["special_employees"])
    assert rows(out, "employee_id", "bonus") == [(1, D("50.01"))]


def test_customer_cashback_and_spend(t):
    out = W.customer_cashback(t["customers"], t["sale_headers"], t["sale_items"],
                              t["special_customers"])
    # 500.25 * 0.02 = 10.005 rounds up; customer 2 at exactly 500.00 earns nothing
    assert rows(out, "special_id", "customer_id", "cashback") == [(1, 1, D("10.01"))]
    spend = R.special_customer_spend(t["customers"], t["sale_headers"], t["sale_items"], out)
    assert rows(spend, "customer_id", "total_spent") == [(1, D("500.25"))]
    draw = R.voucher_raffle(t["customers"], out, 42)
    assert rows(draw, "customer_id", "voucher") == [(3, 100)]


def test_reward_notices(t):
    out = W.reward_notices(t["sale_headers"], t["sale_items"])
    assert rows(out, "kind", "sale_id", "product_id", "party_id", "amount") == [
        ("bonus", 3, 1, 1, D("50.01")), ("bonus", 5, 1, 1, D("55.01")),
        ("bonus", 5, 2, 1, D("55.01")), ("cashback", 2, 2, 1, D("10.01"))]
    assert {r["message"] for r in out.where("kind = 'cashback'").collect()} == {
        "Cashback due: R$ 10.01"}


def test_apply_cashback_updates_removes_only_updated_zeros(spark, t):
    members = spark.createDataFrame(
        [(1, "A", "F", 30, 1, D("10.01")), (2, "B", "M", 41, 2, D("5.00")),
         (3, "C", "F", 22, 3, D("0.00"))], t["special_customers"].schema)
    updates = spark.createDataFrame(
        [(1, 1, D("3.00")), (2, 1, D("0.00")), (3, 2, None), (4, 9, D("0.00"))],
        "request_id long, customer_id long, cashback decimal(18,2)")
    out = W.apply_cashback_updates(members, updates)
    assert rows(out, "customer_id", "cashback") == [(2, None), (3, D("0.00"))]


def test_adjust_salaries(t):
    out = M.adjust_salaries(t["employees"], "SELLER", "3.33")
    got = dict(rows(out, "employee_id", "salary"))
    assert got == {1: D("1911.61"), 2: D("1033.40"), 3: D("3000.00"), 4: D("7000.00")}
    with pytest.raises(ValueError):
        M.adjust_salaries(t["employees"], "seller", None)


def test_decrement_stock_skips_and_continues(spark, t):
    req = spark.createDataFrame([(1, 1, 7), (2, 1, 5), (3, 1, 3), (4, 9, 1), (5, None, 2)],
                                "request_id long, product_id long, quantity int")
    out = M.decrement_stock(t["products"], req)
    got = {r["product_id"]: (r["stock"], r["n_applied"], r["n_skipped"]) for r in out.collect()}
    assert got == {1: (0, 2, 1), 2: (5, 0, 0), 3: (0, 0, 0), 4: (3, 0, 0)}


def test_empty_inputs_give_no_rows(spark, t):
    empty = t["sale_items"].where(F.lit(False))
    assert R.top_product_by_units(empty).count() == 0
    assert R.bottom_product_by_units(empty).count() == 0
    assert R.product_sales_totals(t["products"], empty).count() == 0
    assert W.reward_notices(t["sale_headers"], empty).count() == 0
    assert R.voucher_raffle(t["customers"].where(F.lit(False)), t["special_customers"], 1).count() == 0


def test_reward_notices_for_chosen_lines(spark, t):
    whole = W.reward_notices(t["sale_headers"], t["sale_items"])
    lines = spark.createDataFrame([(5, 1), (2, 2)], "sale_id long, product_id long")
    some = W.reward_notices(t["sale_headers"], t["sale_items"], only_lines=lines)
    want = whole.join(lines, ["sale_id", "product_id"], "left_semi")
    cols = ["kind", "sale_id", "product_id", "party_id", "amount", "message"]
    assert rows(some, *cols) == rows(want, *cols)


def test_seller_bonus_history(spark, t):
    grants = spark.createDataFrame([("Employee B", "seller", 2, D("1.00"))],
                                   t["special_employees"].schema)
    out = W.seller_bonus_history(t["employees"], t["sale_headers"], t["sale_items"], grants)
    assert rows(out, "employee_id", "sale_id", "product_id", "total_at_crossing", "bonus",
                "already_granted") == [(1, 3, 1, D("1000.25"), D("50.01"), False)]
