"""Each integrity rule reports an injected fault and passes the matching good value."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from shoplake.operators import mutations as M
from shoplake.operators import quality as Q
from shoplake.schema import SCHEMAS, SPECS
from tests.fixtures import frames


def _keys(df):
    return {(r["table_name"], r["row_key"], r["column_name"]) for r in df.collect()}


def test_not_null_domain_and_length(spark):
    t = frames(spark)
    # made-up rows: a NULL customer name, sexes and roles inside and outside their domains
    customers = t["customers"].unionByName(spark.createDataFrame(
        [(10, None, "f", 30, None), (11, "x" * 101, "o", 30, None), (12, "y" * 100, "F", 30, None)],
        SCHEMAS["customers"]))
    employees = t["employees"].unionByName(spark.createDataFrame(
        [(10, None, 30, "m", "intern", D("1.00"), None), (11, "Z", 30, "f", "CEO", D("1.00"), None)],
        SCHEMAS["employees"]))
    nn = _keys(Q.check_not_null(customers, SPECS["customers"]))
    assert nn == {("customers", "10", "name")}
    assert _keys(Q.check_not_null(employees, SPECS["employees"])) == set()  # NULL name allowed
    dom = _keys(Q.check_domains(customers, SPECS["customers"])) | \
        _keys(Q.check_domains(employees, SPECS["employees"]))
    assert dom == {("customers", "11", "sex"), ("employees", "10", "role")}
    assert _keys(Q.check_lengths(customers, SPECS["customers"])) == {("customers", "11", "name")}


def test_unique_and_foreign_keys(spark):
    t = frames(spark)
    items = t["sale_items"].unionByName(spark.createDataFrame(
        [(1, 1, 9, D("1.00"))], SCHEMAS["sale_items"]))
    dup = Q.check_unique(items, "sale_items", ("sale_id", "product_id")).collect()
    assert [(r["row_key"], r["n_rows"]) for r in dup] == [("1,1", 2)]
    members = spark.createDataFrame([(1, "A", "F", 30, None, D("1.00")),
                                     (2, "B", "M", 40, None, D("1.00"))],
                                    SCHEMAS["special_customers"])
    assert Q.check_unique(members, "special_customers", ("customer_id",)).count() == 0
    sales = t["sale_headers"].unionByName(spark.createDataFrame(
        [(7, 99, 1, None)], SCHEMAS["sale_headers"]))
    tables = dict(t, sale_headers=sales)
    fk = {(r["table_name"], r["row_key"], r["column_name"], r["missing_value"])
          for r in Q.check_foreign_keys(tables).collect()}
    assert fk == {("sale_headers", "7", "customer_id", 99)}


def test_check_types_faults(spark):
    # made-up till text, good and bad
    sales = spark.createDataFrame([(1, 1, "12", "2024-02-30"), (2, 1, None, "2024"),
                                   (3, 1, " 7 ", "2024-2-3")], SCHEMAS["sale_requests"])
    products = spark.createDataFrame(
        [(1, 3, "x" * 101, None, "1.5", "12,90", None), (2, 3, "y" * 100, None, " 7 ", "3.50", None),
         (3, 3, "z", None, "7", "100000000.00", None)], SCHEMAS["product_requests"])
    got = {(r["table_name"], r["row_key"], r["rule"], r["column_name"])
           for r in Q.check_types(sales, products).collect()}
    assert got == {("sale_requests", "1", "date", "sale_date"),
                   ("sale_requests", "2", "date", "sale_date"),
                   ("product_requests", "1", "length", "name"),
                   ("product_requests", "1", "integer", "stock"),
                   ("product_requests", "1", "decimal", "price"),
                   ("product_requests", "3", "decimal", "price")}


def test_register_products_checks_the_role(spark):
    t = frames(spark)
    reqs = spark.createDataFrame(
        [(1, 1, "A", None, "1", "1.00", None), (2, 99, "B", None, "1", "1.00", None),
         (3, 3, " C ", "\tnice\n", "2", "2.005", "PLANT "), (4, 4, "D", None, "3", "3", None)],
        SCHEMAS["product_requests"])
    accepted, rejected = M.register_products(t["products"], reqs, t["employees"])
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {1: "role", 2: "role"}
    acc = {r["request_id"]: r for r in accepted.collect()}
    assert acc[3]["product_id"] == 5 and acc[4]["product_id"] == 6
    assert (acc[3]["name"], acc[3]["description"], acc[3]["price"], acc[3]["category"]) == \
        ("C", "nice", D("2.01"), "plant")
    assert acc[4]["category"] == "fish" and acc[4]["description"] is None


def test_first_failing_reason_of_a_product_request(spark):
    t = frames(spark)
    # made-up requests of the manager: one fault each, then two at once
    reqs = spark.createDataFrame(
        [(1, 3, " \t", None, "1", "1.00", None), (2, 3, "x" * 101, None, "1", "1.00", None),
         (3, 3, "A", None, "ten", "1.00", None), (4, 3, "A", None, "1", "R$ 5,00", None),
         (5, 3, "A", None, "1", "1.00", "food"), (6, 3, "A", None, None, None, "food"),
         (7, 3, None, None, "1", "1.00", None)], SCHEMAS["product_requests"])
    accepted, rejected = M.register_products(t["products"], reqs, t["employees"])
    assert accepted.count() == 0
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {
        1: "name", 2: "name", 3: "stock", 4: "price", 5: "category", 6: "stock", 7: "name"}


def test_a_salary_beyond_its_type_fails_the_job(spark):
    rich = spark.createDataFrame([(1, "A", 30, "m", "ceo", D("99999999.99"), None)], SCHEMAS["employees"])
    with pytest.raises(ArithmeticException):
        M.adjust_salaries(rich, "ceo", 1).collect()
