"""A small hand-checkable shop, built by the tests.  Names are made up for the tests.

It holds the awkward cases on purpose: a repeated customer name, a product never sold, two
products sharing a name and description, a line below the catalogue price, a line with NULL
quantity, a sale without a customer, a sale without a seller and without lines, and a sale with
a NULL date.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shoplake.schema import SCHEMAS

CUSTOMERS = [
    (1, "Customer A", "F", 30, dt.date(1994, 1, 15)),
    (2, "Customer B", "M", 41, dt.date(1983, 6, 2)),
    (3, "Customer A", "F", 22, dt.date(2002, 11, 30)),
    (4, "Customer D", "M", 55, None),
]
EMPLOYEES = [
    (1, "Employee A", 29, "m", "seller", D("1850.00"), dt.date(1995, 2, 1)),
    (2, "Employee B", 27, "o", "seller", D("1000.10"), None),
    (3, "Employee C", 35, "f", "manager", D("3000.00"), dt.date(1989, 3, 1)),
    (4, "Employee D", 45, "f", "ceo", D("7000.00"), dt.date(1979, 4, 1)),
]
PRODUCTS = [
    (1, "Item A", "fish", D("100.00"), 10, "small"),
    (2, "Item B", "plant", D("0.25"), 5, "green"),
    (3, "Item A", "accessory", D("50.00"), 0, "small"),
    (4, "Item D", "fish", D("9.90"), 3, None),
]
SALES = [
    (1, 1, 1, dt.date(2023, 1, 10)),
    (2, 1, 1, dt.date(2024, 1, 20)),
    (3, 2, 1, dt.date(2024, 1, 25)),
    (4, 3, 2, None),
    (5, None, 1, dt.date(2024, 2, 6)),
    (6, 2, None, dt.date(2024, 3, 1)),
]
LINES = [
    (1, 1, 5, D("100.00")),
    (2, 2, 1, D("0.25")),
    (3, 1, 5, D("100.00")),
    (4, 1, 2, D("90.00")),
    (4, 3, 1, D("50.00")),
    (5, 1, 1, D("100.00")),
    (5, 2, None, D("0.25")),
]


def frames(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    empty_members = spark.createDataFrame([], SCHEMAS["special_customers"])
    empty_grants = spark.createDataFrame([], SCHEMAS["special_employees"])
    return {
        "customers": df("customers", CUSTOMERS),
        "employees": df("employees", EMPLOYEES),
        "products": df("products", PRODUCTS),
        "sale_headers": df("sale_headers", SALES),
        "sale_items": df("sale_items", LINES),
        "special_customers": empty_members,
        "special_employees": empty_grants,
    }
