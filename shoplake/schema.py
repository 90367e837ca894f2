"""Declared schemas and integrity rules of the shop tables.

Every table is read under an explicit ``StructType``; nothing is inferred.  ``TableSpec`` keeps
the rules the schema states but Parquet cannot enforce: primary and unique keys, required
columns, enum domains, length limits and foreign keys.  The data-quality operators read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
BALANCE = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)

# Canonical enum labels of the shop schema.
CUSTOMER_SEX = ("M", "F")
EMPLOYEE_SEX = ("m", "f", "o")
EMPLOYEE_ROLE = ("seller", "manager", "ceo")
PRODUCT_CATEGORY = ("fish", "plant", "accessory")
# Roles allowed to add catalogue entries.
CATALOGUE_ROLES = ("manager", "ceo")
NAME_MAX_CHARS = 100


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", T.LongType()), ("name", T.StringType()), ("sex", T.StringType()),
        ("age", T.IntegerType()), ("birth_date", T.DateType())),
    "products": _struct(
        ("product_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
        ("price", MONEY), ("stock", T.IntegerType()), ("description", T.StringType())),
    "employees": _struct(
        ("employee_id", T.LongType()), ("name", T.StringType()), ("age", T.IntegerType()),
        ("sex", T.StringType()), ("role", T.StringType()), ("salary", MONEY),
        ("birth_date", T.DateType())),
    "sale_headers": _struct(
        ("sale_id", T.LongType()), ("customer_id", T.LongType()), ("seller_id", T.LongType()),
        ("sale_date", T.DateType())),
    "sale_items": _struct(
        ("sale_id", T.LongType()), ("product_id", T.LongType()), ("quantity", T.IntegerType()),
        ("unit_price", MONEY)),
    "special_customers": _struct(
        ("special_id", T.LongType()), ("name", T.StringType()), ("sex", T.StringType()),
        ("age", T.IntegerType()), ("customer_id", T.LongType()), ("cashback", BALANCE)),
    "special_employees": _struct(
        ("name", T.StringType()), ("role", T.StringType()), ("employee_id", T.LongType()),
        ("bonus", BALANCE)),
    # Change batches; request_id fixes their order.
    "line_requests": _struct(
        ("request_id", T.LongType()), ("sale_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", MONEY),
        ("sent_at", T.TimestampNTZType()), ("received_at", T.TimestampNTZType())),
    "sale_requests": _struct(
        ("request_id", T.LongType()), ("seller_id", T.LongType()),
        ("customer_id", T.StringType()), ("sale_date", T.StringType())),
    "till_lines": _struct(
        ("line_id", T.LongType()), ("request_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("unit_price", MONEY)),
    "removal_requests": _struct(
        ("request_id", T.LongType()), ("employee_id", T.LongType()), ("sale_id", T.LongType()),
        ("customer_id", T.LongType())),
    "product_requests": _struct(
        ("request_id", T.LongType()), ("employee_id", T.LongType()), ("name", T.StringType()),
        ("description", T.StringType()), ("stock", T.StringType()), ("price", T.StringType()),
        ("category", T.StringType())),
    "stock_requests": _struct(
        ("request_id", T.LongType()), ("product_id", T.LongType()), ("quantity", T.IntegerType())),
    "cashback_updates": _struct(
        ("request_id", T.LongType()), ("customer_id", T.LongType()), ("cashback", BALANCE)),
    # The text dump of a shop's database, a statement or comment a line.
    "dump_lines": _struct(("line_no", T.LongType()), ("line", T.StringType())),
    "cashback_postings": _struct(("request_id", T.LongType()), ("posted_at", T.TimestampNTZType())),
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return SCHEMAS[self.name]


SPECS: dict[str, TableSpec] = {
    "customers": TableSpec(
        "customers", ("customer_id",), required=("name", "sex", "age"),
        enums={"sex": CUSTOMER_SEX}, max_length={"name": NAME_MAX_CHARS}),
    "products": TableSpec(
        "products", ("product_id",), required=("name", "category", "price", "stock"),
        enums={"category": PRODUCT_CATEGORY}, max_length={"name": NAME_MAX_CHARS}),
    "employees": TableSpec(
        "employees", ("employee_id",), required=("sex", "role", "salary"),
        enums={"sex": EMPLOYEE_SEX, "role": EMPLOYEE_ROLE}, max_length={"name": NAME_MAX_CHARS}),
    "sale_headers": TableSpec(
        "sale_headers", ("sale_id",),
        foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),
                      ForeignKey("seller_id", "employees", "employee_id"))),
    "sale_items": TableSpec(
        "sale_items", ("sale_id", "product_id"), required=("sale_id", "product_id"),
        foreign_keys=(ForeignKey("sale_id", "sale_headers", "sale_id"),
                      ForeignKey("product_id", "products", "product_id"))),
    "special_customers": TableSpec(
        "special_customers", ("special_id",), enums={"sex": CUSTOMER_SEX}, max_length={"name": NAME_MAX_CHARS},
        unique=(("customer_id",),),
        foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),)),
    "special_employees": TableSpec("special_employees", ("employee_id",)),
}

SHOP_TABLES = ("customers", "products", "employees", "sale_headers", "sale_items",
               "special_customers", "special_employees")
