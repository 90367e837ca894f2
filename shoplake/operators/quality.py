"""Data-quality checks for the shop schema.

Parquet enforces none of the schema's rules, so each rule is a job that returns its violations
as rows ``(table_name, row_key, rule, column_name)``.  ``row_key`` is the row's key as decimal
text, composite parts joined by ``,``.  Each check is one pass over its table; no check collects
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.parse import parse_date_text, parse_int_text, parse_price_text
from shoplake.functions.text import canonical_label, trim_ws
from shoplake.operators.spread import TASK_ROWS, spread
from shoplake.schema import SPECS, TableSpec

VIOLATION_COLUMNS = ("table_name", "row_key", "rule", "column_name")


def row_key(cols: Sequence[str]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _explode_flags(df: DataFrame, table: str, key: Sequence[str], flags: list[tuple[str, Column]],
                   rule: str) -> DataFrame:
    """One output row per (row, flagged column); a single pass with ``explode``."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    return (df.select(row_key(key).alias("row_key"), F.explode(arr).alias("column_name"))
            .where(F.col("column_name").isNotNull())
            .select(F.lit(table).alias("table_name"), "row_key", F.lit(rule).alias("rule"),
                    "column_name"))


def check_not_null(df: DataFrame, spec: TableSpec, required: Sequence[str] | None = None) -> DataFrame:
    """NULL in required columns; one row per row occurrence and column."""
    cols = list(required if required is not None else spec.required)
    if not cols:
        return _empty(df)
    return _explode_flags(df, spec.name, spec.key, [(c, F.col(c).isNull()) for c in cols],
                          "not_null")


def check_domains(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-NULL enum values that match no label (ignoring edge white space, case, accents)."""
    if not spec.enums:
        return _empty(df)
    flags = [(c, F.col(c).isNotNull() & canonical_label(c, labels).isNull())
             for c, labels in spec.enums.items()]
    return _explode_flags(df, spec.name, spec.key, flags, "domain")


def check_lengths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text longer than the declared limit, in Unicode code points."""
    if not spec.max_length:
        return _empty(df)
    flags = [(c, F.length(c) > n) for c, n in spec.max_length.items()]
    return _explode_flags(df, spec.name, spec.key, flags, "length")


def normalize_enums(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per table row and enum column with its canonical label and, when it has none,
    the reason: ``null`` for NULL values, ``unknown`` otherwise."""
    items = []
    for c, labels in spec.enums.items():
        label = canonical_label(c, labels)
        reason = (F.when(F.col(c).isNull(), "null").when(label.isNull(), "unknown")
                  .otherwise(F.lit(None).cast("string")))
        items.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                              label.alias("label"), reason.alias("reason")))
    return (df.select(row_key(spec.key).alias("row_key"), F.explode(F.array(*items)).alias("e"))
            .select(F.lit(spec.name).alias("table_name"), "row_key", "e.column_name",
                    "e.raw_value", "e.label", "e.reason"))


def canonicalize(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with every enum column holding its canonical label (NULL when none)."""
    out = df
    for c, labels in spec.enums.items():
        out = out.withColumn(c, canonical_label(c, labels))
    return out


def bad_row_reason(spec: TableSpec, required: Sequence[str] | None = None) -> Column:
    """First reason a row is quarantined: a NULL required column or an unknown enum value."""
    cols = list(required if required is not None else spec.required)
    out = None
    for c in cols:
        cond, why = F.col(c).isNull(), F.lit(f"not_null:{c}")
        out = F.when(cond, why) if out is None else out.when(cond, why)
    for c, labels in spec.enums.items():
        cond = F.col(c).isNotNull() & canonical_label(c, labels).isNull()
        why = F.lit(f"domain:{c}")
        out = F.when(cond, why) if out is None else out.when(cond, why)
    return out if out is not None else F.lit(None).cast("string")


def check_unique(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Each non-NULL key value held by more than one row, once, with its row count."""
    nonnull = df
    for c in key:
        nonnull = nonnull.where(F.col(c).isNotNull())
    return (spread(nonnull.select(*key), *key, rows=df.count()).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("column_name"),
                    row_key(key).alias("row_key"), "n_rows"))


def check_foreign_key(child: DataFrame, child_table: str, child_key: Sequence[str], column: str,
                      parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row: ``table_name, row_key,
    column_name, missing_value``.

    The distinct references are checked first, and only the missing values are joined back to the
    child rows.
    """
    refs = spread(child.where(F.col(column).isNotNull()).select(F.col(column).alias("_v")), "_v",
                  rows=max(child.count(), parent.count())).distinct()
    missing = refs.join(parent.select(F.col(parent_column).alias("_v")), "_v", "left_anti")
    return (child.join(missing, F.col(column) == F.col("_v"), "left_semi")
            .select(F.lit(child_table).alias("table_name"), row_key(child_key).alias("row_key"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("bigint").alias("missing_value")))


def check_foreign_keys(tables: Mapping[str, DataFrame],
                       specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    out = None
    for name, spec in specs.items():
        for fk in spec.foreign_keys:
            if name not in tables or fk.parent not in tables:
                continue
            v = check_foreign_key(tables[name], name, spec.key, fk.column, tables[fk.parent],
                                  fk.parent_column)
            out = v if out is None else out.unionByName(v)
    return out


def refusal_reason(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
                   unique: Sequence[str] = ()) -> DataFrame:
    """The rows with ``reason``: the first rule that each breaks, NULL when it can be loaded.

    Rules in order: ``null`` (a required column), ``domain`` (an unknown enum value), ``length``,
    ``orphan`` (a reference to no row of ``parents``, which holds the loaded rows by table name) and
    ``duplicate`` (a loadable row with the same non-NULL ``unique`` columns comes first in key order).
    """
    def any_of(flags: Iterable[Column]) -> Column:
        return reduce(or_, flags, F.lit(False))

    found, orphans, rows = df, [], df.count()
    for k, fk in enumerate(spec.foreign_keys):
        loaded = parents[fk.parent].select(F.col(fk.parent_column).alias(f"_key{k}"))
        n_loaded = loaded.count()
        if n_loaded > TASK_ROWS:  # smaller ones can be sent to every executor
            loaded = spread(loaded, f"_key{k}", rows=max(rows, n_loaded))
        loaded = loaded.distinct()
        found = found.join(loaded, F.col(fk.column) == F.col(f"_key{k}"), "left")
        orphans.append(F.col(fk.column).isNotNull() & F.col(f"_key{k}").isNull())
    unknown = [F.col(c).isNotNull() & canonical_label(c, labels).isNull() for c, labels in spec.enums.items()]
    reason = (F.when(any_of(F.col(c).isNull() for c in spec.required), "null")
              .when(any_of(unknown), "domain")
              .when(any_of(F.length(c) > n for c, n in spec.max_length.items()), "length")
              .when(any_of(orphans), "orphan"))
    out = found.withColumn("reason", reason).select(*df.columns, "reason")
    if not unique:
        return out
    # rows without a value, and refused rows, are in nobody's way: each gets a group of its own
    alone = F.when(any_of(F.col(c).isNull() for c in unique) | F.col("reason").isNotNull(), row_key(spec.key))
    order = Window.partitionBy(*unique, "_alone").orderBy(*spec.key, *[c for c in df.columns if c not in spec.key])
    repeated = F.col("_alone").isNull() & (F.col("_n") > 1)
    return (spread(out.withColumn("_alone", alone), *unique, "_alone", rows=rows)
            .withColumn("_n", F.row_number().over(order))
            .withColumn("reason", F.when(repeated, "duplicate").otherwise(F.col("reason"))).drop("_n", "_alone"))


def blocked_parent_deletes(parent_table: str, ids: DataFrame, tables: Mapping[str, DataFrame],
                           specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    """For ids proposed for deletion (column ``id``), the child references that the restrict
    rule would let block each deletion, with the number of child rows."""
    pk = specs[parent_table].key[0]
    wanted = (ids.select(F.col("id").cast("bigint").alias("parent_id")).distinct()
              .join(tables[parent_table].select(F.col(pk).alias("parent_id")), "parent_id",
                    "left_semi"))
    out = None
    for child, spec in specs.items():
        for fk in spec.foreign_keys:
            if fk.parent != parent_table or child not in tables:
                continue
            counts = (tables[child].where(F.col(fk.column).isNotNull())
                      .groupBy(F.col(fk.column).alias("parent_id"))
                      .agg(F.count(F.lit(1)).alias("n_children")))
            part = wanted.join(counts, "parent_id").select(
                F.lit(parent_table).alias("parent_table"), "parent_id",
                F.lit(child).alias("child_table"), F.lit(fk.column).alias("child_column"),
                "n_children")
            out = part if out is None else out.unionByName(part)
    return out


def check_types(sale_requests: DataFrame, product_requests: DataFrame) -> DataFrame:
    """Text fields of request batches that do not parse, and over-long names.  Values are
    checked after trimming edge white space; NULL values are not reported."""
    def flags(df: DataFrame, table: str, items: list[tuple[str, str, Column]]) -> DataFrame:
        arr = F.array(*[F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("c")))
                        for rule, col, bad in items])
        return (df.select(F.col("request_id").cast("string").alias("row_key"),
                          F.explode(arr).alias("e"))
                .where(F.col("e").isNotNull())
                .select(F.lit(table).alias("table_name"), "row_key", F.col("e.rule").alias("rule"),
                        F.col("e.c").alias("column_name")))

    def bad(c: str, parsed: Column) -> Column:
        return F.col(c).isNotNull() & parsed.isNull()

    s = flags(sale_requests, "sale_requests", [
        ("integer", "customer_id", bad("customer_id", parse_int_text(F.col("customer_id"), "bigint"))),
        ("date", "sale_date", bad("sale_date", parse_date_text(F.col("sale_date")))),
    ])
    p = flags(product_requests, "product_requests", [
        ("integer", "stock", bad("stock", parse_int_text(F.col("stock"), "int"))),
        ("decimal", "price", bad("price", parse_price_text(F.col("price")))),
        ("length", "name", F.col("name").isNotNull() & (F.length(trim_ws("name")) > 100)),
    ])
    return s.unionByName(p)


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, row_key string, rule string, "
                                               "column_name string")
