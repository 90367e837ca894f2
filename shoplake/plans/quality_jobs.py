"""Data-quality jobs over a folder of shop tables: integrity rules, enum labels, text parsing,
ingestion with quarantine, and the combined violations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.text import canonical_label
from shoplake.operators import quality as Q
from shoplake.operators.ids import assign_ids as _assign_ids
from shoplake.schema import SHOP_TABLES, SPECS
from shoplake.session import job_dir
from shoplake.sources import ShopTables, read_table, write_table

# Required columns per table as the not-null report checks them.
NOT_NULL_COLUMNS = {
    "customers": ("name", "sex", "age"),
    "products": ("name", "category", "price", "stock"),
    "employees": ("sex", "role", "salary"),
    "sale_headers": ("sale_id",),
    "sale_items": ("sale_id", "product_id"),
}
UNIQUE_KEYS = (
    ("customers", ("customer_id",)), ("products", ("product_id",)),
    ("employees", ("employee_id",)), ("sale_headers", ("sale_id",)),
    ("sale_items", ("sale_id", "product_id")), ("special_customers", ("special_id",)),
    ("special_customers", ("customer_id",)), ("special_employees", ("employee_id",)),
)
ENUM_TABLES = ("customers", "products", "employees", "special_customers")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return _union([Q.check_not_null(t.get(n), SPECS[n], cols)
                   for n, cols in NOT_NULL_COLUMNS.items()])


def _nn_sql(table: str, key: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS row_key, 'not_null' AS rule, "
            f"'{col}' AS column_name FROM {table} WHERE {col} IS NULL")


_KEY_TEXT = {"customers": "CAST(customer_id AS VARCHAR)", "products": "CAST(product_id AS VARCHAR)",
             "employees": "CAST(employee_id AS VARCHAR)", "sale_headers": "CAST(sale_id AS VARCHAR)",
             "sale_items": "concat_ws(',', sale_id, product_id)",
             "special_customers": "CAST(special_id AS VARCHAR)"}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _nn_sql(t, _KEY_TEXT[t], c) for t, cols in NOT_NULL_COLUMNS.items() for c in cols)


def normalize_enums(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return _union([Q.normalize_enums(t.get(n), SPECS[n]) for n in ENUM_TABLES])


_WS = "[\\s\\p{{Z}}]"  # braces doubled: the pattern goes through str.format
_FOLD = "lower(strip_accents(regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')))"


def _enum_sql(table: str, col: str, labels: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN {_FOLD.format(c=col)} = '{lab.lower()}' THEN '{lab}'" for lab in labels)
    label = f"CASE {cases} END"
    return (f"SELECT '{table}' AS table_name, {_KEY_TEXT[table]} AS row_key, '{col}' AS column_name, "
            f"{col} AS raw_value, {label} AS label, CASE WHEN {col} IS NULL THEN 'null' "
            f"WHEN ({label}) IS NULL THEN 'unknown' END AS reason FROM {table}")


NORMALIZE_ENUMS_SQL = "\nUNION ALL\n".join(
    _enum_sql(t, c, labels) for t in ENUM_TABLES for c, labels in SPECS[t].enums.items())


def check_types(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return Q.check_types(t.sale_requests, t.product_requests)


_TRIM = "regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"

CHECK_TYPES_SQL = f"""
SELECT 'sale_requests' AS table_name, CAST(request_id AS VARCHAR) AS row_key, 'integer' AS rule,
       'customer_id' AS column_name FROM sale_requests
WHERE customer_id IS NOT NULL AND NOT (regexp_full_match({_TRIM.format(c='customer_id')}, '[+-]?[0-9]+')
      AND TRY_CAST({_TRIM.format(c='customer_id')} AS BIGINT) IS NOT NULL)
UNION ALL
SELECT 'sale_requests', CAST(request_id AS VARCHAR), 'date', 'sale_date' FROM sale_requests
WHERE sale_date IS NOT NULL AND NOT (regexp_full_match({_TRIM.format(c='sale_date')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      AND try_strptime({_TRIM.format(c='sale_date')}, '%Y-%m-%d') IS NOT NULL)
UNION ALL
SELECT 'product_requests', CAST(request_id AS VARCHAR), 'integer', 'stock' FROM product_requests
WHERE stock IS NOT NULL AND NOT (regexp_full_match({_TRIM.format(c='stock')}, '[+-]?[0-9]+')
      AND TRY_CAST({_TRIM.format(c='stock')} AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'product_requests', CAST(request_id AS VARCHAR), 'decimal', 'price' FROM product_requests
WHERE price IS NOT NULL AND NOT (
      regexp_full_match({_TRIM.format(c='price')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
      AND abs(ROUND(TRY_CAST(regexp_extract({_TRIM.format(c='price')}, '^[+-]?[0-9]*(\\.[0-9]{{0,3}})?')
                              || CASE WHEN {_TRIM.format(c='price')} LIKE '%.' THEN '0' ELSE '' END
                              AS DECIMAL(38,3)), 2)) <= 99999999.99)
UNION ALL
SELECT 'product_requests', CAST(request_id AS VARCHAR), 'length', 'name' FROM product_requests
WHERE name IS NOT NULL AND length({_TRIM.format(c='name')}) > 100"""


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    return _union([Q.check_unique(t.get(n), n, key) for n, key in UNIQUE_KEYS])


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{','.join(k)}' AS column_name, "
    f"concat_ws(',', {', '.join(k)}) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {n} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} HAVING COUNT(*) > 1"
    for n, k in UNIQUE_KEYS)


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    t = ShopTables(spark, base)
    tables = {n: t.get(n) for n in SHOP_TABLES}
    return Q.check_foreign_keys(tables)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, {_KEY_TEXT[n]} AS row_key, '{fk.column}' AS column_name, "
    f"{fk.column} AS missing_value FROM {n} c WHERE {fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
    for n, spec in SPECS.items() for fk in spec.foreign_keys)


def blocked_parent_deletes(spark: SparkSession, base: str, parent_table: str = "customers",
                           ids: DataFrame | None = None) -> DataFrame:
    """Which deletions from ``parent_table`` the restrict rule would block.  Without ``ids``
    every row of the parent is proposed, which lists all parents still referenced."""
    t = ShopTables(spark, base)
    tables = {n: t.get(n) for n in SHOP_TABLES}
    pk = SPECS[parent_table].key[0]
    proposed = ids if ids is not None else tables[parent_table].select(F.col(pk).alias("id"))
    return Q.blocked_parent_deletes(parent_table, proposed, tables)


BLOCKED_PARENT_DELETES_SQL = """
SELECT 'customers' AS parent_table, c.customer_id AS parent_id, 'sale_headers' AS child_table,
       'customer_id' AS child_column, CAST(COUNT(*) AS BIGINT) AS n_children
FROM customers c JOIN sale_headers h ON h.customer_id = c.customer_id GROUP BY c.customer_id
UNION ALL
SELECT 'customers', c.customer_id, 'special_customers', 'customer_id', CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT customer_id FROM customers) c
JOIN special_customers s ON s.customer_id = c.customer_id GROUP BY c.customer_id"""


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """Product ids the pending catalogue requests would take, in request order."""
    t = ShopTables(spark, base)
    return _assign_ids(t.product_requests.select("request_id"), t.products, "product_id",
                       "request_id").select("request_id", "product_id")


ASSIGN_IDS_SQL = """
SELECT request_id, (SELECT COALESCE(MAX(product_id), 0) FROM products)
                   + row_number() OVER (ORDER BY request_id) AS product_id
FROM product_requests"""


def ingest_shop_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Read every shop table under its declared schema (a mismatching file fails the job),
    write curated copies with canonical enum labels, and set aside rows with a NULL required
    column or an unknown enum value.  A rerun overwrites its outputs."""
    out = (out_dir or job_dir(spark, "ingest_shop_tables", base)).rstrip("/")
    counts = []
    for name in SHOP_TABLES:
        spec = SPECS[name]
        raw = read_table(spark, base, name, strict=True)
        reason = Q.bad_row_reason(spec)
        tagged = raw.withColumn("_reason", reason)
        write_table(Q.canonicalize(tagged.where(F.col("_reason").isNull()), spec).drop("_reason"),
                    f"{out}/curated/{name}")
        write_table(tagged.where(F.col("_reason").isNotNull())
                    .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                            F.to_json(F.struct(*raw.columns)).alias("row")),
                    f"{out}/quarantine/{name}")
        counts.append((name, f"{out}/curated/{name}", f"{out}/quarantine/{name}"))
    parts = []
    for name, good, bad in counts:
        rows = (spark.read.parquet(good).select(F.lit(False).alias("bad"))
                .unionByName(spark.read.parquet(bad).select(F.lit(True).alias("bad"))))
        parts.append(rows.agg(F.count("*").alias("rows_read"), F.count_if(~F.col("bad")).alias("rows_written"),
                              F.count_if("bad").alias("rows_quarantined"))
                     .select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def validate_shop_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every integrity rule over all stored tables, written as one violations table."""
    out = (out_dir or job_dir(spark, "validate_shop_tables", base)).rstrip("/")
    t = ShopTables(spark, base)
    tables = {n: t.get(n) for n in SHOP_TABLES}
    parts = []
    for n in ("customers", "products", "employees"):
        parts += [Q.check_not_null(tables[n], SPECS[n]), Q.check_domains(tables[n], SPECS[n]),
                  Q.check_lengths(tables[n], SPECS[n])]
    for n, key in (("customers", ("customer_id",)), ("products", ("product_id",)),
                   ("employees", ("employee_id",)), ("sale_headers", ("sale_id",)),
                   ("sale_items", ("sale_id", "product_id")), ("special_customers", ("special_id",)),
                   ("special_customers", ("customer_id",)),
                   ("special_employees", ("employee_id",))):
        parts.append(Q.check_unique(tables[n], n, key)
                     .select("table_name", "row_key", F.lit("unique").alias("rule"),
                             "column_name"))
    parts.append(Q.check_foreign_keys(tables)
                 .select("table_name", "row_key", F.lit("foreign_key").alias("rule"),
                         "column_name"))
    write_table(_union(parts), f"{out}/violations")
    return spark.read.parquet(f"{out}/violations")


#: Parents before their children.
LOAD_ORDER = ("customers", "products", "employees", "sale_headers", "sale_items", "special_customers")
#: What two loaded rows of a table may not share.
LOADED_ONCE = {"sale_items": ("sale_id", "product_id"), "special_customers": ("customer_id",)}


def load_consistent_tables(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables as a database with the shop's constraints would, parents first.

    Every row is written once, under ``<table>/refused=false`` with canonical enum labels or under
    ``<table>/refused=true`` with the first rule it breaks; a rerun replaces both.  Returns one row
    for each refused row: ``table_name, row_key, reason``.
    """
    out = (out_dir or job_dir(spark, "load_consistent_tables", base)).rstrip("/")
    loaded, refused = {}, []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        checked = Q.refusal_reason(read_table(spark, base, name), spec, loaded,
                                   LOADED_ONCE.get(name, ()))
        good = F.col("reason").isNull()
        labels = {c: F.when(good, canonical_label(c, known)).otherwise(F.col(c)) for c, known in spec.enums.items()}
        checked.withColumns({**labels, "refused": ~good}) \
            .write.mode("overwrite").partitionBy("refused").parquet(f"{out}/{name}")
        schema = T.StructType([*spec.schema.fields, T.StructField("reason", T.StringType()),
                               T.StructField("refused", T.BooleanType())])
        written = spark.read.schema(schema).parquet(f"{out}/{name}")
        loaded[name] = written.where(~F.col("refused")).select(*spec.schema.names)
        refused.append(written.where("refused").select(
            F.lit(name).alias("table_name"), Q.row_key(spec.key).alias("row_key"), "reason"))
    return _union(refused)


def _domain_sql(table: str, col: str, labels: tuple[str, ...]) -> str:
    allowed = ", ".join(f"'{lab.lower()}'" for lab in labels)
    return (f"SELECT '{table}' AS table_name, {_KEY_TEXT[table]} AS row_key, 'domain' AS rule, "
            f"'{col}' AS column_name FROM {table} WHERE {col} IS NOT NULL "
            f"AND {_FOLD.format(c=col)} NOT IN ({allowed})")


_VALIDATED = ("customers", "products", "employees")

VALIDATE_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    [_nn_sql(t, _KEY_TEXT[t], c) for t in _VALIDATED for c in SPECS[t].required]
    + [_domain_sql(t, c, labels) for t in _VALIDATED for c, labels in SPECS[t].enums.items()]
    + [f"SELECT '{t}', {_KEY_TEXT[t]}, 'length', 'name' FROM {t} WHERE length(name) > 100"
       for t in _VALIDATED]
    + [f"SELECT '{n}', concat_ws(',', {', '.join(k)}), 'unique', '{','.join(k)}' FROM {n} "
       f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} GROUP BY {', '.join(k)} "
       f"HAVING COUNT(*) > 1" for n, k in UNIQUE_KEYS]
    + [f"SELECT '{n}', {_KEY_TEXT[n]}, 'foreign_key', '{fk.column}' FROM {n} c "
       f"WHERE {fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
       f"WHERE p.{fk.parent_column} = c.{fk.column})"
       for n, spec in SPECS.items() for fk in spec.foreign_keys])


def _load_sql(table: str) -> str:
    """Rows of one table with their reason, given the loaded parents as ``loaded_<table>``."""
    spec = SPECS[table]
    null = " OR ".join([f"{c} IS NULL" for c in spec.required] or ["FALSE"])
    domain = " OR ".join([f"({c} IS NOT NULL AND {_FOLD.format(c=c)} NOT IN ("
                          + ", ".join(f"'{x.lower()}'" for x in labels) + "))"
                          for c, labels in spec.enums.items()] or ["FALSE"])
    length = "length(name) > 100" if spec.max_length else "FALSE"
    orphan = " OR ".join([f"({k.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_{k.parent} p "
                          f"WHERE p.{k.parent_column} = c.{k.column}))" for k in spec.foreign_keys] or ["FALSE"])
    unique = LOADED_ONCE.get(table, spec.key)
    filled = " AND ".join(f"{c} IS NOT NULL" for c in unique)
    return f"""
first_{table} AS (
  SELECT c.*, CASE WHEN {null} THEN 'null' WHEN {domain} THEN 'domain' WHEN {length} THEN 'length'
                   WHEN {orphan} THEN 'orphan' END AS first_reason
  FROM {table} c),
checked_{table} AS (
  SELECT *, CASE WHEN first_reason IS NULL AND {filled} AND row_number() OVER (
                        PARTITION BY {', '.join(unique)}, first_reason IS NULL ORDER BY {', '.join(spec.key)}) > 1
                 THEN 'duplicate' ELSE first_reason END AS reason
  FROM first_{table}),
loaded_{table} AS (SELECT * FROM checked_{table} WHERE reason IS NULL)"""


LOAD_CONSISTENT_TABLES_SQL = "WITH " + ",".join(map(_load_sql, LOAD_ORDER)) + "\nUNION ALL\n".join(
    f"\nSELECT '{t}' AS table_name, {_KEY_TEXT[t]} AS row_key, reason FROM checked_{t} WHERE reason IS NOT NULL"
    for t in LOAD_ORDER)
