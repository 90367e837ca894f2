"""Rows out of the text dump of a database, where each line is one statement or comment.

Lines are read with patterns only, so a dump is parsed on the executors that read it.  Repetitions in
the patterns never step back (``*+``): a statement with very many rows takes one pass and no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.parse import parse_date_text, parse_int_text, parse_price_text

_NAME = r"(?:[A-Za-z0-9_]++|`[A-Za-z0-9_]++`)"
_VALUE = r"(?:'(?:[^'\\]++|\\.|'')*+'|(?i:NULL)|-?[0-9]++(?:\.[0-9]++)?+)"
_COLUMNS = rf"\(\s*+{_NAME}\s*+(?:,\s*+{_NAME}\s*+)*+\)"
_ROW = rf"\(\s*+{_VALUE}\s*+(?:,\s*+{_VALUE}\s*+)*+\)"
_HEAD = rf"(?s)^\s*+(?i:INSERT)\s++(?i:INTO)(?:\s++|(?=`))({_NAME})\s*+({_COLUMNS})\s*+(?i:VALUES)\s*+"
_INSERT = rf"{_HEAD}({_ROW}\s*+(?:,\s*+{_ROW}\s*+)*+);\s*+$"
_FIRST_WORD = r"^\s*+(?i:INSERT)(?![\p{L}\p{N}_])"

#: What these escapes stand for; a backslash before any other character has no meaning.
ESCAPES = {r"\0": "\0", r"\b": "\b", r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\Z": "\x1a", r"\%": r"\%", r"\_": r"\_"}

#: Values of columns that a dump leaves out or NULL.
DEFAULTS = {"products": {"category": "fish"}}

#: Line numbers whose rows are added up together, before the sums of such blocks are.
_BLOCK = 4096


def _every(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s){pattern}"), F.lit(0))


def _unescaped(piece: Column) -> Column:
    known = F.when(piece == "''", "'")
    for escape, meaning in ESCAPES.items():
        known = known.when(piece == escape, meaning)
    return known.when(piece.startswith("\\"), piece.substr(F.lit(2), F.length(piece))).otherwise(piece)


def _stored(written: Column) -> Column:
    """Numbers as written, text without its quotes and escapes, NULL as NULL."""
    text = written.substr(F.lit(2), F.length(written) - 2)
    return (F.when(F.upper(written) == "NULL", F.lit(None))
            .when(~written.startswith("'"), written)
            .when(~text.contains("\\") & ~text.contains("'"), text)
            .otherwise(F.array_join(F.transform(_every(text, r"\\.|''|[^'\\]++"), _unescaped), "")))


def read_inserts(lines: DataFrame) -> DataFrame:
    """The lines of a dump whose first word is INSERT: ``line_no, table_name, columns, rows, refused_line``.

    ``rows`` holds the values of each row as text.  A line is refused whole, with NULL in the three columns
    before, if it isn't a complete ``INSERT INTO table (columns) VALUES (values), ...;``, if one of its rows has
    more or fewer values than there are columns, or if it names a column twice.  Other lines insert nothing.
    """
    found = lines.where(F.col("line").rlike(_FIRST_WORD)).select(
        "line_no", "line", F.regexp_extract("line", _HEAD, 1).alias("table"),
        F.regexp_extract("line", _HEAD, 2).alias("names"), F.regexp_extract("line", _INSERT, 3).alias("body"))
    split = found.select(
        "line_no", "line", F.translate("table", "`", "").alias("table_name"), _every(F.col("names"), "[A-Za-z0-9_]++").alias("columns"),
        F.transform(_every(F.col("body"), _ROW), lambda row: _every(row, _VALUE)).alias("written"))
    width = F.size("columns")
    good = ((F.array_distinct(F.transform("written", F.size)) == F.array(width))
            & (F.size(F.array_distinct(F.transform("columns", F.lower))) == width))
    return split.select(
        "line_no", *[F.when(good, F.col(c)).alias(c) for c in ("table_name", "columns")],
        F.when(good, F.transform("written", lambda row: F.transform(row, _stored))).alias("rows"),
        F.when(~good, F.col("line")).alias("refused_line"))


def numbered_rows(inserts: DataFrame) -> DataFrame:
    """One row for each inserted row: ``table_name, row_no, columns, values``.

    ``row_no`` is its place among the rows of its table, from 1, by ``line_no`` (no number twice) and then as
    written.  Only the number of rows of each line is dealt by table, in blocks of lines; ``inserts`` is used
    twice and should be a stored table.
    """
    counts = inserts.where(F.col("rows").isNotNull()).select(
        "line_no", "table_name", F.size("rows").cast("long").alias("n"), F.floor(F.col("line_no") / _BLOCK).alias("block"))
    before = Window.partitionBy("table_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("table_name", "block").agg(F.sum("n").alias("n")).select(
        "table_name", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("block_start"))
    within = Window.partitionBy("table_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("start", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .join(blocks, ["table_name", "block"])
              .select("line_no", (F.col("block_start") + F.col("start")).alias("start")))
    return (inserts.join(starts, "line_no")
            .select("table_name", "start", "columns", F.posexplode("rows").alias("place", "values"))
            .select("table_name", (F.col("start") + F.col("place") + 1).alias("row_no"), "columns", "values"))


def row_cells(rows: DataFrame) -> DataFrame:
    """One row for each inserted row and column: ``table_name, row_no, column_name, value``."""
    return (rows.select("table_name", "row_no", F.explode(F.arrays_zip("columns", "values")).alias("cell"))
            .select("table_name", "row_no", F.col("cell.columns").alias("column_name"), F.col("cell.values").alias("value")))


def _typed(value: Column, declared: T.DataType) -> Column:
    if isinstance(declared, T.StringType):
        return value
    if isinstance(declared, T.DateType):
        return parse_date_text(value)
    if isinstance(declared, T.DecimalType):
        return parse_price_text(value).cast(declared)
    return parse_int_text(value, declared.simpleString())


def typed_table(rows: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """The inserted rows of table ``name`` under its declared schema, with ``row_no`` as id (the first column).

    Columns that the dump leaves out are NULL, or their default.  ``unreadable`` names the columns
    whose text isn't a value of the declared type; they are NULL.
    """
    id_column, *others = schema.fields
    lower = F.transform("columns", F.lower)
    by_name = rows.where(F.col("table_name") == name).select("row_no", F.map_from_arrays(lower, "values").alias("by_name"))
    columns, unreadable = [], []
    for field in others:
        text = F.try_element_at("by_name", F.lit(field.name))
        value = _typed(text, field.dataType)
        unreadable.append(F.when(text.isNotNull() & value.isNull(), field.name))
        default = DEFAULTS.get(name, {}).get(field.name)
        columns.append((value if default is None else F.coalesce(text, F.lit(default))).alias(field.name))
    return by_name.select(F.col("row_no").cast(id_column.dataType).alias(id_column.name), *columns,
                          F.array_compact(F.array(*unreadable)).alias("unreadable"))
