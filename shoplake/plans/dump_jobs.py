"""Loading a shop's tables from the text dump of its database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import SCHEMAS
from shoplake.session import job_dir
from shoplake.sources import commit_tables, read_table, write_table
from shoplake.sources.sql_dump import numbered_rows, read_inserts, row_cells, typed_table

#: The tables that a dump is loaded into.
DUMPED_TABLES = ("customers", "products", "employees")


def load_sql_dump(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load customers, products and employees from the lines of a dump, without a running database.

    The three tables and ``refused_lines`` are published together, in place of those of an earlier run
    (``committed_tables(spark, out_dir)`` names them).  Returns every inserted value of any table:
    ``table_name, row_no, column_name, value``.
    """
    out = (out_dir or job_dir(spark, "load_sql_dump", base)).rstrip("/")
    inserts = spark.read.parquet(write_table(read_inserts(read_table(spark, base, "dump_lines")), f"{out}/inserts"))
    rows = numbered_rows(inserts)
    tables = {name: typed_table(rows, name, SCHEMAS[name]) for name in DUMPED_TABLES}
    refused = inserts.where(F.col("refused_line").isNotNull()).select("line_no", F.col("refused_line").alias("line"))
    commit_tables(spark, out, {**tables, "refused_lines": refused})
    return row_cells(rows)
