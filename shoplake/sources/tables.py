"""Table sources and sinks.

Tables live as one Parquet dataset each, ``<base>/<name>.parquet``.  ``read_table`` always
applies the declared schema, so column pruning and filter pushdown reach the scan, and it refuses
a file whose physical schema disagrees instead of silently reading NULLs.  JDBC is offered for
shops that keep the tables in a database; reads are split into parallel range queries.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplake.schema import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _compatible(declared: T.StructType, found: T.StructType) -> list[str]:
    problems = []
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: declared {f.dataType.simpleString()}, "
                            f"found {have[f.name].simpleString()}")
    return problems


def read_table(spark: SparkSession, base: str, name: str, strict: bool = False,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<base>/<name>.parquet`` under the declared schema.

    With ``strict=True`` the file's own schema (footer metadata only) is compared first and a
    mismatch raises :class:`SchemaMismatch`, failing the job.
    """
    declared = schema or SCHEMAS[name]
    path = table_path(base, name)
    if strict:
        found = spark.read.parquet(path).schema
        problems = _compatible(declared, found)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Iterable[str] | None = None) -> str:
    """Write a table as Parquet.  ``mode`` is ``overwrite`` (a rerun replaces the table, or only
    the partitions it writes when ``partition_by`` is given) or ``append``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)
    return path


def commit_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Write several tables that belong together, so that readers see all of them or none.

    The tables go to a new folder of their own below ``root``, and one record that names them is written
    last.  A job that is stopped halfway leaves the tables of the last record as they were.  Returns the
    path of each table.
    """
    version = uuid.uuid4().hex
    paths = {name: write_table(df, f"{root.rstrip('/')}/versions/{version}/{name}", "error") for name, df in tables.items()}
    publish(spark, root, paths)
    return paths


def publish(spark: SparkSession, root: str, paths: dict[str, str], batch: int | None = None) -> None:
    """Make written tables the ones that :func:`committed_tables` names; a single row does it for all.

    ``batch`` marks the last batch of requests that the tables include.  One job at a time may publish
    below a ``root``.
    """
    record = spark.createDataFrame([(batch, paths)], _COMMIT)
    record.coalesce(1).write.mode("append").parquet(_commit_path(root, _commits(spark, root) + 1))


def committed_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """The paths of the tables last committed below ``root``; none if nothing was."""
    return last_commit(spark, root)[1]


def last_commit(spark: SparkSession, root: str) -> tuple[int | None, dict[str, str]]:
    """The mark and the tables of the last commit below ``root``.  Only its own record is read, however
    many came before."""
    number = _commits(spark, root)
    if not number:
        return None, {}
    row = spark.read.schema(_COMMIT).parquet(_commit_path(root, number)).first()
    return row["batch"], row["paths"]


_COMMIT = "batch long, paths map<string,string>"


def _commit_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/commits/number={number}"


def _commits(spark: SparkSession, root: str) -> int:
    """The number of the last complete commit, told by the names of the records alone; 0 without any."""
    try:
        records = spark.read.schema(_COMMIT).parquet(f"{root.rstrip('/')}/commits").inputFiles()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return max((int(r.rsplit("/number=", 1)[1].split("/")[0]) for r in records), default=0)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 1,
              schema: T.StructType | None = None) -> DataFrame:
    """Read a table over JDBC, split into ``partitions`` range queries on a numeric key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append") -> None:
    """Append (or overwrite) rows into a database table, one connection per partition."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in properties.items():
        w = w.option(k, v)
    w.save()


@dataclass
class ShopTables:
    """Lazy access to the tables of one folder: ``ShopTables(spark, base).sale_items``.

    ``appended`` names datasets of accepted rows by table; they are read behind the stored rows,
    so that reports see earlier changes without a copy of the table.  ``replaced`` names datasets
    to read instead of the stored tables, such as those of :func:`committed_tables`.
    """

    spark: SparkSession
    base: str
    appended: dict[str, str] | None = None
    replaced: dict[str, str] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

    def get(self, name: str, strict: bool = False) -> DataFrame:
        if name in (self.replaced or {}):
            stored = self.spark.read.schema(SCHEMAS[name]).parquet(self.replaced[name])
        else:
            stored = read_table(self.spark, self.base, name, strict=strict)
        if name not in (self.appended or {}):
            return stored
        return stored.unionByName(self.spark.read.parquet(self.appended[name]).select(*stored.columns))
