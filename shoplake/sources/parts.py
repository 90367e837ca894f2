"""Tables that grow by many small additions, kept in few folders.

Every addition is a part of level 0.  When a level is full, its parts are put together into one part of
the next level.  After ``n`` additions there are fewer than ``FAN_IN`` parts on each of about
log(``n``) levels, and each row was written once for every level it passed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

#: Parts that are put together into one.
FAN_IN = 8


def read_parts(spark: SparkSession, paths: Mapping[str, str], name: str, schema: str) -> DataFrame:
    """All parts of table ``name`` that ``paths`` lists; no rows if there are none."""
    parts = [path for key, path in sorted(paths.items()) if key.split("/")[0] == name]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def add_part(spark: SparkSession, paths: Mapping[str, str], name: str, schema: str, path: str, folder: str,
             together: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN) -> dict[str, str]:
    """``paths`` with the written table ``path`` as one more part of table ``name``.

    ``together`` turns the rows of several parts into those of one.  Such parts are written below
    ``folder``; the ones they replace stay where they are for whoever still reads them.
    """
    paths, level = dict(paths), 0
    while True:
        full = [key for key in paths if key.startswith(f"{name}/{level}/")]
        if len(full) < fan_in - 1:
            return paths | {f"{name}/{level}/{len(full)}": path}
        parts = [paths.pop(key) for key in full] + [path]
        level += 1
        path = f"{folder}/{name}-{level}"
        together(spark.read.schema(schema).parquet(*parts)).write.parquet(path)
