"""Tables dealt out by key in pieces that a task can sort and group in memory.

Spark puts small shuffle partitions together by their compressed size.  Sale lines take a few bytes
each then, so one such partition may hold millions of them, which need gigabytes once they are sorted
and grouped.  Pieces are therefore counted in rows, and a larger table gets more of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one piece.
TASK_ROWS = 250_000


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys``, so that joining and grouping by them need no further shuffle.

    ``rows`` is the number of rows, if it is known; otherwise they are counted, which is quick for a stored table.
    """
    rows = df.count() if rows is None else rows
    if rows <= TASK_ROWS:
        return df.repartition(*keys)
    # fewer pieces than Spark's own number would be dealt out again for a join
    at_least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(at_least, -(-rows // TASK_ROWS)), *keys)
