"""Consecutive identifiers for appended rows.

A global ``row_number()`` runs in a single task.  Here the rows are dealt into ranges of the stated
order and stored together with their place in the range, so that a lost executor cannot change
them.  An id is that place plus the rows of the ranges before, of which there are as many as tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import reliable_checkpoint


def current_max(existing: DataFrame, id_col: str) -> int:
    """Largest id in the table, 0 when it is empty (one scalar aggregate)."""
    v = existing.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0


def assign_ids(batch: DataFrame, existing: DataFrame, id_col: str, order_by: str,
               start_after: int | None = None) -> DataFrame:
    """Give each row of ``batch`` the id ``max(existing.id_col) + position`` where position is
    1-based in ``order_by`` order (a unique, non-NULL column).  Positions alone when the table is
    empty."""
    base = current_max(existing, id_col) if start_after is None else start_after
    # the generated number holds the range in its upper bits and the place in the lower 33
    placed = reliable_checkpoint(batch.repartitionByRange(order_by).sortWithinPartitions(order_by)
                                 .withColumn("_place", F.monotonically_increasing_id()))
    range_of = F.shiftright("_place", 33)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(range_of.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
               .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    place = F.col("_place") - F.shiftleft(F.col("_range"), 33)
    return (placed.withColumn("_range", range_of).join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (F.lit(base) + F.col("_before") + place + 1).cast("bigint"))
            .drop("_range", "_before", "_place"))
