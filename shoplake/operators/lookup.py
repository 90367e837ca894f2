"""Stored rows that a batch of requests refers to, found without moving the stored table.

A day's requests name a small part of the sales of many years.  The batch's keys are sent to the stored
rows, not the other way round: the range of the keys skips whole files and row groups, and what is left is
filtered where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.spread import spread

#: Batches of up to so many rows are sent to every executor (two keys of them take some 16 MB).
SMALL_BATCH = 1_000_000


def key_ranges(batch: DataFrame, *keys: str) -> dict[str, tuple]:
    """Smallest and largest value of each key, and under ``""`` the number of rows, in one pass."""
    row = batch.agg(F.count(F.lit(1)), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    return {"": (row[0],)} | {k: (row[1 + 2 * i], row[2 + 2 * i]) for i, k in enumerate(keys)}


def rows_named_by(stored: DataFrame, batch: DataFrame, keys: list[str], ranges: dict[str, tuple],
                  small_batch: int = SMALL_BATCH) -> DataFrame:
    """The rows of ``stored`` whose ``keys`` occur together in ``batch``; NULL keys match nothing.

    ``ranges`` are the batch's :func:`key_ranges`.  A batch of more than ``small_batch`` rows is joined
    like any other table.
    """
    for k in keys:
        stored = stored.where(F.col(k).between(*ranges[k]))
    named = batch.select(*keys).distinct()
    if ranges[""][0] <= small_batch:
        return stored.join(F.broadcast(named), keys, "left_semi")
    return spread(stored, *keys).join(named, keys, "left_semi")
