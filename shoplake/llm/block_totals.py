"""Totals over a whole table of what its blocks count, for vocabularies of any size.

The table is dealt into blocks of rows.  Each block sends every distinct value it holds, once, to
the task that adds up that part of the values; the totals come back to the blocks that asked.  A
value that occurs everywhere costs one entry per block, and no task holds all values.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_KEY = np.uint64((1 << 40) - 1)


def parts_of(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by the adding task, the tasks that occur, and where each one's entries begin."""
    bucket = (values >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    return order, found.astype(np.int64), np.append(first, len(order))


def pack(counts: np.ndarray) -> bytes:
    """Counts in one byte each; those of 255 and more follow in eight."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, np.int64, -1, n)
    return counts


def block_totals(body: DataFrame, buckets: int,
                 count: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Totals for the blocks of ``body`` (column ``block``), as packed rows for ``totals_of``.

    ``count`` gives the distinct 64-bit hashes of one block in ascending order, with their counts.
    Values are told apart by 40 bits within one of ``buckets`` parts.
    """
    def send(table: pa.Table) -> pa.Table:
        values, counts = count(table)
        order, found, first = parts_of(values, buckets)
        keys = (values & _KEY)[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
        counts = counts[order]
        spans = list(zip(first[:-1], first[1:]))
        return pa.table({"bucket": pa.array(found.astype(np.int32)),
                         "block": pa.array(np.full(len(found), table["block"][0].as_py(), np.int32)),
                         "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                         "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint8).reshape(-1, 5) for k in table["keys"].to_pylist()]
        counts = np.concatenate([unpack(c, len(k)) for c, k in zip(table["counts"].to_pylist(), keys)])
        ends = np.cumsum([len(k) for k in keys])
        wide = np.zeros((len(counts), 8), np.uint8)
        wide[:, :5] = np.concatenate(keys)
        _, where = np.unique(wide.view("<u8").ravel(), return_inverse=True)
        sums = np.bincount(where, counts)[where]
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "totals": pa.array([pack(x) for x in np.split(sums, ends[:-1])], pa.binary())})

    return (body.groupBy("block").applyInArrow(send, "bucket int, block int, keys binary, counts binary")
            .groupBy("bucket").applyInArrow(add, "block int, bucket int, totals binary"))


def totals_of(values: np.ndarray, replies: pa.Table, buckets: int) -> np.ndarray:
    """The totals of a block's distinct values, from the rows that came back to it."""
    order, found, first = parts_of(values, buckets)
    packed = dict(zip(replies["bucket"].to_pylist(), replies["totals"].to_pylist()))
    totals = np.empty(len(values))
    for k, a, b in zip(found, first[:-1], first[1:]):
        totals[order[a:b]] = unpack(packed[k], b - a)
    return totals
