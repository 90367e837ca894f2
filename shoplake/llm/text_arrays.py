"""Words of UTF-8 text as numpy arrays, read straight from Arrow string buffers.

All separators used here are ASCII, so words can be found on the bytes of the text; offsets and
hashes then cost a few nanoseconds per byte instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one numpy step works on.
SLICE_BYTES = 4 << 20

#: ``True`` for the bytes of words that end at white space, and of words of letters and digits.
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
LETTER_OR_DIGIT = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128
                            for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_values[65:91] = _values[97:123]  # capitals hash as small letters
_powers: dict[int, np.ndarray] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column, and the offsets of each text in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]: at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one entry more than texts)."""
    inside = is_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    start[cuts] = inside[cuts]
    end[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers of the hash base modulo 2**64, from the zeroth."""
    found = _powers.get(inverse)
    if found is None or len(found) < n:
        found = np.full(max(n, 1 << 16), _BASE_INVERSE if inverse else _BASE, np.uint64)
        found[0] = 1
        found = _powers[inverse] = np.cumprod(found, dtype=np.uint64)
    return found[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and low bits of hashes can be used."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_word: np.ndarray,
                step: int = 1 << 16) -> np.ndarray:
    """64-bit hash of every word, without regard to the case of A to Z."""
    values = np.where(is_word, _values, np.uint64(0))  # separators add nothing to a word's sum
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + step, "right")))
        part = data[low: ends[last - 1]]
        at = starts[first:last] - low
        value = values[part] * powers(len(part))
        out[first:last] = np.add.reduceat(value, at) * powers(int(at[-1]) + 1, True)[at]
        first = last
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive entries (``len(hashes) - n + 1`` of them)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k: k + count]
    return mix(out)


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``limit`` bytes of text each; a text is never divided."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def with_text_columns(df: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], added: str,
                      text: str = "text", keep: list[str] | None = None,
                      limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns that ``compute`` makes from slices of its text column.

    ``added`` declares the new columns; they replace columns of the same name.  ``keep`` names
    the columns of ``df`` that the result carries (all by default); only these and the text leave
    the JVM.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    read = keep if text in keep else [*keep, text]  # the text is sent once
    source = df.select(*[F.col(f"`{c}`") for c in read])
    where, n = read.index(text), len(keep)
    schema = StructType(list(source.schema)[:n] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, where, limit):
                yield pa.RecordBatch.from_arrays(part.columns[:n] + compute(part.column(where)), names=schema.names)

    return source.mapInArrow(run, schema)
