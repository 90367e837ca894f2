"""Stretches of text that repeat the same words over and over, such as looping machine output.

Squares (a passage followed at once by itself) are caught by completed blocks of 1, 2, 4, ... words.
A catcher waits for its block to come again: every appended word ends a suffix of the block's size,
which is compared with the block while it begins within the next block.  Catchers that succeed one
after the other at the same distance see the same repetition, so their squares merge into one run.
All words of a slice of texts are appended at once, by comparing whole arrays.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.text_arrays import mix, with_text_columns

#: A run has at least so many words, and its period at least so many times.
LENGTH, TIMES = 24, 3

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, end, period`` of all runs in ``words`` (one 64-bit value for each word).

    Several texts may follow each other if a value that occurs nowhere else stands between them;
    ``longest`` is the number of words of the longest.  Needs some 8 bytes for each word and size of
    block.
    """
    n, size = len(words), 1
    suffixes = [words]  # for every size of block, the hash of the suffix that begins at each word
    runs = np.zeros((0, 3), np.int64)
    while TIMES * size <= longest:
        found = _merged(_caught(suffixes[-1], size, runs), size)
        for at, step in ((1, 1), (0, -1)):  # follow each repetition to its last and its first word
            reached = found[:, at]
            for k in range(len(suffixes) - 2, -1, -1):
                begin = reached if step > 0 else reached - (1 << k)
                fits = (begin >= 0) & (begin + found[:, 2] + (1 << k) <= n)
                here, there = begin[fits], (begin + found[:, 2])[fits]
                fits[fits] = suffixes[k][here] == suffixes[k][there]
                reached += step * (fits.astype(np.int64) << k)
        found[:, 1] += found[:, 2]
        enough = found[:, 1] - found[:, 0] >= np.maximum(LENGTH, TIMES * found[:, 2])
        runs = np.concatenate([runs, found[enough]])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        last = suffixes[-1]
        suffixes.append(mix(last[:-size] * _FACTOR + last[size:]))
        size *= 2
    return runs


def _caught(suffix: np.ndarray, size: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the blocks that come again, and the distances (from ``size`` to twice that).

    What a run of a smaller period explains is left out; only one such run can cover two blocks.
    """
    blocks = max(0, -(-len(suffix) // size) - 1)
    row = np.zeros((blocks + 1) * size, np.uint64)
    row[: len(suffix)] = suffix[: len(row)]
    again = np.flatnonzero(row[size:].reshape(blocks, size) == row[: blocks * size: size, None])
    block, distance = again // size, again % size + size
    if len(runs) and len(block):
        reach = np.maximum.accumulate(runs[:, 1])
        widest = np.maximum.accumulate(np.where(runs[:, 1] == reach, np.arange(len(runs)), 0))
        before = np.searchsorted(runs[:, 0], block * size, "right")
        run = runs[widest[np.maximum(before - 1, 0)]]
        known = (before > 0) & (run[:, 1] >= (block + 1) * size + distance) & (distance % run[:, 2] == 0)
        block, distance = block[~known], distance[~known]
    return block, distance


def _merged(caught: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """Neighbouring blocks that came again at one distance, as rows ``start, end, distance``.

    Rows with fewer blocks than the shortest run must hold are left out.
    """
    block, distance = caught
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    first = np.ones(len(block), bool)
    first[1:] = (np.diff(block) != 1) | (np.diff(distance) != 0)
    at = np.flatnonzero(first)
    count, distance = np.diff(np.append(at, len(block))), distance[at]
    starts = np.maximum(LENGTH, TIMES * distance) - distance - size + 1  # places where a block may begin
    enough = count >= starts // size
    rows = np.stack([block[at] * size, (block[at] + count) * size, distance], 1)
    return rows[enough].astype(np.int64)


def _measure(column: pa.Array) -> list[pa.Array]:
    texts = [(t or "").encode().split() for t in column.to_pylist()]  # at ASCII white space
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    values = np.empty(first[-1], np.uint64)
    for k, text in enumerate(texts):
        values[first[k]: first[k + 1] - 1] = np.fromiter(map(hash, text), np.int64, len(text)).view(np.uint64)
        values[first[k + 1] - 1] = mix(np.array([k], np.uint64) + _FACTOR)[0]  # between two texts
    runs = find_runs(values, max(map(len, texts), default=0))
    text_of = np.searchsorted(first, runs[:, 0], "right") - 1
    runs[:, :2] -= first[text_of, None]
    found: list[list[dict]] = [[] for _ in texts]
    kept = {k: np.ones(len(texts[k]), bool) for k in set(text_of.tolist())}
    for k, (start, end, period) in zip(text_of.tolist(), runs.tolist()):
        found[k].append({"start": start, "length": end - start, "period": period})
        kept[k][start + period: end] = False
    collapsed = [b" ".join(compress(text, kept[k]) if k in kept else text).decode() for k, text in enumerate(texts)]
    return [pa.array(found, pa.list_(RUN)), pa.array(collapsed, pa.string())]


def periodic_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with every text's ``runs`` and the text without their repeats, ``collapsed``.

    A run is a stretch of words that repeats with a smallest period at least three times and over 24
    words, and that goes on as far as it repeats.  Words end at ASCII white space and are equal only if
    all their characters are.  ``runs`` lists ``start`` (word number from 0), ``length`` and ``period``,
    by start and then period.  ``collapsed`` has one space between words and keeps the first period of
    each run, unless another run repeats it.  Null and empty texts have no runs and an empty
    ``collapsed``.  Every row is treated alone, repeated ones too.  Columns of ``docs`` named like the
    new ones are replaced; ``keep`` names those to return.
    """
    return with_text_columns(docs, _measure, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
                             text=text, keep=keep)
