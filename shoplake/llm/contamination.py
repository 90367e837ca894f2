"""Benchmark decontamination by suffix arrays over the training texts.

Every slice of the training table is a shard with its own suffix array over words.  Each suffix of
a benchmark item is looked up in it by binary search, which gives all verbatim matches with their
places; documents with too many matched words can then be removed.
"""

from __future__ import annotations

import functools
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text_arrays import (LETTER_OR_DIGIT, run_hashes, text_buffer, with_text_columns,
                                      word_hashes, word_spans)
from shoplake.session import reliable_checkpoint

#: Words that must agree for a match; a shorter benchmark item must agree as a whole.
WINDOW = 13
#: Benchmark text that is sent to the executors at once; a larger benchmark is searched in parts.
PART_BYTES = 16 << 20
#: A training suffix enters the suffix array when it begins with this many words of a benchmark suffix.
ANCHOR = 4

MATCHES = "array<struct<document_word:int,n_words:int,item_id:string,item_word:int>>"


class Suffixes:
    """The suffixes of benchmark items that are long enough to count, with their first words."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        data, offsets = text_buffer(pa.array(texts, pa.string()))
        starts, ends, first = word_spans(data, offsets, LETTER_OR_DIGIT)
        words = word_hashes(data, starts, ends, LETTER_OR_DIGIT)
        sizes = np.diff(first)
        self.ids, self.window = ids, window
        begins = [np.arange(max(1, n - window + 1)) if n else np.arange(0) for n in sizes]
        self.item = np.repeat(np.arange(len(ids)), [len(b) for b in begins])
        self.word = np.concatenate([*begins, np.arange(0)]).astype(np.int64)
        self.length = np.minimum(sizes, window)[self.item]
        self.keys = prefix_keys(words, first[self.item] + self.word, first[self.item + 1], window)
        self.anchors = {}
        for n in range(1, min(ANCHOR, window) + 1):
            long_enough = self.length >= n if n == min(ANCHOR, window) else self.length == n
            at = (first[self.item] + self.word)[long_enough]
            if len(at):
                self.anchors[n] = np.unique(run_hashes(words, n)[at])


def prefix_keys(words: np.ndarray, at: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` words of the suffixes at ``at`` as byte strings that sort word by word."""
    where = at[:, None] + np.arange(n)
    inside = where < end[:, None]
    if not len(at):
        return np.zeros(0, f"S{8 * n}")
    picked = np.where(inside, words[np.minimum(where, len(words) - 1)] | np.uint64(1), np.uint64(0))
    return np.ascontiguousarray(picked.astype(">u8")).view(f"S{8 * n}").ravel()


def search(column: pa.Array, suffixes: Suffixes) -> list[pa.Array]:
    """Words of every text of one shard, and its longest matches with the benchmark suffixes."""
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets, LETTER_OR_DIGIT)
    words = word_hashes(data, starts, ends, LETTER_OR_DIGIT)
    n_docs = len(offsets) - 1
    chosen = []
    for n, anchors in suffixes.anchors.items():
        found = run_hashes(words, n)
        maybe = np.zeros(1 << 20, bool)
        maybe[anchors & np.uint64((1 << 20) - 1)] = True
        at = np.flatnonzero(maybe[found & np.uint64((1 << 20) - 1)])
        chosen.append(at[np.isin(found[at], anchors)])
    at = np.unique(np.concatenate([*chosen, np.arange(0)])).astype(np.int64)
    doc = np.searchsorted(first, at, "right") - 1
    keys = prefix_keys(words, at, first[doc + 1], suffixes.window)
    order = np.argsort(keys, kind="stable")  # the suffix array
    keys, at, doc = keys[order], at[order], doc[order]

    low = np.searchsorted(keys, suffixes.keys)
    padded = suffixes.keys.view(np.uint8).reshape(len(suffixes.keys), 8 * suffixes.window).copy()
    padded[np.arange(padded.shape[1]) >= 8 * suffixes.length[:, None]] = 255
    high = np.searchsorted(keys, padded.view(suffixes.keys.dtype).ravel(), "right")
    count = high - low
    query = np.repeat(np.arange(len(low)), count)
    entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    place, item = at[entry], suffixes.item[query]
    word, length = suffixes.word[query], suffixes.length[query]

    # matches that continue each other on both sides are one longer match
    order = np.lexsort((place, place - word, item))
    place, item, word, length, doc = (x[order] for x in (place, item, word, length, doc[entry]))
    joined = np.zeros(len(place), bool)
    joined[1:] = (item[1:] == item[:-1]) & (place[1:] == place[:-1] + 1) & (word[1:] == word[:-1] + 1) & (doc[1:] == doc[:-1])
    begin = np.flatnonzero(~joined)
    total = np.diff(np.append(begin, len(place))) - 1 + length[begin]
    order = np.lexsort((word[begin], item[begin], place[begin]))
    begin, total = begin[order], total[order]
    names = np.array([*suffixes.ids, ""], object)[item[begin]]
    per_doc = np.searchsorted(doc[begin], np.arange(n_docs + 1))
    matches = pa.StructArray.from_arrays(
        [pa.array((place[begin] - first[doc[begin]]).astype(np.int32)), pa.array(total.astype(np.int32)),
         pa.array(names, pa.string()), pa.array(word[begin].astype(np.int32))],
        names=["document_word", "n_words", "item_id", "item_word"])
    return [pa.array(np.diff(first).astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(per_doc.astype(np.int32)), matches)]


@functools.lru_cache(maxsize=2)
def _loaded(packed: bytes) -> Suffixes:
    return Suffixes(*pickle.loads(packed))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                      keep: list[str] | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with what each text shares word for word with the benchmark items.

    Words are runs of letters and digits, compared without the case of A to Z.  A match is
    ``window`` consecutive words of an item, or all words of a shorter item.  Added columns (they
    replace columns of these names): ``n_words``; ``n_hit``, the words inside any match;
    ``item_ids``, the matched items sorted as strings; ``matches``, every longest verbatim match
    with its places, counted in words from 0.  ``keep`` limits the other columns.

    Null texts have no words; items without words match nothing; a null item id reads as an empty
    string; repeated items count once.  A benchmark of more than ``part_bytes`` is searched part by
    part, so that what is broadcast stays within that size; the table is never shuffled.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item_id"))).first()[0] or 0
    parts = max(1, -(-int(size) // part_bytes))
    kept = [c for c in (docs.columns if keep is None else keep)
            if c.lower() not in ("n_words", "n_hit", "item_ids", "matches")]
    carried = kept if parts == 1 else [*kept, *([] if text in kept else [text])]
    found = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*carried, text])])
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        packed = docs.sparkSession.sparkContext.broadcast(
            pickle.dumps(([r[0] for r in rows], [r[1] for r in rows], window)))
        found = with_text_columns(found, lambda column, b=packed: search(column, _loaded(b.value)),
                                  f"n_words bigint, __part {MATCHES}", text, [*carried, *(["matches"] if part else [])])
        found = found.withColumn("matches", F.concat("matches", "__part") if part else F.col("__part")).drop("__part")
        if parts > 1:
            found = reliable_checkpoint(found)
    # words inside matches: intervals in order of their start, each counted from where the last ended
    n_hit = F.aggregate(
        F.array_sort("matches"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, m: F.struct(
            F.greatest(a["end"], m["document_word"] + m["n_words"]).alias("end"),
            (a["total"] + F.greatest(F.lit(0), m["document_word"] + m["n_words"]
                                     - F.greatest(a["end"], m["document_word"]))).alias("total")),
        lambda a: a["total"].cast("long"))
    return found.select(*[F.col(f"`{c}`") for c in kept], "n_words", n_hit.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))).alias("item_ids"),
                        "matches")


def contaminated(share_percent: int = 5):
    """Whether at least ``share_percent`` of a document's words lie in matches."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= share_percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      share_percent: int = 5) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages, all columns as they were."""
    names = [f"c{k}" for k in range(len(docs.columns))]  # so that no column hides one of the result
    found = benchmark_matches(docs.toDF(*names), benchmark, names[docs.columns.index(text)])
    return found.where(~contaminated(share_percent)).select(*names).toDF(*docs.columns)
