"""Groups of words that differ in one letter, to tell misspellings from the usual form.

One inserted, deleted or replaced letter changes the letter counts of a word by at most two in total.
So the words are points in a space with one axis for each letter, and those of each length lie in a k-d
tree.  A word asks the trees of its own length and of the lengths next to it; boxes that are too far away
are passed over, and the order of the letters settles what is left.  The upper part of large trees
divides the words into cells, which are searched side by side.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import reliable_checkpoint

#: A tree of more words than this is divided into cells of about this size.
CELL_WORDS = 1 << 14
#: The divisions are chosen from so many words of each cell.
CELL_SAMPLE = 64
#: Words of a leaf are compared one by one.
LEAF_WORDS = 128
#: Letters whose numbers agree in the last five bits share an axis; this never raises a distance.
AXES = 32
#: Different words that a task counts before it passes them on.
COUNTED = 200_000


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 1) -> DataFrame:
    """``word, n`` for all runs of Latin letters (to U+00FF); A to Z count as small letters."""
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              names=["word", "n"])
        seen: Counter[str] = Counter()
        for batch in batches:
            for whole in batch.column(0).to_pylist():
                seen.update(pattern.findall((whole or "").encode().lower().decode()))  # bytes.lower changes A to Z only
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has the letters of each axis."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    where = np.repeat(np.arange(len(words)), sizes) * AXES + letters % AXES
    return np.bincount(where, minlength=len(words) * AXES).reshape(-1, AXES).astype(np.int32)


def build(points: np.ndarray, leaf: int, at: np.ndarray | None = None):
    """A k-d tree as nested ``(axis, limit, low, high)``; leaves hold the numbers of their points.

    The low side has at most ``limit`` letters of the axis.  Equal points are not divided.
    """
    at = np.arange(len(points)) if at is None else at
    if len(at) > leaf:
        axis = int(points[at].var(0).argmax())
        value = points[at, axis]
        limit = min(int(np.median(value)), int(value.max()) - 1)
        low = value <= limit
        if low.any():
            return axis, limit, build(points, leaf, at[low]), build(points, leaf, at[~low])
    return at


def visit(tree, queries: np.ndarray, radius: int, found: Callable[[np.ndarray, np.ndarray], None]) -> None:
    """Call ``found(leaf, numbers of the queries)`` for all leaves whose box is within ``radius``."""
    def descend(node, at: np.ndarray, distance: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        if not len(at):
            return
        if isinstance(node, np.ndarray):
            return found(node, at)
        axis, limit, below, above = node
        value = queries[at, axis]
        outside = np.maximum(low[axis] - value, 0) + np.maximum(value - high[axis], 0)
        for child, a, b in ((below, low[axis], limit), (above, limit + 1, high[axis])):
            now = distance - outside + np.maximum(a - value, 0) + np.maximum(value - b, 0)
            box = low.copy(), high.copy()
            box[0][axis], box[1][axis] = a, b
            descend(child, at[now <= radius], now[now <= radius], *box)

    descend(tree, np.arange(len(queries)), np.zeros(len(queries), np.int64),
            np.zeros(AXES, np.int64), np.full(AXES, np.iinfo(np.int32).max, np.int64))


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as a table of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in ``a`` become those beside them in ``b`` by exactly one edit.

    Both are tables of letters, whose lengths differ by one at most.
    """
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= short.shape[1]


def near_words(members: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a query and a member one edit apart, as their numbers.

    The members have one length, the queries one that differs by one at most.
    """
    points, asked = letter_counts(members), letter_counts(queries)
    letters, asked_letters = _letters(members), _letters(queries)
    radius = 2 if len(members[0]) == len(queries[0]) else 1
    # exact in 32 bits; letters beyond the 255th are passed over, which never raises a distance
    small, asked_small = (np.minimum(x, 255).astype(np.float32) for x in (points, asked))
    squares, asked_squares = (np.square(x).sum(1) for x in (small, asked_small))
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def compare(leaf: np.ndarray, at: np.ndarray) -> None:
        for some in np.array_split(at, 1 + len(at) * len(leaf) // 1_000_000):
            # between words of such lengths the sum of squares is at most the radius just when the distance is
            apart = asked_squares[some, None] + squares[leaf] - 2 * (asked_small[some] @ small[leaf].T)
            q, m = np.divmod(np.flatnonzero(apart <= radius), len(leaf))
            q, m = some[q], leaf[m]
            right = one_edit(asked_letters[q], letters[m])
            pairs.append((q[right], m[right]))

    visit(build(points, LEAF_WORDS), asked, radius, compare)
    return np.concatenate([q for q, _ in pairs]), np.concatenate([m for _, m in pairs])


def _cells(words: DataFrame) -> dict[int, object]:
    """The upper trees of the lengths with many words; their leaves hold the number of a cell.

    Only some words for each cell are read to the driver, chosen by their hash.
    """
    sizes = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL_WORDS).collect()
    trees = {}
    share = CELL_SAMPLE / CELL_WORDS
    chosen = words.where(F.length("word").isin([r["length"] for r in sizes])).where(
        F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sampled: dict[int, list[str]] = {}
    for r in chosen.select("word").collect() if sizes else []:
        sampled.setdefault(len(r["word"]), []).append(r["word"])
    for length, some in sampled.items():
        numbers = iter(range(len(some)))

        def numbered(node):
            if isinstance(node, np.ndarray):
                return np.array([next(numbers)])
            return node[0], node[1], numbered(node[2]), numbered(node[3])

        trees[length] = numbered(build(letter_counts(sorted(some)), CELL_SAMPLE))
    return trees


def _search(words: DataFrame) -> DataFrame:
    """For each word: ``n_near``, the number of words one edit away, and ``best``, the commonest of them."""
    trees = words.sparkSession.sparkContext.broadcast(_cells(words))  # one node for some thousand words
    whole = np.zeros(1, np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to the cell it lies in, and to those that may hold words near it."""
        for batch in batches:
            listed = batch["word"].to_pylist()
            lengths = np.fromiter(map(len, listed), np.int64, len(listed))
            points = letter_counts(listed)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                for near, radius in ((length, 0), (length - 1, 1), (length, 2), (length + 1, 1)):
                    def found(leaf: np.ndarray, some: np.ndarray) -> None:
                        sent.append((int(leaf[0]), at[some]))
                    sent: list[tuple[int, np.ndarray]] = []
                    visit(trees.value.get(near, whole), points[at], radius, found)
                    for cell, some in sent:
                        rows = batch.take(pa.array(some))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), near), pa.int64()), pa.array(np.full(len(some), cell), pa.int64()),
                             pa.array(np.full(len(some), radius == 0)), rows["word"], rows["n"]],
                            names=["length", "cell", "member", "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        inside = group.filter(group["member"]).sort_by("word")
        members, counts = inside["word"].to_pylist(), inside["n"].to_numpy()
        asked = group.filter(pa.compute.invert(group["member"]))
        queries = asked["word"].to_pylist()
        n_near, best = np.zeros(len(queries), np.int64), np.full(len(queries), -1)
        for length in {len(q) for q in queries} if members else ():
            at = np.array([k for k, q in enumerate(queries) if len(q) == length])
            q, m = near_words(members, [queries[k] for k in at])
            order = np.lexsort((m, -counts[m], q))  # the commonest first, then the smallest
            found, first, n = np.unique(q[order], return_index=True, return_counts=True)
            n_near[at[found]], best[at[found]] = n, m[order][first]
        some = np.flatnonzero(best >= 0)
        return pa.table({"word": asked["word"].take(pa.array(some)), "n_near": pa.array(n_near[some]),
                         "near_n": pa.array(counts[best[some]], pa.int64()),
                         "near": pa.array([members[k] for k in best[some]], pa.string())})

    sent = words.mapInArrow(send, "length bigint, cell bigint, member boolean, word string, n bigint")
    found = sent.groupBy("length", "cell").applyInArrow(search, "word string, n_near bigint, near_n bigint, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """For every word of ``counts`` (``word, n``), the usual form it may be a misspelling of.

    Two words are near if exactly one letter is inserted, deleted or replaced.  The ``form`` of a word is the
    near word with the largest ``n`` (the first in code-point order of several) if that is at least
    ``ratio`` times the word's own ``n``, else null.  ``root`` follows the forms to the last one, and is
    the word itself without a form.  Also returns ``n``, ``n_near`` (number of near words) and ``form_n``.
    Words must be distinct, of Latin letters to U+00FF; null and empty ones and those without ``n`` are left
    out.  An empty table gives an empty result.
    """
    words = reliable_checkpoint(counts.where("length(word) > 0 AND n IS NOT NULL").select("word", F.col("n").cast("bigint")))
    usual = -F.col("best.n") >= ratio * F.col("n")
    decided = reliable_checkpoint(words.join(_search(words), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    links = decided.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # each form has at least ratio times the n of its word, so chains are short; each round halves them
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 1), ratio)))):
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = reliable_checkpoint(links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return decided.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
