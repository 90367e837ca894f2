"""Language-model scores by deleted interpolation of word and word-pair estimates.

Counts of words and pairs over the whole table come from ``block_totals``, so no task holds the
whole vocabulary and the heaviest words cost one entry for each block of texts.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.block_totals import block_totals, totals_of
from shoplake.llm.text_arrays import NOT_SPACE, mix, text_buffer, word_hashes, word_spans
from shoplake.session import job_dir

#: Text bytes of a block.
BLOCK_BYTES = 8 << 20
#: Every block's counts are left out in turn when the weights are learned, so there are several.
LEAST_BLOCKS = 16

END = np.uint64(0x5EED0F7E87)
_STEPS = 4  # bins for each doubling of a count or estimate


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every token and of every pair of tokens, and the first token of every text.

    Tokens are a text's words followed by one end mark, which also stands before the first word.
    """
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = word_hashes(data, starts, ends, NOT_SPACE)
    first = first + np.arange(len(first))
    tokens = np.full(first[-1], END)
    is_word = np.ones(len(tokens), bool)
    is_word[first[1:] - 1] = False
    tokens[is_word] = words
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), first


def distinct(tokens: np.ndarray, pairs: np.ndarray, learned: np.ndarray):
    """The block's distinct tokens and pairs in order, their learned counts, and where each occurs."""
    values, where = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([learned, learned]), len(values))
    return values, counts, where


def _bins(values: np.ndarray) -> np.ndarray:
    """Number of the logarithmic bin of each value; 0 holds the zeros."""
    with np.errstate(divide="ignore"):
        return np.where(values > 0, 400 + np.floor(np.log2(values) * _STEPS), 0).astype(np.int64)


def _value(bins: np.ndarray) -> np.ndarray:
    return np.where(bins > 0, 2.0 ** ((bins - 400 + 0.5) / _STEPS), 0.0)


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often share their weights: the number of doublings."""
    return np.where(counts > 0, 1 + np.log2(np.maximum(counts, 1)).astype(np.int64), 0)


def learn_weights(contexts: np.ndarray, words: np.ndarray, pairs: np.ndarray, events: np.ndarray,
                  n: float, v: float, rounds: int = 200) -> np.ndarray:
    """Mixture weights of each context bucket by expectation-maximisation.

    Row ``b`` weighs, for contexts of bucket ``b``, the floor estimate, the word's and the pair's
    relative frequency.  A bucket's events are joined by ten that follow the overall weights, so a
    bucket that held no events uses those.
    """
    estimates = np.stack([(words + 0.5) / (n + 0.5 * (v + 1)), words / max(n, 1), pairs], 1)
    size = 64
    weights = np.full((size, 3), 1 / 3)
    overall = np.full(3, 1 / 3)
    for _ in range(rounds):
        joint = weights[contexts] * estimates
        share = joint / joint.sum(1, keepdims=True) * events[:, None]
        gained = np.stack([np.bincount(contexts, share[:, k], size) for k in range(3)], 1)
        overall = gained.sum(0) / gained.sum() if len(events) else overall
        new = gained + 10 * overall
        new[0, 2] = 0  # after an unseen context there is no pair estimate
        new /= new.sum(1, keepdims=True)
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = new
    return new


def interpolated_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text: str = "text",
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with a model learned from the rows where ``learn`` is true.

    Words are separated by ASCII white space and compared without the case of A to Z; each text
    ends with an end mark, counted as a token.  With ``c`` a count among the learned tokens, ``N``
    all of them and ``V`` the distinct ones, a token's probability after its predecessor is a
    mixture of ``(c + 0.5) / (N + 0.5 (V + 1))``, ``c / N`` and the pair's share of the
    predecessor's count.  The weights depend on how often the predecessor was seen and are learned
    on held-out counts: each block's own tokens, counted in all other blocks only.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens with ``c > 0``),
    ``train_tokens`` (N), ``base_score`` (log10 probability by the first of the three alone) and
    ``score`` (by the mixture).  A null or empty text is one end mark; a null ``learn`` is false; with nothing
    learned every token has the probability 1.  Rows with equal ids stay apart.
    """
    spark = docs.sparkSession
    body = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learned"),
                       F.col(f"`{text}`").cast("string").alias("text"))
    size = body.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = LEAST_BLOCKS + int(size) // block_bytes
    body = body.select("*", F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(11)), F.lit(blocks)).cast("int").alias("block"))
    id_type = dict(body.dtypes)["doc_id"]

    def tokens_of(table: pa.Table):
        tokens, pairs, first = grams(table["text"])
        learned = np.repeat(table["learned"].to_numpy(), np.diff(first)).astype(float)
        return first, learned, *distinct(tokens, pairs, learned)

    def look_up(table: pa.Table, replies: pa.Table) -> pa.Table:
        first, learned, values, own, where = tokens_of(table)
        totals = totals_of(values, replies, blocks)
        n = len(learned)
        word, pair, rest = totals[where[:n]], totals[where[n:]], (totals - own)[where]
        end = totals[np.searchsorted(values, END)]

        held = learned > 0
        context = np.concatenate([[(totals - own)[np.searchsorted(values, END)]], rest[:n - 1]])
        with np.errstate(divide="ignore", invalid="ignore"):
            share = np.where(context > 0, rest[n:] / context, 0)
        bins = (context_bucket(context) * 1000 + _bins(rest[:n])) * 1000 + _bins(share)
        bins, events = np.unique(bins[held], return_counts=True)
        types = np.add.reduceat(np.where(held, 1 / np.maximum(word, 1), 0), first[:-1])

        def per_text(counts: np.ndarray) -> pa.Array:
            return pa.Array.from_buffers(pa.binary(), len(first) - 1, [
                None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(counts.astype(np.float32))])

        only_first = [True] + [False] * (len(first) - 2)
        return pa.table({
            "doc_id": table["doc_id"], "learned": table["learned"], "types": pa.array(types),
            "n_tokens": pa.array(np.diff(first)), "end_count": pa.array(np.full(len(first) - 1, end)),
            "words": per_text(word), "pairs": per_text(pair),
            "bins": pa.array([bins if x else [] for x in only_first], pa.list_(pa.int64())),
            "events": pa.array([events if x else [] for x in only_first], pa.list_(pa.int64()))})

    replies = block_totals(body, blocks, lambda table: tokens_of(table)[2:4])
    looked_up = body.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        look_up, f"doc_id {id_type}, learned boolean, types double, n_tokens bigint, end_count double, "
                 "words binary, pairs binary, bins array<bigint>, events array<bigint>")
    path = f"{job_dir(spark, 'interpolation')}/{uuid.uuid4().hex}"
    looked_up.write.option("compression", "zstd").parquet(path)
    counted = spark.read.schema(looked_up.schema).parquet(path)

    # each learned occurrence of a word adds 1 / c, so that the sum is the number of distinct words
    n, v = counted.agg(F.sum(F.when(F.col("learned"), F.col("n_tokens"))), F.sum("types")).first()
    n, v = float(n or 0), float(round(v or 0))
    held = (counted.where(F.size("bins") > 0).select(F.explode(F.arrays_zip("bins", "events")).alias("x"))
            .groupBy("x.bins").agg(F.sum("x.events")).collect())
    bins, events = np.array([r[0] for r in held], np.int64), np.array([r[1] for r in held], float)
    weights = learn_weights(bins // 1_000_000, _value(bins // 1000 % 1000), _value(bins % 1000), events, n, v)

    def score(batches):
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            first = np.cumsum(sizes) - sizes
            word, pair = (np.frombuffer(b"".join(batch[c].to_pylist()), np.float32).astype(float) for c in ("words", "pairs"))
            context = np.concatenate([[0.0], word[:-1]])
            context[first] = batch["end_count"].to_numpy()
            floor = (word + 0.5) / (n + 0.5 * (v + 1))
            w = weights[context_bucket(context)]
            mixed = w[:, 0] * floor + w[:, 1] * word / max(n, 1) + w[:, 2] * pair / np.maximum(context, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["learned"], batch["n_tokens"],
                 pa.array(np.add.reduceat((word > 0).astype(np.int64), first)),
                 pa.array(np.full(len(sizes), int(n))), pa.array(np.add.reduceat(np.log10(floor), first)),
                 pa.array(np.add.reduceat(np.log10(mixed), first))],
                names=["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("doc_id", "learned", "n_tokens", "end_count", "words", "pairs").mapInArrow(
        score, f"doc_id {id_type}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
