"""Exact Jaccard join of texts on word shingles, by a matrix of tokens and groups of documents.

A document can only be similar to members of a group if the union of the group's tokens covers
enough of its own.  The bound is taken twice.  First each document is held against all others
together, which leaves the few with near copies.  These are gathered in groups around one
document that most of them are linked with; only groups whose tokens cover enough of a document
of another group are opened, and their members compared with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.block_totals import block_totals, totals_of
from shoplake.llm.components import connected_components
from shoplake.llm.text_arrays import NOT_SPACE, mix, run_hashes, text_buffer, word_hashes, word_spans
from shoplake.session import job_dir, reliable_checkpoint

BLOCK_BYTES = 8 << 20
#: Ways in which similar documents are brought together to find the centres of groups.
KEYS = 8


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every text's runs of ``n`` words, text after text, and where each begins.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = word_hashes(data, starts, ends, NOT_SPACE)
    sizes = np.diff(first)
    runs = run_hashes(words, n)
    doc = np.repeat(np.arange(len(sizes)), sizes)[: len(runs)]
    whole = np.arange(len(runs)) + n <= first[doc + 1]
    hashes, docs = [runs[whole]], [doc[whole]]
    for k in range(1, n):
        short = np.flatnonzero(sizes == k)
        if len(short):
            hashes.append(run_hashes(words, k)[first[short]] + np.uint64(k))
            docs.append(short)
    return distinct_sets(np.concatenate(hashes), np.concatenate(docs), len(sizes))


def distinct_sets(values: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, docs))
    values, docs = values[order], docs[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    return values[new], np.searchsorted(docs[new], np.arange(n_docs + 1))


def shared_tokens(body: DataFrame, blocks: int, sets: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
                  percent: int) -> DataFrame:
    """What each document shares with all others together.

    ``sets`` gives the token sets of a block's rows; a column ``n`` of ``body``, if there is one,
    holds the sizes of sets that were already reduced.  Returns ``doc_id``, the set's size ``n``, a
    128-bit signature of its tokens, and for documents that may have a similar partner
    ``tokens``, those that other documents have too, and ``keys`` by which similar sets meet.
    """
    def count(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(sets(table)[0], return_counts=True)

    def reduce(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, first = sets(table)
        sizes = np.diff(first)
        n = table["n"].to_numpy() if "n" in table.column_names else sizes
        values, where = np.unique(tokens, return_inverse=True)
        shared = totals_of(values, replies, blocks)[where] > 1 if len(values) else np.zeros(0, bool)
        before = np.concatenate([[0], np.cumsum(shared)])
        kept = before[first[1:]] - before[first[:-1]]
        possible = (kept > 0) & (100 * kept >= percent * n)
        chosen = shared & np.repeat(possible, sizes)
        tokens_kept, some = tokens[chosen], np.flatnonzero(possible)
        begins = np.concatenate([[0], np.cumsum(np.where(possible, kept, 0))])
        keys = np.zeros((len(some), KEYS), np.int64)
        for k in range(KEYS if len(some) else 0):
            keys[:, k] = np.minimum.reduceat(mix(tokens_kept + np.uint64(k)), begins[some]).view(np.int64)

        def signature(values: np.ndarray) -> pa.Array:
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
            return pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64))

        empty = pa.array(~possible)
        keys_at = np.concatenate([[0], np.cumsum(possible)]) * KEYS
        return pa.table({
            "doc_id": table["doc_id"], "n": pa.array(n.astype(np.int64)),
            "sum_a": signature(mix(tokens)), "sum_b": signature(mix(tokens ^ np.uint64(0xABCDEF12345))),
            "tokens": pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(tokens_kept.view(np.int64)), mask=empty),
            "keys": pa.ListArray.from_arrays(pa.array(keys_at.astype(np.int32)), pa.array(keys.ravel()), mask=empty)})

    id_type = dict(body.dtypes)["doc_id"]
    replies = block_totals(body, blocks, count)
    return body.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        reduce, f"doc_id {id_type}, n bigint, sum_a bigint, sum_b bigint, tokens array<bigint>, keys array<bigint>")


def _block(blocks: int):
    return F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(blocks)).cast("int").alias("block")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("tokens_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("tokens_b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(a, "a").join(b, "b").withColumn("common", common)
            .where(F.lit(100) * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
            .select("a", "b"))


def similar_components(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which documents are connected by links between similar texts.

    Words are separated by ASCII white space and compared without the case of A to Z; a document's
    set holds its distinct runs of ``n`` words, or all words if it has fewer.  Two documents are
    linked when the sets' common part is at least ``percent`` hundredths of their union.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links reach, its own included.  Null and empty texts have no shingles and no links.
    Equal sets are compared as one.  The result is exact up to collisions of 64-bit hashes.  Ids
    must be unique integers.
    """
    spark = docs.sparkSession
    body = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    size = body.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // block_bytes
    path = f"{job_dir(spark, 'similar_texts')}/{uuid.uuid4().hex}"
    found = shared_tokens(body.select("*", _block(blocks)), blocks, lambda t: shingle_sets(t["text"], n), percent)
    found.write.option("compression", "zstd").parquet(path)
    found = spark.read.schema(found.schema).parquet(path)

    same = ["n", "sum_a", "sum_b"]
    partners = found.where("tokens IS NOT NULL")
    classes = reliable_checkpoint(partners.groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    firsts = partners.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    def stored(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["tokens"].combine_chunks()
        first = column.offsets.to_numpy().astype(np.int64)
        return column.flatten().to_numpy().view(np.uint64), first - first[0]

    sets = reliable_checkpoint(shared_tokens(firsts.select("doc_id", "n", "tokens", _block(blocks)), blocks, stored, percent)
                               .where("tokens IS NOT NULL").drop("sum_a", "sum_b"))

    # groups: whoever shares a key is compared with the one among them that has most in common with others
    rank = F.struct((F.size("tokens") / F.col("n")).alias("share"), (-F.col("doc_id")).alias("id"))
    keyed = sets.withColumn("rank", rank).select("doc_id", "rank", F.posexplode("keys").alias("k", "key"))
    centres = keyed.groupBy("k", "key").agg(F.max("rank").alias("centre"))
    near = (keyed.join(centres, ["k", "key"]).where("rank <> centre")
            .select((-F.col("centre.id")).alias("a"), F.col("doc_id").alias("b"), "centre").distinct())
    star = reliable_checkpoint(_links(near.select("a", "b"), sets, percent))
    group = (near.join(star, ["a", "b"]).groupBy(F.col("b").alias("doc_id"))
             .agg((-F.max("centre")["id"]).alias("centre_id")))
    grouped = sets.join(group, "doc_id", "left").withColumn("group", F.coalesce("centre_id", "doc_id"))

    # matrix of tokens and groups: how many groups hold each token that more than one group has
    cells = grouped.select("doc_id", "n", "group", F.explode("tokens").alias("token"))
    held = (cells.groupBy("token", "group").agg(F.lit(1).alias("one")).groupBy("token").agg(F.count("*").alias("groups"))
            .where("groups > 1"))
    needed = F.ceil(F.col("n") * percent / 100)
    open_docs = (cells.join(held, "token").groupBy("doc_id", "n", "group")
                 .agg(F.sort_array(F.collect_list(F.struct("groups", "token"))).alias("open"))
                 .where(F.size("open") >= needed)
                 .select("doc_id", "n", "group", F.size("open").alias("most"),
                         F.slice(F.col("open.token"), F.lit(1), (F.size("open") - needed + 1).cast("int")).alias("rarest")))
    # similar documents have one of their rarest shared tokens in common; the smallest such token opens the pair
    left = reliable_checkpoint(open_docs).select("*", F.explode("rarest").alias("token"))
    right = left.select("token", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "group", "most", "rarest")])
    bound = F.least("most", "most_b")
    pairs = left.join(right, "token").where(
        (F.col("doc_id") < F.col("doc_id_b")) & (F.col("group") != F.col("group_b"))
        & (F.lit(100) * bound >= percent * (F.col("n") + F.col("n_b") - bound))
        & (F.array_min(F.array_intersect("rarest", "rarest_b")) == F.col("token")))
    links = star.union(_links(pairs.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")), sets, percent))

    component = connected_components(links)
    named = classes.join(component, F.col("first_id") == F.col("id"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return (found.drop("keys").join(named, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("tokens").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the smallest id of every component, all columns as they were."""
    dropped = (similar_components(docs, n, percent, id_col, text).where("doc_id <> component_id")
               .select(F.col("doc_id").alias("__id")))
    return docs.join(dropped, F.col(f"`{id_col}`") == F.col("__id"), "left_anti")
