"""Exact deduplication: group by a 128-bit content hash, then compare the bytes inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import reliable_checkpoint

#: The characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Which row of every group of equal texts stays.

    Texts are equal when they agree after deleting white space.  The row with the most code
    points in its original text stays, of several such rows the one with the smallest id.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  A null text is an empty text; empty texts form a group
    like any other.  Rows that repeat an id count towards the group; all of them carry the same
    answer.  An empty table gives an empty result.  Other columns are ignored.

    The texts are hashed once into a table of small rows.  Only texts whose hash repeats are
    compared with each other; a text that differs in spite of an equal hash takes its own bytes as a
    second grouping key.
    """
    body = docs.select(F.col(f"`{id_col}`").alias("doc_id"), normalized(F.col(f"`{text}`")).alias("body"),
                       F.char_length(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).alias("points"))
    keys = reliable_checkpoint(body.select(
        "doc_id", "points", F.unhex(content_hash(F.col("body"))).alias("hash"),
        F.unhex(F.sha2("body", 256)).alias("sha")))

    repeated = keys.groupBy("hash").count().where("count > 1").select("hash")
    hashed = body.select("doc_id", "body", F.unhex(content_hash(F.col("body"))).alias("hash"))
    # the bytes of a group are all equal when its smallest and its largest text are
    collided = reliable_checkpoint(
        hashed.select("hash", "body").join(repeated, "hash").groupBy("hash")
        .agg(F.min("body").alias("first_body"), F.max("body").alias("last_body"))
        .where("first_body <> last_body").select("hash", "first_body"))
    if collided.isEmpty():
        rows = keys.withColumn("other", F.lit(None).cast("string"))
    else:
        unlike = (hashed.join(collided, "hash").where("body <> first_body")
                  .select(F.col("doc_id").alias("unlike_id"), F.col("body").alias("other")).distinct())
        rows = keys.join(unlike, F.col("doc_id").eqNullSafe(F.col("unlike_id")), "left")
    groups = rows.groupBy(F.col("hash").alias("group_hash"), F.col("other").alias("group_other")).agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("points")).alias("points"), F.col("doc_id").alias("id"))).alias("keeper"))
    same = (F.col("hash") == F.col("group_hash")) & F.col("other").eqNullSafe(F.col("group_other"))
    return rows.join(groups, same).select(
        "doc_id", F.col("keeper.id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("keeper.id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns as they were.

    Rows that share an id, or have none, are told apart by their texts; of rows with equal id and text
    one with the longest original text stays.
    """
    answers = exact_groups(docs, id_col, text)
    ids = answers.groupBy(F.col("doc_id").alias("__id")).agg(F.count("*").alias("__n"), F.min("kept").alias("__kept"))
    same_id = F.col(f"`{id_col}`").eqNullSafe(F.col("__id"))
    single = docs.join(ids.where("__n > 1 OR NOT __kept").select("__id"), same_id, "left_anti")
    shared = reliable_checkpoint(ids.where("__n > 1").select("__id"))
    if shared.isEmpty():
        return single
    body = F.col(f"`{text}`").cast("string")
    kept = answers.where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__kept_sha")).distinct()
    copies = Window.partitionBy(f"`{id_col}`", "__sha").orderBy(F.desc(F.char_length(F.coalesce(body, F.lit("")))), body)
    several = (docs.join(shared, same_id, "left_semi").withColumn("__sha", F.sha2(normalized(F.col(f"`{text}`")), 256))
               .join(kept, same_id & (F.col("__sha") == F.col("__kept_sha")), "left_semi")
               .withColumn("__copy", F.row_number().over(copies)).where("__copy = 1"))
    return single.union(several.drop("__sha", "__copy"))
