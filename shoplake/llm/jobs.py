"""Corpus jobs: each reads the tables of a folder, applies one operator to all rows and returns
a compact account of the result (ids, counts, flags and digests of the texts or tokens)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (byte_pairs, contamination, exact_dedup, interpolation, page_text, repeated_lines,
                          repeated_spans, shuffled_shards, similar_texts, toxicity)
from shoplake.session import job_dir

#: Toxicity from which a document counts as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = contamination.benchmark_matches(_table(spark, folder, "documents"),
                                            _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0)).alias("longest_match"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the row that stays of those with the same text."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def shuffled_training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents into eight shuffled shards and list where each document went."""
    path = f"{job_dir(spark, 'shuffled_shards', folder)}/{uuid.uuid4().hex}"
    written = shuffled_shards.write_shuffled(_table(spark, folder, "documents"), path)
    return written.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
                          F.col("slot").cast("long").alias("slot"), F.col("grown_shard").cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document, decode the tokens again, and return digests of both.

    The vocabulary is ``byte_bpe_50k.json`` of the folder in TOKENIZER_DIR unless a file is given.
    """
    path = _vocabulary(vocabulary_file)
    coded = byte_pairs.encode_texts(_table(spark, folder, "documents"), path, keep=["doc_id"])
    return byte_pairs.decode_tokens(coded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def interpolated_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = interpolation.interpolated_scores(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connect documents that share at least 85 % of their four-word shingles."""
    return similar_texts.similar_components(_table(spark, folder, "documents"), n=4, percent=85)


def texts_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that an earlier document, or an earlier place, already has."""
    return repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses because an earlier one has them, and a digest of the rest."""
    return repeated_lines.drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels; a quarter of the ids is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity.toxicity_scores(docs, toxicity.train(labelled_texts(spark, folder)), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a toxicity label, without those held out from learning; of two labels of one id, toxic counts."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    learned = (labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
               .groupBy("doc_id").agg(F.max("label").alias("label")))
    return toxicity.training_texts(learned, _table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
