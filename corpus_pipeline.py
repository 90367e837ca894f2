"""Preparation of a document table for training, stage by stage.

Each stage takes the documents that the one before kept, decides over all of them, and is written
as Parquet before the next one reads it.  A document stays out once a stage has rejected it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import byte_pairs, contamination, exact_dedup, jobs, similar_texts, toxicity
from shoplake.session import job_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    The model learns from the labelled documents of the folder, whatever ``docs`` still holds.  Null and
    empty texts stay, equal texts share their fate, and all columns of ``docs`` stay as they are.
    """
    names = [f"column_{k}" for k in range(len(docs.columns))]  # no column can clash with the score
    scored = toxicity.toxicity_scores(docs.toDF(*names), toxicity.train(jobs.labelled_texts(spark, sf_dir)),
                                      text=names[docs.columns.index("text")])
    return scored.where(F.col("toxicity") < jobs.TOXIC).select(*names).toDF(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts: the longest as written, then the smallest id.

    White space does not count; null and empty texts are equal."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by similar five-word shingles, the one with the smallest id.

    Texts without words are linked with nothing and stay."""
    return similar_texts.drop_similar(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no considerable passage of the benchmark; texts without words stay."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents with their tokens, none for null and empty texts."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("drop toxic documents", without_toxic),
    ("drop exact copies", without_exact_copies),
    ("drop near copies", without_near_copies),
    ("drop benchmark passages", without_benchmark_passages),
    ("encode as tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table.

    Every run writes its tables to a new folder below the session's shared folder.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    path = f"{job_dir(spark, 'corpus_pipeline', sf_dir)}/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
