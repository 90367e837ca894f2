"""Removal of lines that many documents share, such as menus, licences and disclaimers.

Every document's lines are normalised and hashed, the documents of each hash are counted over the whole
table, and the lines over the threshold leave every document but the first.  What stays is put together
again in the order of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text_arrays import slices, with_text_columns
from shoplake.session import reliable_checkpoint

_EDGES = " \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """For every line, the 128-bit hash of its normal form, or None if it is too short to compare.

    White space at both ends and the case of A to Z do not count.
    """
    lines = (text or "").encode().lower().decode().split("\n")  # bytes.lower changes A to Z only
    stripped = (line.strip(_EDGES) for line in lines)
    return [xxhash.xxh3_128_digest(line.encode()) if len(line) >= min_chars else None for line in stripped]


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 10,
                        min_documents: int = 2) -> DataFrame:
    """Every text without the lines that at least ``min_documents`` documents have.

    Such a line stays in the document with the smallest id, as often as it occurs there.  Lines are
    compared without white space at their ends and without regard to the case of A to Z; lines of less
    than ``min_chars`` characters always stay.  Returns ``doc_id``, ``text``, ``n_lines`` (before) and
    ``n_dropped``, one row for each row of ``docs``.  A null or empty text is one empty line.  Rows that
    share an id count as one document, those without an id too, which comes last.
    """
    body = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))

    def hashed(column: pa.Array) -> list[pa.Array]:
        keys = [list({k for k in line_keys(t, min_chars) if k}) for t in column.to_pylist()]
        return [pa.array(keys, pa.list_(pa.binary()))]

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index("text")):
                texts, sizes, dropped = [], [], []
                for whole, gone in zip(part["text"].to_pylist(), part["gone"].to_pylist()):
                    lines = kept = (whole or "").split("\n")
                    if gone:
                        gone = set(gone)
                        kept = [line for line, key in zip(lines, line_keys(whole, min_chars)) if key not in gone]
                    texts.append("\n".join(kept))
                    sizes.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"])

    # one row for each document and line; a line found everywhere is counted in parts
    holders = reliable_checkpoint(with_text_columns(body, hashed, "keys array<binary>", keep=["doc_id"])
                                  .select("doc_id", F.explode("keys").alias("key")).distinct())
    shared = reliable_checkpoint(holders.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                                 .where(F.col("n") >= min_documents).select("key", "first"))
    gone = (holders.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("first")))
            .groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("key").alias("gone")))
    marked = body.join(gone, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "gone")
    return marked.mapInArrow(rebuilt, f"doc_id {dict(body.dtypes)['doc_id']}, text string, n_lines bigint, n_dropped bigint")
