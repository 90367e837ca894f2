"""Byte-level BPE encoding and decoding of whole tables, cut at forced token boundaries.

Two neighbouring bytes that occur inside no token of the vocabulary can never be merged, so every
tokenisation has a boundary between them.  Texts are cut at such places; the fragments, most of
them words that occur again and again, are encoded once per slice of the table and independently
of each other, and each text's tokens are those of its fragments in order.
"""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplake.llm.text_arrays import text_buffer, with_text_columns


#: How byte-level BPE divides a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_symbol() -> dict[str, int]:
    """The bytes behind the printable characters that spell tokens in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes follow, in order, from
    code point 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """A vocabulary file with the table of certain cuts that follows from its tokens."""

    def __init__(self, vocabulary_json: str):
        import tiktoken

        spec = json.loads(vocabulary_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = byte_of_symbol()
        tokens = {i: bytes(byte[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        tokens = {i: t for i, t in tokens.items() if i not in self.special.values()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        order = [bytes([b]) for b in range(256)] + [bytes(byte[c] for c in a + b) for a, b in merges]
        ranks = {t: k for k, t in reversed([*enumerate(order)])}
        self.merger = tiktoken.Encoding("merges", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        of_bytes = {t: i for i, t in tokens.items()}
        self.rank_of_special = {t: len(order) + k for k, t in enumerate(self.special)}
        self.id_of_rank = np.array([of_bytes[t] for t in order] + [*self.special.values()], np.int32)
        self.cuts = self._certain_cuts([*tokens.values()])
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    @staticmethod
    def _certain_cuts(tokens: list[bytes]) -> np.ndarray:
        """For each pair of bytes, whether a text may be cut between them.

        The pair must occur inside no token.  Besides, the cut must not change how the text is
        divided into words before merging: an apostrophe may begin a contraction or not depending
        on what precedes it, white space before a word is divided by what follows it, and a
        character must stay whole.
        """
        free = np.ones((256, 256), bool)
        for t in tokens:
            a = np.frombuffer(t, np.uint8)
            free[a[:-1], a[1:]] = False
        space = np.zeros(256, bool)
        space[[9, 10, 11, 12, 13, 32]] = True
        visible = np.arange(256) < 128
        visible[:33] = visible[127] = False
        right = np.arange(256)
        allowed = space[None, :] | (visible[:, None] & ((right < 128) | (right >= 0xC0)) & (right != 39))
        return free & allowed

    def encode(self, column: pa.Array) -> pa.Array:
        """Token ids of every text, as a list column; a null text has none."""
        data, offsets = text_buffer(column)
        if not len(data):
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(offsets), np.int32)), pa.array([], pa.int32()))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts[data[:-1], data[1:]]
        cut[offsets] = True
        for word in self.special:  # written out in a text, a special token is one fragment
            self._isolate(data, word.encode(), cut, offsets)
        at = np.flatnonzero(cut)
        fragments = pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                          [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = fragments.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string()).to_pylist()
        encoded = [[self.rank_of_special[t]] if t in self.special else self.merger.encode_ordinary(t)
                   for t in distinct]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = self.id_of_rank[np.fromiter(itertools.chain.from_iterable(encoded), np.int32, int(sizes.sum()))]
        which = coded.indices.to_numpy()
        count = sizes[which]
        ends = np.cumsum(count)
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])[which]
        ids = flat[np.arange(ends[-1]) + np.repeat(first - (ends - count), count)]
        totals = np.concatenate([[0], ends])[np.searchsorted(at, offsets)]
        return pa.ListArray.from_arrays(pa.array(totals.astype(np.int32)), pa.array(ids))

    @staticmethod
    def _isolate(data: np.ndarray, word: bytes, cut: np.ndarray, offsets: np.ndarray) -> None:
        whole, start = data.tobytes(), 0
        while (start := whole.find(word, start)) >= 0:
            end = start + len(word)
            inner = np.searchsorted(offsets, start, "right")
            if inner == len(offsets) or offsets[inner] >= end:  # it lies in one text
                cut[start + 1: end] = False
                cut[[start, end]] = True
                start = end
            else:
                start += 1

    def decode(self, column: pa.Array) -> pa.Array:
        """The texts that lists of token ids stand for; bytes that are no UTF-8 are replaced."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column, []) if column.null_count else column
        offsets = column.offsets.to_numpy()
        ids = column.values.to_numpy()[offsets[0]: offsets[-1]]
        sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        table = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        count = sizes[ids]
        ends = np.cumsum(count)
        first = (np.cumsum(sizes) - sizes)[ids]
        data = table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)]
        at = np.concatenate([[0], ends])[offsets - offsets[0]]
        raw = pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                    [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in raw.to_pylist()], pa.string())


@functools.lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def _shared_source(df: DataFrame, vocabulary_file: str):
    """The vocabulary file's text, sent once to every executor (a few MB, whatever the table)."""
    with open(vocabulary_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, vocabulary_file: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``df`` with the column ``token_ids``: the whole text encoded with a byte-level BPE vocabulary.

    ``vocabulary_file`` is a ``tokenizer.json`` with byte-level BPE and no normaliser.  Special
    tokens written out in a text are encoded as such; none are added.  Null and empty texts have
    no tokens.  A column of ``df`` named ``token_ids`` is replaced.  ``keep`` limits the columns.
    """
    source = _shared_source(df, vocabulary_file)
    return with_text_columns(df, lambda column: [_vocabulary(source.value).encode(column)],
                             "token_ids array<int>", text, keep)


def decode_tokens(df: DataFrame, vocabulary_file: str) -> DataFrame:
    """``df`` with the column ``decoded``: the text that ``token_ids`` stands for."""
    from pyspark.sql.types import StringType, StructField, StructType

    source = _shared_source(df, vocabulary_file)
    rows = df.drop("decoded")
    where = rows.columns.index("token_ids")

    def run(batches):
        vocabulary = _vocabulary(source.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, vocabulary.decode(part.column(where))], names=[*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", StringType())]))
