"""Removal of passages that occur elsewhere: every run of several consecutive sentences is hashed,
equal runs are brought together over the whole table, and all but the first occurrence go."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.block_totals import block_totals, parts_of, totals_of
from shoplake.llm.text_arrays import NOT_SPACE, mix, powers, text_buffer, with_text_columns, word_hashes, word_spans

BLOCK_BYTES = 8 << 20
#: A run has at least so many sentences and words.  Shorter runs recur by chance.
SENTENCES, WORDS = 3, 25
#: Longer sentences, such as text without sentence ends, are divided.
LONGEST = 16
#: They are divided at words whose hash is the smallest among so many words on each side.
NEIGHBOURS = 2

_RUN = np.dtype([("number", "<i4"), ("a", "<u8"), ("b", "<u4")])
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def sentences(column: pa.Array):
    """Start bytes, numbers of words and hashes of all sentences, and each text's first one.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, or at a line's end.  One of more
    than ``LONGEST`` words is divided where its words decide, so that a passage is divided alike
    wherever in a sentence it begins.  Hashes do not depend on white space or the case of A to Z.
    """
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    last = np.zeros(len(starts) + 1, bool)
    last[1:] = _ENDS[data[ends - 1]]
    last[np.searchsorted(starts, np.flatnonzero(data == 10))] = True
    last[first] = True
    begins = np.flatnonzero(last[:-1])
    words = word_hashes(data, starts, ends, NOT_SPACE)
    lowest = np.ones(len(words), bool)
    sentence = np.cumsum(last[:-1])
    for k in range(1, NEIGHBOURS + 1):  # only words of the same sentence count, whatever stands around it
        other = sentence[k:] != sentence[:-k]
        lowest[k:] &= other | (words[k:] <= words[:-k])
        lowest[:-k] &= other | (words[:-k] <= words[k:])
    n_words = np.diff(np.append(begins, len(starts)))
    begins = np.flatnonzero(last[:-1] | lowest & np.repeat(n_words > LONGEST, n_words))
    n_words = np.diff(np.append(begins, len(starts)))
    within = np.arange(len(starts)) - np.repeat(begins, n_words)
    words = words * powers(int(n_words.max(initial=0)) + 1)[within]
    hashes = mix(np.add.reduceat(words, begins)) if len(begins) else words
    return data, offsets, starts[begins], n_words, hashes, np.searchsorted(begins, first)


def runs(n_words: np.ndarray, hashes: np.ndarray, first: np.ndarray):
    """The runs of every text: first sentence, end and two hashes of each.

    From every sentence the shortest sufficient run forwards, and from every end the shortest one
    backwards, so that a repeated passage is covered up to both of its ends.
    """
    total = np.concatenate([[0], np.cumsum(n_words)])
    text_end = np.repeat(first[1:], np.diff(first))
    text_start = np.repeat(first[:-1], np.diff(first))
    at = np.arange(len(n_words))
    end = np.maximum(at + SENTENCES, np.searchsorted(total, total[:-1] + WORDS))
    start = np.minimum(at + 1 - SENTENCES, np.searchsorted(total, total[1:] - WORDS, "right") - 1)
    forward, backward = end <= text_end, start >= text_start
    begin = np.concatenate([at[forward], start[backward]])
    end = np.concatenate([end[forward], at[backward] + 1])
    begin, end = np.divmod(np.unique(begin * (len(at) + 1) + end), len(at) + 1)

    def hashed(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(at)), dtype=np.uint64)])
        return mix((sums[end] - sums[begin]) * powers(len(at), True)[begin] + (end - begin).astype(np.uint64))

    return begin, end, hashed(hashes), hashed(mix(hashes + np.uint64(1)))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every text without the sentences that lie in a repeated run other than its first occurrence.

    The first occurrence is the one in the smallest id, and within it the earliest.  Returns
    ``doc_id``, ``text``, ``n_sentences``, ``n_removed`` and ``n_words_removed``.  A text of which
    nothing is removed is returned as it is, null and empty ones too; a text that repeats others
    throughout becomes empty.  Different texts under one id are told apart; rows that agree in id and
    text are treated alike, as one document.
    """
    body = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    size = body.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // block_bytes
    body = body.withColumn("digest", F.hash("text")).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(blocks)).cast("int"))
    id_type = dict(body.dtypes)["doc_id"]

    def described(column: pa.Array) -> list[pa.Array]:
        *_, n_words, hashes, first = sentences(column)
        spans = list(zip(first[:-1], first[1:]))
        return [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (n_words.astype(np.int32), hashes)]

    def listed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of words and hashes of a block's sentences, and each text's first sentence."""
        sizes, hashes = (table[c].to_pylist() for c in ("sizes", "hashes"))
        first = np.cumsum([0, *(len(x) // 4 for x in sizes)])
        return np.frombuffer(b"".join(sizes), np.int32).astype(np.int64), np.frombuffer(b"".join(hashes), np.uint64), first

    def in_order(table: pa.Table) -> pa.Table:
        """A block's rows by id and digest: the first of equal runs is then the one that stays."""
        return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("digest", "ascending")], null_placement="at_start"))

    def count(table: pa.Table):
        values = np.unique(runs(*listed(table))[2])
        return values, np.ones(len(values), np.int64)  # the totals are numbers of blocks

    def shared(table: pa.Table, replies: pa.Table) -> pa.Table:
        """The runs that other blocks have too: their numbers among the block's runs, hashes and smallest ids."""
        table = in_order(table)
        *listing, first = listed(table)
        begin, _, a, b = runs(*listing, first)
        values, at = np.unique(a, return_index=True)
        number = np.flatnonzero(totals_of(values, replies, blocks) > 1) if len(values) else np.zeros(0, np.int64)
        values, at = values[number], at[number]
        order, found, cuts = parts_of(values, blocks)
        entries = np.empty(len(order), _RUN)
        entries["number"], entries["a"], entries["b"] = number[order], values[order], b[at][order] >> np.uint64(32)
        ids = table["doc_id"].combine_chunks().take(pa.array(np.searchsorted(first, begin[at][order], "right") - 1))
        return pa.table({"bucket": pa.array(found.astype(np.int32)),
                         "block": pa.array(np.full(len(found), table["block"][0].as_py(), np.int32)),
                         "runs": pa.array([entries[x:y].tobytes() for x, y in zip(cuts[:-1], cuts[1:])], pa.binary()),
                         "ids": pa.ListArray.from_arrays(pa.array((cuts if len(found) else cuts[:1]).astype(np.int32)), ids)})

    def later(table: pa.Table) -> pa.Table:
        """For every block the numbers of those runs that another block has under a smaller id."""
        sent = table["runs"].to_pylist()
        entries = np.frombuffer(b"".join(sent), _RUN)
        order = pc.sort_indices(pc.list_flatten(table["ids"]), null_placement="at_start").to_numpy()
        order = order[np.lexsort((entries["b"][order], entries["a"][order]))]
        a, b = entries["a"][order], entries["b"][order]
        again = np.zeros(len(order), bool)
        again[order[1:]] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
        ends = np.cumsum([len(x) // _RUN.itemsize for x in sent])
        return pa.table({"block": table["block"], "numbers": pa.array(
            [n[x].tobytes() for n, x in zip(np.split(entries["number"], ends[:-1]), np.split(again, ends[:-1]))], pa.binary())})

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = in_order(table)
        data, offsets, starts, n_words, hashes, first = sentences(table["text"])
        begin, end, a, _ = runs(n_words, hashes, first)
        _, at, where = np.unique(a, return_index=True, return_inverse=True)
        elsewhere = np.zeros(len(at), bool)
        elsewhere[np.frombuffer(b"".join(replies["numbers"].to_pylist()), np.int32)] = True
        ids = table["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        digests = table["digest"].to_numpy()
        document = np.cumsum(np.append(0, (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])))  # equal rows are one
        row = np.searchsorted(first, begin, "right") - 1
        document, place = document[row], begin - first[row]
        stays = ~elsewhere[where] & (document == document[at][where]) & (place == place[at][where])
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, begin[~stays], 1)
        np.add.at(change, end[~stays], -1)
        gone = np.cumsum(change[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(gone)])
        words = np.concatenate([[0], np.cumsum(gone * n_words)])
        removed = sums[first[1:]] - sums[first[:-1]]
        texts = table["text"].to_pylist()
        for d in np.flatnonzero(removed):
            a, b = first[d], first[d + 1]
            edges = np.append(starts[a:b], offsets[d + 1])
            raw = data[offsets[d]: edges[0]].tobytes()
            texts[d] = (raw + b"".join(data[edges[k]: edges[k + 1]].tobytes() for k in range(b - a) if not gone[a + k])).decode()
        return pa.table({"doc_id": table["doc_id"], "text": pa.array(texts, pa.string()),
                         "n_sentences": pa.array(np.diff(first)), "n_removed": pa.array(removed),
                         "n_words_removed": pa.array(words[first[1:]] - words[first[:-1]])})

    # only the hashes of the sentences are dealt into blocks to find repeated runs, not the texts
    hashed = with_text_columns(body, described, "sizes binary, hashes binary", keep=["doc_id", "digest", "block"])
    replies = block_totals(hashed, blocks, count)
    # a block sends each run that others have once, and only hears which of them stay elsewhere
    elsewhere = (hashed.groupBy("block").cogroup(replies.groupBy("block"))
                 .applyInArrow(shared, f"bucket int, block int, runs binary, ids array<{id_type}>")
                 .groupBy("bucket").applyInArrow(later, "block int, numbers binary"))
    return body.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        remove, f"doc_id {id_type}, text string, n_sentences bigint, n_removed bigint, n_words_removed bigint")
