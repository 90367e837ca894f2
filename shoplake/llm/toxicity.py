"""Toxicity scores from a support vector machine on a gapped-subsequence string kernel.

Two words are similar when they share subsequences of three letters, also with letters in
between, so an insult with an inserted or left-out character stays close to the plain one.  The
kernel is taken between a text's words and a few landmark words chosen from labelled texts
(Nyström's method), which gives every text a short vector for a linear machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text_arrays import NOT_SPACE, text_buffer, with_text_columns, word_spans

#: Labelled texts that the machine is trained on, at most.  They are chosen by a hash of their id.
TRAINING_TEXTS = 12_000
LANDMARKS = 96
#: Text that is compared with the landmarks at once; its subsequences take a hundred times as much memory.
SLICE_BYTES = 1 << 20
#: Kernel values below this count as no similarity.
LEAST_SIMILARITY = 0.6
#: Each letter that a subsequence skips costs this factor.
DECAY = 0.5
#: Distances from the first to the second and third letter of a subsequence.
GAPS = [(1, 2), (1, 3), (2, 3)]

# Letters, and the bytes of letters outside ASCII, in 32 classes; everything else is skipped.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 5
_IS_LETTER = _CLASS > 0
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def words_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The letters of every word of all texts, in small ones, and each text's first word.

    Words end at white space only, so marks put between the letters of a word do not hide it.
    """
    data, offsets = text_buffer(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    letter = _IS_LETTER[data]
    before = np.concatenate([[0], np.cumsum(letter)])
    sizes = before[ends] - before[starts]
    at = np.concatenate([[0], np.cumsum(sizes)])
    letters = _SMALL[data[letter]]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                 [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters)]), first


def features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of three letters in every word: word, code and weight of each.

    The weights of one word have the length 1.  Two marks before a word and one after it let its
    ends count, and give short words subsequences too.
    """
    data, offsets = text_buffer(words)
    n = np.diff(offsets) + 3
    word = np.repeat(np.arange(len(n)), n)
    begin = np.cumsum(n) - n
    within = np.arange(len(word)) - begin[word]
    size = np.diff(offsets)[word]
    letter = (within >= 2) & (within < size + 2)
    classes = np.zeros(len(word), np.int64)
    classes[letter] = _CLASS[data]
    owners, codes, weights = [], [], []
    for second, third in GAPS:
        at = np.flatnonzero(within + third < n[word])
        owners.append(word[at])
        codes.append((classes[at] * 32 + classes[at + second]) * 32 + classes[at + third])
        weights.append(np.full(len(at), DECAY ** (third - 2)))
    owner, code, weight = map(np.concatenate, (owners, codes, weights))
    norm = np.sqrt(np.bincount(owner, weight ** 2, len(n)))
    return owner, code, weight / norm[owner]


class Landmarks:
    """Landmark words, ready to be compared with any others."""

    def __init__(self, words: list[str]):
        self.words = words
        self.table = np.zeros((1 << 15, len(words)), np.float32)
        owner, code, weight = features(pa.array(words, pa.string()))
        np.add.at(self.table, (code, owner), weight)
        self.known = self.table.any(1)

    def similarity(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words that are similar to any landmark, and their kernel values."""
        owner, code, weight = features(words)
        hit = self.known[code]
        # a word cannot be similar whose weight on the landmarks' subsequences is too small
        reach = np.bincount(owner[hit], weight[hit] ** 2, len(words))
        likely = reach >= LEAST_SIMILARITY ** 2
        chosen = hit & likely[owner]
        owner, code, weight = owner[chosen], code[chosen], weight[chosen]
        order = np.argsort(owner, kind="stable")
        owner, code, weight = owner[order], code[order], weight[order]
        found, first = np.unique(owner, return_index=True)
        out = np.zeros((len(found), len(self.words)), np.float32)
        for a in range(0, len(found), 4096):
            b = min(a + 4096, len(found))
            low, high = first[a], first[b] if b < len(found) else len(owner)
            rows = self.table[code[low:high]] * weight[low:high, None].astype(np.float32)
            out[a:b] = np.add.reduceat(rows, first[a:b] - low)
        out[out < LEAST_SIMILARITY] = 0
        near = out.any(1)
        return found[near], out[near]


def text_vectors(column: pa.Array, landmarks: Landmarks) -> np.ndarray:
    """For every text the summed similarity of its words to each landmark, and its size."""
    words, first = words_of(column)
    coded = words.dictionary_encode()
    found, values = landmarks.similarity(coded.dictionary)
    row = np.full(len(coded.dictionary) + 1, -1)
    row[found] = np.arange(len(found))
    which = row[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
    at = np.flatnonzero(which >= 0)
    text = np.searchsorted(first, at, "right") - 1
    out = np.zeros((len(column), len(landmarks.words) + 2))
    # a word that a text repeats counts once
    pairs = np.unique(text * (len(found) + 1) + which[at])
    text, which = np.divmod(pairs, len(found) + 1)
    np.add.at(out[:, :-2], text, values[which])
    out[:, -2] = np.bincount(text, values[which].max(1) if len(which) else None, len(column))
    out[:, -1] = np.log1p(np.diff(first))
    return out


class Machine:
    """A linear support vector machine on text vectors, with its scores as probabilities."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, landmarks: Landmarks):
        kernel = landmarks.similarity(pa.array(landmarks.words, pa.string()))[1].astype(float)
        values, axes = np.linalg.eigh((kernel + kernel.T) / 2)
        whiten = axes / np.sqrt(np.maximum(values, 0.05))
        size = vectors.shape[1]
        self.map = np.eye(size)
        self.map[:-2, :-2] = whiten
        x = vectors @ self.map
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        self.scale[-1] = max(self.scale[-1], 1)  # sizes unlike those learned from say little
        x = (x - self.mean) / self.scale
        self.weights = self._separate(x, labels)
        margin = np.c_[x, np.ones(len(x))] @ self.weights
        self.slope = self._calibrate(margin, labels)

    @staticmethod
    def _separate(x: np.ndarray, labels: np.ndarray, cost: float = 0.02) -> np.ndarray:
        """Least squared hinge loss, by Newton steps over the rows inside the margin."""
        x, y = np.c_[x, np.ones(len(x))], np.where(labels > 0, 1.0, -1.0)
        share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y)
        w = np.zeros(x.shape[1])
        ridge = np.eye(len(w)) / cost
        for _ in range(50):
            near = y * (x @ w) < 1
            a = x[near] * share[near, None]
            new = np.linalg.solve(ridge + a.T @ x[near], a.T @ y[near])
            if np.abs(new - w).max() < 1e-9:
                break
            w = new
        return w

    @staticmethod
    def _calibrate(margin: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Logistic curve from margins to the share of label 1."""
        x, w = np.c_[margin, np.ones(len(margin))], np.array([1.0, 0.0])
        bad, good = (labels > 0).sum(), (labels <= 0).sum()
        labels = np.where(labels > 0, (bad + 1) / (bad + 2), 1 / (good + 2))  # Platt's targets
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - labels) + 1e-3 * w)
            w = w - step
            if np.abs(step).max() < 1e-9:
                break
        return w

    def score(self, vectors: np.ndarray) -> np.ndarray:
        margin = np.c_[(vectors @ self.map - self.mean) / self.scale, np.ones(len(vectors))] @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope[0] * margin + self.slope[1], -30, 30)))


def choose_landmarks(texts: DataFrame, landmarks: int) -> list[str]:
    """The words that most distinguish toxic from clean texts, by how many texts have them."""
    words = texts.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    counts = words.where("word <> ''").groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    strength = F.col("bad") * F.log(((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1)))
    return [r["word"] for r in counts.where("bad > 1").orderBy(F.desc(strength), "word").limit(landmarks).collect()]


def training_texts(labels: DataFrame, docs: DataFrame, most_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Texts of at most ``most_texts`` rows of ``labels`` (``doc_id``, ``label``), chosen by hash.

    The chosen ids are few, whatever the tables' sizes, and are sent to the documents.
    """
    chosen = labels.where("label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("label").cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text"))


def train(texts: DataFrame, landmarks: int = LANDMARKS) -> tuple[Landmarks, Machine] | None:
    """Learn from a bounded table of ``text`` and ``label`` (1 toxic, 0 clean).

    Without rows of both labels there is nothing to learn, and no model.
    """
    rows = texts.persist()
    try:
        found = choose_landmarks(rows, landmarks)
        if not found:
            return None
        marks = Landmarks(found)
        measured = with_text_columns(
            rows, lambda column: [pa.array(list(text_vectors(column, marks)), pa.list_(pa.float64()))],
            "vector array<double>", keep=["label"], limit=SLICE_BYTES).toPandas()
        if measured["label"].nunique() < 2:
            return None
        return marks, Machine(np.vstack(measured["vector"]), measured["label"].to_numpy(), marks)
    finally:
        rows.unpersist()


def toxicity_scores(docs: DataFrame, model: tuple[Landmarks, Machine] | None, text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``toxicity``, the probability that the whole text is toxic.

    Null and empty texts are scored like a text without words.  Without a model (nothing to learn
    from) every score is 0.  A column of ``docs`` named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # landmarks and weights, a fixed size

    def compute(column: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array(np.zeros(len(column)))]
        marks, machine = shared.value
        return [pa.array(machine.score(text_vectors(column, marks)))]

    return with_text_columns(docs, compute, "toxicity double", text, keep, SLICE_BYTES)
