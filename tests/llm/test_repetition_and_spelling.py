"""Periodic runs, repeated lines and spelling variants against plain computations on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from shoplake.llm import jobs, periodic_runs, repeated_lines, repeated_spans, spelling_variants

WHITE = " \t\n\x0b\x0c\r"


def lower(t: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), t)


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run as start, length and smallest period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, period) for (a, b), period in found.items())


def looping_texts(seed: int) -> list[str | None]:
    """Made-up texts of loops with different periods, breaks and neighbours, and some odd ones."""
    r = random.Random(seed)
    mirrored = ["a"]  # no word three times in a row, but squares everywhere
    while len(mirrored) < 5000:
        mirrored += ["b" if w == "a" else "a" for w in mirrored]
    texts = [None, "", " \n ", "one", " ".join(["a"] * 23), " ".join(["a"] * 24), " ".join("aA" * 30),
             " ".join(mirrored), " ".join(mirrored[:700] * 3), "x y\t" * 40, " ".join((["a"] * 300 + ["b"]) * 5)]
    for _ in range(300):
        words = []
        for _ in range(r.randint(1, 4)):
            words += r.choices("abcd", k=r.randint(1, 40)) * r.randint(1, 8) + r.choices("abcd", k=r.randint(0, 3))
        texts.append(" ".join(words))
    return texts + texts[-20:]


def test_periodic_runs(spark):
    texts = looping_texts(3)
    docs = spark.createDataFrame([(k, t, "own", k) for k, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, length int").repartition(3)
    found = periodic_runs.periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "length", "runs", "collapsed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_of(words)
        assert [tuple(r) for r in rows[k].runs] == expected, text
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


LINED = [
    (5, "Shared licence text\nown line of five\n  SHARED licence text\t\nshort"), (2, "shared licence text\nshared licence text\nshort"),
    (9, None), (7, ""), (8, "\n\n"), (None, "shared LICENCE text\nonly without an id"), (None, "only without an id"),
    (3, "Été à la plage\nother"), (4, "été à la plage\nother"), (6, "own line of five"), (6, "own line of five\nten chars. "),
    (1, "ten chars. \nten chars."), (10, "日" * 9 + "\n" + "日" * 10), (11, "日" * 10 + "\n" + "日" * 9)]


def without_lines(rows: list[tuple], min_documents: int = 2) -> list[tuple]:
    """Text, number of lines and dropped lines of each row, by one dictionary of all lines."""
    key = lambda line: lower(line.strip(WHITE))
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    holders: dict[str, set] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(ids := holders.get(key(x), ())) < min_documents or min(ids) == order(doc_id)]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_repeated_lines(spark, min_documents):
    r = random.Random(1)
    pool = [f"Line number {k} of the pool" for k in range(40)] + ["tiny", ""]
    rows = LINED + [(k, "\n".join(r.choices(pool, k=r.randint(1, 9)))) for k in range(20, 80)]
    docs = spark.createDataFrame([(*row, 1, "own") for row in rows], "doc_id long, text string, n_lines int, key string")
    found = repeated_lines.drop_repeated_lines(docs.repartition(4), min_documents=min_documents)
    assert sorted((tuple(x) for x in found.collect()), key=repr) == without_lines(rows, min_documents)
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_line_job_digests_the_rest(spark, out_dir):
    import hashlib

    rows = [(1, "a line that is shared\nb"), (2, "c\na line that is shared"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    found = jobs.texts_without_repeated_lines(spark, out_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 0, digest("a line that is shared\nb")), (2, 2, 1, digest("c")), (3, 1, 0, digest(""))]


def differ_by_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("cell_words", [40, 1 << 14])
def test_spelling_variants(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)  # small cells divide even this table
    monkeypatch.setattr(spelling_variants, "CELL_SAMPLE", 20)
    r = random.Random(2)
    words = {"".join(r.choices("abcdeé", k=r.randint(1, 7))): r.choice([1, 2, 5, 6, 25, 30, 130]) for _ in range(700)}
    words |= {"x" * 500: 9, "x" * 499: 50, "x" * 501: 300}
    rows = [(w, n, "own") for w, n in words.items()] + [(None, 4, ""), ("", 4, ""), ("empty", None, "")]
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n int, best string").repartition(3))
    near = {w: [x for x in words if differ_by_one_edit(w, x)] for w in words}
    form = {w: min(xs, key=lambda x: (-words[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in form.items() if words[x] >= 5 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {x.word: tuple(x)[1:] for x in found.collect()} == {
        w: (form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}
    assert any(root(w) != form[w] for w in form)


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Don't  STOP: Été, naïve-naïve 日abc日 éa",), (None,), ("",), ("stop_stop9",)]
    found = spelling_variants.count_words(spark.createDataFrame(texts, "text string"), min_letters=2)
    assert dict(map(tuple, found.collect())) == {"don": 1, "stop": 3, "Été": 1, "naïve": 2, "abc": 1}
    empty = spelling_variants.count_words(spark.createDataFrame([], "text string"))
    assert spelling_variants.spelling_variants(empty).count() == 0


def test_sentences_are_divided_alike_anywhere():
    r = random.Random(4)
    texts = [" ".join(r.choices("abcdefghij", k=r.randint(1, 90))) + r.choice(["", ".", "\n"]) for _ in range(60)]

    def divided(some: list[str]) -> dict[str, list[int]]:
        *_, n_words, _, first = repeated_spans.sentences(pa.array(some))
        return {t: n_words[first[k]: first[k + 1]].tolist() for k, t in enumerate(some)}

    alone = {t: divided([t])[t] for t in texts}
    for _ in range(5):
        r.shuffle(texts)
        assert divided(texts) == alone


def test_repeated_runs_travel_packed_by_block(spark, capsys):
    # a made-up passage that every document repeats, under ids of text
    passage = " ".join(f"w{k}." for k in range(120))
    docs = spark.createDataFrame([(f"d{k:02}", f"x{k} {passage}") for k in range(40)], "doc_id string, text string")
    found = repeated_spans.remove_repeated_spans(docs, block_bytes=2000)
    assert {r.doc_id for r in found.where("n_removed = 0").collect()} == {"d00"}
    found.explain()
    assert "Join" not in capsys.readouterr().out  # runs joined as rows of their own take several times the disk of the texts


def test_repeated_spans_in_any_row_order(spark):
    # made-up sentences without ends, so that all are divided; ids repeat with other and with equal texts
    r = random.Random(6)
    passages = [" ".join(r.choices([f"w{k}" for k in range(50)], k=70)) for _ in range(6)]
    rows = [(k // 2, f"{r.random()} {r.choice(passages)} {r.random()}") for k in range(80)]
    rows += [rows[3], (None, passages[0]), (None, None), (500, "")]
    found = []
    for parts in (1, 7):
        docs = spark.createDataFrame(r.sample(rows, len(rows)), "doc_id long, text string").repartition(parts)
        found.append(sorted(map(tuple, repeated_spans.remove_repeated_spans(docs, block_bytes=4000).collect()), key=repr))
    assert found[0] == found[1] and len(found[0]) == len(rows)
    kept = " ".join(t or "" for _, t, *_ in found[0])
    for passage in passages:  # its middle stands once, or twice under the id whose two rows are equal
        assert 1 <= kept.count(" ".join(passage.split()[25:45])) <= 2
