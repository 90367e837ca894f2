"""Every corpus operator against a plain computation on small tables made up here, which hold null
and empty texts, ties, copies, odd characters and columns named like those of the result."""

from __future__ import annotations

import collections
import os
import random
import re
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm import (byte_pairs, components, contamination, exact_dedup, interpolation, page_text,
                          repeated_spans, shuffled_shards, similar_texts, toxicity, transcripts)

WORDS = ["alpha", "Beta", "gamma,", "delta", "été", "x", "The", "end.", "42", "o'clock", "日本", "stop!"]
DOCS = "doc_id bigint, text string, n_words string, shard string, matches int"


def made_up_texts(seed: int, n: int = 120) -> list[str | None]:
    """Random texts with copies, near copies and shared passages."""
    r = random.Random(seed)
    text = lambda k: " ".join(r.choices(WORDS, k=k))
    passage = text(60)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", passage, text(4000)]
    while len(texts) < n:
        kind = r.random()
        if kind < 0.2:
            texts.append(r.choice(texts))
        elif kind < 0.4 and (base := r.choice(texts)):
            words = base.split(" ")
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind < 0.5:
            texts.append(f"{text(20)}\n{passage}\n{text(9)}")
        else:
            texts.append(text(r.randint(1, 80)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(5)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "own", None, k) for k, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower(t: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), t)


def spaced(t: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))


def test_exact_groups(docs, texts, empty):
    groups = collections.defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    want = {k: (min(g)[1], len(g), min(g)[1] == k) for g in groups.values() for _, k in g}
    # the second hash is so weak that different texts collide and must be told apart by their bytes
    for weak in (F.md5, lambda c: F.md5((F.length(c) % 2).cast("string"))):
        got = exact_dedup.exact_groups(docs, content_hash=weak).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(texts)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_exact_copies_of_rows_that_share_an_id(spark):
    rows = [(2, "b"), (7, "b"), (7, "only here"), (5, "a"), (5, "a"), (5, "a "), (None, "x"), (None, "y"), (None, "b"), (9, "z")]
    left = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == ["a ", "b", "only here", "x", "y", "z"]
    assert {tuple(r) for r in left} <= set(rows)


def test_shuffled_shards(docs, texts, empty, out_dir):
    table = shuffled_shards.write_shuffled(docs, f"{out_dir}/{uuid.uuid4().hex}", shards=3, bucket_bytes=2000)
    rows = table.collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.text == texts[r.doc_id] and r.size == len((r.text or "").encode()) + 1
        assert r.grown_shard in (r.shard, 3)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    first = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert first != sorted(first)
    assert shuffled_shards.write_shuffled(empty, f"{out_dir}/{uuid.uuid4().hex}").count() == 0


def test_benchmark_matches(spark, docs, texts, empty):
    items = [("a", " ".join(re.findall(r"\S+", texts[6])[10:40])), ("b", "beta x"), ("b", "beta x"), (None, "42"), ("c", None), ("d", "...")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(i or "")
    for part_bytes in (1 << 20, 40):  # in one part, and in several
        got = contamination.benchmark_matches(docs, bench, part_bytes=part_bytes).collect()
        assert len(got) == len(texts)
        for r in got:
            w, hit, found = words(r.text), set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if (x := tuple(w[k:k + n])) in windows:
                        found |= windows[x]
                        hit |= set(range(k, k + n))
            assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))
    longest = {r.doc_id: max([m.n_words for m in r.matches if m.item_id == "a"], default=0) for r in got}
    assert longest[6] == len(words(items[0][1]))
    left = contamination.drop_contaminated(docs, bench)
    assert left.columns == docs.columns and left.where("doc_id = 6").count() == 0 and left.where("doc_id = 0").count() == 1
    assert contamination.benchmark_matches(empty, bench).count() == 0
    assert contamination.benchmark_matches(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_similar_components(docs, texts, empty):
    sets = {}
    for k, t in enumerate(texts):
        w = spaced(t)
        sets[k] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    parent = {k: k for k in sets}

    def top(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    got = similar_texts.similar_components(docs, n=4, percent=85, block_bytes=3000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), top(k)) for k in sets}
    assert similar_texts.drop_similar(docs, 4, 85).count() == len({top(k) for k in sets})
    assert similar_texts.similar_components(empty).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.connected_components(chain.union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long")))
    assert {r["id"]: r.component for r in got.collect()} == {k: 0 for k in range(301)} | {900: 900, 901: 900}


def test_component_of_an_id_between_two_centres(spark):
    links = spark.createDataFrame([(1, 4), (4, 3), (3, 5), (5, 2)], "a long, b long")
    got = components.connected_components(links).collect()
    assert sorted((r["id"], r.component) for r in got) == [(k, 1) for k in range(1, 6)]


def test_interpolated_scores(docs, texts, empty):
    import math

    got = {r.doc_id: r for r in interpolation.interpolated_scores(docs, F.col("doc_id") % 4 != 1, block_bytes=3000).collect()}
    tokens = {k: [*spaced(t), None] for k, t in enumerate(texts)}
    counts = collections.Counter(w for k, t in tokens.items() if k % 4 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    for k, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), n)
        assert got[k].base_score == pytest.approx(base) and got[k].score < 0
    held = [r for k, r in got.items() if k % 4 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert interpolation.interpolated_scores(empty, F.lit(True)).count() == 0
    assert interpolation.interpolated_scores(docs, F.lit(False)).where("n_known > 0").count() == 0


def test_repeated_spans(spark, empty):
    r = random.Random(3)
    say = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(12)).capitalize() + "."
    shared, own = [say() for _ in range(6)], [say() for _ in range(9)]
    rows = [(1, " ".join(own[:2]) + "\n" + " ".join(shared) + "\n" + own[2]), (2, own[3] + "\n" + "  ".join(shared).upper() + "\n" + own[4]),
            (3, " ".join(own[5:8])), (4, None), (5, ""), (6, " ".join(shared)), (7, shared[0] + " " + own[8])]
    got = {x.doc_id: x for x in repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=300).collect()}
    kept = dict(rows)
    assert {k: got[k].text for k in (1, 3, 4, 5, 7)} == {k: kept[k] for k in (1, 3, 4, 5, 7)}
    assert got[2].text == own[3] + "\n" + own[4] and got[6].text == "" and got[6].n_removed == 6
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_repeated_passage_that_begins_inside_a_sentence(spark):
    r = random.Random(4)
    say = lambda n: ["".join(r.choices("abcdefgh", k=6)) for _ in range(n)]
    passage = say(51)
    rows = [(k, " ".join([*say(before), *passage, *say(20)])) for k, before in enumerate((0, 5, 11, 16, 23, 38))]
    got = {x.doc_id: x for x in repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1]
    for k, text in rows[1:]:
        assert 26 <= got[k].n_words_removed <= 51
        assert [w for w in text.split() if w not in passage] == [w for w in got[k].text.split() if w not in passage]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_are_those_of_the_library():
    from tokenizers import Tokenizer

    r = random.Random(1)
    bits = ["a", "S", "'s", "'re", "'", " ", "  ", "\n", "\t", "é", " ", "　", "42", "!", "-", "<|endoftext|>", "<|endof",
            "|>", "日本", "😀", "qzx", "\u0085", "\x00", "ß", "é"]
    made = ["".join(r.choices(bits, k=r.randint(0, 12))) for _ in range(20_000)] + ["ab" * 50_000]
    with open(vocabulary(), encoding="utf-8") as f:
        own = byte_pairs.Vocabulary(f.read())
    library = Tokenizer.from_file(vocabulary())
    coded = own.encode(pa.array(made))
    want = [e.ids for e in library.encode_batch(made, add_special_tokens=False)]
    assert coded.to_pylist() == want
    assert own.decode(coded).to_pylist() == library.decode_batch(want, skip_special_tokens=False) == made


def test_encoded_table_reads_back(docs, texts, empty):
    got = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, vocabulary()), vocabulary()).collect()
    assert {r.doc_id: r.decoded for r in got} == {k: t or "" for k, t in enumerate(texts)}
    assert byte_pairs.encode_texts(empty, vocabulary()).count() == 0


def test_toxicity_of_unseen_texts_and_spellings(spark, empty):
    # made-up neutral sentences and mild insults
    r = random.Random(2)
    plain = ["river", "mountain", "walked", "quietly", "garden", "window", "letter", "summer", "bridge", "morning", "paper", "music"]
    bad = ["blockhead", "nitwit", "numbskull", "dunderhead"]

    def text(toxic: bool) -> str:
        words = r.choices(plain, k=30)
        return " ".join([*words[:10], *(r.sample(bad, 2) if toxic else []), *words[10:]])

    rows = [(text(k % 3 == 0), int(k % 3 == 0)) for k in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"), landmarks=12)
    probes = [text(True), text(False), "you n-i-t-w-i-t and blockkhead", "YOU NUMBSKULLS, dunderrhead", "", None, "river letter"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(probes)], "doc_id int, text string")
    score = {x.doc_id: x.toxicity for x in toxicity.toxicity_scores(docs, model).collect()}
    assert min(score[k] for k in (0, 2, 3)) > 0.5 > max(score[k] for k in (1, 4, 5, 6))
    assert toxicity.train(spark.createDataFrame([], "text string, label int")) is None
    assert {x.toxicity for x in toxicity.toxicity_scores(docs, None).collect()} == {0.0}
    assert toxicity.toxicity_scores(empty, model).count() == 0


def test_page_text(spark):
    # made-up pages of two hosts with different templates
    page = lambda body, k: (f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Menu</a></nav>"
                            f"<div class='cookie-notice'>Accept?</div><div id='story{k}'>{body}</div><div class='comments'><p>First!</p></div>"
                            "<form>Mail</form><footer>&copy; us</footer></body></html>")
    rows = [(k, f"https://a.example/{k}", page(f"<h1>Head {k}</h1><p>Fish &amp;\n chips<p>Two<br>lines <b>bold</b>", k)) for k in range(5)]
    rows += [(9, "https://b.example/", "<main><ul><li>One<li>Two</ul>tail"), (10, None, None), (11, None, ""), (12, "x", "plain < text")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Head {k}\n\nFish & chips\n\nTwo lines bold" for k in range(5)} | {
        9: "One\n\nTwo\n\ntail", 10: "", 11: "", 12: "plain < text"}


def test_page_text_keeps_a_headline_beside_one_large_element(spark):
    head, body = "A headline " * 5 + "ends", "Words of the only paragraph " * 11 + "end"
    rows = [(1, "https://one.example/a", f"<body><nav>Menu</nav><article><h1>{head}</h1><p><b>{body}</b></p></article></body>")]
    rows += [(k, f"https://many.example/{k}", f"<body><h1>{head} {k}</h1><div class='body'><p>{body} {k}</p></div></body>") for k in range(2, 6)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: f"{head}\n\n{body}"} | {k: f"{head} {k}\n\n{body} {k}" for k in range(2, 6)}


def test_transcripts(spark):
    # made-up chat turns
    def lines(t: int, turns: list[tuple[str, str, str]]):
        n = 0
        for role, mark, text in turns:
            for k, line in enumerate((mark + text).split("\n")):
                yield t, n, line, role, k == 0
                n += 1

    chat = [("user", "Human: ", "How do I sort a list?"), ("assistant", "AI: ", "Use sorted.\nIt returns a new list of all items."),
            ("user", "Human: ", "And in place?"), ("assistant", "AI: ", "Call sort.")]
    schema = "transcript_id long, line_no long, line string, role string, begins boolean"
    known = spark.createDataFrame([x for t in range(40) for x in lines(t, chat)], schema)
    model = transcripts.train(known)
    long = chat * 900  # more lines than one block holds
    asked = spark.createDataFrame([*lines(1, chat), *lines(2, long)], schema).drop("role", "begins")
    got = transcripts.parse_transcripts(asked, model).collect()
    for t, turns in ((1, chat), (2, long)):
        assert [(r.role, r.text) for r in sorted((x for x in got if x.transcript_id == t), key=lambda x: x.turn)] == [(a, c) for a, _, c in turns]
    assert transcripts.parse_transcripts(asked.limit(0), model).count() == 0


def test_transitions_count_across_blocks_of_lines(spark):
    # made-up chat lines, numbered closely and with wide gaps
    said = [("user", "Human: Why?"), ("assistant", "AI: So."), ("user", "And now?"), ("assistant", "Done.")]
    close, wide = (transcripts.train(spark.createDataFrame(
        [(t, k * step, line, role, True) for t in range(5) for k, (role, line) in enumerate(said)],
        "transcript_id long, line_no long, line string, role string, begins boolean")) for step in (1, 1500))
    assert (close.moves == wide.moves).all() and (close.start == wide.start).all()


def test_transcript_lines_with_equal_numbers_all_stay(spark):
    # made-up chat lines
    schema = "transcript_id long, line_no long, line string"
    known = spark.createDataFrame([(1, 0, "Human: Why?", "user", True), (1, 1, "AI: So.", "assistant", True)],
                                  f"{schema}, role string, begins boolean")
    rows = [(7, None, f"line {k}") for k in range(1500)] + [(7, 0, "Human: Why?"), (7, 3, "AI: b"), (7, 3, "AI: a")]
    got = transcripts.parse_transcripts(spark.createDataFrame(rows, schema), transcripts.train(known)).collect()
    lines = [x for r in got for x in r.text.split("\n")]
    assert sorted(lines) == sorted([f"line {k}" for k in range(1500)] + ["Why?", "a", "b"])


def test_page_text_is_told_by_the_template_not_by_class_names(spark):
    # made-up pages whose class names mislead, with a menu that no name tells apart
    story = lambda k: f"Report {k} of the day, " * 12 + "end"
    pages = {
        "https://a.example": lambda k: f"<body class='no-sidebar'><div><a>Home</a><a>Prices</a></div><p>{story(k)}</p></body>",
        "https://b.example": lambda k: f"<body><div class='post has-comments'><p>{story(k)}</p><div class='comments'>Nice {k}!</div></div></body>",
        "https://c.example": lambda k: f"<body><header>Our site</header><article><header><h1>Title {k}</h1></header>{story(k)}</article></body>"}
    rows = [(n * 10 + k, f"{host}/{k}", page(k)) for n, (host, page) in enumerate(pages.items()) for k in range(5)]
    rows += [(90 + k, f"https://same.example/{k}", f"<p>{story(1)}</p>") for k in range(4)]  # one article under four addresses
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(df).collect()}
    assert got == ({k: story(k) for k in range(5)} | {10 + k: story(k) for k in range(5)}
                   | {20 + k: f"Title {k}\n\n{story(k)}" for k in range(5)} | {90 + k: story(1) for k in range(4)})


@pytest.mark.parametrize("bit", ["<div", "<div>x", "<a href='", "<a \"'", "<!", "</p><p>", "<li>a</b>", "<i><p>"])
def test_long_broken_markup_is_read_in_one_pass(bit):
    import time

    start = time.process_time()
    page_text.article_text(bit * (1_000_000 // len(bit)), None, None)
    assert time.process_time() - start < 20


def test_only_speaker_markers_at_the_start_of_turns_are_taken_off(spark):
    # made-up chat lines; notes, lists, headings and links look like markers
    answer = "Sure.\n* apples are good\nNote: keep cold\n# Heading\nhttps://a.example\nSure."
    said = [("user", "Human: What to buy?"), ("assistant", f"AI: {answer}"), ("user", "Human: Thanks: a lot")]
    rows = [(t, n, line, role, k == 0) for t in range(30) for n, (role, k, line) in enumerate(
        (role, k, line) for role, text in said for k, line in enumerate(text.split("\n")))]
    known = spark.createDataFrame(rows, "transcript_id long, line_no long, line string, role string, begins boolean")
    model = transcripts.train(known)
    assert model.markers["human"] and model.markers["ai"] and not model.markers["note"]
    asked = known.where("transcript_id = 1").drop("role", "begins")
    got = transcripts.parse_transcripts(asked, model).orderBy("turn").collect()
    assert [r.text for r in got] == ["What to buy?", answer, "Thanks: a lot"]
