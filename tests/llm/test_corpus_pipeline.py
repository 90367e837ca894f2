"""The document pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_removes_its_own(spark, out_dir):
    r = random.Random(4)
    text = lambda n=80: " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(n))
    clean = [text() for _ in range(60)]
    bad = ["blockhead nitwit " + text(20) + " nitwit blockhead numbskull" for _ in range(30)]
    item = text(40)
    special = [clean[0] + " ", clean[1].replace(clean[1][:6], "other", 1), text(100) + " " + item, None]
    rows = [(k, t, "en", "made up", 0, "own") for k, t in enumerate(clean + bad + special)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity string").write.parquet(f"{out_dir}/documents.parquet")
    labels = [(k, 1, int(60 <= k < 90)) for k in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, out_dir)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "toxicity", "token_ids"]
    # the longer of two equal texts stays, and the smaller id of two similar ones
    assert {x.toxicity for x in got.collect()} == {"own"}
    assert {x.doc_id for x in got.collect()} == {*range(1, 60), 90, 93}
