"""The whole way from documents to tokens, on a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.texts import sentence

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def junk(rng: random.Random) -> str:
    return " ".join(rng.choices(["click", "here", "$$$", "win", "!!!", "free", "0000"], k=60))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and bad texts with labels, copies, benchmark passages, and null and repeated ids."""
    rng = random.Random(8)
    items = [sentence(rng, 14) for _ in range(5)]
    good = [sentence(rng, 120) for _ in range(150)]
    texts = dict(enumerate(good)) | {200 + i: junk(rng) + str(i) for i in range(60)}
    texts |= {300 + i: good[i] for i in range(20)}  # exact copies
    texts |= {400 + i: f"{sentence(rng, 60)} {item} {sentence(rng, 60)}" for i, item in enumerate(items)}
    rows = [*texts.items(), (7, sentence(rng, 100)), (None, good[3]), (None, sentence(rng, 90)), (210, sentence(rng, 80))]
    root = str(tmp_path_factory.mktemp("corpus"))
    table = [(i, t, "en", ("web", "books", None)[n % 3], len(t)) for n, (i, t) in enumerate(rows)]
    spark.createDataFrame(table, DOCUMENT).repartition(4).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in texts if i < 300 and i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows, items


def test_each_stage_takes_effect(spark, corpus):
    root, rows, items = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        results.append([(r.doc_id, r.text) for r in docs.collect()])
    kept, single, clean = results
    # Rows are judged by their texts: a good one stays even if it shares its id with a bad one.
    assert sorted(kept, key=str) == sorted((r for r in rows if "click" not in r[1]), key=str)
    assert {t for _, t in single} == {t for _, t in kept} and len(single) == len({t for _, t in single})
    assert all(i is not None and i < 300 for i, t in single if t == rows[3][1])
    assert len([t for i, t in single if i == 7]) == 2 and len([t for i, t in single if i is None]) == 1
    assert len(clean) == len(single) and not any(item in t for item in items for _, t in clean)
    untouched = {t for i, t in single if i is None or i < 400}
    assert untouched <= {t for _, t in clean}


def test_run_ends_in_tokens_of_every_document(spark, corpus):
    root, _, _ = corpus
    rows = sorted(corpus_pipeline.run(spark, root).collect(), key=lambda r: r["start"])
    assert len(rows) > 100 and all(r["n_tokens"] == len(r["ids"]) // 4 for r in rows)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)]).tolist()[:-1]
    assert all(np.frombuffer(r["ids"], "<u4")[-1] == corpus_pipeline.END_ID for r in rows)


def test_empty_tables(spark, corpus, scratch):
    root, _, _ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
