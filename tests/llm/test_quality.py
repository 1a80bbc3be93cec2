from __future__ import annotations

import random

from quotewise.llm import quality
from tests.llm.texts import documents, odd_texts, sentence


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(12)
    texts = [sentence(rng, rng.randint(20, 200)) for _ in range(600)]
    for i in range(0, 600, 3):  # bad texts: signs behind every word, or stuttering
        found = texts[i].split(" ")
        texts[i] = " ".join(w + "$$$" for w in found) if i % 2 else " ".join(w for w in found for _ in range(5))
    docs = documents(spark, texts)
    labels = [(i, int(i % 3 > 0), 0) for i in range(400)] + [(None, 1, 0), (5, None, 0), (10**6, 1, 0)]
    weights = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int, text int"))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, weights).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]
    assert sum(right) >= 0.98 * len(right)
    again = quality.fit(docs.repartition(7), spark.createDataFrame(labels, "doc_id long, quality int, text int"))
    assert (again == weights).all()


def test_odd_texts_get_scores_without_labels(spark):
    docs = documents(spark, odd_texts())
    weights = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in quality.score(docs, weights).collect()] == [0.5] * len(odd_texts())
    assert quality.score(docs.limit(0), weights).collect() == []
