from __future__ import annotations

import random
import re

import numpy as np

from quotewise.llm.decontaminate import contamination, without_passages
from quotewise.llm.fm_index import FMIndex
from tests.llm.texts import documents, odd_texts, sentence


def test_index_finds_all_places(spark):
    rng = np.random.default_rng(1)
    for _ in range(50):
        text = np.append(rng.integers(0, 4, rng.integers(1, 60)), 0)
        text[0] = 1
        index = FMIndex(text, sample=4)
        for length in (1, 2, 3):
            phrases = np.stack(np.meshgrid(*[np.arange(1, 6)] * length), axis=-1).reshape(-1, length)
            found = sorted(zip(*(a.tolist() for a in index.find(phrases))))
            places = range(len(text) - length + 1)
            assert found == [(i, s) for i, p in enumerate(phrases.tolist()) for s in places if text[s : s + length].tolist() == p]


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_matches_comparing_every_window(spark):
    rng = random.Random(10)
    items = [(str(i), sentence(rng, rng.choice([1, 4, 9, 10, 11, 40]))) for i in range(30)]
    items += [(None, sentence(rng, 12)), ("31", None), ("32", ""), ("33", "!?"), items[5]]
    texts = odd_texts()
    for _ in range(60):
        text = sentence(rng, rng.randint(0, 60)).split(" ")
        for _, item in rng.sample(items, 2):
            passage = (item or "").split(" ")
            a = rng.randrange(len(passage))
            at = rng.randrange(len(text) + 1)
            text[at:at] = [rng.choice([w, w.upper() + "," if w.isascii() else w]) for w in passage[a : a + rng.randint(1, 40)]]
        texts.append(" ".join(text) + "".join(rng.choice(["", f". {(items[3][1])}"])))
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(len(p), 10)
            windows = {tuple(p[k : k + size]) for k in range(len(p) - size + 1)} - {()}
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item)
        expected[i] = (len(own), len(hit), sorted(found - {None}))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(*item, 1) for item in items], "item_id string, text string, spans int")
    for block_bytes in (1 << 20, 500):  # also with the items searched in several blocks
        rows = contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected
        assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_hit"] for r in rows)
    for block_bytes in (1 << 20, 500):
        clean = without_passages(docs, benchmark, block_bytes=block_bytes)
        assert clean.columns == docs.columns
        kept = {r["doc_id"]: r["text"] for r in clean.collect()}
        assert all(kept[i] == texts[i] for i, e in expected.items() if not e[1])
        assert all(len(words(kept[i])) <= e[0] - e[1] for i, e in expected.items() if i in kept)
        assert all(e[1] for i, e in expected.items() if i not in kept)
        assert not any(r["n_hit"] for r in contamination(clean, benchmark).collect())


def test_only_the_passage_is_cut_out_of_a_document(spark):
    item = "One two three four five six seven eight nine ten eleven."
    texts = [
        f"Änd before,\n\tit: {item} After  it — stays!",
        "one two three four five " + item + " six seven eight nine ten and more",
        f"({item})",
        "nothing of it",
    ]
    docs = documents(spark, texts).drop("doc_id").selectExpr("cast(null as long) doc_id", "*", "1 as one")
    clean = without_passages(docs, spark.createDataFrame([("1", item)], "item_id string, text string"))
    assert sorted((r["text"], r["n_chars"], r["one"]) for r in clean.collect()) == [
        (" and more", len(texts[1]), 1),
        ("nothing of it", len(texts[3]), 1),
        ("Änd before,\n\tit: . After  it — stays!", len(texts[0]), 1),
    ]


def test_empty_tables(spark):
    docs = documents(spark, ["a b c"])
    benchmark = spark.createDataFrame([("1", "a b c")], "item_id string, text string")
    assert contamination(docs.limit(0), benchmark).collect() == []
    assert [r["n_hit"] for r in contamination(docs, benchmark.limit(0)).collect()] == [0]
