from __future__ import annotations

import random

from quotewise.llm.substring_dedup import GEAR, chunk_ends, cut_passages, gear_hashes, repeated_passages
from tests.llm.texts import documents, odd_texts, sentence


def test_rolling_hash_matches_one_step_at_a_time():
    text = random.Random(7).randbytes(500)
    h, expected = 0, []
    for b in text:
        h = ((h << 1) + int(GEAR[b])) % 2**32
        expected.append(h)
    assert gear_hashes(text).tolist() == expected


def test_chunks_follow_the_text_after_an_insertion():
    text = sentence(random.Random(8), 2000).encode()
    longer = text[:50] + b"something new" + text[50:]

    def split(t):
        ends = chunk_ends(t, 64)
        return {t[a:b] for a, b in zip([0, *ends], ends)}

    sizes = [len(c) for c in split(text)]
    assert len(split(text) - split(longer)) <= 4 and max(sizes) <= 95 and len(sizes) > 100


def test_planted_passages_are_found_and_other_documents_left_alone(spark):
    rng = random.Random(9)
    texts = [sentence(rng, rng.randint(50, 400)) for _ in range(80)]
    planted = {}
    for k in range(8):
        passage = sentence(rng, 55)
        for i in range(k * 5, k * 5 + 4):
            at = rng.randrange(len(texts[i]))
            texts[i] = f"{texts[i][:at]} {passage} {texts[i][at:]}"
            planted[i] = passage
    docs = documents(spark, texts)
    found = repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == {i for i in planted if i % 5}
    for r in rows:
        text = texts[r["doc_id"]].encode()
        passage = text[r["start"] : r["end"]]
        assert passage in texts[r["first_doc_id"]].encode() and r["first_doc_id"] == r["doc_id"] // 5 * 5
    kept = {r["doc_id"]: r["text"] for r in cut_passages(docs, found).collect()}
    assert all((kept[i] == t) == (i not in planted or i % 5 == 0) for i, t in enumerate(texts))


def test_every_shared_passage_of_51_words_is_found(spark):
    rng = random.Random(11)
    texts, passages = [], []
    for k in range(1500):
        size = rng.choice([5, 6, 7])  # bytes a word, with its space
        passages.append(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size - 1)) for _ in range(51)))
        texts += [f"{sentence(rng, rng.randint(0, 40))} {passages[k]} {sentence(rng, rng.randint(0, 40))}" for _ in "ab"]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["first_doc_id"]) for r in rows) == [(i + 1, i) for i in range(0, len(texts), 2)]
    for r in rows:
        found = texts[r["doc_id"]].encode()[r["start"] : r["end"]]
        assert found.strip().decode("utf-8", "ignore") in texts[r["first_doc_id"]]


def test_chunks_of_text_that_repeats_itself_stay_few_and_equal():
    for period in (b" ", b"ab ", b"0123456789" * 3):
        text = b"one" * 20 + period * 5000
        ends = chunk_ends(text, 64)
        assert ends[-1] == len(text) and len(ends) < len(text) / 25
        assert max(b - a for a, b in zip(ends, ends[1:])) <= 64
        assert len({text[a:b] for a, b in zip(ends[5:-3], ends[6:-2])}) == 1


def test_chunks_of_long_texts_do_not_depend_on_slices():
    text = random.Random(12).randbytes((1 << 20) + 5000)
    late = [e - 7000 for e in chunk_ends(text, 64) if e > 7200]
    assert late == [e for e in chunk_ends(text[7000:], 64) if e > 200]


def test_odd_texts_and_copies(spark):
    texts = odd_texts()
    texts.append(texts[8])
    rows = repeated_passages(documents(spark, texts)).collect()
    assert [(r["doc_id"], r["first_doc_id"], r["start"]) for r in rows] == [(10, 8, 0)]
    assert len(texts[8].encode()) - rows[0]["end"] < 32
    assert repeated_passages(documents(spark, texts).limit(0)).collect() == []
    kept = cut_passages(documents(spark, texts), repeated_passages(documents(spark, texts))).collect()
    assert sum(r["text"] is None for r in kept) == 1
