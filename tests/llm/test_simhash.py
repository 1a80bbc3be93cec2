from __future__ import annotations

import random

import xxhash

from quotewise.llm import simhash
from quotewise.llm.components import connected_components
from tests.llm.texts import documents, odd_texts, sentence


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for _ in range(25):
        base = sentence(rng, 400).split(" ")
        for _ in range(rng.randint(1, 7)):  # near copies: a few words replaced
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    expected = slow_components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert [got[i]["component_id"] for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts) - 30


def test_links_find_every_close_pair_of_random_fingerprints(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:150]:
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(signed, "fingerprint long, first_id long")
    for block in (4096, 1):  # also with every group dealt out in blocks
        found = connected_components(simhash.fingerprint_links(frame, 3, block))
        label = {r["node"]: r["component"] for r in found.collect()}
        groups = {}
        for value, i in signed:
            groups.setdefault(label.get(value, value), set()).add(i)
        expected = slow_components(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
        wanted = {}
        for i, c in enumerate(expected):
            wanted.setdefault(c, set()).add(i)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_one_document_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, ["a b c d", "a b c d", "other words stand here", None, ""])
    kept = simhash.first_of_each_group(docs.union(docs.limit(0)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 300)
    chain = list(zip(names, names[1:]))
    star = [(20_000, 20_000 + i) for i in range(200)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {n: min(names) for n in names} | {20_000 + i: 20_000 for i in range(200)}
