"""The tree of shared openings, compared with one built from all prefixes in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quotewise.llm.prefix_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            node = tuple(turns[:depth])
            members[node].append(conv_id)
            if node:
                children[node[:-1]].add(node)

    def below(node):
        leaves, saved = 0 if children[node] else 1, (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    found = set()
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        counts = (len(inside), len(children[node]), *below(node))
        found.add((min(inside), len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def rows(conversations):
    # Chat turns made up for these tests.
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [1, 10, 1 << 20])
def test_equals_all_prefixes(spark, shard_turns):
    rng = random.Random(shard_turns)
    conversations = {
        c: [(rng.choice("ua"), "é" * rng.randint(0, 3)) for _ in range(rng.choice((0, 1, 2, 3, 3, 6, 9)))]
        for c in range(120)
    }
    conversations |= {c: [("u", "same"), ("a", "answer")] for c in range(500, 560)}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_nodes(spark.createDataFrame(rows(conversations), SCHEMA), ids, shard_turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_nodes(conversations)


def test_odd_rows(spark):
    # Made-up turns: null roles, texts, numbers and ids, and one long conversation.
    odd = [(1, None, None, None, ""), (1, 0, "u", "x", ""), (2, 5, "", "", ""), (2, 7, "u", "x", ""), (None, 1, "u", "y", "")]
    long = [(3, i, "u", str(i), "") for i in range(3000)]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_nodes(spark.createDataFrame(odd + long, SCHEMA)).collect()}
    assert got[1, 0] == 3 and got[1, 1] == got[1, 2] == 2 and got[3, 3000] == 1 and len(got) == 3003
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_double_array_finds_all_and_only_its_children():
    rng = random.Random(2)
    trie, nodes, paths = DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(3):
        pairs = [(int(n), c) for n in nodes for c in rng.sample(range(500), rng.choice((1, 1, 2, 9, 40)))]
        parents, ids = map(np.array, zip(*pairs))
        trie.add_level(parents, ids)
        nodes = trie.walk(parents, ids)
        paths |= dict(zip(pairs, nodes.tolist()))
    assert len(set(paths.values())) == len(paths) and min(paths.values()) > 0
    every = np.array([(n, c) for n in {0, *paths.values()} for c in range(500)])
    found = trie.walk(every[:, 0], every[:, 1])
    assert {(n, c): t for (n, c), t in zip(map(tuple, every.tolist()), found.tolist()) if t >= 0} == paths
