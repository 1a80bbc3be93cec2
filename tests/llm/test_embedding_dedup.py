from __future__ import annotations

import math
import random

import numpy as np

from quotewise.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.test_simhash import slow_components

SCHEMA = "vec_id long, embedding array<float>, label int, dims string, copies int"


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    vectors, labels = [], []
    for _ in range(60):
        base = [rng.gauss(0, 1) for _ in range(16)]
        for _ in range(rng.randint(1, 6)):
            noise = rng.choice([0, 0.02, 0.05, 0.15])
            vectors.append(np.array([x + rng.gauss(0, noise) for x in base], np.float32).tolist())
            labels.append(rng.randint(0, 1))
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0], [1.0, 0.0]]
    vectors += [*odd, vectors[0], vectors[0]]
    labels += [0] * len(odd) + [labels[0], None]
    rows = [(i, v, k, "x", 1) for i, (v, k) in enumerate(zip(vectors, labels))]

    def linked(i, j):
        a, b = vectors[i], vectors[j]
        same = labels[i] is not None and labels[i] == labels[j] and usable(a) and usable(b) and len(a) == len(b)
        return same and cosine(a, b) >= 0.98

    for block in (2048, 2):
        frame = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=block)
        got = {r["vec_id"]: r for r in frame.collect()}
        n = len(rows)
        assert [got[i]["n_links"] for i in range(n)] == [sum(linked(i, j) for j in range(n) if j != i) for i in range(n)]
        assert [got[i]["component_id"] for i in range(n)] == slow_components(n, linked)
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
