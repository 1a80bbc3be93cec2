"""Codes of vectors, compared with codebooks computed one part at a time in plain Python."""

from __future__ import annotations

import math
import random

from quotewise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, extra string"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p in range(parts):
            groups: dict[int, list[list[int]]] = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], books[p])[0], []).append(v[p])
            for entry, members in groups.items():
                books[p][entry] = [sum(column) // len(members) for column in zip(*members)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ([k for k, _ in c], sum(e for _, e in c)) for i, c in codes.items()}


def test_equals_plain_computation(spark):
    rng = random.Random(3)
    vectors = {i: [rng.choice((-0.5, 0.0, rng.gauss(0, 1))) for _ in range(8)] for i in range(0, 300, 3)}
    vectors |= {i: vectors[3] for i in range(1000, 1100)}  # many copies
    vectors = {i: [float(x) for x in v] for i, v in vectors.items()}
    rows = [(i, v, i % 5, "x") for i, v in vectors.items()]
    odd = [
        (1, None, 1, "x"),
        (2, [float("nan")] * 8, 1, "x"),
        (4, [None, *[1.0] * 7], 1, "x"),
        (5, [float("inf")] * 8, 1, "x"),
        (7, [1.0] * 12, 1, "x"),  # another length
        (8, [], 1, "x"),
    ]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, extra string")
    usable = vector_codes.usable_vectors(table.repartition(5), parts=4)
    books = vector_codes.fit(usable, parts=4, entries=7, rounds=2)
    expected_books, expected = plain_codes(vectors, 4, 7, 2)
    assert books.entries.tolist() == expected_books
    coded = vector_codes.encode(usable, books)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    for row in vector_codes.decode(coded, books).limit(20).collect():
        distance = sum((math.floor(256 * a) - 256 * b) ** 2 for a, b in zip(vectors[row.vec_id], row.approximation))
        assert round(distance) == row.error


def test_few_large_and_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0], None, ""), (9, [3e38, -3e38], None, "")], SCHEMA)
    usable = vector_codes.usable_vectors(few, parts=2)
    books = vector_codes.fit(usable, parts=2)
    assert books.entries[:, :, 0].tolist() == [[1 << 26, 256], [-(1 << 26), 512]]
    assert [r.error for r in vector_codes.encode(usable, books).collect()] == [0, 0]
    assert vector_codes.fit(vector_codes.usable_vectors(few.limit(0), parts=2)) is None
