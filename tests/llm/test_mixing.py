from __future__ import annotations

import math
from collections import Counter

from quotewise.llm.mixing import mix_sources, poisson_table
from tests.llm.texts import documents, odd_texts


def test_sources_meet_their_weights_with_poisson_counts(spark):
    sources = ["big"] * 9000 + ["small"] * 900 + ["tiny"] * 10 + [None] * 90
    docs = documents(spark, [f"text {i}" for i in range(10_000)], sources=sources)
    weights = spark.createDataFrame([("big", 0.45), ("small", 0.45), ("tiny", 0.1), ("other", 9.0)], "source string, weight double")
    mixed = mix_sources(docs, weights.where("source <> 'other'"))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    found = Counter(r["source"] for r in rows)
    assert found[None] == 0
    for source, n in (("big", 4500), ("small", 4500), ("tiny", 1000)):
        assert abs(found[source] - n) < 5 * math.sqrt(n)
    copies = Counter(Counter(r["doc_id"] for r in rows if r["source"] == "big").values())
    assert abs(copies[1] - 9000 * 0.5 * math.exp(-0.5)) < 250 and abs(copies[2] - 9000 * 0.125 * math.exp(-0.5)) < 150
    assert sorted(map(tuple, mix_sources(docs.repartition(5), weights.where("source <> 'other'")).collect())) == sorted(map(tuple, rows))
    first_half = Counter(r["source"] for r in rows[: len(rows) // 2])
    assert abs(first_half["big"] - found["big"] / 2) < 200


def test_table_of_the_distribution(spark):
    sums = spark.range(1).select(poisson_table(poisson_mean()).alias("p")).first()["p"]
    expected = [math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(20)]
    assert all(abs(a - sum(expected[: k + 1])) < 1e-12 for k, a in enumerate(sums[:20]))


def poisson_mean():
    from pyspark.sql import functions as F

    return F.lit(2.5)


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, odd_texts(), sources=[None] * 10)
    assert mix_sources(docs.limit(0)).collect() == []
    assert all(r["source"] is None for r in mix_sources(docs.union(docs)).collect())
    none = spark.createDataFrame([], "source string, weight double")
    assert mix_sources(docs, none).collect() == []
