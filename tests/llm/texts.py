"""Small made-up documents for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo é ñu".split()


def sentence(rng: random.Random, n: int) -> str:
    """``n`` random words."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(spark: SparkSession, texts: list, first_id: int = 0, sources: list | None = None) -> DataFrame:
    """Documents with a few columns more than operators need, two of them with names that operators use."""
    rows = [
        (first_id + i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), "x", -1) for i, t in enumerate(texts)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, component string, size int"
    return spark.createDataFrame(rows, schema).repartition(3)


def odd_texts() -> list:
    """Null, empty and blank texts, repeats, signs only, and one very long text."""
    rng = random.Random(5)
    return [None, "", " \n\t", "one", "one", "ONE", "!!! ???", "\x0b\x1c   x", sentence(rng, 30_000), "\n\n"]
