"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotewise.llm import decontaminate, mixing, quality, simhash, token_planes
from quotewise.llm.common import read_table, shared_folder, stored
from quotewise.llm.jobs import END_ID


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, by a classifier trained on the labelled ones.

    Each row is judged by its own text, whatever its id; null and empty texts are judged as texts without words.
    """
    weights = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, weights, docs.columns, "__score").where("__score >= 0.5").drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Different texts that share an id both stay."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    return decontaminate.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources: repeat documents of small ones, thin out large ones. Null is a source like others."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token table and return its documents with their ids, as read back from it.

    Every row is written: null texts as an end id alone, rows without a doc_id first, copies one after the other.
    """
    path = shared_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_planes.write_tokens(docs, path, tokenizer, END_ID)
    return token_planes.read_tokens(spark, path)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("token output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
