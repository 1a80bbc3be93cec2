"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from quotewise.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_every_token_is_its_own_encoding(ranks, encoding):
    """What makes it right to merge a pair everywhere at once."""
    alone = [piece for piece in ranks if encoding.encode_single_token(piece) != ranks[piece]]
    assert not alone
    for piece in random.Random(1).sample(sorted(ranks), 2000):
        left, right = byte_pairs._last_merge(piece, ranks) if len(piece) > 1 else (piece, b"")
        assert left + right == piece and max(ranks[left], ranks.get(right, 0)) <= ranks[piece]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, ranks, encoding):
    rng = random.Random(5)
    signs = "aeinrst ''\n\t 019.,-=_éßñ中文字😀  \u0085|"
    texts = [
        "",
        None,
        "a" * 20_000,
        " " * 3_000 + "x",
        "It's the end, isn't it?\r\n\r\n  Yes  ",
        "<|endoftext|> is text here",
        "日本語のテキスト 한국어 \x00\x1f",
        *("".join(rng.choices(signs, k=rng.randint(1, 300))) for _ in range(60)),
    ]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids_old string")
    for remembered in (1 << 12, 3):
        encoded = byte_pairs.encode(table.repartition(3), ranks, remembered)
        rows = encoded.withColumn("back", byte_pairs.decode(F.col("ids"), ranks)).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row.doc_id] or ""
            assert row.ids == encoding.encode_ordinary(text), text[:50]
            assert bytes(row.back) == text.encode()


def test_no_documents(spark, ranks):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode(table, ranks).collect() == []


def test_words_are_encoded_without_a_pass_over_all_texts_beforehand(spark, ranks):
    table = spark.createDataFrame([(1, "one two two"), (2, "two three")], "doc_id long, text string")
    spark.sparkContext.setJobGroup("encode", "encode")
    try:
        byte_pairs.encode(table, ranks)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("encode")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
