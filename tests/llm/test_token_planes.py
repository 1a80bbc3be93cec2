from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from quotewise.llm import token_planes
from quotewise.llm.common import shared_folder
from tests.llm.texts import documents, odd_texts, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_give_back_all_ids_in_order(spark):
    rng = random.Random(13)
    texts = odd_texts() + [sentence(rng, rng.randint(0, 300)) + rng.choice(["", "!", " it's 12,5 <|endoftext|>x"]) for _ in range(40)]
    texts += ["é ́a á b c d\x1ce\x85f", "ΑΣ ΣΑΣ İ", "日本語 テキスト。"]
    tokenizer = Tokenizer.from_file(PATH)
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, ids))
        start += len(ids)
    for block_ids in (1 << 16, 100):  # also with documents over many blocks
        path = shared_folder(spark, "tokens")
        token_planes.write_tokens(documents(spark, texts), path, PATH, 2, block_ids)
        rows = token_planes.read_tokens(spark, path).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == expected
        assert all(r["n_tokens"] == len(r["ids"]) // 4 for r in rows)


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = documents(spark, ["a b", "c"])
    nameless = docs.selectExpr("cast(null as long) doc_id", "text")
    for frame, n in ((docs.union(docs).select("doc_id", "text").union(nameless), 6), (docs.limit(0), 0)):
        path = shared_folder(spark, "tokens")
        token_planes.write_tokens(frame, path, PATH, 2, 3)
        rows = sorted(token_planes.read_tokens(spark, path).collect(), key=lambda r: r["start"])
        assert len(rows) == n
        assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)]).tolist()[:n]
