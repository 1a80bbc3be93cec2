from __future__ import annotations

import random

from quotewise.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import documents, odd_texts, sentence


def test_matches_counting_every_line(spark):
    rng = random.Random(6)
    shared = [sentence(rng, 14) for _ in range(12)] + ["short line", "é" * 39, "é" * 40]
    texts = odd_texts()
    for _ in range(60):
        lines = [sentence(rng, rng.randint(1, 12)) for _ in range(rng.randint(0, 5))]
        for line in rng.sample(shared, rng.randint(0, 4)):
            lines += [rng.choice(["", " ", "\t"]) + rng.choice([line, line.upper() if line.isascii() else line])] * rng.randint(1, 2)
        rng.shuffle(lines)
        texts.append("\n".join(lines))

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders: dict[str, set[int]] = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    expected = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(h := holders[key(x)]) < 5 or i == max(h)]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    for bits in (1 << 28, 1 << 12):  # a filter that is far too small costs time, not correctness
        found = drop_repeated_lines(documents(spark, texts), filter_bits=bits).collect()
        assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found} == expected
    assert sum(e[2] for e in expected.values()) > 50


def test_empty_table_and_missing_ids(spark):
    line = "a line that is long enough to be compared with others"
    docs = documents(spark, [line] * 6)
    assert drop_repeated_lines(docs.limit(0)).collect() == []
    nameless = docs.selectExpr("if(doc_id < 2, null, doc_id) doc_id", "text")
    found = drop_repeated_lines(nameless).collect()
    assert sorted((r["doc_id"] or -1, r["n_dropped"]) for r in found) == [(-1, 1), (-1, 1), (2, 1), (3, 1), (4, 1), (5, 0)]
