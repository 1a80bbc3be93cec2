from __future__ import annotations

import random

from quotewise.llm.license_scan import NOTICES, license_scan
from tests.llm.test_decontaminate import words
from tests.llm.texts import documents, odd_texts, sentence

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def test_finds_every_place_of_every_phrase(spark):
    rng = random.Random(11)
    texts = odd_texts()
    for _ in range(50):
        text = sentence(rng, 20).split(" ")
        for _ in range(rng.randint(0, 5)):
            text.insert(rng.randrange(len(text)), rng.choice([*PHRASES.values(), "CC-BY cc", "by", "All rights", "license"]))
        texts.append(" ".join(text))
    found = {r["doc_id"]: r for r in license_scan(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        places = sorted(
            (label, k)
            for label, phrase in PHRASES.items()
            for k in range(len(own))
            if own[k : k + len(phrase.split())] == phrase.split()
        )
        assert [(p["label"], p["start"]) for p in found[i]["phrases"]] == places
        assert found[i]["n_words"] == len(own)


def test_notices_need_most_words_in_line_and_their_phrase(spark):
    texts = [
        "x y Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person having a copy of this software",
        "Permission is granted, free of charge, to any person obtaining a copy of this software",
        "Licensed under the Apache License, Version 2.0.",
        "the license under released",
    ]
    found = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in license_scan(documents(spark, texts)).collect()}
    assert found == {0: ["mit"], 1: ["mit"], 2: [], 3: ["apache-2.0"], 4: []}
    assert license_scan(documents(spark, texts).limit(0)).collect() == []


def test_every_notice_is_told_from_the_others(spark):
    """Each wording gets its own label alone, and none once a word of its telling phrase is another."""
    rng = random.Random(3)
    texts, labels = [], []
    for notice in NOTICES:
        text, phrase = words(notice.text), notice.phrase.split()
        at = next(i for i in range(len(text)) if text[i : i + len(phrase)] == phrase) + len(phrase) - 1
        missed = [*text[:at], "otherwise", *text[at + 1 :]]
        for body, label in ((notice.text, [notice.label]), (" ".join(missed), [])):
            texts.append(f"{sentence(rng, 30)}. {body} {sentence(rng, 30)}")
            labels.append(label)
    found = license_scan(documents(spark, texts)).collect()
    got = {r["doc_id"]: sorted({n["label"] for n in r["notices"]}) for r in found}
    assert {i: (texts[i], got[i], label) for i, label in enumerate(labels) if got[i] != label} == {}


def test_usual_headers(spark):
    """Headers as they stand in source files, with comment signs and line breaks."""
    headers = {
        "gpl-3.0": """/* This program is free software: you can redistribute it and/or modify
         * it under the terms of the GNU General Public License as published by
         * the Free Software Foundation, either version 3 of the License, or
         * (at your option) any later version. */""",
        "isc": """# Copyright (c) 2020, A. Writer
        # Permission to use, copy, modify, and distribute this software for any
        # purpose with or without fee is hereby granted, provided that the above
        # copyright notice and this permission notice appear in all copies.""",
        "epl-2.0": """// This program and the accompanying materials are made available under the
        // terms of the Eclipse Public License 2.0 which is available at""",
    }
    found = {r["doc_id"]: r["notices"] for r in license_scan(documents(spark, list(headers.values()))).collect()}
    assert [{n["label"] for n in found[i]} for i in range(len(headers))] == [{label} for label in headers]
