"""Find licence texts and licence phrases in documents by their rarest words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import byte_list, parts, words


@dataclass(frozen=True)
class Template:
    """A licence wording. ``phrase`` must stand in the text word by word for the label to be given, and ``also`` too."""

    label: str
    phrase: str
    text: str = ""
    also: str = ""


# Short phrases whose places are all reported.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
# Usual notices of common licences, whole or their telling first sentence.
NOTICES = (
    Template("apache-2.0", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("gpl-3.0", "public license version 3", "licensed under the gnu general public license version 3"),
    Template("mit", "mit license", "released under the mit license"),
    Template(
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        also="a copy of this software",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    Template("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    Template(
        "isc",
        "provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "0bsd",
        "with or without fee is hereby granted the software is provided as is",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS"',
    ),
    Template(
        "zlib",
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ),
    Template(
        "bsl-1.0",
        "to any person or organization obtaining a copy of the software and accompanying documentation",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    Template(
        "gpl-2.0",
        "gnu general public license as published by the free software foundation either version 2 of the license",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "gpl-3.0",
        "gnu general public license as published by the free software foundation either version 3 of the license",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    Template(
        "lgpl-2.1",
        "gnu lesser general public license as published by the free software foundation either version 2 1 of the license",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ),
    Template(
        "lgpl-3.0",
        "gnu lesser general public license as published by the free software foundation either version 3 of the license",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    Template(
        "agpl-3.0",
        "gnu affero general public license as published by the free software foundation either version 3 of the license",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    Template(
        "epl-1.0",
        "eclipse public license v1 0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    ),
    Template(
        "epl-2.0",
        "eclipse public license 2 0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    Template(
        "unlicense",
        "free and unencumbered software released into the public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0-1.0",
        "dedicated all copyright and related and neighboring rights to this software to the public domain",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide.",
    ),
    Template(
        "cc-by",
        "creative commons attribution 4 0 international",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template(
        "cc-by-sa",
        "creative commons attribution sharealike 4 0 international",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    Template(
        "cc-by-nc",
        "creative commons attribution noncommercial 4 0 international",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
)


class PositionalIndex:
    """Postings of each template's rarest words, with their positions in the template."""

    def __init__(self, templates: tuple[Template, ...], weight: dict[bytes, float], rare: int = 3):
        self.rows: list[tuple[Template, list[bytes], list[bytes], list[bytes]]] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.weight = weight
        for number, template in enumerate(templates):
            text = words((template.text or template.phrase).encode())
            self.rows.append((template, text, words(template.phrase.encode()), words(template.also.encode())))
            for word in sorted(set(text), key=lambda w: (-weight[w], w))[:rare]:
                for at, other in enumerate(text):
                    if other == word:
                        self.postings.setdefault(word, []).append((number, at))

    def search(self, text: list[bytes], min_share: float) -> list[tuple[str, int, float]]:
        """(label, start of its phrase, share of the template's weight that stands in line) of all finds."""
        if self.postings.keys().isdisjoint(text):
            return []
        votes: Counter[tuple[int, int]] = Counter()
        for at, word in enumerate(text):
            for number, place in self.postings.get(word, ()):
                votes[number, at - place] += 1
        found = set()
        for (number, start), count in votes.items():
            template, wording, phrase, also = self.rows[number]
            if count < min(2, len(set(wording))):
                continue
            inside = range(max(start, 0), min(start + len(wording), len(text)))
            total = sum(self.weight[w] for w in wording)
            share = sum(self.weight[text[i]] for i in inside if text[i] == wording[i - start]) / total
            if share < min_share or not any(text[at : at + len(also)] == also for at in inside):
                continue
            for at in inside:
                if text[at : at + len(phrase)] == phrase:
                    found.add((template.label, at, min(share, 1.0)))
        return sorted(found)


def word_weights(documents: DataFrame, templates: Iterable[Template]) -> dict[bytes, float]:
    """Inverse document frequency, over all documents, of each word of the templates."""
    vocabulary = {w for t in templates for w in words(f"{t.text} {t.phrase}".encode())}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        n = 0
        for part in parts(batches, "text"):
            n += part.num_rows
            for text in byte_list(part.column("text")):
                held.update(vocabulary.intersection(words(text)))
        held[b""] = n  # no word is empty: the number of documents
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"]
        )

    counts = documents.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in counts.collect()}
    total = found.get(b"", 0)
    return {w: math.log((total + 2) / (found.get(w, 0) + 1)) for w in vocabulary}


def license_scan(
    documents: DataFrame,
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    min_share: float = 0.6,
) -> DataFrame:
    """Find licence phrases and notices in every document.

    The rarest words of each template, by their frequency in all documents, are looked up in a text; those
    that agree on where the template would begin make a candidate. It counts if words with ``min_share``
    of the template's weight are in line, and its phrase stands there word by word. ``phrases`` have no
    other wording, so all their places are found.

    Returns (doc_id, n_words, phrases, notices: arrays of (label, start in words from 0, share)). Null and
    empty texts have no words. Each row is scanned by itself, so repeated and null ids come back as they
    are. Only ``doc_id`` and ``text`` are read.
    """
    weight = word_weights(documents, (*phrases, *notices))
    exact = PositionalIndex(phrases, weight)
    close = PositionalIndex(notices, weight)
    found = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            texts = [words(t) for t in byte_list(part.column("text"))]
            made = [
                [[dict(zip(("label", "start", "share"), f)) for f in index.search(t, share)] for t in texts]
                for index, share in ((exact, 1 - 1e-9), (close, min_share))
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.array([len(t) for t in texts], np.int64))]
                + [pa.array(m, found) for m in made],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    kind = "array<struct<label: string, start: long, share: double>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_words long, phrases {kind}, notices {kind}"
    )
