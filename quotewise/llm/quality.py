"""Text quality: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quotewise.llm.common import byte_list, parts

BITS = 18
# Runs of letters and digits, and runs of other signs, are words; so is the absence of words.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_CACHED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def features(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Places in the weight table of all words and pairs of neighbouring words, repeats included.

    All pairs of a word with itself share one place, so stuttering is learnt from any word.
    """
    found = _WORD.findall(text or b"") or [b""]
    word = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    pairs = (word[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ word[1:]
    pairs *= np.uint64(0xD6E8FEB86659FD93)
    pairs[word[:-1] == word[1:]] = 0
    return (np.concatenate((word, pairs)) >> np.uint64(64 - BITS)).astype(np.int64)


def train_ftrl(
    rows: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.5, l2: float = 1.0
) -> np.ndarray:
    """Weights of a logistic regression; the last one is the bias.

    Each document is one step. A weight follows from the sum of its past gradients, is zero while that sum
    is below ``l1``, and learns more slowly the more it has been corrected.
    """
    size = (1 << BITS) + 1
    pull, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(squares[at])) / alpha + l2)

    packed = []
    for places, label in rows:
        at, count = np.unique(places, return_counts=True)
        packed.append((np.append(at, size - 1), np.append(count / np.sqrt(len(places)), 1.0), label))
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(packed)):
            at, value, label = packed[i]
            w = weights(at)
            slope = (_sigmoid(w @ value) - label) * value
            n = squares[at]
            pull[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / alpha * w
            squares[at] = n + slope * slope
    return weights(slice(None)).astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> np.ndarray:
    """Train on ``labels`` (doc_id, quality 0 or 1) and the texts of ``documents``.

    At most ``max_documents`` labelled documents are used, the same ones each time; one task trains on them.
    Null labels are left out; repeated ids count once for each pair of label and document. Without any label all weights are zero, and every score is one half.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in parts(batches, "text"):
            places = [features(t, hashes).astype(np.int32).tobytes() for t in byte_list(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(places, pa.binary()), part.column("quality")],
                ["doc_id", "places", "quality"],
            )

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (doc_id, np.frombuffer(places, np.int32), quality)
            for batch in batches
            for doc_id, places, quality in zip(*(c.to_pylist() for c in batch.columns))
        ]
        rows.sort(key=lambda r: (r[0], len(r[1]), r[2]))
        weights = train_ftrl([r[1:] for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    hashed = texts.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int")).mapInArrow(
        hash_texts, "doc_id long, places binary, quality int"
    )
    found = hashed.repartition(1).mapInArrow(train, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def score(
    documents: DataFrame, weights: np.ndarray, columns: Sequence[str] = ("doc_id",), name: str = "score"
) -> DataFrame:
    """``columns`` of every document with ``name``: how likely the text is of quality 1.

    Null and empty texts get the score of a text without words. Rows are scored one by one, so repeated
    ids and null ids come back as they are. Only ``columns`` and ``text`` are read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(weights)
    read = documents.select(*dict.fromkeys([*columns, "text"]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, w = WordHashes(), sent.value
        for part in parts(batches, "text"):
            dots = []
            for text in byte_list(part.column("text")):
                places = features(text, hashes)
                dots.append(w[places].sum(dtype=np.float64) / np.sqrt(len(places)))
            scores = pa.array(_sigmoid(np.array(dots) + w[-1]))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), scores], [*columns, name])

    return read.mapInArrow(run, StructType([*(read.schema[c] for c in columns), StructField(name, DoubleType())]))
