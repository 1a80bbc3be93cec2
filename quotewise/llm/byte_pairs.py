"""Byte-level BPE: texts to token ids and back.

Spark cuts texts into words. The different words of a batch of documents are then encoded together, by array
operations that do one merge step in all of them at a time.
"""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Contractions, then letters, digits and other signs with an optional blank in front, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NEVER = np.iinfo(np.int32).max  # rank of two tokens that don't merge


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a file of lines with a token in Base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _literal(pieces: list[bytes | None]) -> Column:
    """A constant array of byte strings; as text of a plan it stays short."""
    coded = [None if piece is None else base64.b64encode(piece).decode() for piece in pieces]
    return F.from_json(F.lit(json.dumps(coded)), "array<binary>")


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two pieces that a token of several bytes is merged from, by the merges that rank before it."""
    pieces = [token[i : i + 1] for i in range(len(token))]
    while len(pieces) > 2:
        at = min(range(len(pieces) - 1), key=lambda i: ranks.get(pieces[i] + pieces[i + 1], len(ranks)))
        pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
    return pieces[0], pieces[1]


@dataclass(frozen=True)
class _Merges:
    """The token of each byte, and the sorted pairs of tokens that merge with the token they become."""

    single: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> _Merges:
        found = {-1: _NEVER}
        for piece, rank in ranks.items():
            if len(piece) > 1:
                left, right = _last_merge(piece, ranks)
                found[ranks[left] << 32 | ranks[right]] = rank
        pairs = sorted(found)
        return cls(
            np.array([ranks[bytes([b])] for b in range(256)], np.int32),
            np.array(pairs, np.int64),
            np.array([found[pair] for pair in pairs], np.int32),
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, which is also the token it becomes."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair, side="right") - 1
        return np.where(self.pairs[at] == pair, self.merged[at], _NEVER)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    return np.repeat(starts - _starts(lengths), lengths) + np.arange(lengths.sum())


def _encode_words(text: np.ndarray, lengths: np.ndarray, merges: _Merges) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words, one word after the other, and their number in each word.

    ``text`` has the bytes of the words, none of which is empty. A step merges the pair with the lowest rank of each
    word wherever it occurs in it. Words without a pair to merge are done.
    """
    tokens, words = merges.single[text], np.arange(len(lengths))
    ranks = np.full(len(tokens), _NEVER, np.int32)  # of each token with the next one in its word
    ranks[:-1] = merges.rank(tokens[:-1], tokens[1:])
    ranks[np.cumsum(lengths) - 1] = _NEVER
    done = []
    while len(words):
        best = np.minimum.reduceat(ranks, _starts(lengths))
        more = best != _NEVER
        stay = np.repeat(more, lengths)
        done.append((words[~more], lengths[~more], tokens[~stay]))
        words, lengths, best, tokens, ranks = words[more], lengths[more], best[more], tokens[stay], ranks[stay]
        if not len(words):
            break
        hit = ranks == np.repeat(best, lengths)
        place = np.arange(len(hit))
        # In a row of equal tokens the pairs overlap, so every other one merges.
        hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
        tokens[hit] = ranks[hit]
        lengths = lengths - np.add.reduceat(hit, _starts(lengths), dtype=np.int64)
        left = np.append(True, ~hit[:-1])
        tokens, ranks, hit = tokens[left], ranks[left], hit[left]
        ends = np.cumsum(lengths) - 1
        changed = hit | np.append(hit[1:], False)
        changed[ends] = False
        ranks[ends] = _NEVER
        at = np.flatnonzero(changed)
        ranks[at] = merges.rank(tokens[at], tokens[at + 1])
    counts = np.zeros(sum(len(words) for words, _, _ in done), np.int64)
    for words, lengths, _ in done:
        counts[words] = lengths
    starts, out = _starts(counts), np.empty(counts.sum(), np.int32)
    for words, lengths, tokens in done:
        out[_ranges(starts[words], lengths)] = tokens
    return out, counts


def _encode_lists(lists: pa.Array, merges: _Merges, at_once: int) -> pa.Array:
    """The tokens of each list of words. Each different word is encoded once, ``at_once`` of them together."""
    coded = lists.flatten().dictionary_encode()
    different = coded.dictionary.cast(pa.large_binary())
    _, offsets, text = different.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(different) + 1]
    text = np.frombuffer(text or b"", np.uint8)
    parts = [
        _encode_words(text[ends[0] : ends[-1]], np.diff(ends), merges)
        for ends in (offsets[i : i + at_once + 1] for i in range(0, len(different), at_once))
    ]
    tokens = np.concatenate([np.empty(0, np.int32), *(part for part, _ in parts)])
    counts = np.concatenate([np.empty(0, np.int64), *(part for _, part in parts)])
    words = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(counts[words]))[np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens[_ranges(_starts(counts)[words], counts[words])])


def encode(documents: DataFrame, ranks: dict[bytes, int], at_once: int = 1 << 17) -> DataFrame:
    """Add ``ids``, the tokens of each ``text``.

    Texts are cut into words by ``WORDS``, and in each word the pair with the lowest rank is merged until none is
    left. A word that occurs many times in a batch of documents is encoded once; ``at_once`` bounds how many words
    are worked on together, and so the memory for it. A null text is empty and has no tokens. Other columns are kept.
    """
    merges = _Merges.of(ranks)

    @F.arrow_udf("array<int>")
    def tokens(lists: pa.Array) -> pa.Array:
        return _encode_lists(lists, merges, at_once)

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("(?U)" + WORDS), F.lit(0))
    return documents.withColumn("ids", tokens(words))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for."""
    pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    table = _literal(pieces)
    return F.array_join(F.transform(ids, lambda i: F.get(table, i).cast("string")), "").cast("binary")
