"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.common import byte_list, parts, stored

GEAR = np.random.default_rng(2016).integers(0, 2**32, size=256, dtype=np.uint32)
REACH = 32  # bytes that a hash depends on
_SLICE = 1 << 20


def gear_hashes(text: bytes) -> np.ndarray:
    """The gear rolling hash after each byte: shifted left by one bit, plus the byte's number in GEAR.

    A byte has left the 32-bit hash after 32 shifts, so the hash is a weighted sum over the last 32 bytes
    and can be summed up in five doublings.
    """
    h = GEAR[np.frombuffer(text, dtype=np.uint8)]
    for shift in (1, 2, 4, 8, 16):
        longer = h.copy()
        longer[shift:] += h[:-shift] << np.uint32(shift)
        h = longer
    return h


def chunk_ends(text: bytes, window: int) -> list[int]:
    """Where the chunks of ``text`` end.

    Of every ``window`` neighbouring hashes the smallest, the last one if several are, ends a chunk. So no
    chunk is longer than ``window`` bytes, but the first by up to ``REACH``, and ends depend on nothing but the
    bytes near them: wherever a passage stands, it is cut at the same places. In text that repeats itself
    within a window, ends that aren't needed are left out.
    """
    found = [np.zeros(0, dtype=np.int64)]
    values = [np.zeros(0, dtype=np.uint64)]
    for at in range(REACH - 1, len(text) - window + 1, _SLICE):
        hashes = gear_hashes(text[at - REACH + 1 : at + _SLICE + window - 1])[REACH - 1 :].astype(np.uint64)
        lowest = hashes << np.uint64(32) | np.arange(len(hashes), 0, -1, dtype=np.uint64)
        width = 1
        while width < window:
            step = min(width, window - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        lowest = lowest[np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))]
        found.append(at + 1 + len(hashes) - (lowest & np.uint64(2**32 - 1)).astype(np.int64))
        values.append(lowest >> np.uint64(32))
    ends, first = np.unique(np.concatenate(found), return_index=True)
    value = np.concatenate(values)[first]
    same = value[1:] == value[:-1]
    ends = ends.tolist()
    if (same[1:] & same[:-1]).any():
        kept = ends[:1]
        for i in range(1, len(ends)):
            if not (i < len(same) and same[i - 1] and same[i] and ends[i + 1] - kept[-1] <= window):
                kept.append(ends[i])
        ends = kept
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


def chunks(documents: DataFrame, window: int) -> DataFrame:
    """(high, low: digest, doc_id, start, end, again: whether the document has the chunk before), in bytes.

    A chunk is taken with the ``REACH`` bytes before it, on which its beginning depends, but not with any of
    the place where the document has it first.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for part in parts(batches, "text", 4 << 20):
            digests, ids, starts, stops, again = [], [], [], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), byte_list(part.column("text"))):
                if not text or len(text) < REACH:
                    continue
                ends = chunk_ends(text, window)
                begins = [0, *(e - REACH for e in ends[:-1])]
                own = [digest(text[a:b]) for a, b in zip(begins, ends)]
                seen: dict[bytes, int] = {}
                firsts = [seen.setdefault(d, b) for d, b in zip(own, ends)]
                again += [f < b for f, b in zip(firsts, ends)]
                starts += [max(a, f) if f < b else a for a, f, b in zip(begins, firsts, ends)]
                digests += own
                ids += [doc_id] * len(own)
                stops += ends
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(halves[:, 0].copy()),
                    pa.array(halves[:, 1].copy()),
                    pa.array(ids, pa.int64()),
                    pa.array(starts, pa.int32()),
                    pa.array(stops, pa.int32()),
                    pa.array(again, pa.bool_()),
                ],
                ["high", "low", "doc_id", "start", "end", "again"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "high long, low long, doc_id long, start int, end int, again boolean"
    )


def repeated_passages(documents: DataFrame, window: int = 64, min_bytes: int = 128) -> DataFrame:
    """Passages that an earlier document, or an earlier place of the same one, already holds.

    Documents are cut into chunks by their content, and chunks compared by a 128-bit digest. Every
    chunk stays where it occurs first, in the document with the smallest id; its other occurrences are
    repeats. Repeats that touch are merged, and those of at least ``min_bytes`` bytes returned:
    (doc_id, start, end: in bytes of the UTF-8 text, first_doc_id: smallest document holding part of it).
    Up to ``window`` - 1 bytes at either end of a passage belong to chunks that reach beyond it and aren't
    reported. So every passage of ``min_bytes`` + 2 * ``window`` - 2 bytes is found, by default 254 or about
    50 short words, unless it begins or ends in text that repeats itself within a window; nothing shorter than
    ``min_bytes`` is, which leaves short shared sentences alone.

    Null and empty texts and rows without an id have no passages. Rows that share an id count as one
    document. Only ``doc_id`` and ``text`` are read.
    """
    rows = documents.where("doc_id is not null and text <> ''")
    found = stored(chunks(rows, window), "chunks")
    firsts = stored(
        found.groupBy("high", "low")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.max("again").alias("within"))
        .where("first_doc_id < last or within")
        .select("high", "low", "first_doc_id"),
        "repeated-chunks",
    )
    repeats = (
        found.join(firsts, ["high", "low"])
        .where("doc_id > first_doc_id or again")
        .drop("high", "low", "again")
        .distinct()
    )
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        repeats.withColumn("opens", (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
        .withColumn("passage", F.sum("opens").over(upto))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
        .where(F.col("end") - F.col("start") >= min_bytes)
        .drop("passage")
    )


def cut_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without the bytes that ``passages`` names; other documents are unchanged."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            texts = []
            for text, spans in zip(byte_list(part.column("text")), part.column("spans").to_pylist()):
                if text and spans:
                    edges = [0, *(p for s in sorted((s["start"], s["end"]) for s in spans) for p in s), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    text = text.decode("utf-8", "ignore").encode()  # a cut may fall inside a character
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "text"]
            )

    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(spans, "doc_id", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(run, "doc_id long, text string")
    )
