"""Drop lines that many documents repeat, keeping each in one document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import byte_list, parts, stored

BLANKS = b" \t\n\v\f\r"
SLICES = 64


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no blanks around them, A-Z in lower case."""
    return line.strip(BLANKS).lower()


def _is_long(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def _long_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    return {k for line in (text or b"").split(b"\n") if _is_long(k := line_key(line), min_chars)}


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions within a slice of ``bits`` bits (a power of two)."""
    mask = np.uint64(bits - 1)
    return (hashes >> np.uint64(6)) & mask, (hashes >> np.uint64(35)) & mask


def repeated_line_filter(documents: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """A Bloom filter of ``filter_bits`` bits that holds every long line seen in two documents or more.

    Line hashes are dealt to slices by their value. Each slice has a filter of hashes seen once; a hash
    that is already there enters the filter of hashes seen twice, which is returned, one row per slice.
    Hashes are reduced within each batch first, so a line that all documents share is sent once per batch.
    """
    bits = filter_bits // SLICES

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in parts(batches, "text", 64 << 20):
            found = [digest(k) for t in byte_list(batch.column("text")) for k in _long_keys(t, min_chars)]
            values, counts = np.unique(np.array(found, dtype=np.uint64), return_counts=True)
            part = (values % np.uint64(SLICES)).astype(np.int32)
            rows = [(s, values[part == s].tobytes(), values[(part == s) & (counts > 1)].tobytes()) for s in range(SLICES)]
            rows = [r for r in rows if r[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int32(), pa.binary(), pa.binary()))],
                ["slice", "seen", "again"],
            )

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for s, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                if s not in filters:
                    filters[s] = np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)
                once, twice = filters[s]
                a, b = _places(np.frombuffer(seen, dtype=np.uint64), bits)
                known = once[a] & once[b]
                twice[a[known]] = twice[b[known]] = True
                once[a] = once[b] = True
                a, b = _places(np.frombuffer(again, dtype=np.uint64), bits)
                twice[a] = twice[b] = True
        rows = [(s, np.packbits(twice, bitorder="little").tobytes()) for s, (_, twice) in filters.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["slice", "bits"]
        )

    dealt = documents.select("text").mapInArrow(hashes, "slice int, seen binary, again binary")
    packed = np.zeros((SLICES, bits // 8), dtype=np.uint8)
    for row in dealt.repartition(SLICES, "slice").mapInArrow(build, "slice int, bits binary").toLocalIterator():
        packed[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return packed


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, filter_bits: int = 1 << 28
) -> DataFrame:
    """Drop lines found in ``min_documents`` documents or more, except from the document with the largest id.

    Lines end at newlines and are compared by ``line_key``; only keys of at least ``min_chars``
    characters count. Returns (doc_id, text: the lines that stay, n_lines: before dropping, n_dropped).

    A filter of fixed size (``filter_bits``, a power of two; 32 MB by default) is sent to all tasks. Lines
    that it doesn't hold occur in one document only and never move. The others are counted exactly, by
    their whole text, so the filter's size changes the amount of work but never the result: allow about
    ten bits for each distinct long line.

    Null and empty texts have one empty line. Each row counts as a document, repeated ids too, and the rows
    that share the largest id all keep the line. Rows without an id count and lose every repeated line that
    a row with an id keeps. Only ``doc_id`` and ``text`` are read.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    sent = rows.sparkSession.sparkContext.broadcast(repeated_line_filter(rows, min_chars, filter_bits))
    bits = filter_bits // SLICES

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in parts(batches, "text"):
            keys, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_list(batch.column("text"))):
                found = _long_keys(text, min_chars)
                keys += found
                ids += [doc_id] * len(found)
            hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], dtype=np.uint64)
            part = (hashes % np.uint64(SLICES)).astype(np.int64)
            hit = np.ones(len(keys), dtype=bool)
            for place in _places(hashes, bits):
                hit &= (held[part, place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            hit = np.flatnonzero(hit).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in hit], pa.binary()), pa.array([ids[i] for i in hit], pa.int64())],
                ["key", "doc_id"],
            )

    suspected = stored(rows.mapInArrow(suspects, "key binary, doc_id long"), "suspected-lines")
    repeated = stored(
        suspected.groupBy("key")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("key", "keeper"),
        "repeated-lines",
    )
    dropped = (
        suspected.join(repeated, "key")
        .where("not doc_id <=> keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("dropped"))
    )

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            texts, totals, drops = [], [], []
            for text, gone in zip(byte_list(batch.column("text")), batch.column("dropped").to_pylist()):
                lines = (text or b"").split(b"\n")
                totals.append(len(lines))
                if gone:
                    gone = set(gone)
                    lines = [line for line in lines if line_key(line) not in gone]
                texts.append(b"\n".join(lines))
                drops.append(totals[-1] - len(lines))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(totals, pa.int64()),
                    pa.array(drops, pa.int64()),
                ],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    joined = rows.join(stored(dropped, "dropped-lines").withColumnRenamed("doc_id", "id"), F.expr("doc_id <=> id"), "left")
    return joined.select("doc_id", "text", "dropped").mapInArrow(
        rewrite, "doc_id long, text string, n_lines long, n_dropped long"
    )
