"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Components are rounded down to integers first, so a dimension has few different values. For each of them the
squared differences to all entries are tabulated once; the distance of a part is then a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
MAX_INTEGER = 1 << 26  # squared distances of up to 512 dimensions then fit 64 bits


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` is an integer vector of the part's width."""

    entries: np.ndarray

    @property
    def dims(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def usable_vectors(embeddings: DataFrame, parts: int) -> DataFrame:
    """(vec_id, embedding, label) of the vectors that can be coded.

    Null and empty vectors and those with null or non-finite components are left out. So are vectors whose
    length ``parts`` doesn't divide, or isn't the commonest length (of equally common ones, the smallest).
    """
    rows = embeddings.select("vec_id", "embedding", "label").where(
        F.expr(
            f"coalesce(size(embedding) > 0 and size(embedding) % {parts} = 0"
            " and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('Infinity')), false)"
        )
    )
    lengths = rows.groupBy(F.size("embedding").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("embedding") == (common.dims if common else 0))


def _integers(column: pa.Array) -> np.ndarray:
    """One row of integers for each vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * SCALE), -MAX_INTEGER, MAX_INTEGER)
    return whole.astype(np.int64).reshape(len(column), -1)


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, squared distance) for each vector and part; ties go to the lower index."""
    parts, _, width = books.shape
    index = np.empty((len(vectors), parts), np.int64)
    error = np.empty_like(index)
    for part in range(parts):
        total = 0
        for position in range(width):
            values, codes = np.unique(vectors[:, part * width + position], return_inverse=True)
            table = (values[:, None] - books[part, :, position]) ** 2
            total = total + table[codes]
        index[:, part] = total.argmin(axis=1)
        error[:, part] = np.take_along_axis(total, index[:, part, None], axis=1)[:, 0]
    return index, error


def _pieces(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that a million components or so are worked on at a time."""
    rows = max((1 << 20) // dims, 1)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        for batch in _pieces(batches, books.dims):
            whole = _integers(batch.column("embedding"))
            index, _ = nearest(whole, books.entries)
            for part in range(parts):
                counts[part] += np.bincount(index[:, part], minlength=entries)
                np.add.at(sums[part], index[:, part], whole[:, part * width : (part + 1) * width])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part.astype(np.int32)),
                pa.array(entry.astype(np.int32)),
                pa.array(counts[part, entry]),
                pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
            ],
            ["part", "entry", "n", "sums"],
        )

    partial = vectors.select("embedding").mapInArrow(run, "part int, entry int, n long, sums array<long>")
    # One row for each entry reaches Spark's driver: as much as the codebooks themselves.
    totals = partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"),
        F.array(*[F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(width)]).alias("sums"),
    )
    moved = books.entries.copy()
    for row in totals.collect():
        moved[row.part, row.entry] = [int(total) // row.n for total in row.sums]
    return Codebooks(moved)


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks for ``usable_vectors``, or None if there are no vectors.

    They start as the parts of the vectors with the smallest ids (fewer entries if there are fewer vectors;
    null ids come last, vectors of equal ids in their own order) and then move to the means of what is
    nearest to them, ``rounds`` times. All vectors take part in every round.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return None
    whole = _integers(pa.array([list(row.embedding) for row in first], pa.list_(pa.float64())))
    books = Codebooks(np.ascontiguousarray(whole.reshape(len(first), parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code: index of each part's nearest entry, error: sum of the squared distances)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, books.dims):
            index, error = nearest(_integers(batch.column("embedding")), books.entries)
            code = pa.array(list(index.astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), code, pa.array(error.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    types = dict(vectors.dtypes)
    return vectors.mapInArrow(
        run, f"vec_id {types['vec_id']}, label {types['label']}, code array<int>, error long"
    )


def decode(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``approximation``: the vector that each row's ``code`` stands for, in the original scale."""
    entries = [[[v / SCALE for v in entry] for entry in part] for part in books.entries.tolist()]
    table = F.from_json(F.lit(str(entries)), "array<array<array<double>>>")
    return codes.withColumn(
        "approximation", F.flatten(F.transform("code", lambda entry, part: F.get(F.get(table, part), entry)))
    )
