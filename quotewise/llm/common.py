"""Helpers shared by the corpus operators: tables, intermediate results, words and sorted groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quotewise.operators.upsert import ensure_checkpoint_dir

# A-Z to a-z; digits, letters and every byte of a non-ASCII character stay; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which all machines of a cluster share."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on shuffle files of executors that may be lost, is computed once
    however often it is read, and shows its size to the optimizer.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_list(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column."""
    large = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if large else pa.binary()).to_pylist()


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``words(text)`` starts and ends, in bytes."""
    inside = np.frombuffer(text.translate(_WORD_BYTES), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def parts(batches: Iterable[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts in ``column`` take about ``limit`` bytes in each part."""
    for batch in batches:
        sizes = np.cumsum(
            pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        )
        at = 0
        while at < batch.num_rows:
            before = int(sizes[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Whole groups of rows that are sorted by integer ``keys``: a batch with the starts and ends of its groups.

    Only groups of two rows or more are listed. At most one group and one batch are held.
    """

    def bounds(batch: pa.RecordBatch) -> np.ndarray:
        change = np.zeros(max(batch.num_rows - 1, 0), dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
        return np.concatenate(([0], np.flatnonzero(change) + 1, [batch.num_rows]))

    def several(batch: pa.RecordBatch, edges: np.ndarray):
        size = np.diff(edges)
        return batch, edges[:-1][size > 1], edges[1:][size > 1]

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
        edges = bounds(whole)
        if len(edges) > 2:
            yield several(whole.slice(0, int(edges[-2])), edges[:-1])
        rest = [whole.slice(int(edges[-2]))]
    if rest:
        yield several(rest[0], np.array([0, rest[0].num_rows]))
