"""Token ids of a corpus as compressed byte planes, with an index of blocks and documents.

A token table is a folder of Parquet files with one row per block of up to ``block_ids`` ids:

* ``shard``, ``block``: place of the block; shards and blocks in order hold the documents in order
* ``first``: number of the shard's ids before the block
* ``n_ids`` and ``planes``: the block's ids as little-endian unsigned 32-bit numbers, cut into the first,
  second, third and fourth byte of all ids, each compressed with zstandard
* ``documents``: (doc_id, at, n_tokens) of all documents with ids in the block; ``at`` counts from the
  shard's first id

The columns other than ``planes`` are the index; reading them alone skips the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.llm.common import parts

BLOCK_IDS = 1 << 16
_REMEMBERED_WORDS = 1_000_000
_SCHEMA = (
    "shard int, block int, first long, n_ids int, planes array<binary>,"
    " documents array<struct<doc_id: long, at: long, n_tokens: long>>"
)
_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64())]))


class WordEncoder:
    """Encodes texts word by word and remembers words.

    For vocabularies that drop white space and never join what it separates; there the ids of a text are
    those of its words in a row. If they also split full stops and commas from letters, words are remembered
    without them.
    """

    MARK = "^"
    STOP_AFTER_LETTER = r"([A-Za-zÀ-ÖØ-öø-ɏ])([.,])(\s|$)"

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        marks = self._ids(self.MARK)
        self.mark = marks[0] if len(marks) == 1 else None
        self.splits_stops = all(
            self._ids(f"{a}{b} c").tolist() == self._ids(f"{a} {b} c").tolist() for a in "azAZéø" for b in ".,"
        )
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}  # the number of each word
        self.ends = np.zeros(1, np.int64)  # where the ids of word n end in ``ids``; those of the next start there
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(the ids of all texts in a row, where those of each text end); a null text is empty."""
        texts = pc.fill_null(texts, "")
        if self.splits_stops:
            texts = pc.replace_substring_regex(texts, self.STOP_AFTER_LETTER, r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_pylist()
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > _REMEMBERED_WORDS:
            self._forget()
            new = words
        self._learn(new)
        numbers = np.array([self.known[word] for word in words], np.int64)[coded.indices.to_numpy()]
        starts = self.ends[numbers]
        sizes = self.ends[numbers + 1] - starts
        after = np.cumsum(sizes)
        places = np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)
        return self.ids[places], np.concatenate(([0], after))[np.cumsum(pc.list_value_length(split).to_numpy())]

    def _learn(self, new: list[bytes]) -> None:
        """Encode words in one text, which costs far less than one by one, with a mark between them."""
        mark = self.MARK.encode()
        alone = new if self.mark is None else [word for word in new if mark in word]
        joined = [] if self.mark is None else [word for word in new if mark not in word]
        found = [self._ids(word.decode()) for word in alone]
        sizes = [len(ids) for ids in found]
        if joined:
            ids = self._ids(f"\n{self.MARK}\n".encode().join(joined).decode())
            marks = np.flatnonzero(ids == self.mark)
            sizes.extend(np.diff(marks, prepend=-1, append=len(ids)) - 1)
            found.append(np.delete(ids, marks))
        if new:
            self.known.update(zip([*alone, *joined], range(len(self.known), len(self.known) + len(new))))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
            self.ids = np.concatenate((self.ids, *found))


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(path)


def to_planes(ids: bytes) -> list[bytes]:
    """Compress the first, second, third and fourth byte of all ids apart."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(p.tobytes()) for p in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The ids that ``to_planes`` has compressed."""
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(p, max_output_size=n_ids), np.uint8) for p in planes], axis=1).tobytes()


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode all texts with the tokenizer file ``tokenizer`` and write a token table to ``path``.

    ``end_id`` follows each document. Documents are in ascending order of doc_id, null ids first, and
    those with equal ids in order of their texts. Null texts are empty.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        held, inside, at, block = bytearray(), [], 0, 0

        def row(ids: bytes) -> pa.RecordBatch:
            columns = [
                pa.array([shard], pa.int32()),
                pa.array([block], pa.int32()),
                pa.array([block * block_ids], pa.int64()),
                pa.array([len(ids) // 4], pa.int32()),
                pa.array([to_planes(ids)], pa.list_(pa.binary())),
                pa.array([inside], _DOCUMENTS),
            ]
            return pa.RecordBatch.from_arrays(columns, ["shard", "block", "first", "n_ids", "planes", "documents"])

        for part in parts(batches, "text", 4 << 20):
            ids, ends = encoder.encode(part.column("text"))
            held += np.insert(ids, ends, end_id).astype("<u4").tobytes()
            for doc_id, size in zip(part.column("doc_id").to_pylist(), (np.diff(ends, prepend=0) + 1).tolist()):
                document = {"doc_id": doc_id, "at": at, "n_tokens": size}
                at += size
                inside.append(document)
                while at >= (block + 1) * block_ids:
                    yield row(bytes(held[: 4 * block_ids]))
                    del held[: 4 * block_ids]
                    block += 1
                    inside = [document] if at > block * block_ids else []
        if held:
            yield row(bytes(held))

    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, _SCHEMA)
        .write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start: ids of all documents before it, n_tokens, ids: little-endian unsigned 32-bit numbers).

    Each block is decoded by itself; only documents that reach over the end of a block are put together.
    """
    table = spark.read.schema(_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = (
        table.groupBy("shard")
        .agg(F.sum(F.col("n_ids").cast("long")).alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    )

    def pieces(whole: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    shard, block, first, n_ids, planes, inside = (c[row].as_py() for c in batch.columns)
                    ids = from_planes(planes, n_ids)
                    rows = []
                    for d in inside:
                        a, b = d["at"] - first, d["at"] - first + d["n_tokens"]
                        if whole == (a >= 0 and b <= n_ids):
                            rows.append((shard, block, d["doc_id"], d["at"], d["n_tokens"], ids[4 * max(a, 0) : 4 * min(b, n_ids)]))
                    types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)],
                        ["shard", "block", "doc_id", "at", "n_tokens", "ids"],
                    )

        return table.mapInArrow(
            run, "shard int, block int, doc_id long, at long, n_tokens long, ids binary"
        )

    cut = (
        pieces(whole=False)
        .groupBy("shard", "doc_id", "at", "n_tokens")
        .agg(F.sort_array(F.collect_list(F.struct("block", "ids"))).alias("pieces"))
        .withColumn(
            "ids", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
        )
    )
    columns = ["shard", "doc_id", "at", "n_tokens", "ids"]
    return (
        pieces(whole=True)
        .select(*columns)
        .union(cut.select(*columns))
        .join(F.broadcast(shards), "shard")  # two numbers for each task that wrote ids
        .select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids")
    )
