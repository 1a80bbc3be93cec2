"""Find passages of benchmark items in documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewise.llm.common import byte_list, parts, stored, word_places, words
from quotewise.llm.fm_index import FMIndex

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Phrases:
    """The windows of some benchmark items, as rows of word numbers grouped by length."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            row = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            for at in range(max(len(row) - window + 1, min(len(row), 1))):
                owners[tuple(row[at : at + window])].add(item)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.groups = [(np.array(p, dtype=np.int64), [owners[x] for x in p]) for p in by_length.values()]
        self.shortest = min(by_length, default=0)

    def search(self, texts: list[list[bytes]]) -> tuple[np.ndarray, dict[int, set[str | None]]]:
        """Whether each word of ``texts`` lies in a window, and by text the items whose windows occur.

        A word that no item has ends a passage. Passages too short for a window are left out of the index.
        """
        get = self.number.get
        sizes = np.array([len(t) + 1 for t in texts])
        numbers = np.fromiter((n for t in texts for n in (*[get(w, 0) for w in t], 0)), np.int64, sizes.sum())
        hit = np.zeros(len(numbers) + 1, dtype=np.int64)
        items: dict[int, set[str | None]] = defaultdict(set)
        ends = np.flatnonzero(numbers == 0)
        lengths = np.diff(ends, prepend=-1) - 1
        long = (lengths >= self.shortest) & (lengths > 0)
        ends, lengths = ends[long], lengths[long]
        if not self.groups or not ends.size:
            return hit[:-1] > 0, items
        size = lengths + 1
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(ends - lengths, size)
        index = FMIndex(numbers[place])
        owner = np.cumsum(sizes)
        for phrases, of in self.groups:
            which, at = index.find(phrases)
            begin = place[at]
            np.add.at(hit, begin, 1)
            np.add.at(hit, begin + phrases.shape[1], -1)
            text = np.searchsorted(owner, begin, side="right")
            for t, w in np.unique(np.stack((text, which), axis=1), axis=0).tolist():
                items[t] |= of[w]
        return np.cumsum(hit)[:-1] > 0, items


def _spans(hit: np.ndarray, earlier: list[dict] | None) -> list[dict]:
    """Runs of hit words, merged with those found before."""
    for s in earlier or ():
        hit[s["start"] : s["end"]] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Find every run of ``window`` words of a benchmark item (item_id, text) in the documents.

    An item with fewer words is looked for as a whole. Words are lower-cased runs of letters, digits and
    non-ASCII characters. Returns (doc_id, n_words, spans: merged runs of words found, n_hit: words in
    them, items: ids of the items found, as strings in order).

    Each part of the documents gets an FM-index of its passages made of benchmark words, in which all
    windows are searched backwards at once. Benchmarks are sent to the tasks in blocks of about
    ``block_bytes``; each block is searched in turn within the same pass over the documents.

    Null and empty texts have no words. Repeated documents are searched as often as they occur; repeated
    items count once. Items without an id mark words but aren't listed. Only the named columns are read.
    """
    found = _marked(documents.select(F.col("doc_id").cast("long"), "text"), benchmark, window, block_bytes)
    return found.select("doc_id", "n_words", "spans", _n_hit().alias("n_hit"), F.array_sort("items").alias("items"))


def _n_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _marked(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, cut: bool = False
) -> DataFrame:
    """Add n_words, spans and items to ``documents``, which has a column to keep and the text.

    The text comes back without the spans if ``cut`` is set, and else as null.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = documents.select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    added = StructType.fromDDL("n_words long, spans array<struct<start: long, end: long>>, items array<string>")
    schema = StructType([*documents.schema.fields, *added.fields])
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r["item_id"], bytes(r["text"] or b"")) for r in chosen])
        last = block == blocks - 1
        found = found.mapInArrow(_search(sent, window, with_text=cut or not last, cut=cut and last), schema)
    return found


def _without(text: bytes | None, spans: list[dict]) -> bytes | None:
    """``text`` without the words in ``spans`` and what stands between them."""
    if not spans:
        return text
    starts, ends = word_places(text)
    edges = [0, *(int(p) for s in spans for p in (starts[s["start"]], ends[s["end"] - 1])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _search(sent, window: int, with_text: bool, cut: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(sent.value, window)
        for part in parts(batches, "text"):
            texts = [words(t) for t in byte_list(part.column("text"))]
            hit, items = phrases.search(texts)
            before = part.column("spans").to_pylist()
            known = part.column("items").to_pylist()
            at, spans = 0, []
            for i, text in enumerate(texts):
                own = hit[at : at + len(text)]
                spans.append(_spans(own, before[i]) if before[i] or own.any() else [])
                at += len(text) + 1
                known[i] = list({*known[i], *items.get(i, ())} - {None})
            kept = part.column("text") if with_text else pa.nulls(len(texts), pa.string())
            if cut and any(spans):
                rest = [_without(t, s) for t, s in zip(byte_list(kept), spans)]
                kept = pa.array(rest, pa.large_binary()).cast(pa.large_string()).cast(kept.type)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    kept,
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array(spans, _SPANS),
                    pa.array(known, pa.list_(pa.string())),
                ],
                part.schema.names,
            )

    return run


def without_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """``documents`` without the passages that ``contamination`` finds in them; the rest of each text stays as it is.

    Words that meet where a passage was may form another one, so texts are searched until none is left. Documents
    of which no word remains are dropped. Other columns are unchanged, also if they describe the text. Rows are
    handled one by one, whatever their ids.

    An item shorter than ``window`` words is cut out wherever it stands as a whole, so a benchmark shouldn't hold
    items of one or two common words.
    """
    others = F.struct(*(c for c in documents.columns if c != "text")).alias("others")
    waiting, clean = documents.select(others, "text"), []
    while not clean or not waiting.isEmpty():
        found = _marked(waiting, benchmark, window, block_bytes, cut=True)
        found = stored(
            found.select("others", "text", "n_words", _n_hit().alias("n_hit")), "searched-documents"
        )
        clean.append(found.where("n_hit = 0").select("others.*", "text").select(documents.columns))
        waiting = found.where("n_hit > 0 and n_hit < n_words").select("others", "text")
    return reduce(DataFrame.union, clean)
