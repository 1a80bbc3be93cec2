"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import byte_list, parts, sorted_groups, stored
from quotewise.llm.components import connected_components, split_large_groups

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, size=16, dtype=np.uint64)
_SLICE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64 bits; each is set if more than half of the text's word shingles hash to a set bit there."""
    found = text.lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(found) - shingle + 1, 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(found)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype="<u8", count=n)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _SLICE):
        octets = hashes[at : at + _SLICE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in byte_list(part.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of three out of ``max_bits`` + 3 blocks: fingerprints that close agree under at least one."""
    edges = [round(i * 64 / (max_bits + 3)) for i in range(max_bits + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, 3)]


def spanning_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of links that suffice to keep all of the links' nodes connected as they are."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    keep = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            keep.append(i)
    return np.array(keep, dtype=np.int64)


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, block: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` within ``max_bits`` of each other.

    Fingerprints meet if they agree on three of ``max_bits`` + 3 blocks of bits, which no close pair
    can avoid. Their distances to fixed reference fingerprints form a table; a pair whose rows differ
    by more than ``max_bits`` anywhere can't be close (triangle inequality) and is discarded. The
    survivors are compared bit by bit.
    """
    masks = np.array(block_masks(max_bits), dtype=np.uint64)
    tables = F.array(
        *(
            F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(int(m))).alias("bits"))
            for t, m in enumerate(masks.view(np.int64))
        )
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts, ends in sorted_groups(batches, ["bits", "table", "lo", "hi"]):
            prints, table, own, lo, hi = (
                batch.column(c).to_numpy(zero_copy_only=False) for c in ("fingerprint", "table", "own", "lo", "hi")
            )
            first = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)] or [np.zeros(0, np.int64)])
            last = np.repeat(ends, ends - starts)
            bits = prints.view(np.uint64)
            distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
            found_a, found_b = [], []
            step = 0
            while first.size:
                step += 1
                inside = first + step < last
                first, last = first[inside], last[inside]
                i, j = first, first + step
                meets = (lo[i] == hi[i]) | (own[i] != own[j])
                i, j = i[meets], j[meets]
                near = (np.abs(distances[i] - distances[j]) <= max_bits).all(axis=1)
                i, j = i[near], j[near]
                differ = bits[i] ^ bits[j]
                close = np.bitwise_count(differ) <= max_bits
                i, j, differ = i[close], j[close], differ[close]
                once = ((differ[:, None] & masks) == 0).argmax(axis=1) == table[i]  # not again in later tables
                found_a.append(prints[i[once]])
                found_b.append(prints[j[once]])
            if found_a:
                a, b = np.concatenate(found_a), np.concatenate(found_b)
                keep = spanning_links(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    keyed = distinct.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.table", "t.bits")
    dealt = split_large_groups(keyed, ["table", "bits"], "fingerprint", block)
    return (
        dealt.repartition("bits", "table", "lo", "hi")
        .sortWithinPartitions("bits", "table", "lo", "hi")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns (doc_id, fingerprint as 16 hex digits, component_id: the group's smallest doc_id). Exact
    copies share a fingerprint and are compared once. Null and empty texts have fingerprint zero and
    so form one group. Repeated ids give repeated rows; rows without an id take part and return a
    null id. Only ``doc_id`` and ``text`` are read.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    # The graph's nodes are fingerprints, so its labels are turned into the smallest id of each component.
    labels = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, all columns unchanged.

    Rows are told apart by numbers of their own: different texts that share an id both stay, and rows without
    an id take part like others, but give way to those with one.
    """
    rows = stored(documents.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    kept = (
        groups.select(F.col("doc_id").alias("__row"), "component_id")
        .join(rows.select("__row", "doc_id"), "__row")
        .groupBy("component_id")
        .agg(F.min_by("__row", order).alias("__row"))
        .select("__row")
    )
    return rows.join(kept, "__row", "left_semi").select(documents.columns)
