"""The tree of shared conversation openings, by double-array tries.

Conversations become sequences of turn digests. Equal ones are counted first, then all are put in order and
cut into shards, so a shard holds the conversations of neighbouring prefixes, however many start alike. Each
shard is packed into a double-array trie: from node ``s``, the turn with the dense id ``c`` leads to node
``t = BASE[s] + c`` if ``CHECK[t] == s``. Only the nodes on the way to a shard's first and last conversation
can lie in other shards too; their figures are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.common import stored

_ROOT_KEY = b"\0" * 16
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class DoubleArray:
    """A trie over dense ids in two arrays, grown as children are added."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0  # the root's place
        self.free = 1  # no place before this one is free
        self.end = 1  # all places from here on are free

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))

    def _place(self, nodes: np.ndarray | int, places: np.ndarray, ids: np.ndarray) -> None:
        self.base[nodes] = (places - ids) if np.ndim(nodes) else places[0] - ids[0]
        self.check[places] = nodes
        self.end = max(self.end, int(places[-1]) + 1)
        while self.free < self.end and self.check[self.free] >= 0:
            self.free += 1

    def _add_children(self, node: int, ids: np.ndarray) -> None:
        """Give ``node`` children for ascending ``ids``, at the first free place that lets all of them fit."""
        steps = ids - ids[0]
        at = self.free
        while True:  # behind ``end`` everything fits
            self._grow(at + 256 + int(steps[-1]))
            open_places = at + np.flatnonzero(self.check[at : at + 256] < 0)
            some = steps[:64]
            likely = open_places[(self.check[open_places[:, None] + some] < 0).all(axis=1)]
            for place in likely.tolist():
                if (self.check[place + steps] < 0).all():
                    self._place(node, place + steps, ids)
                    return
            at += 256

    def add_level(self, nodes: np.ndarray, ids: np.ndarray) -> None:
        """Add children to nodes that have none yet; the ids of one node's children are adjacent in ``ids``."""
        starts = np.flatnonzero(np.diff(nodes, prepend=-1))
        ends = np.append(starts[1:], len(nodes))
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            self._add_children(int(nodes[a]), np.sort(ids[a:b]))
        single = starts[ends - starts == 1]
        if len(single):
            self._grow(self.end + len(single))
            places = self.free + np.flatnonzero(self.check[self.free : self.end + len(single)] < 0)[: len(single)]
            self._place(nodes[single], places, ids[single])

    def walk(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Where the turns ``ids`` lead to from ``nodes``; -1 if there is no such child."""
        places = self.base[nodes] + ids
        inside = (places > 0) & (places < self.end)
        found = inside & (self.check[np.where(inside, places, 0)] == nodes)
        return np.where(found, places, -1)


def _common(a: list[bytes], b: list[bytes] | None) -> int:
    """Number of equal turns at the start; -1 without a second conversation."""
    if b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _blocks(
    batches: Iterable[pa.RecordBatch], shard_turns: int
) -> Iterator[tuple[list[bytes] | None, list[tuple], list[bytes] | None]]:
    """Blocks of neighbouring conversations, with the turns of the conversations before and after each."""
    before, block, turns = None, [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            shard, outside, digests = row[:3]
            same = bool(block) and block[-1][0] == shard
            if block and (not same or outside or turns >= shard_turns):
                yield before, block, digests if same else None
                before, block, turns = block[-1][2] if same else None, [], 0
            if outside:
                before = digests
            else:
                block.append(row)
                turns += len(digests)
    if block:
        yield before, block, None


def _nodes(before: list[bytes] | None, block: list[tuple], after: list[bytes] | None) -> dict[str, list]:
    """The nodes of one shard; figures of nodes that other shards have too are this shard's share of them."""
    _, _, digests, sizes, copies, first_ids, ends = zip(*block)
    lengths = np.array([len(d) for d in digests])
    starts = np.cumsum(lengths) - lengths
    ids = pa.array([d for turns in digests for d in turns], pa.binary()).dictionary_encode().indices.to_numpy()
    sizes = np.array([n for turns in sizes for n in turns], np.int64)
    copies, first_ids = np.array(copies, np.int64), np.array(first_ids, np.int64)
    seen, open_to = _common(digests[0], before), _common(digests[-1], after)

    trie = DoubleArray()
    place = np.zeros(len(block), np.int64)  # where each conversation has got to
    active = np.arange(len(block))
    levels = [(np.zeros(1, np.int64), np.array([copies.sum()]), np.array([first_ids.min()]), np.zeros(1, np.int64))]
    on_first, on_last = [0], [0]
    for depth in range(int(lengths.max())):
        active = active[lengths[active] > depth]
        turn = starts[active] + depth
        node, step = place[active], ids[turn].astype(np.int64)
        new = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(step, prepend=-1) != 0))
        trie.add_level(node[new], step[new])
        place[active] = reached = trie.walk(node, step)
        levels.append(
            (
                reached[new],
                np.add.reduceat(copies[active], new),
                np.minimum.reduceat(first_ids[active], new),
                sizes[turn[new]],
            )
        )
        if depth < seen:
            on_first.append(int(place[0]))
        if depth < open_to:
            on_last.append(int(place[-1]))

    places, n_convs, conv_ids, size = map(np.concatenate, zip(*levels))
    depths = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    number = np.zeros(trie.end, np.int64)
    number[places] = np.arange(len(places))
    parents = number[trie.check[places]]

    first_here = np.ones(len(places), np.int64)  # 0 where an earlier shard has the node too
    if seen >= 0:
        first_here[number[on_first]] = 0
    children = np.bincount(parents[1:], first_here[1:], len(places)).astype(np.int64)
    leaves = (np.bincount(parents[1:], minlength=len(places)) == 0).astype(np.int64)
    if open_to == lengths[-1]:  # the next shard goes on where this one's last conversation ends
        leaves[number[place[-1]]] = 0
    saved = (n_convs - first_here) * size
    edges = np.searchsorted(depths, np.arange(1, len(levels) + 1))
    for a, b in zip(edges[-2::-1].tolist(), edges[:0:-1].tolist()):
        np.add.at(leaves, parents[a:b], leaves[a:b])
        np.add.at(saved, parents[a:b], saved[a:b])

    keys: list[bytes | None] = [None] * len(places)
    for path, turns, shared in ((on_first, digests[0], seen), (on_last, digests[-1], open_to)):
        key = _ROOT_KEY
        for depth, at in enumerate(path if shared >= 0 else []):
            key = hashlib.md5(key + turns[depth - 1]).digest() if depth else key
            keys[number[at]] = key
    ended: list[str | None] = [None] * len(places)
    for at, digest in zip(number[place].tolist(), ends):
        ended[at] = digest
    parent_list = parents.tolist()
    return {
        "key": keys,
        "parent_key": [None, *(keys[p] for p in parent_list[1:])],
        "conv_id": conv_ids,
        "depth": depths,
        "parent_conv_id": [None, *conv_ids[parents[1:]].tolist()],
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends_sha256": ended,
    }


_NODE_SCHEMA = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _shard_tries(shard_turns: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()]
        for block in _blocks(batches, shard_turns):
            nodes = _nodes(*block)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(nodes.values(), types)], list(nodes))

    return run


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each group of equal conversations, whose ids arrive in order: how many, the first, and a digest of all."""
    out: list[tuple] = []
    key, count, first, digest = None, 0, None, hashlib.sha256()

    def rows() -> pa.RecordBatch:
        types = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), types)], ["sequence", "copies", "first_id", "ends_sha256"]
        )

    for batch in batches:
        sequences, ids = (batch.column(c).to_pylist() for c in ("sequence", "conv_id"))
        cuts = [0, *(i for i in range(1, len(ids)) if sequences[i] != sequences[i - 1]), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if sequences[a] != key:
                if count:
                    out.append((key, count, first, digest.hexdigest()))
                key, count, first, digest = sequences[a], 0, ids[a], hashlib.sha256()
            digest.update((("," if count else "") + ",".join(map(str, ids[a:b]))).encode())
            count += b - a
        if len(out) >= 10_000:
            yield rows()
            out.clear()
    if count:
        out.append((key, count, first, digest.hexdigest()))
        yield rows()


def _distinct_conversations(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """(digests, sizes, copies, first_id, ends_sha256): every different sequence of turns once."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    each = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"),
            F.char_length(text).alias("size"),
        ).alias("t"),
    )
    if conv_ids is not None:
        each = each.unionByName(
            conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(),
            allowMissingColumns=True,
        )
    ordered = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # skips null turns
    sequences = stored(
        ordered.select(
            "conv_id",
            F.unhex(F.md5(F.array_join(F.transform("t.digest", F.hex), ""))).alias("sequence"),
            F.col("t.digest").alias("digests"),
            F.col("t.size").alias("sizes"),
        ),
        "conversations",
    )
    different = sequences.groupBy("sequence").agg(
        F.any_value("digests").alias("digests"), F.any_value("sizes").alias("sizes")
    )
    ends = (
        sequences.select("sequence", "conv_id")
        .repartition("sequence")
        .sortWithinPartitions("sequence", "conv_id")
        .mapInArrow(_id_digests, "sequence binary, copies long, first_id long, ends_sha256 string")
    )
    return different.join(ends, "sequence").drop("sequence")


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = 1 << 20) -> DataFrame:
    """Every different opening of the conversations in ``turns`` (conv_id, turn, role, text), as a tree.

    A node at depth d stands for the first d turns of its members, the root for none. Returns

    * conv_id: the smallest member; depth; parent_conv_id: the parent's conv_id, null for the root
    * n_convs: members; n_children: openings that are one turn longer; n_leaves: childless nodes from here down
    * saved_tokens: characters that needn't be processed again if members share their openings, from here down
    * ends_sha256: SHA-256 of the ids of the members with no further turn, ascending and joined by commas

    Turns go by number, nulls first; those with the same number have a fixed order that depends on what they
    say. Null roles and texts are empty. Rows without a conv_id are left out. ``conv_ids`` may name
    conversations that have no turns. Without any conversation the result is empty. Other columns are ignored.
    A trie holds about ``shard_turns`` turns, or one longer conversation.
    """
    different = stored(_distinct_conversations(turns, conv_ids), "openings")
    shards = stored(
        different.repartitionByRange("digests").select(F.spark_partition_id().alias("shard"), "*"), "shards"
    )
    # One row for each shard: its neighbours' conversations next to it.
    in_order = Window.orderBy("shard")
    bounds = (
        shards.groupBy("shard")
        .agg(F.min("digests").alias("first"), F.max("digests").alias("last"))
        .select("shard", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("around"))
        .select("shard", F.explode("around").alias("digests"))
        .where("digests is not null")
        .withColumn("outside", F.lit(True))
    )
    rows = shards.withColumn("outside", F.lit(False)).unionByName(bounds, allowMissingColumns=True)
    nodes = stored(
        rows.select("shard", "outside", "digests", "sizes", "copies", "first_id", "ends_sha256")
        .repartition("shard")
        .sortWithinPartitions("shard", "digests")
        .mapInArrow(_shard_tries(shard_turns), _NODE_SCHEMA),
        "nodes",
    )
    upper = stored(
        nodes.where("key is not null")
        .groupBy("key")
        .agg(
            F.any_value("parent_key").alias("parent_key"),
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.lit(None).cast("long").alias("parent_conv_id"),
            *[F.sum(c).alias(c) for c in _SUMS],
            F.max("ends_sha256").alias("ends_sha256"),
        ),
        "upper-nodes",
    )
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_id"))
    return (
        nodes.where("key is null")
        .unionByName(upper)
        .join(parents, "parent_key", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("upper_id", "parent_conv_id").alias("parent_conv_id"),
            *_SUMS,
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
