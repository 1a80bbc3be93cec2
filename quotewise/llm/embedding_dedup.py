"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import sorted_groups, stored
from quotewise.llm.components import connected_components, split_large_groups
from quotewise.llm.simhash import spanning_links

SEED = 7


def hash_shape(n_vectors: int, min_cosine: float, miss: float, bucket: int = 128) -> tuple[int, int]:
    """(bits of a signature, number of tables).

    Bits grow with the logarithm of the number of vectors, which keeps buckets small. There are as many
    tables as it takes for a pair at exactly ``min_cosine`` to share no bucket with probability ``miss``.
    """
    bits = min(max(math.ceil(math.log2(max(n_vectors, 1) / bucket)), 4), 30)
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - agree))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("embedding")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _signatures(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add ``signature``: one integer for each table, made of the signs against its random hyperplanes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            lengths = batch.column("dims").to_numpy()
            for dims in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dims))
                planes = np.random.default_rng([SEED, int(dims)]).standard_normal((int(dims), tables * bits))
                signs = (_matrix(rows).astype(np.float64) @ planes > 0).reshape(-1, tables, bits)
                made = pa.FixedSizeListArray.from_arrays(pa.array((signs @ weights).ravel()), tables)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, made.cast(pa.list_(pa.int64()))], [*rows.schema.names, "signature"]
                )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{schema}, signature array<bigint>")


def _compare(min_cosine: float):
    """Find the links within each bucket; count each link in the first table where its vectors meet."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts, ends in sorted_groups(batches, ["label", "dims", "table", "bits", "lo", "hi"]):
            ids, copies, own, table, lo, hi = (
                batch.column(c).to_numpy() for c in ("first_id", "copies", "own", "table", "lo", "hi")
            )
            flat, begins = batch.column("embedding").flatten(), np.cumsum(batch.column("dims").to_numpy())
            values = flat.to_numpy(zero_copy_only=False)
            signatures = batch.column("signature").flatten().to_numpy().reshape(batch.num_rows, -1)
            out: list[tuple[np.ndarray, ...]] = []
            for a, b in zip(starts.tolist(), ends.tolist()):
                dims = int(batch.column("dims")[a].as_py())
                x = values[begins[a] - dims : begins[b - 1]].reshape(b - a, dims).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                i, j = np.nonzero(np.triu(x @ x.T >= min_cosine, 1))
                i, j = i + a, j + a
                fresh = (lo[i] == hi[i]) | (own[i] != own[j])
                i, j = i[fresh], j[fresh]
                for at in range(0, len(i), 1 << 20):
                    p, q = i[at : at + (1 << 20)], j[at : at + (1 << 20)]
                    first = (signatures[p] == signatures[q]).argmax(axis=1) == table[p]
                    p, q = p[first], q[first]
                    if not len(p):
                        continue
                    members = np.arange(a, b)
                    counts = np.bincount(p - a, copies[q], b - a) + np.bincount(q - a, copies[p], b - a)
                    linked = counts > 0
                    keep = spanning_links(ids[p], ids[q])
                    out.append((ids[members[linked]], ids[members[linked]], counts[linked].astype(np.int64)))
                    out.append((ids[p[keep]], ids[q[keep]], np.zeros(len(keep), np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "n_links"]
                )

    return run


def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98, miss: float = 1e-6, block: int = 2048
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``, and group what is linked.

    Returns (vec_id, n_links: other vectors linked directly, component_id: smallest vec_id reachable,
    kept: whether that is the vector itself). Equal vectors are compared once and counted as often as
    they occur. A pair at the threshold is missed with probability ``miss``, closer ones less often.
    Null labels, null, empty and zero vectors and those with null or non-finite components link with
    nothing; neither do vectors of different lengths. Repeated ids count as vectors of their own.
    Rows without an id are left out of the comparison. Only vec_id, embedding and label are read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long")).withColumn(
        "usable",
        F.expr(
            "vec_id is not null and label is not null and coalesce(size(embedding) > 0"
            " and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))"
            " and exists(embedding, v -> v <> 0), false)"
        ),
    )
    usable = rows.where("usable").select("vec_id", "embedding", "label")
    distinct = stored(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding")),
        "distinct-vectors",
    )
    bits, tables = hash_shape(distinct.count(), min_cosine, miss)
    keyed = _signatures(distinct, bits, tables).select("*", F.posexplode("signature").alias("table", "bits"))
    dealt = split_large_groups(keyed, ["label", "dims", "table", "bits"], "first_id", block)
    order = ["label", "dims", "table", "bits", "lo", "hi"]
    found = stored(
        dealt.repartition(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare(min_cosine), "a long, b long, n_links long"),
        "vector-links",
    )
    counts = found.where("a = b").groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("n_links"))
    labels = connected_components(found.where("a <> b").select("a", "b"))
    groups = stored(
        distinct.join(counts, "first_id", "left")
        .join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        ),
        "vector-groups",
    )
    alone = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        usable.join(groups, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
