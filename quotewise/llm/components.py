"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: (node, component).

    Alternates two steps until nothing changes: each node's larger neighbours link to its smallest
    neighbour, then its smaller neighbours do. The number of links never grows, and the number of
    steps grows with the logarithm of the graph's size. Loops and links with nulls are ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select("node", F.col("root").alias("component")).union(
                edges.select("root", "root").distinct()
            )
        state = found
        both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).union(edges.select("root", "node"))
        smallest = stored(both.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        larger = (
            both.join(smallest, "u").where("v > u").select(F.col("v").alias("node"), F.least("m", "u").alias("root"))
        )
        low = F.min("root").over(Window.partitionBy("node"))
        smaller = larger.distinct().select("node", "root", low.alias("low"))
        edges = stored(
            smaller.select(
                F.explode(
                    F.array(
                        F.struct(F.col("node"), F.col("low").alias("root")),
                        F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                    )
                ).alias("e")
            )
            .select("e.node", "e.root")
            .where("node <> root")
            .distinct(),
            "links",
        )


def split_large_groups(rows: DataFrame, keys: list[str], item: str, block: int) -> DataFrame:
    """Deal out each group so that every two of its rows meet in some part of at most about 2 x ``block`` rows.

    Adds ``own``, ``lo`` and ``hi``: the row's block and the two blocks that meet in the part. Where
    ``lo`` = ``hi`` all rows of the part are to be compared, elsewhere only rows of different blocks.
    Groups of up to ``block`` rows are one part, so most rows are passed on once.
    """
    large = stored(rows.groupBy(*keys).agg(F.count("*").alias("size")).where(F.col("size") > block), "large-groups")
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / block)
    return (
        rows.join(large, keys, "left")
        .withColumn("own", F.pmod(F.xxhash64(item), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumn("lo", F.least("own", "other"))
        .withColumn("hi", F.greatest("own", "other"))
        .drop("size", "other")
    )
