"""Mix sources to target weights by repeating and dropping documents at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import stored

# exp(-16) is far from the smallest double, and 80 terms leave a tail below 1e-27.
_PIECE = 16
_TERMS = 80


def uniform(*key: Column) -> Column:
    """A number in (0, 1) that depends on ``key`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / float(1 << 53)


def poisson_table(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution with ``mean`` up to 16."""
    zero = F.exp(-mean)
    start = F.struct(zero.alias("term"), F.array(zero).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(
            term.alias("term"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + term)).alias("sums")
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda state: state["sums"])


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5) -> DataFrame:
    """(source, rate: how often to use each of its documents on average).

    ``weights`` (source, weight) gives each source's share of the result in proportion; sources that it
    doesn't name get none. Without it a source weighs its number of documents to the power ``flatten``,
    which lifts small sources. The result has about as many documents as the input.
    """
    sizes = documents.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("n", F.lit(flatten)))
    else:
        wanted = weights.groupBy(F.col("source").alias("name")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(wanted, F.expr("source <=> name"), "left").withColumn(
            "weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
        )
    weighed = stored(weighed, "source-weights")
    n, weight = weighed.agg(F.sum("n"), F.sum("weight")).first()
    return weighed.select("source", (F.col("weight") * ((n or 0) / (weight or 1.0)) / F.col("n")).alias("rate"))


def mix_sources(
    documents: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5, seed: int = 0
) -> DataFrame:
    """Repeat each document as often as a Poisson number with its source's rate says, and shuffle all copies.

    The number follows from ``seed`` and the document's id and text, so a rerun gives the same mix. Every
    source meets its weight on average, without counting or ordering its documents. High rates are sums of
    numbers with rates up to 16. Returns the input's columns in a random order of all rows; no other
    column is needed, and names are kept whatever they are.

    A null source is a source like any other. Rows that are equal in id and text get equal numbers of copies.
    """
    rates = repetition_rates(documents, weights, flatten)
    pieces = F.greatest(F.ceil(F.col("rate") / _PIECE), F.lit(1)).cast("int")
    tables = rates.select(
        F.struct(F.col("source").alias("name"), pieces.alias("pieces"), poisson_table(F.col("rate") / pieces).alias("sums")).alias(
            "__mix"
        )
    )
    numbers = F.transform(
        F.sequence(F.lit(1), F.col("__mix.pieces")), lambda piece: uniform(F.lit(seed), F.col("__key"), piece)
    )
    drawn = F.aggregate(
        "__numbers", F.lit(0), lambda n, u: n + F.size(F.filter("__mix.sums", lambda p: p < u))
    )
    columns = [F.col(f"__row.{_quoted(c)}").alias(c) for c in documents.columns]
    return (
        documents.select(F.struct(*(F.col(_quoted(c)) for c in documents.columns)).alias("__row"))
        .withColumn("__key", F.xxhash64("__row.doc_id", "__row.text"))
        .join(tables, F.expr("__row.source <=> __mix.name"))
        .withColumn("__numbers", numbers)
        .withColumn("__copies", drawn)
        .where("__copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .drop("__mix")
        .orderBy(F.xxhash64(F.lit(seed + 1), "__key", "__copy"))
        .select(*columns)
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
