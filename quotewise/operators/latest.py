"""Latest row per key, the rule behind every upsert in the project.

Per key, the row with the greatest (time, batch id) wins. Both are packed into
one number, by which ``max_by`` picks each column; unlike a ``max`` over a
struct, Spark computes this by hashing, without sorting the rows. It aggregates
map-side before the shuffle: a key refreshed thousands of times
(a heavily refetched benchmark) is collapsed inside each map task rather than
being sent whole to one reducer. The rule is associative, commutative and
idempotent, which is what makes merges restartable: applying the same rows
again, or in any split, gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More than any 64-bit batch id, so the time decides first.
_IDS = Decimal(10) ** 19


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each ``keys`` value, the row with the greatest ``order``: a timestamp, then a batch id.

    Rows that tie on both are copies of each other. Nulls come first. Column order of ``df`` is preserved.
    """
    time, batch = order
    micros = F.coalesce(F.unix_micros(F.col(time).cast("timestamp")), F.lit(-(10**17))).cast("decimal(18,0)")
    rank = (micros * F.lit(_IDS) + F.coalesce(batch, F.lit(-(2**62))).cast("decimal(19,0)")).cast("decimal(38,0)")
    rest = [c for c in df.columns if c not in keys]
    winner = df.withColumn("__rank", rank).groupBy(*keys).agg(*[F.max_by(c, "__rank").alias(c) for c in rest])
    return winner.select(*df.columns)


def first_and_last(order: Sequence[str], value: str) -> tuple[F.Column, F.Column]:
    """Aggregate expressions for ``value`` at the smallest and greatest ``order`` tuple.

    Both are plain ``min``/``max`` aggregates, so they combine map-side.
    """
    st = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"))
    return F.min(st)["__v"], F.max(st)["__v"]
