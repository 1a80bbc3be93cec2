"""Declarative column checks and their evaluation as Spark aggregates.

A check counts violating values and passes at zero. All checks of one table
are evaluated in a single aggregate pass (one ``count_if`` per check); each
uniqueness check adds one grouped count. Results are stacked into report rows
``(table_name, column_name, check_name, violations, passed)`` without any
driver-side collection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NOT_NULL = "not_null"
UNIQUE = "unique"
POSITIVE = "positive"
NON_NEGATIVE = "non_negative"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str
    values: tuple[str, ...] = ()

    def violation(self) -> F.Column:
        """Per-row violation test for the row-wise checks (NULLs never violate)."""
        c = F.col(self.column)
        if self.name == NOT_NULL:
            return c.isNull()
        if self.name == POSITIVE:
            return c.isNotNull() & (c <= 0)
        if self.name == NON_NEGATIVE:
            return c.isNotNull() & (c < 0)
        if self.name == ACCEPTED_VALUES:
            return c.isNotNull() & ~c.isin(*self.values)
        raise ValueError(f"{self.name} is not a row-wise check")


def not_null(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, NOT_NULL) for c in columns]


def unique(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, UNIQUE) for c in columns]


def positive(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, POSITIVE) for c in columns]


def non_negative(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, NON_NEGATIVE) for c in columns]


def accepted_values(table: str, column: str, values: Iterable[str]) -> list[Check]:
    return [Check(table, column, ACCEPTED_VALUES, tuple(values))]


def _report_rows(table: str, checks: Sequence[Check], counts: DataFrame, ordinal: Mapping[Check, int]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(ordinal[ch]).alias("_ord"),
                F.lit(ch.table).alias("table_name"),
                F.lit(ch.column).alias("column_name"),
                F.lit(ch.name).alias("check_name"),
                F.col(f"_c{i}").cast("long").alias("violations"),
            )
            for i, ch in enumerate(checks)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def _known_rows(report: DataFrame, checks: Sequence[Check], ordinal: Mapping[Check, int]) -> DataFrame:
    same = {ch: (F.col("column_name") == ch.column) & (F.col("check_name") == ch.name) for ch in checks}
    place = F.coalesce(*[F.when(same[ch], F.lit(ordinal[ch])) for ch in checks])
    rows = report.select(place.alias("_ord"), "table_name", "column_name", "check_name", "violations")
    return rows.filter(F.col("_ord").isNotNull())


def evaluate(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], known: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Report rows for ``checks`` over ``tables``, in the order the checks are given.

    ``known`` may pass in reports on tables that have been checked as they are now. They must hold all ``checks`` of
    their table, which is then not read again.
    """
    ordinal = {ch: i for i, ch in enumerate(checks)}
    parts: list[DataFrame] = []
    for table in dict.fromkeys(ch.table for ch in checks):
        if known and table in known:
            parts.append(_known_rows(known[table], [ch for ch in checks if ch.table == table], ordinal))
            continue
        df = tables[table]
        row_checks = [ch for ch in checks if ch.table == table and ch.name != UNIQUE]
        if row_checks:
            counts = df.agg(*[F.count_if(ch.violation()).alias(f"_c{i}") for i, ch in enumerate(row_checks)])
            parts.append(_report_rows(table, row_checks, counts, ordinal))
        for ch in (c for c in checks if c.table == table and c.name == UNIQUE):
            repeated = (
                df.filter(F.col(ch.column).isNotNull())
                .groupBy(ch.column)
                .count()
                .filter(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("_c0"))
            )
            parts.append(_report_rows(table, [ch], repeated, ordinal))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_ord").select(
        "table_name",
        "column_name",
        "check_name",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )
