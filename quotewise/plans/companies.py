"""The hand-kept company list: loading, repair, and why its tickers and those of the prices differ."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.plans import jobs
from quotewise.plans.models import COMPLIANCE_VALUES, MARKET_CAP_CATEGORIES, SECTORS
from quotewise.sources.landed import read_company_csv

LISTED_VALUES = {
    "sector": SECTORS,
    "market_cap_category": MARKET_CAP_CATEGORIES,
    "is_shariah_compliant": COMPLIANCE_VALUES,
}
ATTRIBUTES = ("company_name", "sector", "subsector", "market_cap_category", "is_shariah_compliant")


def upper(text: Column | str) -> Column:
    """``text`` with a-z as capitals; other letters stay."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def trimmed(text: Column | str) -> Column:
    """``text`` without spaces, tabs and line breaks at both ends."""
    return F.regexp_replace(text, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")


def load_company_csv(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Replace the stored company list under ``root`` by the CSV file or files at ``path``; returns it as stored."""
    return jobs.replace_table(read_company_csv(spark, path), root, "stg_components")


def _cleaned(listed: DataFrame) -> DataFrame:
    """List rows with clean values, and how many of their texts are in no list of values."""
    clean = {c: F.nullif(trimmed(c), F.lit("")) for c in ("ticker", *ATTRIBUTES)}
    rows = listed.select(*(value.alias(c) for c, value in clean.items())).withColumn("ticker", upper("ticker"))
    known = {}
    for name, values in LISTED_VALUES.items():
        known[name] = F.coalesce(*(F.when(upper(name) == value.upper(), F.lit(value)) for value in values))
    unlisted = sum((F.col(c).isNotNull() & value.isNull()).cast("long") for c, value in known.items())
    return rows.withColumns({**known, "unlisted": unlisted})


def repair_company_list(listed: DataFrame) -> DataFrame:
    """One clean row per ticker.

    An attribute is kept if all rows of the ticker that have it agree, and null otherwise. ``list_rows``
    counts the ticker's rows, ``unlisted_values`` their texts that no list of values has, and ``conflicts``
    the attributes on which they disagree.
    """
    grouped = (
        _cleaned(listed)
        .filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            *(f(c).alias(f"_{f.__name__}_{c}") for c in ATTRIBUTES for f in (F.min, F.max)),
            F.count(F.lit(1)).alias("list_rows"),
            F.sum("unlisted").alias("unlisted_values"),
        )
    )
    differ = {c: F.coalesce(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(False)) for c in ATTRIBUTES}
    return grouped.select(
        "ticker",
        *(F.when(~differ[c], F.col(f"_min_{c}")).alias(c) for c in ATTRIBUTES),
        "list_rows",
        "unlisted_values",
        sum(d.cast("long") for d in differ.values()).alias("conflicts"),
    )


def set_aside_rows(listed: DataFrame) -> DataFrame:
    """List rows, cleaned, that need a hand: without a ticker, with an unlisted text or a conflicting value."""
    repaired = repair_company_list(listed).filter("conflicts > 0").select(
        "ticker", *(F.col(c).alias(f"_{c}") for c in ATTRIBUTES)
    )
    rows = _cleaned(listed).join(repaired.withColumn("_found", F.lit(True)), "ticker", "left")
    conflict = F.lit(False)
    for c in ATTRIBUTES:
        conflict = conflict | (F.col("_found") & F.col(c).isNotNull() & F.col(f"_{c}").isNull())
    reasons = F.array_compact(
        F.array(
            F.when(F.col("ticker").isNull(), "no ticker"),
            F.when(F.col("unlisted") > 0, "unlisted value"),
            F.when(conflict, "conflicting value"),
        )
    )
    return rows.select("ticker", *ATTRIBUTES, F.array_join(reasons, ", ").alias("reason")).filter("reason <> ''")


def company_list_repair(listed: DataFrame, root: str) -> DataFrame:
    """Store the repaired list under ``root``, and the rows that need a hand in ``logs``; returns the list as stored."""
    set_aside_rows(listed).write.mode("overwrite").parquet(os.path.join(root, "logs", "company_rows_set_aside"))
    return jobs.replace_table(repair_company_list(listed), root, "companies")


def unmatched_ticker_causes(
    unmatched: DataFrame, staged: DataFrame, listed: DataFrame, register: DataFrame, as_of: str
) -> DataFrame:
    """Why each row of ``unmatched`` (ticker, issue, bars) has no partner among the listed or traded tickers.

    The first that holds: ``misspelt`` (the other side has the ticker but for case and outer blanks, in
    ``other_spelling``), ``delisted`` (all its listings ended by ``as_of``), ``listed``, ``unregistered``.
    """

    def spellings(tickers: DataFrame, issue: str) -> DataFrame:
        key = upper(trimmed("ticker")).alias("_key")
        return tickers.groupBy(key).agg(F.min("ticker").alias("other_spelling")).withColumn("issue", F.lit(issue))

    other = spellings(listed, "no_company").unionByName(spellings(staged, "no_bars"))
    gone = F.coalesce(F.col("delisted_on") <= F.lit(as_of).cast("date"), F.lit(False))
    listings = register.groupBy("ticker").agg(F.min(gone).alias("_gone"))
    cause = (
        F.when(F.col("other_spelling").isNotNull(), "misspelt")
        .when(F.col("_gone"), "delisted")
        .when(F.col("_gone").isNotNull(), "listed")
        .otherwise("unregistered")
    )
    return (
        unmatched.withColumn("_key", upper(trimmed("ticker")))
        .join(other, ["_key", "issue"], "left")
        .join(listings, "ticker", "left")
        .select("ticker", "issue", "bars", cause.alias("cause"), "other_spelling")
    )
