"""The company list's loading and repair, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from quotewise import schemas
from quotewise.plans import companies

from .conftest import bag

LIST = [
    ("a.kl ", "Alpha", "energy", "Oil", "Large Cap", "YES"),
    ("A.KL", " Alpha\n", "Energy", "Gas", "Mid-Cap", None),
    ("B.KL", "", "Technology", None, "small cap", "No"),
    ("  ", "Nobody", None, None, None, None),
]


def test_repair(spark, scratch):
    listed = spark.createDataFrame(LIST, schemas.COMPANY_LIST)
    repaired = companies.company_list_repair(listed.union(listed.limit(1)), scratch)
    assert bag(repaired.collect()) == bag(
        [
            ("A.KL", "Alpha", "Energy", None, "Large Cap", "Yes", 3, 1, 1),
            ("B.KL", None, None, None, "Small Cap", "No", 1, 1, 0),
        ]
    )
    again = companies.repair_company_list(repaired.select(listed.columns))
    assert bag(again.select(listed.columns).collect()) == bag(repaired.select(listed.columns).collect())
    aside = companies.set_aside_rows(listed).select("company_name", "subsector", "reason").collect()
    assert bag(aside) == bag(
        [
            ("Alpha", "Oil", "conflicting value"),
            ("Alpha", "Gas", "unlisted value, conflicting value"),
            (None, None, "unlisted value"),
            ("Nobody", None, "no ticker"),
        ]
    )


def test_csv_keeps_text_as_it_is(spark, scratch):
    head = ",".join(schemas.COMPANY_LIST.names)
    for name, lines in (("a", 'X ,"Ex, ""the"" firm\nand sons",Energy,,"",Yes'), ("b", " Y,é & co,,,,")):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(f"{head}\n{lines}\n")
    got = companies.load_company_csv(spark, f"{scratch}/*.csv", f"{scratch}/tables")
    assert bag(got.collect()) == bag(
        [("X ", 'Ex, "the" firm\nand sons', "Energy", None, None, "Yes"), (" Y", "é & co", None, None, None, None)]
    )


def test_causes(spark):
    unmatched = [("A", "no_company", 3), ("B", "no_company", 1), ("C", "no_company", 1), ("D", "no_company", 1), ("e ", "no_bars", 0)]
    day = dt.date(2024, 1, 1)
    register = [(1, "B", day, day, "x"), (2, "C", day, day, "x"), (3, "C", day, None, None)]
    got = companies.unmatched_ticker_causes(
        spark.createDataFrame(unmatched, "ticker string, issue string, bars long"),
        spark.createDataFrame([("A",), ("E",)], "ticker string"),
        spark.createDataFrame([(" a",), ("a",), ("e ",)], "ticker string"),
        spark.createDataFrame(register, schemas.LISTING_REGISTER),
        "2024-06-30",
    )
    assert bag(got.select("ticker", "cause", "other_spelling").collect()) == bag(
        [("A", "misspelt", " a"), ("B", "delisted", None), ("C", "listed", None), ("D", "unregistered", None), ("e ", "misspelt", "E")]
    )
