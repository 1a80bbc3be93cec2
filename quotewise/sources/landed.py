"""Readers for the landed inputs.

Every reader declares its schema; a landed table is a Parquet file or folder
named after the table under one landing root. The company list may also come as
the hand-kept CSV file it starts out as.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise import schemas

BAR_FEED = "bar_feed"
FETCH_LOG = "fetch_log"
FX_PAYLOADS = "fx_payloads"
LISTED_COMPANIES = "listed_companies"
LISTING_REGISTER = "listing_register"
CORPORATE_ACTIONS = "corporate_actions"

_SCHEMAS = {
    BAR_FEED: schemas.BAR_FEED,
    FETCH_LOG: schemas.FETCH_LOG,
    FX_PAYLOADS: schemas.FX_PAYLOADS,
    LISTED_COMPANIES: schemas.COMPANY_LIST,
    LISTING_REGISTER: schemas.LISTING_REGISTER,
    CORPORATE_ACTIONS: schemas.CORPORATE_ACTIONS,
}


def table_path(spark: SparkSession, root: str, name: str) -> tuple[str, bool]:
    """Where a landed table lies under ``root``, and whether it is a folder.

    The table is ``<name>.parquet`` (a file, or a folder as Spark writes it) or the folder ``<name>``, on
    any file system that Spark reads.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    for path in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
        place = hadoop.Path(path)
        files = place.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(place):
            return path, files.getFileStatus(place).isDirectory()
    raise FileNotFoundError(f"no landed table {name} in {root}")


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(spark, root, name)[0])


def read_company_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the company list from its headed CSV form: every column as the text it is, empty fields as null."""
    read = (
        spark.read.schema(schemas.COMPANY_LIST)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return read.select(*(F.nullif(c, F.lit("")).alias(c) for c in read.columns))


@dataclass(frozen=True)
class Landed:
    """The four landed inputs of one landing root."""

    bar_feed: DataFrame
    fetch_log: DataFrame
    fx_payloads: DataFrame
    listed_companies: DataFrame


def load_landed(spark: SparkSession, root: str) -> Landed:
    """Read all four landed inputs under ``root``."""
    return Landed(
        bar_feed=read_landed(spark, root, BAR_FEED),
        fetch_log=read_landed(spark, root, FETCH_LOG),
        fx_payloads=read_landed(spark, root, FX_PAYLOADS),
        listed_companies=read_landed(spark, root, LISTED_COMPANIES),
    )
