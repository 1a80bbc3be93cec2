"""Parquet tables that readers never see half written.

Every write goes to a folder of its own, ``<table>/commit=<id>/``. Once it is complete, a small version file
says which partitions of which commits make up the table; readers follow the newest one. So a write that stops
midway changes nothing, partitions that a write doesn't touch stay where they are, and earlier versions can be
read or brought back. One writer for each table is assumed; a second one fails when it publishes its version.

Superseded files are kept. ``superseded`` lists the folders that a storage clean-up may delete.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSIONS = "_versions"


@dataclass(frozen=True)
class Version:
    """What a table is made of.

    ``parts`` maps the folder of each partition (or "", for a table without partitions) to its commit, and
    ``notes`` the names of small tables kept beside the data, such as a ledger, to theirs. ``source`` is the
    version of the table that this one was derived from, if its writer keeps track of that. ``schema`` is that of
    the rows as JSON, empty if readers have to know it. ``waiting`` lists folders of rows that belong to the table but
    are not merged into its partitions yet; only tables that are written by ``quotewise.operators.upsert`` have them.
    """

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    source: int = 0
    schema: str = ""
    waiting: list[str] = field(default_factory=list)


def _files(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    place, files = _files(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def exists(spark: SparkSession, path: str) -> bool:
    place, files = _files(spark, path)
    return files.exists(place)


def history(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the table's versions, oldest first."""
    names = _children(spark, os.path.join(path, VERSIONS))
    return [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]


def current(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """The newest version of the table at ``path``, or version ``number``; an empty one if nothing is written yet."""
    numbers = history(spark, path)
    if number is None:
        number = numbers[-1] if numbers else 0
    if not number:
        return Version()
    place, files = _files(spark, os.path.join(path, VERSIONS, f"{number:010d}.json"))
    stream = files.open(place)
    try:
        known = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(number, **known)


def publish(spark: SparkSession, path: str, version: Version) -> Version:
    """Make ``version`` the newest one, all at once, by renaming its file into place."""
    number = version.number + 1
    final, files = _files(spark, os.path.join(path, VERSIONS, f"{number:010d}.json"))
    draft, _ = _files(spark, os.path.join(path, VERSIONS, f".draft-{uuid.uuid4().hex}"))
    out = files.create(draft)
    out.write(bytearray(json.dumps({k: v for k, v in asdict(version).items() if k != "number"}).encode()))
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another writer has published version {number} of {path}")
    return replace(version, number=number)


def restore(spark: SparkSession, path: str, number: int) -> Version:
    """Make an earlier version the newest one again."""
    newest = current(spark, path)
    return publish(spark, path, replace(current(spark, path, number), number=newest.number))


def superseded(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders under ``path`` that none of the newest ``keep`` versions needs."""
    kept = [current(spark, path, number) for number in history(spark, path)[-keep:]]
    used = {commit for version in kept for commit in (*version.parts.values(), *version.notes.values())}
    used |= {folder.split("/")[0].removeprefix("commit=") for version in kept for folder in version.waiting}
    commits = [name for name in _children(spark, path) if name.startswith("commit=")]
    return [os.path.join(path, name) for name in commits if name.removeprefix("commit=") not in used]


def write(df: DataFrame, path: str, partition_column: str | None = None) -> dict[str, str]:
    """Write ``df`` as a commit that no version knows yet; returns the partitions it holds, for ``Version.parts``."""
    commit = uuid.uuid4().hex[:16]
    folder = os.path.join(path, f"commit={commit}")
    writer = df.write.partitionBy(partition_column) if partition_column else df.write
    writer.parquet(folder)
    if not partition_column:
        return {"": commit}
    return {name: commit for name in _children(df.sparkSession, folder) if name.startswith(f"{partition_column}=")}


def replace_all(df: DataFrame, path: str, partition_column: str | None = None, source: int = 0) -> DataFrame:
    """Replace the table by ``df`` and return it as stored."""
    spark = df.sparkSession
    parts = write(df, path, partition_column)
    version = replace(current(spark, path), parts=parts, source=source, schema=df.schema.json())
    return read(spark, path, df.schema, publish(spark, path, version))


def read(spark: SparkSession, path: str, schema: T.StructType | None = None, version: Version | None = None) -> DataFrame:
    """The table as of ``version`` (default: the newest); an empty frame of ``schema`` if it has no rows yet."""
    version = version or current(spark, path)
    if schema is None:
        if not version.schema:
            raise FileNotFoundError(f"nothing is stored in {path}")
        schema = T.StructType.fromJson(json.loads(version.schema))
    folders = [os.path.join(path, f"commit={commit}", part).rstrip("/") for part, commit in version.parts.items()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*folders).select(*schema.names)


def read_note(spark: SparkSession, path: str, name: str, schema: T.StructType, version: Version | None = None) -> DataFrame:
    """The small table ``name`` kept beside the data."""
    commit = (version or current(spark, path)).notes.get(name)
    if commit is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, f"commit={commit}"))
