"""Keyed upsert into a partitioned Parquet table, restartable and idempotent.

An upsert

1. lists the partitions the batch touches (months, or months of a few buckets: bounded by the calendar);
2. reads only those partitions of the table;
3. keeps the latest row per key over table rows and batch rows (``latest_per_key``, combined map-side);
4. writes them to a new commit (``quotewise.operators.versions``), each partition by as many tasks as its size
   asks for, as files sorted by the cluster columns;
5. publishes them together with the ledger, which has the verdict on every batch.

When many batches are merged in several commits, only the last one does all this. The others publish their rows
beside the partitions, where readers and the next upsert take them up, so the table is rewritten once.

Readers see all of a commit or nothing of it. The rule in step 3 is associative, commutative and idempotent, so
a run that stopped is simply started again, and merging a batch twice changes nothing.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.operators import versions
from quotewise.operators.latest import latest_per_key

LEDGER = "ledger"
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("verdict", T.StringType(), True),
        T.StructField("decided_at", T.TimestampType(), True),
    ]
)
MERGED, REJECTED, WITHDRAWN, READMITTED = "merged", "rejected", "withdrawn", "readmitted"


@dataclass(frozen=True)
class KeyedTable:
    """Layout of a keyed, partitioned table.

    ``schema`` lists the stored columns, the partition column last;
    ``partition_of`` derives the partition value from a row; ``order`` decides
    which row of a key is newest; ``batch_id`` names the column identifying the
    batch a row came from (kept in the table to break ties in later merges).
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]
    partition_column: str
    partition_of: F.Column
    cluster_by: tuple[str, ...]
    batch_id: str

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def read_table(spark: SparkSession, table: KeyedTable, version: versions.Version | None = None) -> DataFrame:
    """The stored rows, now or as of a version; an empty frame when the table has not been written yet."""
    version = version or versions.current(spark, table.path)
    merged = versions.read(spark, table.path, table.schema, version)
    if not version.waiting:
        return merged
    rows = merged.drop(table.partition_column).unionByName(waiting_rows(spark, table, version.waiting))
    latest = latest_per_key(rows, table.keys, table.order)
    return latest.withColumn(table.partition_column, table.partition_of).select(*table.columns)


def waiting_rows(spark: SparkSession, table: KeyedTable, folders: Sequence[str]) -> DataFrame:
    """Rows stored beside the partitions of ``table``, in ``folders`` under its path."""
    schema = T.StructType([f for f in table.schema.fields if f.name != table.partition_column])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(table.path, folder) for folder in folders])


def ledger(spark: SparkSession, table: KeyedTable, version: versions.Version | None = None) -> DataFrame:
    """(batch_id, verdict, decided_at): the last verdict on every batch the table has seen."""
    return versions.read_note(spark, table.path, LEDGER, LEDGER_SCHEMA, version)


def without_verdict(spark: SparkSession, table: KeyedTable, batches: DataFrame, *verdicts: str) -> DataFrame:
    """The rows of ``batches`` whose batch has none of ``verdicts`` in the ledger."""
    known = ledger(spark, table).where(F.col("verdict").isin(*verdicts)).select(F.col("batch_id").alias(table.batch_id))
    return batches.join(known, table.batch_id, "left_anti")


def with_verdicts(
    spark: SparkSession, table: KeyedTable, version: versions.Version, batches: DataFrame, verdict: str
) -> versions.Version:
    """``version`` with a new ledger, in which ``batches`` have ``verdict``."""
    new = batches.select(F.col(table.batch_id).cast("long").alias("batch_id")).distinct()
    rest = ledger(spark, table, version).join(new, "batch_id", "left_anti")
    whole = rest.unionByName(new.select("batch_id", F.lit(verdict).alias("verdict"), F.current_timestamp().alias("decided_at")))
    commit = versions.write(whole.coalesce(1), table.path)[""]
    return replace(version, notes=version.notes | {LEDGER: commit})


def record_batches(spark: SparkSession, table: KeyedTable, batches: DataFrame, verdict: str) -> None:
    """Enter a verdict on the batches in the ledger; the table's rows stay as they are."""
    version = versions.current(spark, table.path)
    versions.publish(spark, table.path, with_verdicts(spark, table, version, batches, verdict))


def write_partitions(df: DataFrame, table: KeyedTable) -> dict[str, str]:
    """Write ``df`` (stored columns without the partition column) as a commit of whole partitions.

    Spark deals out a large partition to several tasks and gives small ones to one.
    """
    rows = df.withColumn(table.partition_column, table.partition_of)
    dealt = rows.hint("rebalance", F.col(table.partition_column))
    return versions.write(
        dealt.sortWithinPartitions(table.partition_column, *table.cluster_by), table.path, table.partition_column
    )


def touched_partitions(table: KeyedTable, rows: DataFrame) -> list[str]:
    """Partitions that ``rows`` fall into: months, or months of a few buckets."""
    return [r[0] for r in rows.select(table.partition_of.alias("part")).distinct().collect()]


def upsert(
    spark: SparkSession, table: KeyedTable, batch: DataFrame, batches: DataFrame | None = None, record: bool = True
) -> None:
    """Merge ``batch`` (the stored columns except the partition column) and all waiting rows into ``table``.

    The ids of ``batches`` (default: those found in ``batch``) enter the ledger with it, unless ``record`` is off.
    """
    stored = [c for c in table.columns if c != table.partition_column]
    rows = batch.select(*stored)
    version = versions.current(spark, table.path)
    if version.waiting:
        rows = rows.unionByName(waiting_rows(spark, table, version.waiting))
    if version.parts:
        touched = touched_partitions(table, rows)
        now = read_table(spark, table, version).where(F.col(table.partition_column).isin(touched))
        rows = now.select(*stored).unionByName(rows)
    parts = write_partitions(latest_per_key(rows, table.keys, table.order), table)
    version = replace(version, parts=version.parts | parts, waiting=[])
    if record:
        version = with_verdicts(spark, table, version, batch if batches is None else batches, MERGED)
    versions.publish(spark, table.path, version)


def add_waiting(spark: SparkSession, table: KeyedTable, folders: Sequence[str], batches: DataFrame) -> None:
    """Publish the rows in ``folders`` as part of the table, to be merged into its partitions by the next upsert."""
    version = versions.current(spark, table.path)
    version = replace(version, waiting=[*version.waiting, *folders])
    versions.publish(spark, table.path, with_verdicts(spark, table, version, batches, MERGED))


def merge_waiting(spark: SparkSession, table: KeyedTable) -> versions.Version:
    """Merge the rows that a stopped run left waiting, if any; returns the newest version."""
    if versions.current(spark, table.path).waiting:
        upsert(spark, table, waiting_rows(spark, table, []), record=False)
    return versions.current(spark, table.path)


def merge_pending(
    spark: SparkSession,
    table: KeyedTable,
    rows: DataFrame,
    pending: DataFrame,
    order: Sequence[str],
    per_commit: int | None = None,
    max_commits: int | None = None,
    growing: bool = False,
) -> tuple[int, int]:
    """Merge those of the ``pending`` batches that are new or were rejected; returns (commits, batches merged).

    ``pending`` has one row per batch; ``rows`` are the rows of all of them. Each commit takes the next
    ``per_commit`` batches by ``order``, or all at once. The rows are first stored by commit, so ``rows`` is
    computed once, however many commits follow and though each upsert looks for the touched partitions first. Only
    the first and single commit of a table doesn't need that.

    The last commit rewrites the partitions that the rows of all commits touch, often most of the table; the others
    publish their rows as they are. Each of them also rewrites the ledger. With ``growing``, ``per_commit`` is the
    least that a commit takes; it takes half as many batches as the table has by then, if that is more, so the
    number of commits stays small.
    """
    chosen = without_verdict(spark, table, pending, MERGED, WITHDRAWN)
    # One row per batch, so a window over all of them stays small.
    before = F.row_number().over(Window.orderBy(*order)) - 1
    if per_commit and growing:
        first = max(per_commit, ledger(spark, table).where(F.col("verdict") == MERGED).count() // 2)
        number = F.floor(F.log(1.5, 1 + before / (2 * first)))
    else:
        number = F.floor(before / per_commit) if per_commit else F.lit(0)
    chosen = chosen.select(table.batch_id, number.cast("int").alias("commit_no"))
    if max_commits is not None:
        chosen = chosen.where(F.col("commit_no") < max_commits)
    chosen = F.broadcast(chosen.checkpoint(eager=True))
    sizes = {r.commit_no: r["count"] for r in chosen.groupBy("commit_no").count().collect()}
    if not sizes:
        merge_waiting(spark, table)
        return 0, 0
    if len(sizes) == 1 and not versions.current(spark, table.path).parts:
        upsert(spark, table, rows.join(chosen, table.batch_id, "left_semi"), chosen)
        return 1, sum(sizes.values())
    columns = [c for c in table.columns if c != table.partition_column]
    stored = versions.write(rows.join(chosen, table.batch_id).select(*columns, "commit_no"), table.path, "commit_no")
    for commit in sorted(sizes):
        batches = chosen.where(F.col("commit_no") == commit)
        name = f"commit_no={commit}"
        folders = [f"commit={stored[name]}/{name}"] if name in stored else []  # batches may have no rows
        if commit < max(sizes):
            add_waiting(spark, table, folders, batches)
        else:
            upsert(spark, table, waiting_rows(spark, table, folders), batches)
    return len(sizes), sum(sizes.values())


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session that runs on one machine gets a temporary one if none is set; on a cluster that is an
    error, because its machines don't share temporary folders.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder that all machines share")
        d = tempfile.mkdtemp(prefix="run-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d
