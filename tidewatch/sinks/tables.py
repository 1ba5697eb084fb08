"""Parquet table writes and the insert-only fact table."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.schemas import FACT_COLUMNS
from tidewatch.session import delete_path, holds_data, path_exists, rename_path
from tidewatch.sinks.ids import IdIndex


RETIRED = ".__old"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    if partition_by:
        # Brings each value's rows together, so that it has few files.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).partitionBy(*partition_by or [])
    writer.parquet(path)


def write_once(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``; unless it is there, ``rows()`` is written beside it and renamed when complete."""
    if not path_exists(spark, path):
        written = f"{path}.__new-{uuid.uuid4().hex[:12]}"
        write_table(rows(), written)
        move(spark, written, path)
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` completely beside ``path``, then swap it in.

    The new table is written to a sibling folder first; only when that write
    has committed is the old folder moved aside and the new one renamed into
    place, so readers never see a half-written table.  ``df`` may read from
    ``path`` itself.
    """
    recover_table(spark, path)
    staging = f"{path.rstrip('/')}.__new-{uuid.uuid4().hex[:12]}"
    retired = path.rstrip("/") + RETIRED
    write_table(df, staging, "errorifexists", partition_by)
    replaced = path_exists(spark, path)
    if replaced:
        move(spark, path, retired)
    move(spark, staging, path)
    if replaced:
        delete_path(spark, retired)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder to a free name, or fail."""
    if path_exists(spark, dst) or not rename_path(spark, src, dst):
        raise OSError(f"cannot rename {src} to {dst}")


def recover_table(spark: SparkSession, path: str) -> None:
    """Undo a replacement that stopped between its two renames.

    Without a table at ``path`` the retired one comes back.  With one, the
    retired copy is out of date and is set aside under a name of its own.
    """
    retired = path.rstrip("/") + RETIRED
    if path_exists(spark, retired):
        aside = f"{retired}-{uuid.uuid4().hex[:12]}"
        move(spark, retired, aside if path_exists(spark, path) else path)


class FactTable:
    """The fact table: a Parquet folder of page rows, insert-only, keyed by ``unique_id``.

    Parquet has no MERGE, so the warehouse's insert-when-not-matched merge is
    an anti join against the stored ids followed by an append.  The key is not
    enforced by storage; loads keep it by never appending a stored id.

    ``indexed`` keeps the stored ids in buckets beside the table, so that a merge
    never moves them.  Without it a merge reads them from the table, which is
    enough for a short-lived table with many small merges.
    """

    def __init__(self, spark: SparkSession, path: str, indexed: bool = True):
        self.spark = spark
        self.path = path.rstrip("/")
        self.index = IdIndex(spark, self.path) if indexed else None

    def exists(self) -> bool:
        """Whether a table is there.

        New tables arrive by a rename, so a folder with data is complete whoever
        wrote it; one with nothing but the temporary files of a stopped write isn't a table.
        """
        recover_table(self.spark, self.path)
        return holds_data(self.spark, self.path)

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        """Create the table (empty, or holding ``initial``) unless it exists; True if created.

        It is written beside its place and renamed when complete.
        """
        if self.exists():
            return False
        rows = initial if initial is not None else self.spark.createDataFrame([], schemas.FACT_ROWS)
        run = uuid.uuid4().hex[:12]
        write_table(rows.select(*FACT_COLUMNS), f"{self.path}.__new-{run}", "errorifexists")
        if path_exists(self.spark, self.path):
            move(self.spark, self.path, f"{self.path}.__incomplete-{run}")
        move(self.spark, f"{self.path}.__new-{run}", self.path)
        return True

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.FACT_ROWS).parquet(self.path)

    def ids(self) -> DataFrame:
        return self.read().select("unique_id")

    def append(self, rows: DataFrame) -> None:
        rows.select(*FACT_COLUMNS).write.mode("append").parquet(self.path)

    def new_rows(self, incoming: DataFrame) -> DataFrame:
        """Incoming rows whose id is not stored yet.

        The stored ids are first narrowed to those that occur in the incoming
        batch.  They lie in buckets by id, so only the batch is dealt by its ids.
        """
        stored = (self.index.read() if self.index else self.ids()).join(
            incoming.select("unique_id"), "unique_id", "left_semi")
        return incoming.join(stored, "unique_id", "left_anti")

    def insert_new(self, incoming: DataFrame, stage: bool = True) -> None:
        """Append the rows whose id is not stored yet; a rerun appends nothing.

        ``incoming`` should hold one row per id unless repeats are meant to be
        appended (the literal warehouse merge).  The batch is first written
        once to a staging folder beside the table: both sides of the merge
        read that written batch instead of recomputing it, and the merge's
        lineage starts there (``stage=False`` skips this for a batch that is
        already a written table).  A null id fails the write instead of being
        appended on every run.
        """
        checked = incoming.select(*FACT_COLUMNS).withColumn(
            "unique_id",
            F.when(F.col("unique_id").isNull(),
                   F.raise_error(F.lit("a row with a null unique_id cannot be merged"))
                   ).otherwise(F.col("unique_id")))
        if not stage:
            self.append(self.new_rows(checked))
            return
        staging = f"{self.path}.__incoming-{uuid.uuid4().hex[:12]}"
        write_table(checked, staging, "errorifexists")
        batch = self.spark.read.schema(schemas.FACT_ROWS).parquet(staging)
        self.append(self.new_rows(batch))
        delete_path(self.spark, staging)


def sort_key(col: str, nulls_last: bool = True) -> list[Column]:
    """Struct fields that order ``col`` ascending with nulls last (or first)."""
    c = F.col(col)
    return [(c.isNull() if nulls_last else c.isNotNull()).alias(f"_{col}_null"), c.alias(f"_{col}_key")]


def one_row_per_key(rows: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order``.

    Written as a ``min`` over a struct, a partial aggregation that each task
    applies before the shuffle, so a key repeated in a third of all rows is
    pre-reduced per task instead of landing whole in one task.
    """
    packed = F.struct(*order, *[F.col(c).alias(f"_v_{c}") for c in columns])
    best = rows.groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(F.col(key), *[F.col(f"_best._v_{c}").alias(c) for c in columns if c != key])
