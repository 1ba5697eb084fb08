"""Written intermediate tables and deterministic samples, shared by the operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import delete_path, new_run_dir

# Folders that this process wrote, by name.
_written: dict[str, str] = {}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a reread instead of a
    recomputation, and every later scan sees the same rows.
    """
    folder = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(f"{folder}/table")
    _written[folder.rsplit("/", 1)[1]] = folder
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def discard(table: DataFrame) -> None:
    """Delete a table that ``materialize`` wrote in this process, once nothing reads it any more."""
    delete_path(table.sparkSession, _written.pop(table.inputFiles()[0].split("/")[-3]))


def unit_hash(*cols: Column, seed: int = 0) -> Column:
    """A uniform number in [0, 1) that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int, seed: int = 0) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of ``key``.

    The label values are listed on the driver: they are classes, not data.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(share)
    return rows.where(unit_hash(F.col(key), seed=seed) < share)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that this process imported it from.

    On a cluster where the package is installed or shipped with ``--py-files``
    the extra folder is merely absent.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    known = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([root, *known])
