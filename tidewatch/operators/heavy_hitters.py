"""Keys that carry a large share of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import new_run_dir


def heavy_hitters(rows: DataFrame, key: str, weight: str, share: float) -> DataFrame:
    """Keys whose weight is at least ``share`` of the total over all rows.

    One pass: the sums per key are written, and the total is taken from them.
    Sums are taken in each task before the shuffle.  Rows with a null key count
    toward the total only, which comes to the driver as one number.
    """
    name = "est_" + weight
    path = new_run_dir(rows.sparkSession, "sums")
    rows.groupBy(key).agg(F.sum(weight).cast("double").alias(name)).write.parquet(path)
    sums = rows.sparkSession.read.parquet(path)
    total = sums.agg(F.sum(name)).first()[0] or 0
    return sums.where(F.col(key).isNotNull() & (F.col(name) >= F.lit(share * total)) & (F.col(name) > 0))
