"""Hourly and daily series: dense grids, previous values, labels, streaks.

Series are aggregated data (one row per key and hour), so they grow with the
time span, not with the page data.  Window functions over a key's series are
therefore bounded by the number of hours in the span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _utc_from_micros(us: int | None) -> dt.datetime | None:
    if us is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def span(df: DataFrame, col: str) -> tuple:
    """(min, max) of one column: a single-row aggregate brought to the driver.

    Timestamps come back as time-zone-aware UTC datetimes, so date and hour
    arithmetic on the driver does not depend on the Python process's zone.
    """
    if isinstance(df.schema[col].dataType, T.TimestampType):
        row = df.agg(F.min(F.unix_micros(col)).alias("lo"), F.max(F.unix_micros(col)).alias("hi")).first()
        return _utc_from_micros(row["lo"]), _utc_from_micros(row["hi"])
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def dense_grid(keys: DataFrame, lo, hi, name: str = "hour_ts", step: str = "INTERVAL 1 HOUR") -> DataFrame:
    """Every key paired with every step from ``lo`` to ``hi`` (inclusive).

    ``keys`` is a small dimension (companies, titles); the steps are generated
    per key row with ``sequence``, so no join is needed.
    """
    if lo is None or hi is None:
        return keys.withColumn(name, F.lit(None).cast("timestamp")).where(F.lit(False))
    if isinstance(lo, dt.datetime):
        seq = F.sequence(F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp"), F.expr(step))
    else:
        seq = F.sequence(F.lit(lo), F.lit(hi), F.expr(step))
    return keys.withColumn(name, F.explode(seq))


def fill_series(values: DataFrame, keys: DataFrame, key_cols: list[str], lo, hi, value_cols: list[str],
                name: str = "hour_ts", step: str = "INTERVAL 1 HOUR") -> DataFrame:
    """Left-join aggregated values onto the dense grid; missing values become 0."""
    grid = dense_grid(keys.select(*key_cols).distinct(), lo, hi, name, step)
    out = grid.join(values, key_cols + [name], "left")
    for c in value_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out


def previous(col: str, keys: list[str], order: str, offset: int = 1) -> Column:
    """The value ``offset`` rows earlier in the key's series."""
    return F.lag(col, offset).over(Window.partitionBy(*keys).orderBy(order))


def sentiment(current: Column | str, prev: Column | str) -> Column:
    """``positive`` / ``negative`` / ``neutral`` against the previous value; null without one."""
    cur = F.col(current) if isinstance(current, str) else current
    pre = F.col(prev) if isinstance(prev, str) else prev
    return (F.when(pre.isNull(), F.lit(None).cast("string"))
            .when(cur > pre, "positive").when(cur < pre, "negative").otherwise("neutral"))


def longest_true_run(df: DataFrame, keys: list[str], order: str, flag: str) -> DataFrame:
    """Per key: the longest run of consecutive rows with ``flag`` true.

    Gaps-and-islands: a run id is the count of false rows so far; runs are
    grouped by it.  Returns keys, ``run_start`` (earliest on ties), ``run_len``
    (0 and a null start when the flag is never true).
    """
    w = Window.partitionBy(*keys).orderBy(order)
    marked = df.withColumn("_grp", F.sum(F.when(F.col(flag), 0).otherwise(1)).over(w))
    runs = (marked.where(F.col(flag))
            .groupBy(*keys, "_grp")
            .agg(F.min(order).alias("run_start"), F.count(F.lit(1)).cast("int").alias("run_len")))
    best = Window.partitionBy(*keys).orderBy(F.desc("run_len"), F.asc("run_start"))
    top = (runs.withColumn("_r", F.row_number().over(best)).where("_r = 1")
           .select(*keys, "run_start", "run_len"))
    all_keys = df.select(*keys).distinct()
    return (all_keys.join(top, keys, "left")
            .withColumn("run_len", F.coalesce("run_len", F.lit(0)))
            .withColumn("run_start", F.when(F.col("run_len") > 0, F.col("run_start"))))
