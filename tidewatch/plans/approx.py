"""Approximate reports: cheap enough for the full dump history on a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.heavy_hitters import heavy_hitters
from tidewatch.plans.base import base_rows
from tidewatch.plans.companies import dense_company_hourly
from tidewatch.sources import tables
from tidewatch.sources.dumps import valid_rows

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_titles_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per site code (HyperLogLog++, partial per task)."""
    rows = valid_rows(tables.dump_lines(spark, tables_dir))
    return (rows.groupBy("project")
            .agg(F.approx_count_distinct("symbol", DISTINCT_RSD).cast("double").alias("est_titles")))


def approx_distinct_titles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per dump hour."""
    rows = valid_rows(tables.dump_lines(spark, tables_dir))
    return (rows.groupBy("hour_ts")
            .agg(F.approx_count_distinct("symbol", DISTINCT_RSD).cast("double").alias("est_titles")))


def approx_heavy_hitter_titles(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Titles drawing at least 1% of all views."""
    return heavy_hitters(base_rows(tables.dump_lines(spark, tables_dir)), "symbol", "views", share)


def approx_company_hourly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of each company's hourly views (zeros included)."""
    dense = dense_company_hourly(tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir))
    q = F.percentile_approx("views", [0.5, 0.95], QUANTILE_ACCURACY)
    return (dense.groupBy("company").agg(q.alias("_q"))
            .select("company", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))
