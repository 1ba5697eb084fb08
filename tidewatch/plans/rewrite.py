"""Maintenance rewrites of the fact table.

Both rewrites write the complete new table beside the old one and swap it in
only after the write has committed (``replace_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.hours import date_of_file
from tidewatch.functions.rowid import row_id
from tidewatch.operators.loading import tracked_rows, write_quarantine
from tidewatch.plans.ingest import working_fact_table
from tidewatch.schemas import FACT_COLUMNS
from tidewatch.sinks.tables import one_row_per_key, replace_table, sort_key
from tidewatch.sources import tables


def dedupe_fact_rows(fact: DataFrame) -> DataFrame:
    """One row per id: smallest source file (nulls last), then project, symbol, views, size."""
    order = []
    for c in ["source_file_name", "project", "symbol", "views", "size"]:
        order += sort_key(c)
    return one_row_per_key(fact, "unique_id", order, FACT_COLUMNS).select(*FACT_COLUMNS)


def fact_table_dedupe_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the fact table with one row per id, keeping the earliest source file's row."""
    table, _ = working_fact_table(spark, tables_dir, "fact_dedupe")
    replace_table(spark, dedupe_fact_rows(table.read()), table.path)
    return table.read()


def fact_day_partition_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the fact table partitioned by the UTC date of each row's source hour."""
    table, _ = working_fact_table(spark, tables_dir, "fact_by_day")
    dated = table.read().withColumn("load_date", date_of_file("source_file_name"))
    replace_table(spark, dated, table.path, partition_by=["load_date"])
    return spark.read.parquet(table.path).select(*FACT_COLUMNS, "load_date")


def hour_scoped_rows(fact: DataFrame, lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Stored and dumped tracked rows under ids that include the source file, one row per id.

    A null and the text ``nan`` hash alike; of such rows the one with the null stays.
    """
    stored = fact.withColumn("unique_id", row_id("hour")).select(*FACT_COLUMNS)
    dumped = tracked_rows(lines, keywords, "hour").select(*FACT_COLUMNS)
    order = []
    for c in ["project", "symbol", "source_file_name"]:
        order += sort_key(c, nulls_last=False)
    return one_row_per_key(stored.unionByName(dumped), "unique_id", order, FACT_COLUMNS).select(*FACT_COLUMNS)


def hour_scope_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the fact table to hour-scoped ids and refill the rows that content ids had dropped.

    Content ids store equal counts of two hours once; afterwards totals over
    several hours are true.  Migrating again changes nothing.
    """
    table, run_dir = working_fact_table(spark, tables_dir, "hour_scope_migration")
    lines = tables.dump_lines(spark, tables_dir)
    write_quarantine(lines, f"{run_dir}/quarantine")
    replace_table(spark, hour_scoped_rows(table.read(), lines, tables.tracked_keywords(spark, tables_dir)), table.path)
    return table.read()
