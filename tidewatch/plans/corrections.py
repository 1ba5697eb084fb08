"""Corrections of the fact table after dumps were downloaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.loading import one_row_per_id, tracked_rows, write_quarantine
from tidewatch.plans.base import PARSED_LINES_SQL
from tidewatch.plans.ingest import working_fact_table
from tidewatch.schemas import FACT_COLUMNS
from tidewatch.sinks.tables import FactTable, replace_table
from tidewatch.sources import tables


def corrected_rows(fact: DataFrame, lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """The fact table as if every file had landed once, as its latest copy.

    Rows of files that landed more than once go.  The tracked rows of every
    file's latest copy come in, one per id that no other row has.  Correcting
    the result again changes nothing.
    """
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("landed_at"))
    relanded = files.where("first < landed_at").select(F.col("file_name").alias("source_file_name"))
    others = fact.join(relanded, "source_file_name", "left_anti").select(*FACT_COLUMNS)
    latest = one_row_per_id(tracked_rows(lines, keywords).join(
        files.select("file_name", "landed_at"), ["file_name", "landed_at"], "left_semi"))
    return others.unionByName(latest.join(others.select("unique_id"), "unique_id", "left_anti").select(*FACT_COLUMNS))


def correct_relanded(table: FactTable, lines: DataFrame, keywords: DataFrame, quarantine_path: str) -> None:
    """Replace ``table`` by its corrected rows once they are written completely."""
    write_quarantine(lines, quarantine_path)
    replace_table(table.spark, corrected_rows(table.read(), lines, keywords), table.path)


def relanded_hour_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored rows of each re-landed file by those of its latest copy; returns the table afterwards."""
    table, run_dir = working_fact_table(spark, tables_dir, "relanded_hour_correction")
    correct_relanded(table, tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir),
                     f"{run_dir}/quarantine")
    return table.read()


RELANDED_HOUR_CORRECTION_SQL = "WITH " + PARSED_LINES_SQL + """,
files AS (SELECT file_name, count(DISTINCT landed_at) AS copies, max(landed_at) AS landed_at
          FROM dump_lines GROUP BY file_name),
others AS (SELECT * FROM fact_rows WHERE source_file_name IS NULL
           OR source_file_name NOT IN (SELECT file_name FROM files WHERE copies > 1)),
ids AS (
  SELECT v.*, sha256(coalesce(project, 'nan') || '|' || symbol || '|' || views || '|' || size) AS unique_id
  FROM valid v JOIN files USING (file_name, landed_at)
  WHERE EXISTS (SELECT 1 FROM tracked_keywords k WHERE regexp_matches(v.symbol, '(?i)\\Q' || k.keyword || '\\E'))),
latest AS (
  SELECT * FROM ids QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY hour_ts, line_no, project NULLS FIRST) = 1)
SELECT unique_id, source_file_name, project, symbol, views, size FROM others
UNION ALL
SELECT unique_id, file_name, project, symbol, views, size FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM others o WHERE o.unique_id = l.unique_id)"""
