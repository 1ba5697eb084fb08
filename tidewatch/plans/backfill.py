"""Catch up on newly tracked keywords from the lasting tables, without raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.rowid import content_id
from tidewatch.operators.keywords import KeywordMatcher, company_matcher
from tidewatch.operators.loading import one_row_per_id
from tidewatch.plans.archive import HOURS, PageArchive
from tidewatch.plans.base import BASE_ROWS_SQL, PARSED_LINES_SQL
from tidewatch.plans.ingest import working_fact_table
from tidewatch.session import new_run_dir
from tidewatch.sinks.parsed import ParsedLines
from tidewatch.sinks.tables import FactTable, write_once
from tidewatch.sources import tables


def backfill_keywords(table: FactTable, typed: DataFrame, added: DataFrame, folder: str) -> DataFrame:
    """Load the typed lines that contain a keyword of ``added``; returns the rows this appends.

    ``typed`` are rows of a ``ParsedLines`` table; a filter on their ``day``
    limits how far back the load goes.  The batch and the appended rows stay in
    ``folder``, so a backfill that stopped goes on there and appends nothing twice.
    """

    def batch() -> DataFrame:
        rows = KeywordMatcher(added.select("keyword")).matching(typed)
        return one_row_per_id(rows.withColumn("source_file_name", F.col("file_name")).withColumn("unique_id", content_id()))

    incoming = write_once(table.spark, f"{folder}/batch", batch)
    new = write_once(table.spark, f"{folder}/new_rows", lambda: table.new_rows(incoming))
    table.insert_new(new, stage=False)
    return new


def keyword_backfill(spark: SparkSession, tables_dir: str, added_slot: str = "8") -> DataFrame:
    """Load the past rows of one newly tracked keyword from typed lines; returns the rows that the fact table lacked."""
    table, run_dir = working_fact_table(spark, tables_dir, "keyword_backfill")
    typed = ParsedLines(spark, f"{run_dir}/lines")
    typed.add(tables.dump_lines(spark, tables_dir))
    added = tables.tracked_keywords(spark, tables_dir).where(F.col("slot") == added_slot)
    return backfill_keywords(table, typed.rows(), added, f"{run_dir}/backfill")


def hourly_history(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Hourly views per company from rows of a ``PageArchive``.

    Has every archived hour of the days on which a page named the company; an
    hour without views is 0.  Days are summed before their hours become rows.
    """
    days = company_matcher(keywords).attach(pages).groupBy("company", "view_date").agg(
        F.array(*[F.sum(F.get("hourly_views", F.lit(h))) for h in HOURS]).alias("hourly_views"))
    hour = F.timestamp_seconds(F.unix_date("view_date") * F.lit(86_400) + F.col("hour") * 3600)
    return (days.select("company", "view_date", F.posexplode("hourly_views").alias("hour", "views"))
            .where("views IS NOT NULL").select("company", hour.alias("hour_ts"), "views"))


def keyword_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the hourly views of the tracked companies from the archive alone."""
    archive = PageArchive(spark, new_run_dir(spark, "keyword_history"))
    archive.add(tables.dump_lines(spark, tables_dir))
    return hourly_history(archive.read(), tables.tracked_keywords(spark, tables_dir))


KEYWORD_BACKFILL_SQL = "WITH " + PARSED_LINES_SQL + """,
added AS (
  SELECT v.*, sha256(coalesce(project, 'nan') || '|' || symbol || '|' || views || '|' || size) AS unique_id
  FROM valid v JOIN tracked_keywords k ON k.slot = '8' AND regexp_matches(v.symbol, '(?i)\\Q' || k.keyword || '\\E'))
SELECT unique_id, file_name AS source_file_name, project, symbol, views, size FROM added a
WHERE NOT EXISTS (SELECT 1 FROM fact_rows f WHERE f.unique_id = a.unique_id)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY hour_ts, line_no, project NULLS FIRST, landed_at) = 1"""

KEYWORD_HISTORY_SQL = "WITH " + BASE_ROWS_SQL + """,
covered AS (SELECT DISTINCT CAST(strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour_ts
            FROM dump_lines),
named AS (SELECT DISTINCT company, hour_ts::DATE AS view_date FROM company_rows)
SELECT n.company, c.hour_ts, coalesce(sum(r.views), 0)::BIGINT AS views
FROM named n JOIN covered c ON c.hour_ts::DATE = n.view_date
LEFT JOIN company_rows r ON r.company = n.company AND r.hour_ts = c.hour_ts
GROUP BY n.company, c.hour_ts"""
