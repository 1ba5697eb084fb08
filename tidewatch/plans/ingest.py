"""Loading tracked dump rows into the fact table.

Each job starts from the fact table as loaded so far: a working copy of the
``fact_rows`` table is created once in the job's folder (the table is created
if absent), the load appends rows with unseen ids, and the result is the
table afterwards.  Reruns append nothing, because every id they would add is
already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.hours import hour_of_file
from tidewatch.plans.base import PARSED_LINES_SQL
from tidewatch.operators.loading import (load_dump_lines, one_row_per_id, quarantine_rows,
                                         tracked_rows, write_quarantine)
from tidewatch.plans.requests import REQUEST_HOURS_SQL, invalid_requests, valid_request_hours
from tidewatch.plans.reports import rank_tracked_titles
from tidewatch.schemas import FACT_COLUMNS
from tidewatch.session import new_run_dir
from tidewatch.sinks.tables import FactTable, write_table
from tidewatch.sources import tables
from tidewatch.sources.dumps import keep_first_copy


def working_fact_table(spark: SparkSession, tables_dir: str, label: str) -> tuple[FactTable, str]:
    """A fact table for one job run, created from the current ``fact_rows``."""
    run_dir = new_run_dir(spark, label)
    table = FactTable(spark, f"{run_dir}/fact")
    table.create_if_absent(tables.fact_rows(spark, tables_dir))
    return table, run_dir


def _load(spark: SparkSession, tables_dir: str, label: str, lines: DataFrame, key_scope: str = "content",
          dedupe_source: bool = True, keywords: DataFrame | None = None) -> tuple[FactTable, str]:
    table, run_dir = working_fact_table(spark, tables_dir, label)
    keywords = tables.tracked_keywords(spark, tables_dir) if keywords is None else keywords
    load_dump_lines(table, lines, keywords, key_scope, dedupe_source, quarantine_path=f"{run_dir}/quarantine")
    return table, run_dir


def hourly_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content-id load of every landed dump line; returns the fact table afterwards."""
    table, _ = _load(spark, tables_dir, "hourly_ingest", tables.dump_lines(spark, tables_dir))
    return table.read()


def hourly_ingest_hour_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-scoped load: the id also hashes the source file, so every hour's counts are kept."""
    table, _ = _load(spark, tables_dir, "hourly_ingest_hour_scope", tables.dump_lines(spark, tables_dir),
                     key_scope="hour")
    return table.read()


def requested_hours_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate hour requests, record invalid ones, and load only the requested hours."""
    requests = tables.hour_requests(spark, tables_dir)
    run_dir = new_run_dir(spark, "requested_hours_ingest")
    invalid_requests(requests).write.mode("overwrite").parquet(f"{run_dir}/invalid_requests")
    wanted = valid_request_hours(requests).select("file_name").distinct()
    lines = tables.dump_lines(spark, tables_dir).join(wanted, "file_name", "left_semi")
    table, _ = _load(spark, tables_dir, "requested_hours_ingest", lines)
    return table.read()


DEFAULT_RANGE = (dt.datetime(2025, 12, 10, tzinfo=dt.timezone.utc),
                 dt.datetime(2025, 12, 12, tzinfo=dt.timezone.utc))


def _name_of_hour(ts: dt.datetime) -> str:
    return ts.astimezone(dt.timezone.utc).strftime("pageviews-%Y%m%d-%H0000.gz")


def lines_in_hour_range(lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Lines of dump files whose hour lies in [start, end).

    Dump names are zero-padded, so their string order is their hour order: the
    name range is a plain comparison that reaches the Parquet scan (row groups
    outside it are skipped), and the exact hour test runs on what remains.
    """
    h = hour_of_file("file_name")
    name = F.col("file_name")
    return lines.where((name >= F.lit(_name_of_hour(start))) & (name < F.lit(_name_of_hour(end)))
                       & (h >= F.lit(start)) & (h < F.lit(end)))


def hour_range_ingest(spark: SparkSession, tables_dir: str, start: dt.datetime = DEFAULT_RANGE[0],
                      end: dt.datetime = DEFAULT_RANGE[1]) -> DataFrame:
    """Backfill the dump files whose hour lies in [start, end); idempotent."""
    lines = lines_in_hour_range(tables.dump_lines(spark, tables_dir), start, end)
    table, _ = _load(spark, tables_dir, "hour_range_ingest", lines)
    return table.read()


def dump_to_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dumps by content id, then rank tracked titles over the extended table."""
    table, _ = _load(spark, tables_dir, "dump_to_ranking", tables.dump_lines(spark, tables_dir))
    return rank_tracked_titles(table.read())


def ingest_without_source_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal merge: unseen ids appended once per occurrence (first-landed copies, lines once)."""
    lines = tables.dump_lines(spark, tables_dir)
    table, run_dir = working_fact_table(spark, tables_dir, "ingest_without_source_dedupe")
    write_quarantine(lines, f"{run_dir}/quarantine")
    rows = keep_first_copy(tracked_rows(lines, tables.tracked_keywords(spark, tables_dir)),
                           lines.select("file_name", "landed_at"))
    table.insert_new(rows.select(*FACT_COLUMNS))
    return table.read()


def new_content_rows(lines: DataFrame, keywords: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows a content-id load would append: one per unseen id, earliest hour first."""
    incoming = one_row_per_id(tracked_rows(lines, keywords))
    stored = fact.select("unique_id").join(incoming.select("unique_id"), "unique_id", "left_semi")
    return incoming.join(stored, "unique_id", "left_anti").select(*FACT_COLUMNS)


def ingest_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the rows the content-id load appends: the delta for downstream reports."""
    return new_content_rows(tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir),
                            tables.fact_rows(spark, tables_dir))


def keyword_change_reingest(spark: SparkSession, tables_dir: str, added_slot: str = "8") -> DataFrame:
    """Load without one keyword, then with all: the rows only the second load adds.

    Shows that rerunning the load after a keyword is added picks up the newly
    matching rows (re-publishing an already staged file would not).
    """
    lines = tables.dump_lines(spark, tables_dir)
    keywords = tables.tracked_keywords(spark, tables_dir)
    table, run_dir = working_fact_table(spark, tables_dir, "keyword_change_reingest")
    load_dump_lines(table, lines, keywords.where(F.col("slot") != added_slot))
    before = spark.read.parquet(table.path).select("unique_id").distinct()
    before.write.parquet(f"{run_dir}/ids_before")
    load_dump_lines(table, lines, keywords)
    ids_before = spark.read.parquet(f"{run_dir}/ids_before")
    return table.read().join(ids_before, "unique_id", "left_anti")


def ordered_hourly_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's literal behaviour: one merge per dump file, in hour order.

    Each file's tracked rows (first-landed copy, lines once) are merged without
    collapsing repeated ids inside the file, so a file holding an id twice adds
    it twice; ids appended by an earlier file are skipped by later ones.  The
    ids stored before the replay are compared once, for all files together, so
    each merge reads only what the replay itself has appended.
    """
    lines = tables.dump_lines(spark, tables_dir)
    table, run_dir = working_fact_table(spark, tables_dir, "ordered_hourly_replay")
    rows = keep_first_copy(tracked_rows(lines, tables.tracked_keywords(spark, tables_dir)),
                           lines.select("file_name", "landed_at")).select("hour_ts", *FACT_COLUMNS, "file_name")
    write_table(rows, f"{run_dir}/tracked")
    tracked = spark.read.schema(rows.schema).parquet(f"{run_dir}/tracked")
    write_table(table.new_rows(tracked), f"{run_dir}/unseen", partition_by=["file_name"])
    unseen = spark.read.schema(rows.schema).parquet(f"{run_dir}/unseen")
    appended = FactTable(spark, f"{run_dir}/appended", indexed=False)
    appended.create_if_absent()
    # Files without unseen rows merge nothing.
    files = unseen.select("hour_ts", "file_name").distinct().orderBy(F.col("hour_ts").asc_nulls_last(), "file_name")
    for file in files.collect():
        batch = unseen.where(F.col("file_name") == file["file_name"]).select(*FACT_COLUMNS)
        appended.insert_new(batch, stage=False)
    table.append(appended.read())
    return table.read()


__all__ = ["hourly_ingest", "hourly_ingest_hour_scope", "requested_hours_ingest", "hour_range_ingest",
           "dump_to_ranking", "ingest_without_source_dedupe", "ingest_new_rows", "keyword_change_reingest",
           "ordered_hourly_replay", "quarantine_rows"]


# Reference SQL (DuckDB) for the loads: the fact table afterwards is the stored
# rows plus, per unseen id, its earliest row.
def _tracked_ids_sql(where: str = "TRUE", hour_scoped: bool = False, extra_ctes: str = "") -> str:
    prefix = "file_name || '|' || " if hour_scoped else ""
    return "WITH " + (extra_ctes + "," if extra_ctes else "") + PARSED_LINES_SQL + f""",
tracked_valid AS (
  SELECT v.*, sha256({prefix}coalesce(project, 'nan') || '|' || symbol || '|' || views::VARCHAR || '|'
                     || size::VARCHAR) AS unique_id
  FROM valid v
  WHERE symbol IS NOT NULL AND ({where}) AND EXISTS (
    SELECT 1 FROM tracked_keywords k WHERE regexp_matches(v.symbol, '(?i)\\Q' || k.keyword || '\\E'))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id
                               ORDER BY hour_ts, line_no, project NULLS FIRST, landed_at) AS rn
  FROM tracked_valid),
new_rows AS (
  SELECT unique_id, file_name AS source_file_name, project, symbol, views, size FROM ranked r
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM fact_rows f WHERE f.unique_id = r.unique_id))"""


HOURLY_INGEST_SQL = _tracked_ids_sql() + """
SELECT * FROM fact_rows UNION ALL SELECT * FROM new_rows"""

HOURLY_INGEST_HOUR_SCOPE_SQL = _tracked_ids_sql(hour_scoped=True) + """
SELECT * FROM fact_rows UNION ALL SELECT * FROM new_rows"""

HOUR_RANGE_INGEST_SQL = _tracked_ids_sql(
    "hour_ts >= TIMESTAMP '2025-12-10 00:00:00' AND hour_ts < TIMESTAMP '2025-12-12 00:00:00'") + """
SELECT * FROM fact_rows UNION ALL SELECT * FROM new_rows"""

REQUESTED_HOURS_INGEST_SQL = _tracked_ids_sql(
    "file_name IN (SELECT file_name FROM valid_hours)", extra_ctes=REQUEST_HOURS_SQL) + """
SELECT * FROM fact_rows UNION ALL SELECT * FROM new_rows"""

INGEST_NEW_ROWS_SQL = _tracked_ids_sql() + """
SELECT * FROM new_rows"""

DUMP_TO_RANKING_SQL = _tracked_ids_sql() + """,
extended AS (SELECT * FROM fact_rows UNION ALL SELECT * FROM new_rows)
SELECT symbol, sum(views)::BIGINT AS total_views FROM extended
WHERE symbol IS NOT NULL AND (contains(lower(symbol), 'amazon') OR contains(lower(symbol), 'apple')
  OR contains(lower(symbol), 'facebook') OR contains(lower(symbol), 'google') OR contains(lower(symbol), 'microsoft'))
GROUP BY symbol ORDER BY total_views DESC NULLS LAST, symbol"""

INGEST_WITHOUT_SOURCE_DEDUPE_SQL = "WITH " + PARSED_LINES_SQL + """,
first_copy AS (SELECT file_name, min(landed_at) AS landed_at FROM dump_lines GROUP BY file_name),
base AS (SELECT DISTINCT v.* FROM valid v JOIN first_copy USING (file_name, landed_at)),
ids AS (
  SELECT sha256(coalesce(project, 'nan') || '|' || symbol || '|' || views::VARCHAR || '|' || size::VARCHAR)
           AS unique_id, file_name AS source_file_name, project, symbol, views, size
  FROM base b WHERE symbol IS NOT NULL AND EXISTS (
    SELECT 1 FROM tracked_keywords k WHERE regexp_matches(b.symbol, '(?i)\\Q' || k.keyword || '\\E')))
SELECT * FROM fact_rows
UNION ALL SELECT * FROM ids i WHERE NOT EXISTS (SELECT 1 FROM fact_rows f WHERE f.unique_id = i.unique_id)"""
