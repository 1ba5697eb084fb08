"""Audits of the raw dump lines before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.hours import hour_of_file
from tidewatch.operators.keywords import KeywordMatcher
from tidewatch.plans.base import BASE_ROWS_SQL, PARSED_LINES_SQL, base_rows
from tidewatch.sinks.tables import write_table
from tidewatch.session import new_run_dir
from tidewatch.sources import tables
from tidewatch.sources.dumps import (BAD_NUMBER, BLANK, FIELD_COUNT, VALID, distinct_lines,
                                     lines_once, parse_lines, valid_rows)


def dump_file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed copy of each dump file: lines, blank, malformed, valid, tracked lines and views."""
    lines = tables.dump_lines(spark, tables_dir)
    keywords = tables.tracked_keywords(spark, tables_dir)
    matcher = KeywordMatcher(keywords.select("keyword"), case="fold")
    flagged = matcher.flag(parse_lines(lines_once(lines)), "symbol", "_tracked")
    status = F.col("status")
    return (flagged.groupBy("file_name", "landed_at")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(status == BLANK, 1)).alias("blank"),
                 F.count(F.when(status.isin(FIELD_COUNT, BAD_NUMBER), 1)).alias("malformed"),
                 F.count(F.when(status == VALID, 1)).alias("valid"),
                 F.count(F.when((status == VALID) & F.col("_tracked"), 1)).alias("tracked"),
                 F.sum(F.when(status == VALID, F.col("views"))).alias("views")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every distinct malformed line with its origin and reason (``field_count`` or ``bad_number``)."""
    return distinct_lines(parse_lines(lines)
                          .where(F.col("status").isin(FIELD_COUNT, BAD_NUMBER))
                          .select("file_name", "landed_at", "line_no", "line", F.col("status").alias("reason")))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the malformed dump lines to a quarantine table and return it."""
    out = new_run_dir(spark, "dump_quarantine")
    write_table(malformed_lines(tables.dump_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed more than once, and whether every copy has the same content.

    Only files with several copies are compared, by two 64-bit hashes of each
    numbered line.  They are added up per copy, so no task holds text.
    """
    lines = tables.dump_lines(spark, tables_dir)
    files = (lines.select("file_name", "landed_at").distinct().groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at"),
                  F.max("landed_at").alias("last_landed_at"))
             .where(F.col("copies") >= 2))
    # Written first: its size is then known, and while it is small the lines are not shuffled to be joined.
    path = new_run_dir(spark, "relanded")
    write_table(files, path)
    files = spark.read.schema(files.schema).parquet(path)
    hashed = (lines.join(files.select("file_name"), "file_name", "left_semi")
              .select("file_name", "landed_at", F.xxhash64("line_no", "line").alias("_a"),
                      F.xxhash64("line", "line_no").alias("_b")).distinct())
    contents = (hashed.groupBy("file_name", "landed_at")
                .agg(F.count(F.lit(1)).alias("_n"), F.bit_xor("_a").alias("_a"), F.bit_xor("_b").alias("_b")))
    content = F.struct("_n", "_a", "_b")
    same = contents.groupBy("file_name").agg((F.min(content) == F.max(content)).alias("same_content"))
    return (files.join(same, "file_name")
            .select("file_name", "copies", "first_landed_at", "last_landed_at", "same_content"))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose first copy landed more than six hours after their hour ended."""
    lines = tables.dump_lines(spark, tables_dir)
    firsts = (lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))
              .withColumn("hour_ts", hour_of_file("file_name")))
    delay = (F.unix_micros("first_landed_at") - F.unix_micros("hour_ts") - F.lit(3600 * 1_000_000)) / 3.6e9
    return (firsts.withColumn("delay_hours", delay.cast("double"))
            .where(F.col("delay_hours") > 6)
            .select("file_name", "hour_ts", "first_landed_at", "delay_hours"))


def out_of_range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with negative views or a size beyond a 32-bit integer column."""
    rows = valid_rows(tables.dump_lines(spark, tables_dir))
    reason = (F.when(F.col("views") < 0, "negative_views")
              .when(F.col("size") > 2147483647, "size_above_32_bit"))
    odd = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return distinct_lines(odd).select("file_name", "landed_at", "line_no", "project", "symbol", "views", "size",
                                      "reason")


def project_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, views and distinct titles per site code, with each code's share of lines."""
    lines = tables.dump_lines(spark, tables_dir)
    per = (base_rows(lines).groupBy("project")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("views").alias("views"),
                F.count_distinct("symbol").alias("titles")))
    # One row per project: the global window runs over the small aggregate only.
    total = F.sum("lines").over(Window.partitionBy())
    return per.select("project", "lines", "views", "titles",
                      (F.col("lines") / total).cast("double").alias("share_of_lines"))


def distinct_titles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct titles and (project, title) pairs per dump hour, over all copies."""
    rows = valid_rows(tables.dump_lines(spark, tables_dir))
    pairs = rows.select("hour_ts", "project", "symbol").distinct()
    return (pairs.groupBy("hour_ts")
            .agg(F.count_distinct("symbol").alias("titles"),
                 F.count("symbol").alias("title_project_pairs")))


# Reference SQL (DuckDB) stating what each audit returns; tests compare the plans with it.
DUMP_FILE_VALIDATION_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """,
lines AS (
  SELECT DISTINCT ON (file_name, landed_at, line_no) file_name, landed_at, line_no, status,
         CASE WHEN status = 'valid' THEN nullif(p[2], '') END AS symbol,
         CASE WHEN status = 'valid' THEN CAST(p[3] AS BIGINT) END AS views
  FROM classified)
SELECT file_name, landed_at, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE status IN ('field_count', 'bad_number'))::BIGINT AS malformed,
       count(*) FILTER (WHERE status = 'valid')::BIGINT AS valid,
       count(*) FILTER (WHERE status = 'valid' AND symbol IS NOT NULL AND EXISTS (
         SELECT 1 FROM tracked_keywords k WHERE regexp_matches(symbol, '(?i)\\Q' || k.keyword || '\\E')))::BIGINT AS tracked,
       sum(views)::BIGINT AS views
FROM lines GROUP BY file_name, landed_at"""

MALFORMED_LINE_QUARANTINE_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT DISTINCT file_name, landed_at, line_no, line, status AS reason
FROM classified WHERE status IN ('field_count', 'bad_number')"""

RELANDED_FILES_SQL = """
WITH pairs AS (SELECT DISTINCT file_name, landed_at, line_no, line FROM dump_lines),
copies AS (SELECT file_name, landed_at, list(line_no || '|' || line ORDER BY line_no, line) AS content
           FROM pairs GROUP BY 1, 2),
per AS (SELECT file_name, count(*) AS copies, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
        FROM copies GROUP BY 1 HAVING count(*) >= 2)
SELECT p.file_name, p.copies::BIGINT AS copies, p.first_landed_at, p.last_landed_at,
       bool_and(c.content = f.content) AS same_content
FROM per p JOIN copies c USING (file_name)
JOIN copies f ON f.file_name = p.file_name AND f.landed_at = p.first_landed_at
GROUP BY p.file_name, p.copies, p.first_landed_at, p.last_landed_at"""

LATE_FILES_SQL = """
WITH f AS (SELECT file_name, CAST(strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour_ts,
                  min(landed_at) AS first_landed_at FROM dump_lines GROUP BY file_name)
SELECT file_name, hour_ts, first_landed_at,
       (epoch_us(first_landed_at) - epoch_us(hour_ts) - 3600000000) / 3.6e9 AS delay_hours
FROM f WHERE (epoch_us(first_landed_at) - epoch_us(hour_ts) - 3600000000) / 3.6e9 > 6"""

OUT_OF_RANGE_COUNTS_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT DISTINCT file_name, landed_at, line_no, project, symbol, views, size,
       CASE WHEN views < 0 THEN 'negative_views' ELSE 'size_above_32_bit' END AS reason
FROM valid WHERE views < 0 OR size > 2147483647"""

PROJECT_TRAFFIC_TOTALS_SQL = "WITH " + BASE_ROWS_SQL + """
SELECT project, count(*)::BIGINT AS lines, sum(views)::BIGINT AS views, count(DISTINCT symbol)::BIGINT AS titles,
       count(*) / sum(count(*)) OVER () AS share_of_lines
FROM base GROUP BY project"""

DISTINCT_TITLES_PER_HOUR_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT hour_ts, count(DISTINCT symbol)::BIGINT AS titles,
       count(DISTINCT (coalesce(project, chr(0)), symbol)) FILTER (WHERE symbol IS NOT NULL)::BIGINT
         AS title_project_pairs
FROM valid GROUP BY hour_ts"""
