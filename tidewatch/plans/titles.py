"""Title-level reports from the dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.rowid import content_id
from tidewatch.operators.keywords import KeywordMatcher, report_company_filter
from tidewatch.operators.series import sentiment
from tidewatch.plans.base import BASE_ROWS_SQL, PARSED_LINES_SQL, base_rows, tracked_base_rows
from tidewatch.sources import tables
from tidewatch.sources.dumps import valid_rows


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir)


def _matcher(keywords: DataFrame) -> KeywordMatcher:
    return KeywordMatcher(keywords.select("keyword"), case="fold")


def tracked_share_of_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: all views, views of tracked titles, and the tracked share."""
    lines, keywords = _inputs(spark, tables_dir)
    rows = _matcher(keywords).flag(base_rows(lines), "symbol", "_tracked")
    per = (rows.groupBy("hour_ts")
           .agg(F.sum("views").alias("total_views"),
                F.coalesce(F.sum(F.when(F.col("_tracked"), F.col("views"))), F.lit(0)).cast("bigint")
                .alias("tracked_views")))
    return per.withColumn("share", F.when(F.col("total_views") != 0,
                                          F.col("tracked_views") / F.col("total_views")).cast("double"))


def tracked_title_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly views per exact tracked title, summed over projects."""
    lines, keywords = _inputs(spark, tables_dir)
    return (tracked_base_rows(lines, keywords).groupBy("symbol", "hour_ts")
            .agg(F.sum("views").alias("views"), F.count_distinct("project").alias("projects")))


def keyword_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured keyword: distinct titles, rows and views it matches."""
    lines, keywords = _inputs(spark, tables_dir)
    per_title = tracked_base_rows(lines, keywords).groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows"),
                                                      F.sum("views").alias("_views"))
    matched = (KeywordMatcher(keywords.select("slot", "keyword"), case="fold").attach(
        per_title)
        .groupBy("slot").agg(F.count(F.lit(1)).alias("titles"), F.sum("_rows").alias("rows"),
                             F.sum("_views").alias("views")))
    return (keywords.join(matched, "slot", "left")
            .select("slot", "keyword",
                    F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("views", F.lit(0)).cast("bigint").alias("views")))


def filter_disagreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles where the configurable keyword filter and the report's fixed filter disagree."""
    lines, keywords = _inputs(spark, tables_dir)
    titles = valid_rows(lines).where(F.col("symbol").isNotNull()).select("symbol").distinct()
    flagged = _matcher(keywords).flag(titles, "symbol", "config_match")
    return (flagged.withColumn("report_match", report_company_filter("symbol"))
            .where(F.col("config_match") != F.col("report_match"))
            .select("symbol", "config_match", "report_match"))


def exact_title_rows(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Valid rows whose title equals a keyword exactly (case-sensitive)."""
    names = keywords.select(F.col("keyword").alias("symbol")).distinct()
    return valid_rows(lines).join(names, "symbol", "left_semi")


def exact_title_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump row, copies included, whose title is exactly a tracked keyword."""
    lines, keywords = _inputs(spark, tables_dir)
    return exact_title_rows(lines, keywords).select(
        "file_name", "landed_at", "line_no", "project", "symbol", "views", "size")


def company_page_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact company page and hour: views against the page's previous hour with views."""
    lines, keywords = _inputs(spark, tables_dir)
    names = keywords.select(F.col("keyword").alias("symbol")).distinct()
    rows = base_rows(lines, lambda r: r.join(names, "symbol", "left_semi"))
    hourly = (rows.select("file_name", "hour_ts", "project", "symbol", "views", "size").distinct()
              .groupBy("symbol", "hour_ts").agg(F.sum("views").alias("views")))
    w = Window.partitionBy("symbol").orderBy("hour_ts")
    return (hourly.withColumn("prev_views", F.lag("views").over(w))
            .withColumn("sentiment", sentiment("views", "prev_views"))
            .select("symbol", "hour_ts", "views", "prev_views", "sentiment"))


def _tracked_title_hours(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct (symbol, hour_ts) of tracked titles over all copies and lines."""
    return _matcher(keywords).matching(valid_rows(lines)).select("symbol", "hour_ts").distinct()


def title_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked title: first and last hour with views, and the number of hours."""
    lines, keywords = _inputs(spark, tables_dir)
    return (_tracked_title_hours(lines, keywords).groupBy("symbol")
            .agg(F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour"),
                 F.count(F.lit(1)).alias("hours")))


def new_titles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: tracked titles seen for the first time, and all tracked titles seen."""
    lines, keywords = _inputs(spark, tables_dir)
    th = _tracked_title_hours(lines, keywords)
    first = th.groupBy("symbol").agg(F.min("hour_ts").alias("_first"))
    return (th.join(first, "symbol")
            .groupBy("hour_ts")
            .agg(F.count(F.when(F.col("hour_ts") == F.col("_first"), 1)).alias("new_titles"),
                 F.count(F.lit(1)).alias("titles")))


def content_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content ids found in two or more hours: the rows a content-id load drops.

    Per id and hour first (partial aggregation), then per id: the views of
    later hours are the id's total minus its first hour's views.
    """
    lines, keywords = _inputs(spark, tables_dir)
    rows = tracked_base_rows(lines, keywords).withColumn("unique_id", content_id())
    per_hour = rows.groupBy("unique_id", "hour_ts").agg(F.sum("views").alias("_v"), F.min("symbol").alias("_s"))
    return (per_hour.groupBy("unique_id")
            .agg(F.min("_s").alias("symbol"), F.count(F.lit(1)).alias("hours"),
                 F.min("hour_ts").alias("first_hour"),
                 (F.sum("_v") - F.min_by("_v", "hour_ts")).alias("lost_views"))
            .where(F.col("hours") >= 2))



# Reference SQL (DuckDB) stating what each report returns; tests compare the plans with it.
TRACKED_SHARE_OF_TRAFFIC_SQL = "WITH " + BASE_ROWS_SQL + """,
flagged AS (
  SELECT b.*, b.symbol IS NOT NULL AND EXISTS (
    SELECT 1 FROM tracked_keywords k WHERE regexp_matches(b.symbol, '(?i)\\Q' || k.keyword || '\\E')) AS t
  FROM base b)
SELECT hour_ts, sum(views)::BIGINT AS total_views,
       coalesce(sum(CASE WHEN t THEN views END), 0)::BIGINT AS tracked_views,
       CASE WHEN sum(views) <> 0 THEN coalesce(sum(CASE WHEN t THEN views END), 0) / sum(views) END::DOUBLE AS share
FROM flagged GROUP BY hour_ts"""

TRACKED_TITLE_HOURLY_VIEWS_SQL = "WITH " + BASE_ROWS_SQL + """
SELECT symbol, hour_ts, sum(views)::BIGINT AS views, count(DISTINCT project)::BIGINT AS projects
FROM tracked GROUP BY symbol, hour_ts"""

KEYWORD_COVERAGE_SQL = "WITH " + BASE_ROWS_SQL + """
SELECT k.slot, k.keyword, count(DISTINCT b.symbol)::BIGINT AS titles, count(b.symbol)::BIGINT AS rows,
       coalesce(sum(b.views), 0)::BIGINT AS views
FROM tracked_keywords k LEFT JOIN base b
  ON b.symbol IS NOT NULL AND regexp_matches(b.symbol, '(?i)\\Q' || k.keyword || '\\E')
GROUP BY k.slot, k.keyword"""

FILTER_DISAGREEMENT_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """,
titles AS (SELECT DISTINCT symbol FROM valid WHERE symbol IS NOT NULL),
flags AS (
  SELECT symbol,
         EXISTS (SELECT 1 FROM tracked_keywords k
                 WHERE regexp_matches(symbol, '(?i)\\Q' || k.keyword || '\\E')) AS config_match,
         (contains(lower(symbol), 'amazon') OR contains(lower(symbol), 'apple')
          OR contains(lower(symbol), 'facebook') OR contains(lower(symbol), 'google')
          OR contains(lower(symbol), 'microsoft')) AS report_match
  FROM titles)
SELECT * FROM flags WHERE config_match <> report_match"""

EXACT_TITLE_FILTER_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT file_name, landed_at, line_no, project, symbol, views, size
FROM valid WHERE symbol IN (SELECT keyword FROM tracked_keywords)"""

COMPANY_PAGE_SENTIMENT_SQL = "WITH " + BASE_ROWS_SQL + """,
pages AS (SELECT DISTINCT file_name, hour_ts, project, symbol, views, size FROM base
          WHERE symbol IN (SELECT keyword FROM tracked_keywords)),
hourly AS (SELECT symbol, hour_ts, sum(views)::BIGINT AS views FROM pages GROUP BY 1, 2),
labelled AS (SELECT *, lag(views) OVER (PARTITION BY symbol ORDER BY hour_ts) AS prev_views FROM hourly)
SELECT symbol, hour_ts, views, prev_views,
       CASE WHEN prev_views IS NULL THEN NULL WHEN views > prev_views THEN 'positive'
            WHEN views < prev_views THEN 'negative' ELSE 'neutral' END AS sentiment
FROM labelled"""

_TRACKED_TITLE_HOURS_SQL = "WITH " + PARSED_LINES_SQL + """,
th AS (SELECT DISTINCT symbol, hour_ts FROM valid v WHERE symbol IS NOT NULL AND EXISTS (
         SELECT 1 FROM tracked_keywords k WHERE regexp_matches(v.symbol, '(?i)\\Q' || k.keyword || '\\E')))"""

TITLE_FIRST_LAST_SEEN_SQL = _TRACKED_TITLE_HOURS_SQL + """
SELECT symbol, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*)::BIGINT AS hours
FROM th GROUP BY symbol"""

NEW_TITLES_PER_HOUR_SQL = _TRACKED_TITLE_HOURS_SQL + """,
f AS (SELECT symbol, min(hour_ts) AS first FROM th GROUP BY symbol)
SELECT th.hour_ts, count(*) FILTER (WHERE th.hour_ts = f.first)::BIGINT AS new_titles, count(*)::BIGINT AS titles
FROM th JOIN f USING (symbol) GROUP BY th.hour_ts"""

CONTENT_COLLISION_REPORT_SQL = "WITH " + BASE_ROWS_SQL + """,
ids AS (SELECT *, sha256(coalesce(project, 'nan') || '|' || symbol || '|' || views::VARCHAR || '|'
                         || size::VARCHAR) AS unique_id FROM tracked),
per AS (SELECT unique_id, min(hour_ts) AS first_hour, count(DISTINCT hour_ts) AS hours FROM ids GROUP BY 1)
SELECT i.unique_id, min(i.symbol) AS symbol, any_value(p.hours)::BIGINT AS hours, any_value(p.first_hour) AS first_hour,
       sum(CASE WHEN i.hour_ts > p.first_hour THEN i.views END)::BIGINT AS lost_views
FROM ids i JOIN per p USING (unique_id) WHERE p.hours >= 2 GROUP BY i.unique_id"""
