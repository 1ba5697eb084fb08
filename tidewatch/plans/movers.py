"""What lies behind a change: the titles that moved a company's views, and pages that moved to a new title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.casefold import fold_case
from tidewatch.functions.hours import hour_of_file
from tidewatch.operators.keywords import KeywordMatcher
from tidewatch.plans.base import BASE_ROWS_SQL, base_rows, company_base_rows, file_hour_span
from tidewatch.session import new_run_dir
from tidewatch.sinks.tables import write_once
from tidewatch.sources import tables

def title_changes(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """(company, hour_ts, symbol, change): every title's views against the hour before, over the span of file hours.

    Each hour's views count once for that hour and once, negated, for the hour
    after it, so the sums are the changes and no dense series of titles is built.
    """
    lo, hi = file_hour_span(lines)
    hourly = (company_base_rows(lines, keywords).groupBy("company", "hour_ts", "symbol")
              .agg(F.sum("views").alias("views")))
    both = F.array(F.struct("hour_ts", F.col("views").alias("change")),
                   F.struct((F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("hour_ts"), (-F.col("views")).alias("change")))
    return (hourly.select("company", "symbol", F.inline(both))
            .where((F.col("hour_ts") > F.lit(lo)) & (F.col("hour_ts") <= F.lit(hi)))
            .groupBy("company", "hour_ts", "symbol").agg(F.sum("change").alias("change"))
            .where("change <> 0"))


def sentiment_drivers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` titles that moved each company's views most in each hour, beside the company's whole change."""
    changes = title_changes(tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir))
    largest = Window.partitionBy("company", "hour_ts").orderBy(F.abs("change").desc(), "symbol")
    top = changes.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= n)
    whole = changes.groupBy("company", "hour_ts").agg(F.sum("change").alias("company_change"))
    return top.join(whole, ["company", "hour_ts"]).select("company", "hour_ts", "rank", "symbol", "change",
                                                          "company_change")


def page_lives(lines: DataFrame) -> DataFrame:
    """Per page (site code and exact title): its first and last hour and the views in them."""
    hourly = (base_rows(lines).where("symbol IS NOT NULL").groupBy("project", "symbol", "hour_ts")
              .agg(F.sum("views").alias("views")))
    return hourly.groupBy("project", "symbol").agg(
        F.min("hour_ts").alias("first_hour"), F.min_by("views", "hour_ts").alias("first_views"),
        F.max("hour_ts").alias("last_hour"), F.max_by("views", "hour_ts").alias("last_views"))


def following_hours(lines: DataFrame) -> DataFrame:
    """(hour_ts, next_hour) of the hours that have a dump file: one row per hour, however many lines there are."""
    hours = lines.select("file_name").distinct().select(hour_of_file("file_name").alias("hour_ts")).distinct()
    return (hours.where("hour_ts IS NOT NULL")
            .withColumn("next_hour", F.lead("hour_ts").over(Window.partitionBy().orderBy("hour_ts"))))


def renamed_pages(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs of a tracked page that ends and a page of its project that begins in the next dumped hour.

    One title must begin with the other, ignoring case.  The longer title then
    begins with, or is, the tracked one, so only tracked titles are cut into
    their beginnings, and both directions are equi-joins.  The lives of all
    pages are written once and read for each side of both joins.
    """
    matcher = KeywordMatcher(keywords.select("keyword"))
    lives = write_once(lines.sparkSession, new_run_dir(lines.sparkSession, "page-lives"), lambda: page_lives(lines))
    pages = lives.withColumn("title", fold_case("symbol")).withColumn("site", F.struct("project"))
    ended = (matcher.matching(pages).join(following_hours(lines), F.col("last_hour") == F.col("hour_ts"))
             .select("site", "title", F.col("next_hour").alias("hour_ts"), F.col("symbol").alias("old_symbol"),
                     F.col("last_views").alias("old_views")).where("hour_ts IS NOT NULL"))
    begun = pages.select("site", "title", F.col("first_hour").alias("hour_ts"), F.col("symbol").alias("new_symbol"),
                         F.col("first_views").alias("new_views"))

    def beginnings(rows: DataFrame, shortest_left_out: int) -> DataFrame:
        length = F.length("title") - shortest_left_out
        cut = rows.where(length >= 1).withColumn("_n", F.explode(F.sequence(F.lit(1), length)))
        return cut.withColumn("title", F.expr("substring(title, 1, _n)")).drop("_n")

    on = ["site", "hour_ts", "title"]
    longer = ended.join(beginnings(matcher.matching(begun, "new_symbol"), 0), on)
    shorter = beginnings(ended, 1).join(begun, on)
    return longer.unionByName(shorter).select(F.col("site.project").alias("project"), "old_symbol", "new_symbol",
                                              "hour_ts", "old_views", "new_views")


def title_rename_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked titles that vanish just when a title differing only in case or a suffix appears."""
    return renamed_pages(tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir))


# Reference SQL (DuckDB) stating what each report returns; tests compare the plans with it.
SENTIMENT_DRIVERS_SQL = "WITH " + BASE_ROWS_SQL + """,
per AS (SELECT company, symbol, hour_ts, sum(views) AS v FROM company_rows GROUP BY ALL),
grid AS (SELECT DISTINCT p.company, p.symbol, h.hour_ts FROM per p CROSS JOIN hours h, file_span WHERE h.hour_ts > lo),
changes AS (
  SELECT g.company, g.hour_ts, g.symbol, coalesce(a.v, 0) - coalesce(b.v, 0) AS change
  FROM grid g
  LEFT JOIN per a ON a.company = g.company AND a.symbol = g.symbol AND a.hour_ts = g.hour_ts
  LEFT JOIN per b ON b.company = g.company AND b.symbol = g.symbol AND b.hour_ts = g.hour_ts - INTERVAL 1 HOUR),
ranked AS (
  SELECT *, sum(change) OVER (PARTITION BY company, hour_ts) AS company_change,
         row_number() OVER (PARTITION BY company, hour_ts ORDER BY abs(change) DESC, symbol) AS rank
  FROM changes WHERE change <> 0)
SELECT company, hour_ts, rank::INT AS rank, symbol, change::BIGINT AS change, company_change::BIGINT AS company_change
FROM ranked WHERE rank <= 5"""

TITLE_RENAME_CANDIDATES_SQL = "WITH " + BASE_ROWS_SQL + """,
hourly AS (SELECT project, symbol, hour_ts, sum(views)::BIGINT AS views FROM base WHERE symbol IS NOT NULL GROUP BY ALL),
pages AS (
  SELECT project, symbol, min(hour_ts) AS first_hour, arg_min(views, hour_ts) AS first_views,
         max(hour_ts) AS last_hour, arg_max(views, hour_ts) AS last_views
  FROM hourly GROUP BY ALL),
file_hours AS (
  SELECT DISTINCT CAST(strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour_ts FROM dump_lines),
steps AS (SELECT hour_ts, lead(hour_ts) OVER (ORDER BY hour_ts) AS next_hour FROM file_hours),
ended AS (
  SELECT p.*, s.next_hour FROM pages p JOIN steps s ON s.hour_ts = p.last_hour
  WHERE EXISTS (SELECT 1 FROM tracked_keywords k WHERE regexp_matches(p.symbol, '(?i)\\Q' || k.keyword || '\\E')))
SELECT o.project, o.symbol AS old_symbol, n.symbol AS new_symbol, n.first_hour AS hour_ts,
       o.last_views AS old_views, n.first_views AS new_views
FROM ended o JOIN pages n ON n.first_hour = o.next_hour AND n.project IS NOT DISTINCT FROM o.project
WHERE starts_with(lower(n.symbol), lower(o.symbol)) OR starts_with(lower(o.symbol), lower(n.symbol))"""
