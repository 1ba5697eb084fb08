"""Company interest over time, from the dump lines.

A company is a lower-cased tracked keyword; a page row counts toward every
company whose name its title contains (ignoring case by simple folding), so a
lawsuit page counts for both parties.  Rows come from each dump file's
first-landed copy, each line once.  Hourly series are made dense over the
span of file hours in the dumps, so "the hour before" is the clock hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.hours import utc_date
from tidewatch.operators.keywords import companies_of
from tidewatch.operators.series import (dense_grid, fill_series, longest_true_run, previous,
                                        sentiment)
from tidewatch.plans.base import BASE_ROWS_SQL, company_base_rows, company_hourly, file_hour_span
from tidewatch.sources import tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir)


def company_hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and counted lines per company and hour (hours with counted rows)."""
    lines, keywords = _inputs(spark, tables_dir)
    return company_hourly(lines, keywords).select("company", "hour_ts", "views", "lines")


def dense_company_hourly(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """(company, hour_ts, views) for every company and every hour of the span, 0-filled."""
    lo, hi = file_hour_span(lines)
    hourly = company_hourly(lines, keywords).select("company", "hour_ts", "views")
    return fill_series(hourly, companies_of(keywords), ["company"], lo, hi, ["views"])


def company_hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's hourly views labelled against the clock hour before."""
    lines, keywords = _inputs(spark, tables_dir)
    dense = dense_company_hourly(lines, keywords)
    return (dense.withColumn("prev_views", previous("views", ["company"], "hour_ts"))
            .withColumn("sentiment", sentiment("views", "prev_views"))
            .select("company", "hour_ts", "views", "prev_views", "sentiment"))


def company_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views per company over every date of the span, with the day-over-day change."""
    lines, keywords = _inputs(spark, tables_dir)
    lo, hi = file_hour_span(lines)
    daily = (company_base_rows(lines, keywords)
             .groupBy("company", utc_date("hour_ts").alias("day"))
             .agg(F.sum("views").alias("views")))
    lo_d = lo.date() if lo is not None else None
    hi_d = hi.date() if hi is not None else None
    dense = fill_series(daily, companies_of(keywords), ["company"], lo_d, hi_d, ["views"],
                        name="day", step="INTERVAL 1 DAY")
    return (dense.withColumn("change", F.col("views") - previous("views", ["company"], "day"))
            .select("company", "day", "views", "change"))


def company_rolling_24h_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour view sums per company at every hour of the span."""
    lines, keywords = _inputs(spark, tables_dir)
    lo, _ = file_hour_span(lines)
    dense = dense_company_hourly(lines, keywords)
    w = Window.partitionBy("company").orderBy(F.unix_seconds("hour_ts")).rangeBetween(-23 * 3600, 0)
    hours_since = ((F.unix_seconds("hour_ts") - F.unix_seconds(F.lit(lo).cast("timestamp"))) / 3600).cast("int")
    return (dense.withColumn("views_24h", F.sum("views").over(w))
            .withColumn("hours_covered", F.least(F.lit(24), hours_since + 1).cast("int"))
            .select("company", "hour_ts", "views_24h", "hours_covered"))


def company_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: the hour with the most views (earliest on ties), and the total."""
    lines, keywords = _inputs(spark, tables_dir)
    hourly = company_hourly(lines, keywords)
    best = Window.partitionBy("company").orderBy(F.desc("views"), F.asc("hour_ts"))
    totals = Window.partitionBy("company")
    return (hourly.withColumn("_r", F.row_number().over(best))
            .withColumn("total_views", F.sum("views").over(totals))
            .where("_r = 1")
            .select("company", F.col("hour_ts").alias("peak_hour"), F.col("views").alias("peak_views"),
                    "total_views"))


def company_rising_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: the longest run of consecutive hours whose views rose every hour."""
    lines, keywords = _inputs(spark, tables_dir)
    dense = dense_company_hourly(lines, keywords)
    flagged = dense.withColumn("_prev", previous("views", ["company"], "hour_ts")).withColumn(
        "_rising", F.coalesce(F.col("views") > F.col("_prev"), F.lit(False)))
    runs = longest_true_run(flagged, ["company"], "hour_ts", "_rising")
    return runs.select("company", F.col("run_start").alias("streak_start"),
                       F.col("run_len").cast("int").alias("streak_hours"))


def company_view_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours where a company's views exceed three times its mean over the 24 hours before."""
    lines, keywords = _inputs(spark, tables_dir)
    dense = dense_company_hourly(lines, keywords)
    w = Window.partitionBy("company").orderBy("hour_ts").rowsBetween(-24, -1)
    with_base = (dense.withColumn("_n", F.count(F.lit(1)).over(w))
                 .withColumn("baseline", F.when(F.col("_n") == 24, F.avg("views").over(w))))
    return (with_base.where((F.col("baseline") > 0) & (F.col("views") > 3 * F.col("baseline")))
            .select("company", "hour_ts", "views", F.col("baseline").cast("double")))


def company_project_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per company and site code, with each project's share of the company's views."""
    lines, keywords = _inputs(spark, tables_dir)
    per = (company_base_rows(lines, keywords)
           .groupBy("company", "project").agg(F.sum("views").alias("views")))
    total = F.sum("views").over(Window.partitionBy("company"))
    return per.select("company", "project", "views",
                      F.when(total != 0, F.col("views") / total).cast("double").alias("share"))


def hourly_views_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense (company, hour_ts, views) series for all companies: the input of forecasts."""
    lines, keywords = _inputs(spark, tables_dir)
    return dense_company_hourly(lines, keywords)


__all__ = [
    "company_hourly_views", "company_hourly_sentiment", "company_daily_views",
    "company_rolling_24h_views", "company_peak_hour", "company_rising_streak",
    "company_view_spikes", "company_project_views", "hourly_views_grid", "dense_grid",
]


# Reference SQL (DuckDB) stating what each report returns; tests compare the plans with it.
COMPANY_HOURLY_VIEWS_SQL = "WITH " + BASE_ROWS_SQL + """
SELECT company, hour_ts, sum(views)::BIGINT AS views, count(*)::BIGINT AS lines
FROM company_rows GROUP BY company, hour_ts"""

COMPANY_HOURLY_SENTIMENT_SQL = "WITH " + BASE_ROWS_SQL + """,
labelled AS (SELECT *, lag(views) OVER (PARTITION BY company ORDER BY hour_ts) AS prev_views FROM dense)
SELECT company, hour_ts, views, prev_views,
       CASE WHEN prev_views IS NULL THEN NULL WHEN views > prev_views THEN 'positive'
            WHEN views < prev_views THEN 'negative' ELSE 'neutral' END AS sentiment
FROM labelled"""

COMPANY_DAILY_VIEWS_SQL = "WITH " + BASE_ROWS_SQL + """,
days AS (SELECT unnest(generate_series(CAST(lo AS DATE), CAST(hi AS DATE), INTERVAL 1 DAY))::DATE AS day FROM file_span),
daily AS (
  SELECT c.company, d.day, coalesce(sum(r.views), 0)::BIGINT AS views
  FROM companies c CROSS JOIN days d
  LEFT JOIN company_rows r ON r.company = c.company AND CAST(r.hour_ts AS DATE) = d.day
  GROUP BY c.company, d.day)
SELECT company, day, views, views - lag(views) OVER (PARTITION BY company ORDER BY day) AS change FROM daily"""

COMPANY_ROLLING_24H_VIEWS_SQL = "WITH " + BASE_ROWS_SQL + """
SELECT company, d.hour_ts,
       sum(views) OVER (PARTITION BY company ORDER BY d.hour_ts
                        RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)::BIGINT AS views_24h,
       least(24, CAST(date_diff('hour', (SELECT lo FROM file_span), d.hour_ts) AS INT) + 1)::INT AS hours_covered
FROM dense d"""

COMPANY_PEAK_HOUR_SQL = "WITH " + BASE_ROWS_SQL + """,
hourly AS (SELECT company, hour_ts, sum(views) AS views FROM company_rows GROUP BY 1, 2)
SELECT company, arg_max(hour_ts, (views, -epoch(hour_ts))) AS peak_hour, max(views)::BIGINT AS peak_views,
       sum(views)::BIGINT AS total_views
FROM hourly GROUP BY company"""

COMPANY_RISING_STREAK_SQL = "WITH " + BASE_ROWS_SQL + """,
flagged AS (
  SELECT company, hour_ts,
         coalesce(views > lag(views) OVER (PARTITION BY company ORDER BY hour_ts), false) AS rising
  FROM dense),
grouped AS (
  SELECT *, sum(CASE WHEN rising THEN 0 ELSE 1 END) OVER (PARTITION BY company ORDER BY hour_ts) AS grp
  FROM flagged),
runs AS (SELECT company, grp, min(hour_ts) AS start, count(*) AS len FROM grouped WHERE rising GROUP BY 1, 2),
best AS (SELECT company, arg_max(start, (len, -epoch(start))) AS start, max(len) AS len FROM runs GROUP BY 1)
SELECT c.company, b.start AS streak_start, coalesce(b.len, 0)::INT AS streak_hours
FROM companies c LEFT JOIN best b USING (company)"""

COMPANY_VIEW_SPIKES_SQL = "WITH " + BASE_ROWS_SQL + """,
w AS (
  SELECT company, hour_ts, views,
         count(*) OVER (PARTITION BY company ORDER BY hour_ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS n,
         avg(views) OVER (PARTITION BY company ORDER BY hour_ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS b
  FROM dense)
SELECT company, hour_ts, views, CAST(b AS DOUBLE) AS baseline FROM w
WHERE n = 24 AND b > 0 AND views > 3 * b"""

COMPANY_PROJECT_VIEWS_SQL = "WITH " + BASE_ROWS_SQL + """,
per AS (SELECT company, project, sum(views)::BIGINT AS views FROM company_rows GROUP BY 1, 2)
SELECT company, project, views,
       CASE WHEN sum(views) OVER (PARTITION BY company) <> 0
            THEN views / sum(views) OVER (PARTITION BY company) END::DOUBLE AS share
FROM per"""


def company_share_of_voice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, each company's share of all company-attributed views in that hour.

    Puts the companies on one scale: a rise in one company's share means
    interest moved toward it, whatever the overall traffic did.
    """
    lines, keywords = _inputs(spark, tables_dir)
    dense = dense_company_hourly(lines, keywords)
    hour_total = F.sum("views").over(Window.partitionBy("hour_ts"))
    return dense.select("company", "hour_ts", "views",
                        F.when(hour_total != 0, F.col("views") / hour_total).cast("double").alias("share"))


COMPANY_SHARE_OF_VOICE_SQL = "WITH " + BASE_ROWS_SQL + """
SELECT company, hour_ts, views,
       CASE WHEN sum(views) OVER (PARTITION BY hour_ts) <> 0
            THEN views / sum(views) OVER (PARTITION BY hour_ts) END::DOUBLE AS share
FROM dense"""
