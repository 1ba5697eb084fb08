"""Pages that nobody tracks yet but that move with a company's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.keywords import company_matcher
from tidewatch.operators.series import previous
from tidewatch.plans.base import BASE_ROWS_SQL, base_rows
from tidewatch.plans.companies import dense_company_hourly
from tidewatch.session import new_run_dir
from tidewatch.sinks.tables import write_table
from tidewatch.sources import tables


def spread(count: Column, total: Column, squares: Column) -> Column:
    """``count`` squared times the variance."""
    return count * squares - total * total


def correlated_titles(lines: DataFrame, keywords: DataFrame, min_hours: int = 24, top: int = 10) -> DataFrame:
    """For each company, the untracked titles whose hourly changes correlate best with the company's.

    A title is known by the hours it has views in, and is never laid out over
    the whole span.  The sum of products of two series of changes is a sum over
    one series' own values, each times the other's change of change, so a
    title's rows meet one short row for every hour.
    """
    # One row per company and hour, used three times.
    path = new_run_dir(lines.sparkSession, "company_hours")
    write_table(dense_company_hourly(lines, keywords), path)
    dense = lines.sparkSession.read.parquet(path)
    change = F.col("views") - previous("views", ["company"], "hour_ts")
    changes = dense.withColumn("change", change.cast("double"))
    later = F.lead("change").over(Window.partitionBy("company").orderBy("hour_ts"))
    turn = F.coalesce("change", F.lit(0.0)) - F.coalesce(later, F.lit(0.0))
    hours = changes.withColumn("turn", turn).groupBy("hour_ts").agg(
        F.sort_array(F.collect_list(F.struct("company", "turn"))).alias("turns"))
    stats = changes.groupBy("company").agg(
        F.count("change").alias("n"), F.sum("change").alias("total_y"), F.sum(F.col("change") ** 2).alias("squares_y"),
        F.min("hour_ts").alias("first"), F.max("hour_ts").alias("last"))
    companies = [row["company"] for row in stats.select("company").orderBy("company").collect()]

    untracked = base_rows(lines).where(
        F.col("symbol").isNotNull() & ~company_matcher(keywords).contains_any("symbol"))
    series = Window.partitionBy("symbol").orderBy("hour_ts")
    follows = F.unix_seconds("hour_ts") - F.unix_seconds(F.lag("hour_ts").over(series)) == 3600
    views = F.col("views").cast("double")
    titles = (untracked.groupBy("symbol", "hour_ts").agg(F.sum("views").alias("views"))
              .withColumn("before", F.when(follows, F.lag("views").over(series)).cast("double"))
              .join(hours, "hour_ts").groupBy("symbol").agg(
                  F.count(F.lit(1)).alias("hours"), F.sum("views").alias("views"), F.sum(views * views).alias("squares"),
                  F.coalesce(F.sum(views * F.col("before")), F.lit(0.0)).alias("neighbours"),
                  F.min(F.struct("hour_ts", "views")).alias("low"), F.max(F.struct("hour_ts", "views")).alias("high"),
                  F.array(*[F.struct(F.lit(name).alias("company"), F.sum(views * F.col("turns")[at]["turn"]).alias("products"))
                            for at, name in enumerate(companies)]).alias("pairs"))
              .where(F.col("hours") >= min_hours))
    start, end = (F.when(F.col(side)["hour_ts"] == F.col(edge), F.col(side)["views"]).otherwise(0).cast("double")
                  for side, edge in (("low", "first"), ("high", "last")))
    pairs = (titles.select("*", F.inline("pairs")).join(F.broadcast(stats), "company")
             .withColumn("total_x", end - start)
             .withColumn("squares_x", 2 * F.col("squares") - start * start - end * end - 2 * F.col("neighbours")))
    x, y = (spread(F.col("n"), F.col(f"total_{v}"), F.col(f"squares_{v}")) for v in "xy")
    together = F.col("n") * F.col("products") - F.col("total_x") * F.col("total_y")
    best = Window.partitionBy("company").orderBy(F.desc(F.round("correlation", 9)), "symbol")
    return (pairs.where((x > 0) & (y > 0)).withColumn("correlation", together / F.sqrt(x) / F.sqrt(y))
            .where("correlation > 0").withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
            .select("company", "symbol", "views", "correlation"))


def keyword_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten untracked page titles for each company, as pages to add to the tracked keywords."""
    return correlated_titles(tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir))


KEYWORD_CANDIDATES_SQL = "WITH " + BASE_ROWS_SQL + """,
untracked AS (SELECT symbol, hour_ts, sum(views) AS views FROM base b WHERE symbol IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM companies c WHERE regexp_matches(b.symbol, '(?i)\\Q' || c.company || '\\E')) GROUP BY ALL),
candidates AS (SELECT symbol, sum(views)::BIGINT AS views FROM untracked GROUP BY symbol HAVING count(*) >= 24),
series AS (SELECT c.symbol, h.hour_ts, coalesce(u.views, 0) AS views FROM candidates c CROSS JOIN hours h
           LEFT JOIN untracked u ON u.symbol = c.symbol AND u.hour_ts = h.hour_ts),
title_changes AS (SELECT symbol, hour_ts, views - lag(views) OVER (PARTITION BY symbol ORDER BY hour_ts) AS d FROM series),
company_changes AS (
  SELECT company, hour_ts, views - lag(views) OVER (PARTITION BY company ORDER BY hour_ts) AS d FROM dense),
pairs AS (
  SELECT company, symbol, CASE WHEN min(t.d) < max(t.d) AND min(c.d) < max(c.d) THEN corr(t.d, c.d) END AS correlation
  FROM title_changes t JOIN company_changes c USING (hour_ts) GROUP BY company, symbol)
SELECT company, symbol, views, correlation FROM pairs JOIN candidates USING (symbol) WHERE correlation > 0
QUALIFY row_number() OVER (PARTITION BY company ORDER BY round(correlation, 9) DESC, symbol) <= 10"""
