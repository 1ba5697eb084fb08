"""Lasting tables made from raw dumps: typed lines, and every page's views by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.hours import hour_of_file, utc_format
from tidewatch.plans.base import BASE_ROWS_SQL, PARSED_LINES_SQL
from tidewatch.session import new_run_dir
from tidewatch.sinks.parsed import ROWS, ParsedLines
from tidewatch.sources import tables
from tidewatch.sources.dumps import lines_once, valid_rows
from tidewatch.streaming.state import DayTable


def parsed_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all valid dump lines of every landed copy to one typed table, by day."""
    table = ParsedLines(spark, new_run_dir(spark, "parsed_lines"))
    table.add(tables.dump_lines(spark, tables_dir))
    return table.rows().select(*ROWS)


PAGES = T.StructType([
    T.StructField("project", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("views", T.LongType()), T.StructField("hourly_views", T.ArrayType(T.LongType())),
    # Bit h is set if the page has a line in hour h, which a count of 0 doesn't tell.
    T.StructField("seen", T.LongType())])
FILES = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("hour", T.IntegerType())])
HOURS = range(24)


class PageArchive:
    """Hourly views of every page, one row per page and day, tracked or not.

    Files can be archived in any order: a file adds its hour to its day, and a
    copy that had landed before the archived one takes its place.  Only the days of new files
    are rewritten.  The list of files is written last, so a run that
    stopped archives its files again, to the same result.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.pages = DayTable(spark, f"{path}/pages", PAGES)
        self.files = DayTable(spark, f"{path}/files", FILES)

    def add(self, lines: DataFrame) -> None:
        """Archive the first-landed copy of every file in ``lines`` that isn't archived yet."""
        hour = hour_of_file("file_name")
        known = self.files.read().select("file_name", F.col("landed_at").alias("archived"))
        firsts = (lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
                  .where(hour.isNotNull()).join(known, "file_name", "left")
                  .where("archived IS NULL OR landed_at < archived")
                  .select("file_name", "landed_at", utc_format(hour, "H").cast("int").alias("hour"),
                          utc_format(hour, "yyyyMMdd").alias("day")))
        # One row per hourly file.
        new = self.spark.createDataFrame(firsts.collect(), self.files.schema)
        days = sorted(row["day"] for row in new.select("day").distinct().collect())
        if not days:
            return
        place = ["day", "hour"]
        files = self.files.read(days).join(new, "file_name", "left_anti").unionByName(new)
        covered = files.groupBy("day").agg(F.collect_set("hour").alias("covered"))
        added = (valid_rows(lines_once(lines.join(new.select("file_name", "landed_at"), ["file_name", "landed_at"],
                                                  "left_semi")))
                 .join(new.select("file_name", *place), "file_name").select("project", "symbol", *place, "views"))
        stored = (self.pages.read(days).select("project", "symbol", "day", "seen",
                                               F.posexplode("hourly_views").alias("hour", "views"))
                  .where("(shiftright(seen, hour) & 1) = 1").drop("seen").join(new.select(*place), place, "left_anti"))
        hours = F.array(*[F.col(f"h{h}") for h in HOURS])
        pages = (added.unionByName(stored).groupBy("project", "symbol", "day").agg(
            F.sum("views").alias("views"), F.expr("bit_or(shiftleft(1L, hour))").alias("seen"),
            *[F.sum(F.when(F.col("hour") == h, F.col("views"))).alias(f"h{h}") for h in HOURS])
            .join(covered, "day").withColumn("hourly_views", F.transform(hours, lambda views, h: F.when(
                F.array_contains("covered", h), F.coalesce(views, F.lit(0))))))
        self.pages.replace(pages)
        self.files.replace(files)

    def read(self) -> DataFrame:
        """Columns: project, symbol, view_date, views and hourly_views, whose 24 entries are null for hours without a file."""
        return self.pages.read().select("project", "symbol", F.to_date("day", "yyyyMMdd").alias("view_date"), "views",
                                        "hourly_views")


def page_daily_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page's hourly views, so that keywords added later have a history."""
    archive = PageArchive(spark, new_run_dir(spark, "page_archive"))
    archive.add(tables.dump_lines(spark, tables_dir))
    return archive.read()


PARSED_LINE_TABLE_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT DISTINCT file_name, landed_at, line_no, hour_ts, project, symbol, views, size FROM valid"""

PAGE_DAILY_ARCHIVE_SQL = "WITH " + BASE_ROWS_SQL + """,
covered AS (SELECT DISTINCT CAST(strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS TIMESTAMP) AS hour_ts
            FROM dump_lines),
page_hours AS (SELECT project, symbol, hour_ts, sum(views) AS views FROM base GROUP BY ALL),
page_days AS (SELECT project, symbol, hour_ts::DATE AS view_date, sum(views) AS views FROM base GROUP BY ALL),
grid AS (SELECT d.*, h.h, view_date + to_hours(h.h) AS hour_ts FROM page_days d, range(24) h(h))
SELECT g.project, g.symbol, g.view_date, any_value(g.views)::BIGINT AS views,
       list(CASE WHEN c.hour_ts IS NOT NULL THEN coalesce(p.views, 0)::BIGINT END ORDER BY g.h) AS hourly_views
FROM grid g LEFT JOIN covered c ON c.hour_ts = g.hour_ts
LEFT JOIN page_hours p ON p.hour_ts = g.hour_ts AND p.project IS NOT DISTINCT FROM g.project
  AND p.symbol IS NOT DISTINCT FROM g.symbol
GROUP BY g.project, g.symbol, g.view_date"""
