"""Small made-up tables for unit tests (rows invented for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from tidewatch import schemas

UTC = dt.timezone.utc


def hour_file(day: int, hour: int) -> str:
    return f"pageviews-202512{day:02d}-{hour:02d}0000.gz"


def write_tables(spark: SparkSession, folder: str, dump_lines=None, keywords=None, fact_rows=None,
                 staged_lines=None, hour_requests=None, landed_files=None) -> str:
    """Write the given rows as a table folder; missing tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    data = {"dump_lines": dump_lines or [], "tracked_keywords": keywords or [], "fact_rows": fact_rows or [],
            "staged_lines": staged_lines or [], "hour_requests": hour_requests or [],
            "landed_files": landed_files or []}
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def lines_of(file_name: str, landed: dt.datetime, texts: list[str], start: int = 1) -> list[tuple]:
    return [(file_name, landed, start + i, t) for i, t in enumerate(texts)]


FIVE = [("1", "Amazon"), ("2", "Apple"), ("3", "Facebook"), ("4", "Google"), ("5", "Microsoft")]

# The two hourly dumps of the specification's example (made up): 11 and 6 lines.
HOUR_16 = ["en Amazon 10 0", "en Amazon_River 7 0", "en Apple 30 0", "en.m Apple 12 0", "en Pineapple 5 0",
           "de Google 40 0", "en google 1 0", "en Facebook 20 0", "en Microsoft 15 0",
           "en Apple_v._Microsoft 2 0", "en Main_Page 900 0"]
HOUR_17 = ["en Amazon 10 0", "en Apple 35 0", "de Google 25 0", "en Facebook 20 0", "en Microsoft 18 0",
           "en Main_Page 950 0"]


def example_lines() -> list[tuple]:
    landed = dt.datetime(2025, 12, 10, 18, 5, tzinfo=UTC)
    return (lines_of(hour_file(10, 16), landed, HOUR_16)
            + lines_of(hour_file(10, 17), landed + dt.timedelta(hours=1), HOUR_17))
