"""A typed table of dump lines, so that reports don't parse raw text again.

Every addition is one folder that holds its valid lines by day, its malformed
lines and the list of its landed copies.  The folder is written beside the table
and then renamed into it, so an addition is there as a whole or not at all, and a copy that is
listed is never added again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.hours import hour_of_file, utc_date
from tidewatch.schemas import DUMP_LINES
from tidewatch.session import delete_path, glob_paths, list_names, make_dir
from tidewatch.sinks.tables import move, write_table
from tidewatch.sources.dumps import BLANK, VALID, lines_once, parse_lines

LINES, QUARANTINE, COPIES = "lines", "quarantine", "copies"
ROWS = ["file_name", "landed_at", "line_no", "hour_ts", "project", "symbol", "views", "size"]
SCHEMA = T.StructType([
    *DUMP_LINES.fields, T.StructField("hour_ts", T.TimestampType()), T.StructField("project", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("views", T.LongType()), T.StructField("size", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("addition", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("day", T.DateType())])


class ParsedLines:
    """The table in the folder ``path``; it is created by its first addition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, lines: DataFrame) -> None:
        """Add every landed copy in ``lines`` that the table does not have yet, each line once."""
        copy = ["file_name", "landed_at"]
        written = f"{self.path}.__new-{uuid.uuid4().hex[:12]}"
        write_table(lines.select(*copy).distinct().join(self._read(COPIES), copy, "left_anti")
                    .select(*copy, F.lit(COPIES).alias("kind"), F.lit(None).cast("date").alias("day")).coalesce(1),
                    written, partition_by=["kind", "day"])
        new = self.spark.read.schema(SCHEMA).parquet(written).select(*copy)
        if new.isEmpty():
            delete_path(self.spark, written)
            return
        parsed = parse_lines(lines_once(lines.join(new, copy, "left_semi"))).where(F.col("status") != BLANK)
        valid, hour = F.col("status") == VALID, hour_of_file("file_name")
        rows = parsed.select(
            *copy, "line_no", F.when(~valid, F.col("line")).alias("line"), hour.alias("hour_ts"),
            "project", "symbol", "views", "size", F.when(~valid, F.col("status")).alias("reason"),
            F.when(valid, LINES).otherwise(QUARANTINE).alias("kind"), utc_date(hour).alias("day"))
        write_table(rows, written, "append", ["kind", "day"])
        make_dir(self.spark, self.path)
        move(self.spark, written, f"{self.path}/addition={len(list_names(self.spark, self.path)):08d}")

    def _read(self, kind: str) -> DataFrame:
        there = glob_paths(self.spark, f"{self.path}/addition=*/kind={kind}")
        if not there:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).option("basePath", self.path).parquet(*there)

    def rows(self) -> DataFrame:
        """Every valid line of every landed copy.  A filter on ``hour_ts`` is best joined by one on ``day``."""
        return self._read(LINES).select(*ROWS, "day")

    def first_copies(self) -> DataFrame:
        """The valid lines of each file's first-landed copy, which the reports count."""
        first = self._read(COPIES).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        return self.rows().join(first, ["file_name", "landed_at"], "left_semi")

    def quarantine(self) -> DataFrame:
        """The malformed lines, with where they came from and why they can't be read."""
        return self._read(QUARANTINE).select("file_name", "landed_at", "line_no", "line", "reason")
