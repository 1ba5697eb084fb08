"""Explicit schemas for every table the jobs read or write (never inferred)."""

from pyspark.sql import types as T

DUMP_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

HOUR_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("test_date", T.StringType()),
    T.StructField("base_url", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
])

TRACKED_KEYWORDS = T.StructType([
    T.StructField("slot", T.StringType()),
    T.StructField("keyword", T.StringType()),
])

STAGED_LINES = T.StructType([
    T.StructField("stage_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The fact table: one row per loaded page row, keyed (by convention only) by unique_id.
FACT_ROWS = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("source_file_name", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("size", T.LongType()),
])

FACT_COLUMNS = [f.name for f in FACT_ROWS.fields]

# A parsed dump row: the four space-separated fields of one line.
DUMP_ROW = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("size", T.LongType()),
])

TABLES = {
    "dump_lines": DUMP_LINES,
    "hour_requests": HOUR_REQUESTS,
    "landed_files": LANDED_FILES,
    "tracked_keywords": TRACKED_KEYWORDS,
    "staged_lines": STAGED_LINES,
    "fact_rows": FACT_ROWS,
}
