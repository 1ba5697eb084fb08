"""The stage: staged CSV files, their audits, write-once publishing and loads.

The stage holds every staged CSV file ever uploaded.  ``staged_lines`` lists
the lines of files already there; new batches are published into a stage
folder as CSV with a header, one folder per stage name, and a publish manifest
records the names of every finished publish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.hours import hour_of_file, hour_of_stage_name, stage_file_name, utc_format, utc_hour
from tidewatch.functions.rowid import content_id
from tidewatch.operators.loading import tracked_rows
from tidewatch.plans.base import base_rows
from tidewatch.plans.ingest import working_fact_table
from tidewatch.plans.requests import REQUEST_HOURS_SQL, invalid_requests, landed_hours, valid_request_hours
from tidewatch.operators.keywords import KeywordMatcher
from tidewatch.schemas import FACT_COLUMNS
from tidewatch.session import new_run_dir, path_exists
from tidewatch.sinks.csv import publish_partitions, read_partitioned_csv, write_partitioned_csv
from tidewatch.sinks.tables import FactTable, one_row_per_key, sort_key, write_once, write_table
from tidewatch.sources import tables
from tidewatch.sources.dumps import keep_first_copy
from tidewatch.sources.staged import (csv_fields, loadable_staged_rows, parse_staged, stage_name,
                                      staged_quarantine)
from tidewatch.functions.numbers import zero_fraction_bigint


def staged_id_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose stored id differs from the id recomputed from their values."""
    parsed = parse_staged(tables.staged_lines(spark, tables_dir))
    checked = (parsed.where(F.col("reason").isNull() | (F.col("reason") == "missing_id"))
               .withColumn("expected_id", content_id()))
    return (checked.where(~F.col("unique_id").eqNullSafe(F.col("expected_id")))
            .select("stage_file", "line_no", "unique_id", "expected_id"))


def stage_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: data lines, distinct ids, and ids that never reached the fact table."""
    lines = (tables.staged_lines(spark, tables_dir).dropDuplicates(["stage_file", "line_no"])
             .where(F.col("line_no") > 1)
             .withColumn("unique_id", F.get(csv_fields("line"), 0)))
    ids = lines.select("stage_file", "unique_id").where(F.col("unique_id").isNotNull()).distinct()
    fact_ids = tables.fact_rows(spark, tables_dir).select("unique_id").join(
        ids.select("unique_id"), "unique_id", "left_semi").distinct()
    missing = (ids.join(fact_ids, "unique_id", "left_anti")
               .groupBy("stage_file").agg(F.count(F.lit(1)).alias("missing")))
    per_file = (lines.groupBy("stage_file")
                .agg(F.count(F.lit(1)).alias("data_lines"), F.count_distinct("unique_id").alias("ids")))
    return (per_file.join(missing, "stage_file", "left")
            .select("stage_file", "data_lines", "ids",
                    F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing")))


def staged_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged lines that cannot be loaded to a quarantine table and return it."""
    out = new_run_dir(spark, "staged_quarantine")
    write_table(staged_quarantine(tables.staged_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def stage_order():
    return sort_key("source_file_name") + sort_key("stage_file") + sort_key("line_no")


def load_staged(table: FactTable, staged: DataFrame, quarantine_path: str | None = None) -> None:
    """Load staged rows: ids as written, one row per id, only ids not yet stored."""
    table.create_if_absent()
    if quarantine_path:
        write_table(staged_quarantine(staged), quarantine_path, "overwrite")
    rows = loadable_staged_rows(staged)
    table.insert_new(one_row_per_key(rows, "unique_id", stage_order(), FACT_COLUMNS))


def staged_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged CSV files into the fact table (insert-only); returns the table afterwards."""
    table, run_dir = working_fact_table(spark, tables_dir, "staged_file_load")
    load_staged(table, tables.staged_lines(spark, tables_dir), f"{run_dir}/quarantine")
    return table.read()


def load_requested_hours(table: FactTable, requests: DataFrame, staged_lines: DataFrame, run_dir: str) -> DataFrame:
    """Load the staged files of the requested hours; one row per hour tells what became of it.

    Columns: hour_ts, status (``loaded``, or ``missing`` for an hour without a
    staged file), accepted and rejected lines, and inserted ids, each counted
    under the earliest hour that holds it.  Invalid requests and rejected lines
    are recorded in ``run_dir``.  The rows to insert are written there first: a
    run that stopped and starts again in the same folder inserts the same rows and reports the same counts.
    """
    spark = table.spark
    table.create_if_absent()
    write_once(spark, f"{run_dir}/invalid_requests", lambda: invalid_requests(requests))
    hours = valid_request_hours(requests).select("hour_ts").distinct()
    named = staged_lines.withColumn("hour_ts", hour_of_stage_name(stage_name("stage_file")))
    files = named.select("stage_file", "hour_ts").distinct().join(hours, "hour_ts", "left_semi")
    lines = write_once(spark, f"{run_dir}/staged", lambda: parse_staged(
        staged_lines.join(files, "stage_file", "left_semi")).withColumn(
        "hour_ts", hour_of_stage_name(stage_name("stage_file"))))
    write_once(spark, f"{run_dir}/quarantine", lambda: lines.where("reason IS NOT NULL").select(
        "stage_file", "line_no", "line", "reason"))
    first = sort_key("hour_ts") + sort_key("stage_file") + sort_key("line_no")
    new = write_once(spark, f"{run_dir}/new_rows", lambda: table.new_rows(
        one_row_per_key(lines.where("reason IS NULL"), "unique_id", first, ["hour_ts", *FACT_COLUMNS])))
    table.insert_new(new, stage=False)
    read = lines.groupBy("hour_ts").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                                        F.count("reason").alias("rejected"))
    inserted = new.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("inserted"))
    there = F.col("there").isNotNull()
    return (hours.join(files.select("hour_ts", F.lit(True).alias("there")).distinct(), "hour_ts", "left")
            .join(read, "hour_ts", "left").join(inserted, "hour_ts", "left")
            .select("hour_ts", F.when(there, "loaded").otherwise("missing").alias("status"),
                    *[F.when(there, F.coalesce(name, F.lit(0))).cast("bigint").alias(name)
                      for name in ("accepted", "rejected", "inserted")]))


def requested_stage_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged files of the requested hours and report hours without a staged file as missing."""
    table, run_dir = working_fact_table(spark, tables_dir, "requested_stage_load")
    return load_requested_hours(table, tables.hour_requests(spark, tables_dir),
                                tables.staged_lines(spark, tables_dir), run_dir)


def orphan_files(staged_lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Staged files whose hour has no dump (``no_dump``) and dumped hours without a staged file (``no_stage``)."""
    files = (staged_lines.select("stage_file").distinct()
             .withColumn("hour_ts", hour_of_stage_name(stage_name("stage_file"))))
    dumps = landed_hours(landed)
    no_dump = files.join(dumps, "hour_ts", "left_anti").withColumn("issue", F.lit("no_dump"))
    no_stage = (dumps.join(files, "hour_ts", "left_anti").withColumn("issue", F.lit("no_stage"))
                .withColumn("stage_file", F.lit(None).cast("string")))
    return no_dump.unionByName(no_stage).select("issue", "hour_ts", "stage_file")


def stage_orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the stage with raw storage."""
    return orphan_files(tables.staged_lines(spark, tables_dir), tables.landed_files(spark, tables_dir))


REQUESTED_STAGE_LOAD_SQL = "WITH " + REQUEST_HOURS_SQL + r""",
lines AS (
  SELECT DISTINCT stage_file, line_no, line, try_strptime(
    regexp_extract(stage_file, '(?:^|/)staging_symbols_([0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2})\.csv$', 1),
    '%Y_%m_%d_%H') AS hour_ts FROM staged_lines),
wanted AS (SELECT * FROM lines WHERE hour_ts IN (SELECT hour_ts FROM valid_hours)),
fields AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: CASE WHEN f = '' THEN NULL WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM wanted WHERE line_no > 1),
checked AS (
  SELECT *, len(f) = 6 AND f[1] IS NOT NULL AND list_bool_and(list_transform(f[5:6], lambda n: n IS NULL OR (
    regexp_full_match(n, '-?[0-9]+(\.0+)?') AND try_cast(split_part(n, '.', 1) AS BIGINT) IS NOT NULL))) AS good
  FROM fields),
first_hours AS (SELECT f[1] AS unique_id, min(hour_ts) AS hour_ts FROM checked WHERE good GROUP BY 1),
inserted AS (SELECT hour_ts, count(*) AS n FROM first_hours
             WHERE unique_id NOT IN (SELECT unique_id FROM fact_rows) GROUP BY 1),
counts AS (SELECT hour_ts, count(*) FILTER (WHERE good) AS accepted, count(*) FILTER (WHERE NOT good) AS rejected
           FROM checked GROUP BY 1)
SELECT h.hour_ts, CASE WHEN w.hour_ts IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       CASE WHEN w.hour_ts IS NOT NULL THEN coalesce(accepted, 0) END AS accepted,
       CASE WHEN w.hour_ts IS NOT NULL THEN coalesce(rejected, 0) END AS rejected,
       CASE WHEN w.hour_ts IS NOT NULL THEN coalesce(n, 0) END AS inserted
FROM (SELECT DISTINCT hour_ts FROM valid_hours) h LEFT JOIN (SELECT DISTINCT hour_ts FROM wanted) w USING (hour_ts)
LEFT JOIN counts USING (hour_ts) LEFT JOIN inserted USING (hour_ts)"""

STAGE_ORPHAN_FILES_SQL = """
WITH files AS (
  SELECT stage_file, try_strptime(CASE WHEN regexp_full_match(
           name, 'staging_symbols_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}\\.csv') THEN substr(name, 17, 13) END,
         '%Y_%m_%d_%H') AS hour_ts
  FROM (SELECT DISTINCT stage_file, regexp_extract(stage_file, '[^/]*$') AS name FROM staged_lines)),
dumps AS (
  SELECT DISTINCT try_strptime(substr(file_name, 11, 11), '%Y%m%d-%H') AS hour_ts FROM landed_files
  WHERE length > 0 AND regexp_full_match(file_name, 'pageviews-[0-9]{8}-[0-9]{2}0000\\.(gz|csv)'))
SELECT 'no_dump' AS issue, hour_ts, stage_file FROM files f
WHERE NOT EXISTS (SELECT 1 FROM dumps d WHERE d.hour_ts = f.hour_ts)
UNION ALL
SELECT 'no_stage', hour_ts, NULL FROM dumps d
WHERE hour_ts IS NOT NULL AND NOT EXISTS (SELECT 1 FROM files f WHERE d.hour_ts = f.hour_ts)"""


# -- publishing -----------------------------------------------------------------------------

STAGED_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FACT_COLUMNS] + [T.StructField("stage_name", T.StringType())])
MANIFEST = "_manifest"


def hourly_batches(lines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each dump file's staged batch: tracked rows of its first-landed copy, with lineage and id."""
    rows = keep_first_copy(tracked_rows(lines, keywords), lines.select("file_name", "landed_at"))
    return rows.withColumn("stage_name", stage_file_name("hour_ts"))


def batch_names(lines: DataFrame) -> DataFrame:
    """Every dump file's stage name (including files whose batch is empty)."""
    return (lines.select("file_name").distinct()
            .select(stage_file_name(hour_of_file("file_name")).alias("stage_name"))
            .where(F.col("stage_name").isNotNull()).distinct())


def listed_stage_names(staged_lines: DataFrame) -> DataFrame:
    """(stage_name, data_lines) of the listed files; the header is no data line."""
    line = F.when(F.col("line_no") > 1, F.struct("stage_file", "line_no"))
    return (staged_lines.groupBy(stage_name("stage_file").alias("stage_name"))
            .agg(F.count_distinct(line).alias("data_lines")))


def read_manifest(spark: SparkSession, stage_dir: str) -> DataFrame:
    """(stage_name, data_lines, publish) of every batch that a finished publish put into the stage."""
    manifest = f"{stage_dir}/{MANIFEST}"
    schema = "stage_name string, data_lines bigint, publish string"
    if not path_exists(spark, manifest):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(manifest)


def publish_once(spark: SparkSession, lines: DataFrame, keywords: DataFrame, staged_lines: DataFrame,
                 stage_dir: str) -> DataFrame:
    """Publish each hour's batch unless a staged file of that name exists; never replace one.

    Returns (stage_name, data_lines, published_now) for every name present
    afterwards.  Batches appear whole or not at all.  A publish counts once it
    is in the manifest: after a stop, the next one keeps the batches that are in
    the stage already, adds the others and reports them all as its own.
    """
    listed = listed_stage_names(staged_lines)
    there = listed.select("stage_name").unionByName(read_manifest(spark, stage_dir).select("stage_name"))
    to_publish = batch_names(lines).join(there, "stage_name", "left_anti")
    rows = hourly_batches(lines, keywords).join(to_publish, "stage_name", "left_semi")
    files = f"{stage_dir}/files"
    publish_partitions(spark, rows.select(*FACT_COLUMNS, "stage_name"), files, "stage_name", to_publish)
    # Only the new batches are read back to be counted: names are folders, so the others are pruned.
    names = [row["stage_name"] for row in to_publish.collect()]
    counts = (read_partitioned_csv(spark, files, STAGED_CSV_SCHEMA).where(F.col("stage_name").isin(names))
              .groupBy("stage_name").agg(F.count(F.lit(1)).alias("n")))
    publish = uuid.uuid4().hex[:12]
    record = to_publish.join(counts, "stage_name", "left").select(
        "stage_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("data_lines"))
    write_once(spark, f"{stage_dir}/{MANIFEST}/publish={publish}", lambda: record.coalesce(1))
    published = read_manifest(spark, stage_dir).join(listed, "stage_name", "left_anti").select(
        "stage_name", "data_lines", (F.col("publish") == publish).alias("published_now"))
    return listed.withColumn("published_now", F.lit(False)).unionByName(published)


def read_published(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Published staged batches read back as staged lines would be typed."""
    files = f"{stage_dir}/files"
    if not path_exists(spark, files):
        return spark.createDataFrame([], "stage_file string, line_no bigint, " +
                                     ", ".join(f"{c} string" for c in FACT_COLUMNS)).select(
            "stage_file", "line_no", *FACT_COLUMNS)
    return read_partitioned_csv(spark, files, STAGED_CSV_SCHEMA).select(
        F.concat(F.lit(files + "/"), F.col("stage_name")).alias("stage_file"),
        F.lit(None).cast("bigint").alias("line_no"), *FACT_COLUMNS)


def stage_publish_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each dump hour's batch to the stage once; report every stage name afterwards."""
    stage_dir = new_run_dir(spark, "stage")
    result = publish_once(spark, tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir),
                          tables.staged_lines(spark, tables_dir), stage_dir)
    out = f"{stage_dir}/_report"
    write_table(result, out)
    return spark.read.parquet(out)


def stage_and_merge_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The task chain for every dump hour: filter, add lineage and ids, publish once, merge the stage."""
    lines = tables.dump_lines(spark, tables_dir)
    keywords = tables.tracked_keywords(spark, tables_dir)
    staged_lines = tables.staged_lines(spark, tables_dir)
    table, run_dir = working_fact_table(spark, tables_dir, "stage_and_merge_run")
    stage_dir = f"{run_dir}/stage"
    publish_once(spark, lines, keywords, staged_lines, stage_dir)
    write_table(staged_quarantine(staged_lines), f"{run_dir}/quarantine", "overwrite")
    listed = loadable_staged_rows(staged_lines).select("stage_file", "line_no", *FACT_COLUMNS)
    published = read_published(spark, stage_dir)
    published = (published.withColumn("views", zero_fraction_bigint(F.col("views")))
                 .withColumn("size", zero_fraction_bigint(F.col("size"))))
    stage = listed.unionByName(published)
    order = sort_key("source_file_name") + sort_key("project", nulls_last=False) + \
        sort_key("stage_file") + sort_key("line_no")
    table.insert_new(one_row_per_key(stage, "unique_id", order, FACT_COLUMNS))
    return table.read()


# -- per-hour CSV export ----------------------------------------------------------------------

EXPORT_SCHEMA = T.StructType([
    T.StructField("project", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("views", T.LongType()), T.StructField("size", T.LongType()),
    T.StructField("hour", T.StringType()),
])


def export_hourly_csv(rows: DataFrame, path: str) -> None:
    """Write filtered rows as one CSV folder per hour (``hour=yyyyMMddHH``); reruns replace only those hours."""
    out = rows.select("project", "symbol", "views", "size", utc_format("hour_ts", "yyyyMMddHH").alias("hour"))
    write_partitioned_csv(out, path, "hour")


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-hour CSV folders back with an explicit schema."""
    df = read_partitioned_csv(spark, path, EXPORT_SCHEMA)
    h = F.col("hour")
    hour_ts = utc_hour(h.substr(1, 4).cast("int"), h.substr(5, 2).cast("int"), h.substr(7, 2).cast("int"),
                       h.substr(9, 2).cast("int"))
    return df.select(hour_ts.alias("hour_ts"), "project", "symbol", "views", "size")


def hourly_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each hour's tracked rows as a CSV folder with a header and read them back."""
    lines = tables.dump_lines(spark, tables_dir)
    matcher = KeywordMatcher(tables.tracked_keywords(spark, tables_dir).select("keyword"), case="fold")
    rows = base_rows(lines, lambda r: matcher.matching(r))
    out = new_run_dir(spark, "hourly_csv")
    export_hourly_csv(rows, out)
    return read_hourly_csv(spark, out)


__all__ = ["staged_id_verification", "stage_fact_reconciliation", "staged_line_quarantine", "staged_file_load",
           "stage_publish_once", "stage_and_merge_run", "hourly_csv_export"]
