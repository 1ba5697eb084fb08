"""Dump lines: parse, classify and select copies.

A dump line is ``project title views size`` separated by single spaces.  The
line is split at *every* space, so a leading space, a double space, a tab or a
trailing carriage return changes the field count or spoils a number.  Blank
(empty) lines are skipped, lines with four fields and two base-10 integers are
valid, every other line is malformed.  An empty field is null; other text,
such as the project code ``nan``, stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.hours import hour_of_file
from tidewatch.session import new_run_dir

BLANK, VALID, FIELD_COUNT, BAD_NUMBER = "blank", "valid", "field_count", "bad_number"


# Four fields, the last two of them integers.
VALID_LINE = r"^[^ ]* [^ ]* -?[0-9]+ -?[0-9]+\z"
# The same with at most 18 digits a number, which always fit 64 bits.
SHORT_VALID_LINE = r"^[^ ]* [^ ]* -?[0-9]{1,18} -?[0-9]{1,18}\z"
FOUR_FIELDS = r"^[^ ]* [^ ]* [^ ]* [^ ]*\z"


def is_valid_line(line: Column) -> Column:
    """Whether a line has four fields and two 64-bit integers.

    One pattern settles nearly every line; only lines with longer numbers are
    cut up to see whether the numbers fit.
    """
    parts = F.split(line, " ", -1)
    fits = F.get(parts, 2).try_cast("bigint").isNotNull() & F.get(parts, 3).try_cast("bigint").isNotNull()
    return line.rlike(SHORT_VALID_LINE) | (line.rlike(VALID_LINE) & fits)


def _fields(valid: Column | None = None) -> list[Column]:
    """The typed fields of the split line ``_parts``, filled where ``valid``."""
    parts = F.col("_parts")
    fields = {"project": F.nullif(F.get(parts, 0), F.lit("")), "symbol": F.nullif(F.get(parts, 1), F.lit("")),
              "views": F.get(parts, 2).try_cast("bigint"), "size": F.get(parts, 3).try_cast("bigint")}
    return [(c if valid is None else F.when(valid, c)).alias(name) for name, c in fields.items()]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``project``, ``symbol``, ``views``, ``size`` to dump lines.

    The fields are filled on valid lines only.
    """
    line = F.col("line")
    status = (F.when(line == "", BLANK).when(is_valid_line(line), VALID)
              .when(line.rlike(FOUR_FIELDS), BAD_NUMBER).otherwise(FIELD_COUNT))
    staged = lines.withColumn("status", status).withColumn("_parts", F.split(line, " ", -1))
    return staged.select(*lines.columns, "status", *_fields(F.col("status") == VALID))


def valid_rows(lines: DataFrame) -> DataFrame:
    """Valid dump rows with their origin and hour.

    Columns: file_name, landed_at, line_no, hour_ts, project, symbol, views, size.
    Lines are filtered whole and only the valid ones are split.
    """
    return (lines.where(is_valid_line(F.col("line")))
            .withColumn("_parts", F.split("line", " ", -1))
            .select("file_name", "landed_at", "line_no", hour_of_file("file_name").alias("hour_ts"), *_fields()))


def first_landed_copies(lines: DataFrame) -> DataFrame:
    """(file_name, landed_at) of each file's earliest landed copy.

    One row per file; the aggregate is partial per task before its shuffle, and
    adaptive execution broadcasts it when it is small at run time.
    """
    return lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


def keep_first_copy(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of each file's first-landed copy, each line_no once.

    For ``rows`` that a filter has left few of: they are shuffled to find the
    repeats.  They carry file_name, landed_at and line_no; ``lines`` is the full
    line table the copies are judged on.  Repeats of one (file_name, landed_at,
    line_no) are identical copies, so which one is kept does not matter.
    """
    first = first_landed_copies(lines)
    return (rows.join(first, ["file_name", "landed_at"], "left_semi")
            .dropDuplicates(["file_name", "line_no"]))


def distinct_lines(rows: DataFrame) -> DataFrame:
    """Each (file_name, landed_at, line_no) once, over all copies; for few rows, as they are shuffled."""
    return rows.dropDuplicates(["file_name", "landed_at", "line_no"])


def repeated_blocks(lines: DataFrame) -> tuple[DataFrame, int]:
    """One row per file: its first landing, and the blocks of 64 line numbers in which a copy repeats a number.

    A block's numbers become the bits of one integer, so it repeats none if it
    has as many lines as bits.  The shuffle moves one short row for 64 lines.
    The result is written: its size is then known, and joins with it are
    broadcast joins exactly while it is small.  Also returns how many blocks there are.
    """
    spark, found = lines.sparkSession, Observation()
    bits = F.expr("bit_count(bit_or(shiftleft(1L, int(line_no & 63))))")
    blocks = (lines.groupBy("file_name", "landed_at", F.shiftright("line_no", 6).alias("block"))
              .agg((F.count(F.lit(1)) > bits).alias("repeats")))
    files = blocks.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.collect_list(F.when(F.col("repeats"), F.struct("landed_at", "block"))).alias("repeated"))
    path = new_run_dir(spark, "repeats")
    files.observe(found, F.sum(F.size("repeated")).alias("blocks")).write.parquet(path)
    return spark.read.schema(files.schema).parquet(path), found.get["blocks"] or 0


def lines_once(lines: DataFrame, first_copy: bool = False) -> DataFrame:
    """The lines of every landed copy, or of each file's first one, each line_no once.

    For reports over all lines: only those in a block with repeats are shuffled.
    """
    copy = ["file_name", "landed_at"]
    files, count = repeated_blocks(lines)
    if first_copy:
        lines = lines.join(files.select(*copy), copy, "left_semi")
    if not count:
        return lines
    repeated = files.select("file_name", F.explode("repeated").alias("r")).select("file_name", "r.*")
    blocks = lines.withColumn("block", F.shiftright("line_no", 6))
    again = blocks.join(repeated, [*copy, "block"], "left_semi").dropDuplicates([*copy, "line_no"])
    return blocks.join(repeated, [*copy, "block"], "left_anti").unionByName(again).drop("block")


def read_dump_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Scan raw dump files (plain text or ``.gz``) as dump lines.

    Each file is one copy: ``file_name`` is its base name with a decompressed
    ``.csv`` suffix turned back into ``.gz``, ``landed_at`` its modification
    time and ``line_no`` the line's 1-based position in the file.  Positions
    are computed without moving lines: a small per-split table (first row id
    and row count of each file split) gives every split its offset, and is
    joined back to the lines.  Gzip files cannot be split, so each is one task.
    """
    text = (spark.read.format("text").load(paths)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_name").alias("raw_name"),
                    F.col("_metadata.file_modification_time").alias("landed_at"),
                    F.col("_metadata.file_path").alias("path"))
            .withColumn("_rid", F.monotonically_increasing_id())
            .withColumn("_pid", F.spark_partition_id()))
    splits = (text.groupBy("path", "_pid")
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("path").orderBy("_first")
    splits = splits.withColumn("_before", F.sum("_n").over(before) - F.col("_n"))
    return (text.join(splits, ["path", "_pid"])
            .select(F.regexp_replace("raw_name", r"\.csv$", ".gz").alias("file_name"),
                    "landed_at",
                    (F.col("_rid") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
                    "line"))

