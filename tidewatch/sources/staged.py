"""Staged CSV files: lines -> typed staged rows.

A staged file is CSV with the header ``unique_id,source_file_name,project,
symbol,views,size`` on line 1.  Fields are comma-separated; a field may be
enclosed in double quotes, inside which commas are data and a doubled quote
is one quote.  An unquoted empty field is null.  ``views`` and ``size`` are
integers, also accepted as decimal text with a zero fraction (``5.0``).

Lines are tokenised with one regular expression and ``transform``, so parsing
stays inside the JVM and needs no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numbers import zero_fraction_bigint

STAGED_COLUMNS = ["unique_id", "source_file_name", "project", "symbol", "views", "size"]
HEADER = ",".join(STAGED_COLUMNS)

# One field after its comma (the line is given a leading comma, so every match
# consumes its separator and empty fields are never skipped): a quoted field
# with doubled quotes inside, or an unquoted run without commas.  Written
# without alternation under a star so long titles do not recurse deeply.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def csv_fields(line: Column | str) -> Column:
    """The fields of one CSV line: quotes removed, doubled quotes undone, unquoted empty -> null."""
    c = F.col(line) if isinstance(line, str) else line
    tokens = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).when(t == "", F.lit(None).cast("string")).otherwise(t)

    return F.transform(tokens, unquote)


def parse_staged(staged_lines: DataFrame) -> DataFrame:
    """Data lines of every staged file, each (stage_file, line_no) once, with typed fields.

    Adds ``n_fields``, the six fields, ``views``/``size`` as bigint (null when
    empty or not a number), ``views_text``/``size_text`` and a ``reason``:
    ``field_count``, ``bad_number``, ``missing_id`` or null for a loadable line.
    """
    lines = (staged_lines.dropDuplicates(["stage_file", "line_no"])
             .where(F.col("line_no") > 1)
             .withColumn("_f", csv_fields("line")))
    f = F.col("_f")
    typed = lines.select(
        "stage_file", "line_no", "line", F.size(f).alias("n_fields"),
        *[F.get(f, i).alias(name) for i, name in enumerate(STAGED_COLUMNS[:4])],
        F.get(f, 4).alias("views_text"), F.get(f, 5).alias("size_text"))
    views = zero_fraction_bigint(F.col("views_text"))
    size = zero_fraction_bigint(F.col("size_text"))
    bad_number = ((F.col("views_text").isNotNull() & views.isNull())
                  | (F.col("size_text").isNotNull() & size.isNull()))
    reason = (F.when(F.col("n_fields") != 6, F.lit("field_count"))
              .when(bad_number, F.lit("bad_number"))
              .when(F.col("unique_id").isNull(), F.lit("missing_id")))
    return typed.withColumn("views", views).withColumn("size", size).withColumn("reason", reason)


def loadable_staged_rows(staged_lines: DataFrame) -> DataFrame:
    """Staged rows that can be loaded: six fields, numbers, a non-null id."""
    return parse_staged(staged_lines).where(F.col("reason").isNull())


def staged_quarantine(staged_lines: DataFrame) -> DataFrame:
    """Staged lines that cannot be loaded, with the reason."""
    return (parse_staged(staged_lines).where(F.col("reason").isNotNull())
            .select("stage_file", "line_no", "line", "reason"))


def stage_name(stage_file: Column | str) -> Column:
    """The part of a stage path after its last slash."""
    c = F.col(stage_file) if isinstance(stage_file, str) else stage_file
    return F.regexp_extract(c, r"([^/]*)$", 1)
