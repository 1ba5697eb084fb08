"""The load path: dump lines -> tracked rows with lineage and ids -> fact table.

This is the project's four-task job (fetch, filter, stage, load) re-expressed
as one lazy DataFrame plan: parse and filter fuse with the scan, ids are
computed with the built-in SHA-256, repeats inside the incoming batch are
collapsed with a partial aggregation, and the insert-only merge is a semi/anti
join against the stored ids followed by an append.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.rowid import row_id
from tidewatch.operators.keywords import KeywordMatcher
from tidewatch.schemas import FACT_COLUMNS
from tidewatch.sinks.tables import FactTable, one_row_per_key, sort_key
from tidewatch.functions.hours import hour_of_file
from tidewatch.session import delete_path
from tidewatch.sinks.tables import write_table
from tidewatch.sources.dumps import BAD_NUMBER, FIELD_COUNT, VALID, parse_lines, valid_rows


def tracked_rows(lines: DataFrame, keywords: DataFrame, key_scope: str = "content") -> DataFrame:
    """Valid rows whose title contains a tracked keyword, with lineage and id.

    Columns: the fact columns plus file_name, landed_at, line_no and hour_ts.
    """
    matcher = KeywordMatcher(keywords.select("keyword"), case="fold")
    rows = matcher.matching(valid_rows(lines))
    return (rows.withColumn("source_file_name", F.col("file_name"))
            .withColumn("unique_id", row_id(key_scope)))


# The row kept for an id: earliest file hour, then earliest line, then a null
# project before the text ``nan`` (both hash alike), then earliest landing.
def earliest_first():
    return (sort_key("hour_ts") + sort_key("line_no")
            + sort_key("project", nulls_last=False) + sort_key("landed_at"))


def one_row_per_id(rows: DataFrame, order=None) -> DataFrame:
    """Collapse incoming rows to one per ``unique_id`` (earliest first by default)."""
    order = earliest_first() if order is None else order
    return one_row_per_key(rows, "unique_id", order, FACT_COLUMNS)


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Malformed dump lines with origin and reason, each (file, landing, line) once."""
    return (parse_lines(lines)
            .where(F.col("status").isin(FIELD_COUNT, BAD_NUMBER))
            .select("file_name", "landed_at", "line_no", "line", F.col("status").alias("reason"))
            .dropDuplicates(["file_name", "landed_at", "line_no"]))


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write (replace) the quarantine table of malformed lines at ``path``."""
    quarantine_rows(lines).write.mode("overwrite").parquet(path)


def load_dump_lines(table: FactTable, lines: DataFrame, keywords: DataFrame, key_scope: str = "content",
                    dedupe_source: bool = True, quarantine_path: str | None = None) -> None:
    """Load tracked rows of ``lines`` into ``table``: create if absent, quarantine, append new ids.

    The raw lines are scanned and parsed once: only malformed lines and valid
    tracked rows (both small parts of a dump) are kept, written once beside
    the table, and both the quarantine and the load read that.  With
    ``dedupe_source=False`` every incoming row with an unseen id is appended,
    repeats included: the warehouse merge's literal behaviour.
    """
    table.create_if_absent()
    matcher = KeywordMatcher(keywords.select("keyword"), case="fold")
    status = F.col("status")
    parsed = matcher.flag(parse_lines(lines), "symbol", "_tracked")
    kept = parsed.where(status.isin(FIELD_COUNT, BAD_NUMBER) | ((status == VALID) & F.col("_tracked")))
    split = f"{table.path}.__lines-{uuid.uuid4().hex[:12]}"
    write_table(kept.drop("_tracked"), split, "errorifexists")
    once = table.spark.read.parquet(split)
    if quarantine_path:
        quarantine = (once.where(status.isin(FIELD_COUNT, BAD_NUMBER))
                      .select("file_name", "landed_at", "line_no", "line", status.alias("reason"))
                      .dropDuplicates(["file_name", "landed_at", "line_no"]))
        write_table(quarantine, quarantine_path, "overwrite")
    rows = (once.where(status == VALID)
            .withColumn("hour_ts", hour_of_file("file_name"))
            .withColumn("source_file_name", F.col("file_name"))
            .withColumn("unique_id", row_id(key_scope)))
    incoming = one_row_per_id(rows) if dedupe_source else rows.select(*FACT_COLUMNS)
    table.insert_new(incoming)
    delete_path(table.spark, split)
