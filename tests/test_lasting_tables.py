"""Tables that are added to as dumps land: any order, reruns and repeated copies end in the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import FIVE, HOUR_16, example_lines, hour_file, lines_of
from tests.oracle import assert_same_rows
from tidewatch import schemas
from tidewatch.operators.loading import load_dump_lines
from tidewatch.plans.archive import PageArchive
from tidewatch.plans.backfill import backfill_keywords
from tidewatch.plans.base import base_rows
from tidewatch.plans.corrections import correct_relanded, corrected_rows
from tidewatch.plans.stage import load_requested_hours
from tidewatch.sinks.parsed import ParsedLines
from tidewatch.sinks.tables import FactTable
from tidewatch.sources import tables
from tidewatch.sources.dumps import lines_once

LANDED = dt.datetime(2025, 12, 10, 20, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up dumps: a file in two copies, repeated and malformed lines, a page without views, a file with no line to count."""
    later = LANDED + dt.timedelta(days=1)
    rows = (example_lines() + lines_of(hour_file(10, 16), later, [*HOUR_16[:3], "en New_Page 4 0"])
            + lines_of(hour_file(10, 18), LANDED, ["en Apple x 0", ""])
            + lines_of(hour_file(10, 19), LANDED, ["en Quiet 0 0", "en Apple 3 0", " en Apple 1 0"] * 2))
    rows += [*rows[2:5], *lines_of(hour_file(11, 0), LANDED, ["en Apple 9 0"] * 3, start=-1)]
    return spark.createDataFrame(rows, schemas.DUMP_LINES).repartition(3).cache()


def one_by_one(copies, latest_first):
    keys = copies.select("file_name", "landed_at").distinct().orderBy("landed_at", "file_name").collect()
    for key in reversed(keys) if latest_first else keys:
        yield copies.where((F.col("file_name") == key[0]) & (F.col("landed_at") == F.lit(key[1])))


@pytest.mark.parametrize("latest_first", [False, True])
def test_parsed_lines_in_any_order(spark, tmp_path, copies, latest_first):
    whole, parts = ParsedLines(spark, str(tmp_path / "whole")), ParsedLines(spark, str(tmp_path / "parts"))
    whole.add(copies)
    for part in one_by_one(copies, latest_first):
        parts.add(part)
        parts.add(part)
    for table in (whole, parts):
        table.add(copies)
    assert whole.rows().count() > 0 and whole.quarantine().count() == 3
    assert_same_rows(parts.rows().toPandas(), whole.rows().toPandas())
    assert_same_rows(parts.quarantine().toPandas(), whole.quarantine().toPandas())
    want = base_rows(copies)
    assert_same_rows(whole.first_copies().select(want.columns).toPandas(), want.toPandas())


@pytest.mark.parametrize("latest_first", [False, True])
def test_archive_in_any_order(spark, tmp_path, copies, latest_first):
    whole, parts = PageArchive(spark, str(tmp_path / "whole")), PageArchive(spark, str(tmp_path / "parts"))
    whole.add(copies)
    for part in one_by_one(copies, latest_first):
        parts.add(part)
    parts.add(copies)
    rows = {(r["project"], r["symbol"], r["view_date"].day): r for r in whole.read().collect()}
    assert ("en", "New_Page", 10) not in rows
    assert rows["en", "Quiet", 10]["hourly_views"] == [None] * 16 + [0] * 4 + [None] * 4
    assert rows["en", "Apple", 10]["hourly_views"][16:20] == [30, 35, 0, 6]
    assert rows["en", "Apple", 11]["views"] == 27
    assert_same_rows(parts.read().toPandas(), whole.read().toPandas())


def test_whole_reports_shuffle_only_aggregates_without_repeats(spark, copies):
    def exchanges(lines):
        once = lines_once(lines, first_copy=True)
        return once._jdf.queryExecution().executedPlan().toString().count("Exchange hash")

    assert exchanges(copies.dropDuplicates(["file_name", "landed_at", "line_no"]).repartition(3)) == 1  # the test's own
    want = copies.dropDuplicates(["file_name", "landed_at", "line_no"])
    assert_same_rows(lines_once(copies).select(want.columns).toPandas(), want.toPandas())


def test_correcting_twice_changes_nothing(spark, tmp_path, copies):
    keywords = spark.createDataFrame(FIVE, schemas.TRACKED_KEYWORDS)
    old = [("a" * 64, hour_file(10, 16), "en", "Gone", 1, 0), ("b" * 64, hour_file(9, 1), "en", "Stays", 1, 0),
           ("b" * 64, None, "en", "Stays", 1, 0)]
    table = FactTable(spark, str(tmp_path / "fact"))
    table.create_if_absent(spark.createDataFrame(old, schemas.FACT_ROWS))
    correct_relanded(table, copies, keywords, str(tmp_path / "quarantine"))
    first = table.read().toPandas()
    assert "Gone" not in set(first["symbol"]) and (first["symbol"] == "Stays").sum() == 2
    assert set(first.loc[first["source_file_name"] == hour_file(10, 16), "symbol"]) == {"Amazon", "Amazon_River", "Apple"}
    assert_same_rows(corrected_rows(table.read(), copies, keywords).toPandas(), first)


def test_requested_stage_load_adds_nothing_twice(spark, odd_dir, tmp_path):
    table = FactTable(spark, str(tmp_path / "fact"))
    sources = tables.hour_requests(spark, odd_dir), tables.staged_lines(spark, odd_dir)
    report = load_requested_hours(table, *sources, str(tmp_path / "run")).toPandas()
    loaded = table.read().count()
    assert loaded == report["inserted"].sum() > 0 and "missing" in set(report["status"])
    again = load_requested_hours(table, *sources, str(tmp_path / "run"))
    assert_same_rows(again.toPandas(), report)
    later = load_requested_hours(table, *sources, str(tmp_path / "later")).toPandas()
    assert later["inserted"].sum() == 0 and table.read().count() == loaded


def test_a_keyword_added_later_ends_in_the_same_ids(spark, tmp_path, copies):
    """The backfill runs twice, as after a stop; the second run appends nothing."""
    keywords = spark.createDataFrame(FIVE, schemas.TABLES["tracked_keywords"])
    added, typed = keywords.where("keyword = 'Apple'"), ParsedLines(spark, str(tmp_path / "lines"))
    typed.add(copies)
    whole, late = FactTable(spark, str(tmp_path / "whole")), FactTable(spark, str(tmp_path / "late"))
    load_dump_lines(whole, copies, keywords)
    load_dump_lines(late, copies, keywords.where("keyword <> 'Apple'"))
    before = late.read().count()
    for _ in range(2):
        new = backfill_keywords(late, typed.rows(), added, str(tmp_path / "backfill"))
        assert new.count() == late.read().count() - before > 0
    assert new.where("lower(symbol) NOT LIKE '%apple%'").isEmpty()
    assert_same_rows(late.read().toPandas(), whole.read().toPandas())
