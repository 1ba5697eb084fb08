"""Loads into the fact table: the specification's examples and load properties (made-up rows)."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from tests.helpers import FIVE, example_lines, hour_file
from tidewatch.operators.loading import load_dump_lines
from tidewatch.plans import ingest
from tidewatch.sinks.tables import FactTable
from tidewatch.sources import tables


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no long, line string")


def _kw(spark):
    return spark.createDataFrame(FIVE, "slot string, keyword string")


def test_example_load_counts(spark, tmp_path):
    lines = _lines(spark, example_lines())
    h16 = lines.where(F.col("file_name") == hour_file(10, 16))
    h17 = lines.where(F.col("file_name") == hour_file(10, 17))
    t = FactTable(spark, str(tmp_path / "a"))
    load_dump_lines(t, h16, _kw(spark))
    assert t.read().count() == 10
    load_dump_lines(t, h16, _kw(spark))
    assert t.read().count() == 10
    load_dump_lines(t, h17, _kw(spark))
    assert t.read().count() == 13
    both = FactTable(spark, str(tmp_path / "b"))
    load_dump_lines(both, lines, _kw(spark))
    assert both.read().count() == 13
    repeated = both.read().where("symbol = 'Amazon'").select("source_file_name").first()[0]
    assert repeated == hour_file(10, 16)
    literal = FactTable(spark, str(tmp_path / "c"))
    load_dump_lines(literal, lines, _kw(spark), dedupe_source=False)
    assert literal.read().count() == 15
    assert literal.read().select("unique_id").distinct().count() == 13
    hourly = FactTable(spark, str(tmp_path / "d"))
    load_dump_lines(hourly, lines, _kw(spark), key_scope="hour")
    assert hourly.read().select("unique_id").distinct().count() == 15


def test_no_match_creates_empty_table(spark, tmp_path):
    t = FactTable(spark, str(tmp_path / "e"))
    landed = dt.datetime(2025, 12, 10, 18, tzinfo=dt.timezone.utc)
    load_dump_lines(t, _lines(spark, [(hour_file(10, 16), landed, 1, "en Main_Page 900 0")]), _kw(spark))
    assert t.exists() and t.read().count() == 0


def test_rerun_adds_nothing_and_hour_by_hour_equals_one_run(spark, small_dir, tmp_path):
    lines = tables.dump_lines(spark, small_dir)
    kw = tables.tracked_keywords(spark, small_dir)
    once = FactTable(spark, str(tmp_path / "once"))
    once.create_if_absent(tables.fact_rows(spark, small_dir))
    load_dump_lines(once, lines, kw)
    n = once.read().count()
    load_dump_lines(once, lines, kw)
    assert once.read().count() == n
    stepwise = FactTable(spark, str(tmp_path / "steps"))
    stepwise.create_if_absent(tables.fact_rows(spark, small_dir))
    start = dt.datetime(2025, 12, 10, tzinfo=dt.timezone.utc)
    for h in range(12):
        lo = start + dt.timedelta(hours=h)
        load_dump_lines(stepwise, ingest.lines_in_hour_range(lines, lo, lo + dt.timedelta(hours=1)), kw)
    ranged = FactTable(spark, str(tmp_path / "ranged"))
    ranged.create_if_absent(tables.fact_rows(spark, small_dir))
    load_dump_lines(ranged, ingest.lines_in_hour_range(lines, start, start + dt.timedelta(hours=12)), kw)
    a = sorted(map(tuple, stepwise.read().collect()), key=str)
    b = sorted(map(tuple, ranged.read().collect()), key=str)
    assert a == b


def test_null_id_is_rejected(spark, tmp_path):
    import pytest
    t = FactTable(spark, str(tmp_path / "n"))
    t.create_if_absent()
    bad = spark.createDataFrame([(None, "f", "en", "A", 1, 0)], t.read().schema)
    with pytest.raises(Exception):
        t.insert_new(bad)
    assert t.read().count() == 0


def test_ordered_replay_equals_brute_force(spark, small_dir):
    import pandas as pd
    from tests.oracle import assert_same_rows, run_sql
    got = ingest.ordered_hourly_replay(spark, small_dir).toPandas()
    base = run_sql("WITH " + ingest.PARSED_LINES_SQL + r""",
first_copy AS (SELECT file_name, min(landed_at) AS landed_at FROM dump_lines GROUP BY file_name),
b AS (SELECT DISTINCT v.* FROM valid v JOIN first_copy USING (file_name, landed_at))
SELECT sha256(coalesce(project, 'nan') || '|' || symbol || '|' || views::VARCHAR || '|' || size::VARCHAR) AS unique_id,
       file_name AS source_file_name, project, symbol, views, size, hour_ts FROM b
WHERE symbol IS NOT NULL AND EXISTS (SELECT 1 FROM tracked_keywords k
  WHERE regexp_matches(b.symbol, '(?i)\Q' || k.keyword || '\E'))""", small_dir)
    fact = run_sql("SELECT * FROM fact_rows", small_dir)
    stored = set(fact["unique_id"])
    rows = [fact]
    for hour in sorted(base["hour_ts"].unique()):
        batch = base[base["hour_ts"] == hour]
        new = batch[~batch["unique_id"].isin(stored)]
        rows.append(new.drop(columns=["hour_ts"]))
        stored |= set(new["unique_id"])
    want = pd.concat(rows, ignore_index=True)
    assert len(want) > len(fact)
    assert_same_rows(got, want)
