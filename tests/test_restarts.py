"""Reruns after a stop end in the same rows as an undisturbed run."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.helpers import FIVE, example_lines, hour_file, write_tables
from tidewatch import schemas
from tidewatch.functions.casefold import full_fold_case
from tidewatch.functions.hours import dump_file_name
from tidewatch.operators.loading import load_dump_lines
from tidewatch.plans.stage import MANIFEST, publish_once
from tidewatch.sinks.tables import FactTable, replace_table
from tidewatch.sources import tables


def fact_rows(spark, n):
    return spark.range(n).select(F.col("id").cast("string").alias("unique_id"), F.lit("f").alias("source_file_name"),
                                 F.lit("en").alias("project"), F.lit("Apple").alias("symbol"),
                                 F.lit(1).cast("long").alias("views"), F.lit(0).cast("long").alias("size"))


def test_create_after_a_stopped_write(spark, tmp_path):
    os.makedirs(tmp_path / "fact/_temporary/0")
    table = FactTable(spark, str(tmp_path / "fact"))
    assert not table.exists()
    assert table.create_if_absent(fact_rows(spark, 5))
    assert table.read().count() == 5
    assert not table.create_if_absent(fact_rows(spark, 9))


def test_replace_recovers_between_its_renames(spark, tmp_path):
    path = str(tmp_path / "fact")
    table = FactTable(spark, path)
    table.create_if_absent(fact_rows(spark, 5))
    os.rename(path, path + ".__old")
    assert table.exists()
    assert table.read().count() == 5
    replace_table(spark, table.read().where("unique_id < '3'"), path)
    assert sorted(r[0] for r in table.ids().collect()) == ["0", "1", "2"]
    assert not os.path.exists(path + ".__old")


def test_publish_after_a_stop_before_the_manifest(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"), dump_lines=example_lines(), keywords=FIVE)
    stage = str(tmp_path / "stage")
    sources = [read(spark, folder) for read in (tables.dump_lines, tables.tracked_keywords, tables.staged_lines)]
    publish_once(spark, *sources, stage)
    rows = spark.read.option("header", "true").csv(f"{stage}/files").count()
    os.rename(f"{stage}/{MANIFEST}", tmp_path / "lost")
    publish_once(spark, *sources, stage)
    assert rows > 0
    assert spark.read.option("header", "true").csv(f"{stage}/files").count() == rows


def test_full_case_folding_of_every_character(spark):
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c <= 0xDFFF and chr(c).casefold() != chr(c)]
    got = spark.createDataFrame([(c,) for c in chars], "c string").select("c", full_fold_case("c").alias("f")).collect()
    assert all(r["f"] == r["c"].casefold() for r in got)


def test_file_names_on_clock_change_days(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.range(48).select(F.timestamp_seconds(F.lit(1762041600) + F.col("id") * 3600).alias("t"))
        names = [r[0] for r in hours.select(dump_file_name("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert names == [f"pageviews-202511{2 + i // 24:02d}-{i % 24:02d}0000.gz" for i in range(48)]


def test_a_table_without_a_success_mark_is_kept(spark, tmp_path):
    path = str(tmp_path / "fact")
    fact_rows(spark, 5).write.parquet(path)
    os.remove(f"{path}/_SUCCESS")
    lines = spark.createDataFrame(example_lines(), schemas.DUMP_LINES)
    table = FactTable(spark, path)
    load_dump_lines(table, lines, spark.createDataFrame(FIVE, schemas.TRACKED_KEYWORDS))
    assert not table.create_if_absent()
    ids = {r[0] for r in table.ids().collect()}
    assert {"0", "1", "2", "3", "4"} < ids and len(ids) == 5 + 13


def test_publish_goes_on_after_half_of_its_folders(spark, tmp_path):
    """An hour without tracked rows (made up) is published as a header, and a rerun adds what is missing."""
    landed = example_lines()[0][1]
    lines = example_lines() + [(hour_file(11, 3), landed, 1, "en Main_Page 5 0")]
    folder = write_tables(spark, str(tmp_path / "tables"), dump_lines=lines, keywords=FIVE)
    sources = [read(spark, folder) for read in (tables.dump_lines, tables.tracked_keywords, tables.staged_lines)]
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")

    def texts(stage):
        found = {}
        for name in os.listdir(f"{stage}/files"):
            parts = [p for p in (tmp_path / stage / "files" / name).iterdir() if p.suffix == ".csv"]
            found[name] = sorted("".join(p.read_text() for p in parts).splitlines())
        return found

    want = sorted(map(tuple, publish_once(spark, *sources, whole).collect()))
    assert texts(whole)["stage_name=staging_symbols_2025_12_11_03.csv"] == [",".join(schemas.FACT_COLUMNS)]
    names = sorted(os.listdir(f"{whole}/files"))
    assert len(names) == 3
    shutil.copytree(f"{whole}/files/{names[0]}", f"{stopped}/files/{names[0]}")
    assert sorted(map(tuple, publish_once(spark, *sources, stopped).collect())) == want
    assert texts(stopped) == texts(whole)
    assert not any(r["published_now"] for r in publish_once(spark, *sources, stopped).collect())


def test_merges_read_stored_ids_from_their_buckets(spark, tmp_path):
    table = FactTable(spark, str(tmp_path / "fact"))
    table.create_if_absent(fact_rows(spark, 50))
    table.insert_new(fact_rows(spark, 70))
    # Rows that another job appended.
    fact_rows(spark, 80).where("cast(unique_id as int) >= 70").write.mode("append").parquet(table.path)
    batch = fact_rows(spark, 90)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = table.new_rows(batch)
        plan = new._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = plan[plan.index("LeftSemi"):plan.index("Bucketed: true")]
    assert "Exchange" not in stored
    assert sorted(int(r["unique_id"]) for r in new.collect()) == list(range(80, 90))
    replace_table(spark, table.read().where("unique_id < '3'"), table.path)
    left = {r[0] for r in table.ids().collect()}
    assert {r["unique_id"] for r in table.new_rows(batch).collect()} == {str(n) for n in range(90)} - left
