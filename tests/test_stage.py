"""Staged CSV parsing, write-once publishing, staged loads and per-hour CSV round trips."""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, run_sql
from tidewatch.plans import stage
from tidewatch.plans.base import BASE_ROWS_SQL
from tidewatch.sources import tables
from tidewatch.sources.staged import csv_fields, parse_staged


def test_csv_fields_follow_quoting_rules(spark):
    lines = ['a,"b,c",,"","x""y",5.0', "a,b", 'id,"Apple,_Inc.",en,"Apple_12""_disc",3,0']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got[0] == ["a", "b,c", None, "", 'x"y', "5.0"]
    assert got[1] == ["a", "b"]
    assert got[2] == ["id", "Apple,_Inc.", "en", 'Apple_12"_disc', "3", "0"]


def test_staged_parse_matches_python_csv(spark, odd_dir):
    staged = tables.staged_lines(spark, odd_dir)
    got = {(r["stage_file"], r["line_no"]): r for r in parse_staged(staged).collect()}
    raw = staged.dropDuplicates(["stage_file", "line_no"]).where("line_no > 1").toPandas()
    assert len(got) == len(raw)
    for rec in raw.itertuples():
        fields = next(csv.reader(io.StringIO(rec.line)))
        row = got[(rec.stage_file, rec.line_no)]
        if len(fields) != 6:
            assert row["reason"] == "field_count"
            continue
        assert row["n_fields"] == 6
        assert row["symbol"] == (fields[3] if fields[3] != "" else None) or fields[3] == ""


def test_staged_quarantine_reasons(spark, tmp_path):
    rows = [("s/staging_symbols_2025_12_08_00.csv", 1, "unique_id,source_file_name,project,symbol,views,size"),
            ("s/staging_symbols_2025_12_08_00.csv", 2, "abc,f.gz,en,Apple,5.0,0"),
            ("s/staging_symbols_2025_12_08_00.csv", 3, "abc,f.gz,en,Apple,x,0"),
            ("s/staging_symbols_2025_12_08_00.csv", 4, ",f.gz,en,Apple,5,0"),
            ("s/staging_symbols_2025_12_08_00.csv", 5, "abc,f.gz,en,Apple,5"),
            ("s/staging_symbols_2025_12_08_00.csv", 6, "def,f.gz,,Apple,,3000000000")]
    df = spark.createDataFrame(rows, "stage_file string, line_no long, line string")
    got = {r["line_no"]: r for r in parse_staged(df).collect()}
    assert [got[i]["reason"] for i in range(2, 7)] == [None, "bad_number", "missing_id", "field_count", None]
    assert got[2]["views"] == 5 and got[6]["views"] is None and got[6]["size"] == 3000000000


def staged_rows(tables_dir: str) -> list[tuple]:
    """(stage_file, line_no, the six fields) of every line that can be loaded, read with Python's csv module."""
    lines = run_sql("SELECT DISTINCT stage_file, line_no, line FROM staged_lines WHERE line_no > 1", tables_dir)
    rows = []
    for file, number, line in lines.itertuples(index=False, name=None):
        fields = [f or None for f in next(csv.reader([line]))]
        if len(fields) == 6 and fields[0] and all(f is None or re.fullmatch(r"-?\d+(\.0+)?", f) for f in fields[4:]):
            rows.append((file, number, *fields[:4], *[f and int(f.split(".")[0]) for f in fields[4:]]))
    return rows


def with_new_rows(tables_dir: str, rows: list[tuple]) -> pd.DataFrame:
    """The stored rows and the first of ``rows`` for every id that is not among them."""
    fact = run_sql("SELECT * FROM fact_rows", tables_dir).astype(object)
    stored, new = set(fact["unique_id"]), {}
    for row in rows:
        if row[0] not in stored:
            new.setdefault(row[0], row)
    assert new
    return pd.concat([fact, pd.DataFrame(list(new.values()), columns=fact.columns, dtype=object)])


def test_staged_file_load_against_brute_force(spark, odd_dir):
    rows = sorted(staged_rows(odd_dir), key=lambda r: (r[3] is None, r[3] or "", r[0], r[1]))
    assert_same_rows(stage.staged_file_load(spark, odd_dir).toPandas(), with_new_rows(odd_dir, [r[2:] for r in rows]))


def test_stage_and_merge_against_brute_force(spark, odd_dir):
    staged = {n[-17:-4] for n in run_sql("SELECT DISTINCT stage_file FROM staged_lines", odd_dir)["stage_file"]}
    tracked = run_sql("WITH " + BASE_ROWS_SQL + """
        SELECT sha256(coalesce(project, 'nan') || '|' || symbol || '|' || views || '|' || size) AS unique_id,
               file_name, project, symbol, views, size, strftime(hour_ts, '%Y_%m_%d_%H') AS hour FROM tracked""", odd_dir)
    published = [r[:6] for r in tracked.itertuples(index=False, name=None) if r[6] not in staged]
    assert published and len(published) < len(tracked)
    rows = sorted([r[2:] for r in staged_rows(odd_dir)] + published,
                  key=lambda r: (r[1] is None, r[1] or "", isinstance(r[2], str), str(r[2])))
    assert_same_rows(stage.stage_and_merge_run(spark, odd_dir).toPandas(), with_new_rows(odd_dir, rows))


def test_publish_once_never_replaces(spark, small_dir, tmp_path):
    lines = tables.dump_lines(spark, small_dir)
    kw = tables.tracked_keywords(spark, small_dir)
    staged = tables.staged_lines(spark, small_dir)
    stage_dir = str(tmp_path / "stage")
    first = stage.publish_once(spark, lines, kw, staged, stage_dir).toPandas()
    existing = set(staged.select(F.regexp_extract("stage_file", "([^/]*)$", 1)).toPandas().iloc[:, 0])
    assert set(first.loc[~first["published_now"], "stage_name"]) == existing
    assert first["stage_name"].is_unique
    again = stage.publish_once(spark, lines, kw, staged, stage_dir).toPandas()
    assert not again["published_now"].any()
    merged = first.merge(again, on="stage_name")
    assert (merged["data_lines_x"] == merged["data_lines_y"]).all()


def test_hourly_csv_round_trip(spark, odd_dir, tmp_path):
    from tidewatch.operators.keywords import KeywordMatcher
    from tidewatch.plans.base import base_rows
    lines = tables.dump_lines(spark, odd_dir)
    matcher = KeywordMatcher(tables.tracked_keywords(spark, odd_dir).select("keyword"))
    rows = base_rows(lines, lambda r: matcher.matching(r)).select("hour_ts", "project", "symbol", "views", "size")
    pdf = rows.toPandas()
    out = str(tmp_path / "csv")
    stage.export_hourly_csv(rows, out)
    back = stage.read_hourly_csv(spark, out).toPandas()
    key = ["hour_ts", "project", "symbol", "views", "size"]

    def norm(d):
        cells = d[key].astype(object).where(d[key].notna(), None).values.tolist()
        return sorted(map(tuple, cells), key=str)

    assert norm(back) == norm(pdf)
    # Rewriting one hour with fewer rows replaces that hour only.
    first_hour = pdf["hour_ts"].min()
    smaller = rows.where((F.col("hour_ts") == F.lit(first_hour)) & (F.col("views") > 100))
    stage.export_hourly_csv(smaller, out)
    again = stage.read_hourly_csv(spark, out).toPandas()
    want = pd.concat([pdf[pdf["hour_ts"] != first_hour], smaller.toPandas()], ignore_index=True)
    assert norm(again) == norm(want)
