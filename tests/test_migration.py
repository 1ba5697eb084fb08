"""The move to hour-scoped ids against plain Python."""

from __future__ import annotations

import hashlib
import re

import pandas as pd

from tidewatch.functions.casefold import simple_fold
from tidewatch.plans.rewrite import hour_scope_migration, hour_scoped_rows
from tidewatch.sources import tables

NUMBER = re.compile(r"-?[0-9]+")


def test_migration_equals_brute_force_and_is_stable(spark, odd_dir):
    def text(value):
        return "nan" if value is None else str(value)

    words = [simple_fold(r["keyword"]) for r in tables.tracked_keywords(spark, odd_dir).collect() if r["keyword"]]
    rows = [tuple(r[c] for c in ("source_file_name", "project", "symbol", "views", "size"))
            for r in tables.fact_rows(spark, odd_dir).collect()]
    for r in tables.dump_lines(spark, odd_dir).select("file_name", "line").distinct().collect():
        parts = (r["line"] or "").split(" ")
        if len(parts) == 4 and all(p == "" or NUMBER.fullmatch(p) and abs(int(p)) < 2**63 for p in parts[2:]):
            project, symbol, views, size = (p or None for p in parts)
            if symbol and any(w in simple_fold(symbol) for w in words):
                rows.append((r["file_name"], project, symbol, views and int(views), size and int(size)))
    expected = {}
    for row in rows:
        key = hashlib.sha256("|".join(map(text, row)).encode()).hexdigest()
        if key not in expected or (row[1] or "") < (expected[key][1] or ""):
            expected[key] = row
    result = hour_scope_migration(spark, odd_dir)
    got = {r["unique_id"]: tuple(r)[1:] for r in result.collect()}
    assert got == expected
    assert result.count() == len(got)
    again = hour_scoped_rows(result, tables.dump_lines(spark, odd_dir), tables.tracked_keywords(spark, odd_dir))
    assert pd.Series([r["unique_id"] for r in again.select("unique_id").collect()]).sort_values().tolist() == sorted(got)
