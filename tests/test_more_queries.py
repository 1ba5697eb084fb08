"""Approximate reports, forecasts, requests, rewrites, re-ingest and plan shape."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import run_sql
from tidewatch.plans import approx, forecast, ingest, rewrite
from tidewatch.plans.base import BASE_ROWS_SQL, PARSED_LINES_SQL
from tidewatch.sources import tables


def test_approx_distinct_within_five_percent(spark, odd_dir):
    got = approx.approx_distinct_titles_per_hour(spark, odd_dir).toPandas()
    exact = run_sql("WITH " + PARSED_LINES_SQL + " SELECT hour_ts, count(DISTINCT symbol) AS n FROM valid "
                    "GROUP BY hour_ts", odd_dir)
    m = got.merge(exact, on="hour_ts")
    assert len(m) == len(exact)
    assert ((m["est_titles"] - m["n"]).abs() <= 0.05 * m["n"]).all()
    got_p = approx.approx_distinct_titles_per_project(spark, odd_dir).toPandas()
    exact_p = run_sql("WITH " + PARSED_LINES_SQL + " SELECT project, count(DISTINCT symbol) AS n FROM valid "
                      "GROUP BY project", odd_dir)
    m = got_p.merge(exact_p, on="project", how="outer")
    assert len(m) == len(exact_p)
    assert ((m["est_titles"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def test_heavy_hitters_bounds(spark, odd_dir):
    got = approx.approx_heavy_hitter_titles(spark, odd_dir).toPandas()
    exact = run_sql("WITH " + BASE_ROWS_SQL + """
        SELECT symbol, sum(views) AS v, sum(views) / (SELECT sum(views) FROM base) AS share
        FROM base WHERE symbol IS NOT NULL GROUP BY symbol""", odd_dir)
    heavy = set(exact.loc[exact["share"] >= 0.01, "symbol"])
    light = set(exact.loc[exact["share"] < 0.005, "symbol"])
    assert heavy <= set(got["symbol"])
    assert not (light & set(got["symbol"]))
    m = got.merge(exact, on="symbol")
    assert ((m["est_views"] - m["v"]).abs() <= 0.01 * m["v"]).all()


def test_quantiles_are_observed_values_near_rank(spark, small_dir):
    from tidewatch.plans.companies import hourly_views_grid
    got = approx.approx_company_hourly_quantiles(spark, small_dir).toPandas()
    series = hourly_views_grid(spark, small_dir).toPandas()
    for rec in got.itertuples():
        values = sorted(series.loc[series["company"] == rec.company, "views"])
        n = len(values)
        for q, est in ((0.5, rec.p50), (0.95, rec.p95)):
            ranks = [i for i, v in enumerate(values) if v == est]
            assert ranks, (rec.company, est)
            assert min(abs((i + 1) / n - q) for i in ranks) <= 0.02 + 1.0 / n


def test_forecast_holdout_errors_recomputed(spark, small_dir):
    got = forecast.views_trend_forecast(spark, small_dir).toPandas()
    from tidewatch.plans.companies import hourly_views_grid
    series = hourly_views_grid(spark, small_dir).toPandas()
    hi = series["hour_ts"].max()
    cut = hi - pd.Timedelta(hours=24)
    for rec in got.itertuples():
        s = series[series["company"] == rec.company].sort_values("hour_ts")
        held = s[s["hour_ts"] > cut]
        persist = s.loc[s["hour_ts"] == cut, "views"].iloc[0]
        assert abs(rec.persistence_mae - (held["views"] - persist).abs().mean()) < 1e-6
        assert rec.forecast_views >= 0 and rec.last_views == s["views"].iloc[-1]
        assert rec.expected_sentiment in ("positive", "negative", "neutral")


def test_rewrites(spark, odd_dir):
    once = rewrite.fact_table_dedupe_rewrite(spark, odd_dir).toPandas()
    assert once["unique_id"].is_unique
    assert set(once["unique_id"]) == set(tables.fact_rows(spark, odd_dir).toPandas()["unique_id"])
    again = rewrite.dedupe_fact_rows(spark.createDataFrame(once)).toPandas()
    assert sorted(map(str, again.values.tolist())) == sorted(map(str, once.values.tolist()))
    by_day = rewrite.fact_day_partition_rewrite(spark, odd_dir)
    assert by_day.count() == tables.fact_rows(spark, odd_dir).count()
    assert by_day.where(F.col("load_date").isNull() & F.col("source_file_name").rlike(
        r"^pageviews-[0-9]{8}-[0-9]{2}0000\.gz$")).count() == 0


def test_keyword_change_reingest_adds_only_new_keyword_rows(spark, small_dir):
    got = ingest.keyword_change_reingest(spark, small_dir).toPandas()
    kws = tables.tracked_keywords(spark, small_dir).toPandas()
    added = kws.loc[kws["slot"] == "8", "keyword"].iloc[0].lower()
    others = [k.lower() for k in kws.loc[kws["slot"] != "8", "keyword"]]
    assert len(got) > 0
    for s in got["symbol"]:
        assert added in s.lower() and not any(o in s.lower() for o in others)
    stored = set(tables.fact_rows(spark, small_dir).toPandas()["unique_id"])
    assert not (set(got["unique_id"]) & stored)


def test_hour_range_filter_reaches_the_scan(spark, small_dir):
    import datetime as dt
    lines = tables.dump_lines(spark, small_dir)
    start = dt.datetime(2025, 12, 10, tzinfo=dt.timezone.utc)
    df = ingest.lines_in_hour_range(lines, start, start + dt.timedelta(days=2))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name,pageviews-20251210-000000.gz)" in plan
    hours = df.select(F.min("file_name"), F.max("file_name")).first()
    assert hours[0] == "pageviews-20251210-000000.gz" and hours[1] == "pageviews-20251211-230000.gz"


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    from tidewatch.plans.companies import company_hourly_views
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, company_hourly_views(spark, odd_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, company_hourly_views(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == seven


def test_renamed_pages_in_both_directions(spark):
    from tidewatch.plans.movers import renamed_pages
    # Made-up pages: hour 2 has no dump, so hour 3 follows hour 1.
    hours = {0: ["en Apple_Inc 5 0", " apple 1 0", "en Other 1 0", "de Google 9 0"],
             1: ["en Apple_Inc 7 0", " apple 2 0", "en Other 1 0", "de Google 8 0"],
             3: ["en APPLE_INC. 4 0", "en Apple 3 0", " Apple 6 0", "en Other_one 1 0", "en Google 1 0"]}
    lines = spark.createDataFrame([(f"pageviews-20251210-{h:02d}0000.gz", None, i, t) for h, texts in hours.items()
                                   for i, t in enumerate(texts)],
                                  "file_name string, landed_at timestamp, line_no long, line string")
    lines = lines.withColumn("landed_at", F.lit("2025-12-11 00:00:00").cast("timestamp"))
    keywords = spark.createDataFrame([("1", "Apple"), ("2", "Google")], "slot string, keyword string")
    got = {(r["project"], r["old_symbol"], r["new_symbol"], r["old_views"], r["new_views"])
           for r in renamed_pages(lines, keywords).collect()}
    assert got == {("en", "Apple_Inc", "APPLE_INC.", 7, 4), ("en", "Apple_Inc", "Apple", 7, 3),
                   (None, "apple", "Apple", 2, 6)}
