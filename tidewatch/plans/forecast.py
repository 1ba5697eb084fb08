"""Next-hour view forecasts per company, with a held-out check.

The model is fitted with Spark's built-in regression aggregates on each
company's dense hourly series: a linear trend (``regr_slope`` /
``regr_intercept`` over the hour index) plus an hour-of-day profile, the mean
residual of each clock hour.  The last ``holdout_hours`` of the series are
held out: the model is fitted on the rest, scored on them against the
persistence forecast (the last seen value), and then refitted on the whole
series to forecast the hour after it.  The forecast's direction against the
last hour is the coming sentiment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.hours import utc_wall_clock
from tidewatch.operators.series import sentiment, span
from tidewatch.plans.companies import dense_company_hourly
from tidewatch.session import new_run_dir
from tidewatch.sinks.tables import write_table
from tidewatch.sources import tables


def _index(df: DataFrame, lo) -> DataFrame:
    t = ((F.unix_seconds("hour_ts") - F.unix_seconds(F.lit(lo).cast("timestamp"))) / 3600).cast("double")
    return df.withColumn("t", t).withColumn("hod", F.hour(utc_wall_clock("hour_ts")))


def fit(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trend per company, hour-of-day profile per company) from (company, t, hod, views)."""
    trend = (train.groupBy("company")
             .agg(F.coalesce(F.regr_slope("views", "t"), F.lit(0.0)).alias("slope"),
                  F.coalesce(F.regr_intercept("views", "t"), F.avg("views")).alias("intercept"),
                  F.max("t").alias("t_last")))
    resid = train.join(trend, "company").withColumn(
        "_r", F.col("views") - (F.col("intercept") + F.col("slope") * F.col("t")))
    profile = resid.groupBy("company", "hod").agg(F.avg("_r").alias("season"))
    return trend, profile


def predict(points: DataFrame, trend: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``predicted`` (never below 0) to (company, t, hod) points."""
    return (points.join(trend, "company").join(profile, ["company", "hod"], "left")
            .withColumn("predicted", F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("t")
                                                + F.coalesce(F.col("season"), F.lit(0.0)))))


def forecast_series(dense: DataFrame, lo, hi, holdout_hours: int = 24) -> DataFrame:
    """Forecast the hour after ``hi`` for every company in a dense (company, hour_ts, views) series."""
    series = _index(dense, lo)
    t_hi = (hi - lo).total_seconds() / 3600
    cut = t_hi - holdout_hours
    train, held = series.where(F.col("t") <= cut), series.where(F.col("t") > cut)
    trend_h, profile_h = fit(train)
    last_train = train.where(F.col("t") == cut).select("company", F.col("views").alias("_persist"))
    scored = (predict(held, trend_h, profile_h).join(last_train, "company", "left")
              .groupBy("company")
              .agg(F.avg(F.abs(F.col("predicted") - F.col("views"))).alias("holdout_mae"),
                   F.avg(F.abs(F.col("_persist") - F.col("views"))).alias("persistence_mae")))
    trend, profile = fit(series)
    next_hour = hi + dt.timedelta(hours=1)
    target = (trend.select("company")
              .withColumn("hour_ts", F.lit(next_hour).cast("timestamp")))
    pred = predict(_index(target, lo), trend, profile)
    last = series.where(F.col("t") == t_hi).select("company", F.col("views").alias("last_views"))
    return (pred.join(last, "company").join(scored, "company", "left")
            .select("company", F.col("hour_ts").alias("forecast_hour"),
                    F.round("predicted", 1).alias("forecast_views"), "last_views",
                    sentiment(F.col("predicted"), F.col("last_views")).alias("expected_sentiment"),
                    "holdout_mae", "persistence_mae"))


def views_trend_forecast(spark: SparkSession, tables_dir: str, holdout_hours: int = 24) -> DataFrame:
    """Per company: next-hour forecast, expected sentiment, and held-out error against persistence."""
    series = new_run_dir(spark, "hourly_series")
    write_table(dense_company_hourly(tables.dump_lines(spark, tables_dir), tables.tracked_keywords(spark, tables_dir)),
                series)
    dense = spark.read.parquet(series)
    lo, hi = span(dense, "hour_ts")
    return forecast_series(dense, lo, hi, holdout_hours)
