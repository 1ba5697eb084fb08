"""Whether a company's price followed the interest in its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.keywords import companies_of
from tidewatch.operators.series import dense_grid, previous, sentiment
from tidewatch.plans.base import file_hour_span
from tidewatch.plans.companies import dense_company_hourly


def hourly_prices(trades: DataFrame, companies: DataFrame, lo, hi) -> DataFrame:
    """(company, hour_ts, price, next_price) for every hour from ``lo`` to ``hi``.

    An hour's price is the latest trade before the hour ends, the highest of
    several at that moment; null before the first trade.  Trades are first
    reduced to the latest of each hour, so the windows run over hours.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("traded_at") / 3600) * 3600)
    latest = (trades.groupBy("company", F.greatest(hour, F.lit(lo)).alias("hour_ts"))
              .agg(F.max(F.struct("traded_at", "price")).alias("_last")))
    series = Window.partitionBy("company").orderBy("hour_ts")
    # One hour more than asked for, so that the last one has a next price.
    hours = dense_grid(companies, lo, hi).unionByName(
        companies.withColumn("hour_ts", F.lit(hi).cast("timestamp") + F.expr("INTERVAL 1 HOUR")))
    return (hours.join(latest, ["company", "hour_ts"], "left")
            .withColumn("price", F.last("_last.price", ignorenulls=True).over(series))
            .withColumn("next_price", F.lead("price").over(series))
            .where(F.col("hour_ts") <= F.lit(hi)).drop("_last"))


def price_after_sentiment(lines: DataFrame, keywords: DataFrame, trades: DataFrame) -> DataFrame:
    """Per company and sentiment: the priced hours, and after how many of them the price rose or fell.

    ``trades`` has company, traded_at and price (never null).
    """
    lo, hi = file_hour_span(lines)
    labelled = (dense_company_hourly(lines, keywords)
                .withColumn("sentiment", sentiment("views", previous("views", ["company"], "hour_ts")))
                .where("sentiment IS NOT NULL"))
    prices = hourly_prices(trades, companies_of(keywords), lo, hi).where("price IS NOT NULL")
    return (labelled.join(prices, ["company", "hour_ts"]).groupBy("company", "sentiment")
            .agg(F.count(F.lit(1)).alias("hours"), F.count_if(F.col("next_price") > F.col("price")).alias("rose"),
                 F.count_if(F.col("next_price") < F.col("price")).alias("fell")))


def price_rise_forecast(lines: DataFrame, keywords: DataFrame, trades: DataFrame, warm_up_hours: int = 24) -> DataFrame:
    """The chance that each company's price rises in the next hour, and whether it did.

    It is the share of earlier hours after which the price rose, counted over
    hours in which views had moved the same way (up, or not).  The company's own hours
    count fully, all companies' together like two more.  An hour's outcome is
    known at the end of the next one, so only hours before the forecast's own are
    counted, and nothing later can change it.
    """
    lo, hi = file_hour_span(lines)
    label = sentiment("views", previous("views", ["company"], "hour_ts"))
    hours = (dense_company_hourly(lines, keywords).withColumn("rising", F.coalesce(label == "positive", F.lit(False)))
             .join(hourly_prices(trades, companies_of(keywords), lo, hi).where("price IS NOT NULL"), ["company", "hour_ts"])
             .withColumn("rose", F.coalesce(F.col("next_price") > F.col("price"), F.lit(False))))

    def so_far(value: Column | str, *keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    together = (hours.groupBy("rising", "hour_ts").agg(F.count_if("rose").alias("up"), F.count(F.lit(1)).alias("n"))
                .select("rising", "hour_ts", ((so_far("up", "rising") + 1) / (so_far("n", "rising") + 2)).alias("all_rise")))
    own_up, own = so_far(F.col("rose").cast("int"), "company", "rising"), so_far(F.lit(1), "company", "rising")
    return (hours.withColumn("up", own_up).withColumn("n", own).join(together, ["rising", "hour_ts"])
            .where(F.col("hour_ts") >= F.lit(lo) + F.make_dt_interval(hours=F.lit(warm_up_hours)))
            .select("company", "hour_ts", "price", "rose",
                    ((F.col("up") + 2 * F.col("all_rise")) / (F.col("n") + 2)).alias("p_rise")))
