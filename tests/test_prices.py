"""Price forecasts learn from the past only, and find a rule that always holds (made-up views and prices)."""

from __future__ import annotations

import datetime as dt
import random

from tests.helpers import FIVE
from tidewatch import schemas
from tidewatch.plans.prices import price_rise_forecast

START = dt.datetime(2025, 12, 8, tzinfo=dt.timezone.utc)
HOURS = 24 * 5


def test_forecasts_follow_a_rule_and_ignore_the_future(spark):
    rng = random.Random(4)
    names = [name for _, name in FIVE]
    lines, trades = [], []
    for name in names:
        views, price = [rng.randint(1, 90) for _ in range(HOURS)], 1000.0
        for h, count in enumerate(views):
            at = START + dt.timedelta(hours=h)
            lines.append((at.strftime("pageviews-%Y%m%d-%H0000.gz"), at, names.index(name), f"en {name} {count} 0"))
            price += 0 if h == 0 else 1 if h > 1 and views[h - 1] > views[h - 2] else -1
            trades.append((name.lower(), at + dt.timedelta(minutes=5), price))
    trades += [(name.lower(), START + dt.timedelta(hours=HOURS, minutes=1), 0.0) for name in names]
    keywords = spark.createDataFrame(FIVE, schemas.TRACKED_KEYWORDS)

    def forecast(lines, trades):
        rows = price_rise_forecast(spark.createDataFrame(lines, schemas.DUMP_LINES), keywords, spark.createDataFrame(
            trades, "company string, traded_at timestamp, price double")).collect()
        return {(r["company"], r["hour_ts"]): r for r in rows}

    whole = forecast(lines, trades)
    assert len(whole) == 5 * (HOURS - 24)
    assert sum((r["p_rise"] > 0.5) == r["rose"] for r in whole.values()) > 0.9 * len(whole)
    cut = START + dt.timedelta(hours=60)
    early = forecast([x if x[1] < cut else (*x[:3], "en Apple 5000 0") for x in lines],
                     [x if x[1] < cut else (*x[:2], rng.random()) for x in trades])
    before = [key for key in whole if whole[key]["hour_ts"].timestamp() < cut.timestamp()]
    assert before and all(early[key]["p_rise"] == whole[key]["p_rise"] for key in before)
