"""Market jobs: exact chart arithmetic, hand-made edge cases and the SQL statement of each result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.operators import market as mk
from tessera.plans import market as plans


def test_floor_and_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.15"),), (Decimal("2.5"),), (Decimal("-2.5"),), (Decimal("3.1449"),)],
                               "p decimal(18,4)")
    got = [(r[0], r[1]) for r in df.select(mk.floor_cents(F.col("p")), mk.round_half_up(F.col("p"))).collect()]
    assert got == [(Decimal("1.15"), 1), (Decimal("2.50"), 3), (Decimal("-2.50"), -2), (Decimal("3.14"), 3)]


def test_moving_average_blank_rows(spark):
    rows = [("000001", dt.date(2026, 3, i), Decimal(i)) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "code string, date date, close decimal(18,4)")
    got = [r.ma5 for r in mk.moving_averages(df, lengths=(5,)).orderBy("date").collect()]
    assert got == [None] * 5 + [Decimal("4.00"), Decimal("5.00")]
    raw = [r.ma5 for r in mk.moving_averages(df, lengths=(5,), floor_to_cents=False, blank_rows="n-1")
           .orderBy("date").collect()]
    assert raw == [None] * 4 + [3.0, 4.0, 5.0]


def test_session_bounds(spark):
    times = ["09:25:59", "09:26:00", "11:30:01", "11:30:02", "12:59:59", "15:00:00", "15:00:01", "bad"]
    df = spark.createDataFrame([(t,) for t in times], "time string")
    got = [r[0] for r in df.select(mk.in_sessions(F.col("time"))).collect()]
    assert got == [False, True, True, False, True, True, False, False]


def test_live_bar_kept_or_preferred(spark):
    bars = spark.createDataFrame([("000001", "2026-03-27", Decimal(1), Decimal(2), Decimal(1), Decimal(1), 5,
                                   None)], "code string, date string, open decimal(18,4), high decimal(18,4), "
                                           "close decimal(18,4), low decimal(18,4), volume long, "
                                           "turnover decimal(18,4)")
    quotes = spark.createDataFrame([("000001", "2026-03-27", Decimal(3), Decimal(1), Decimal(3), Decimal(1),
                                     dt.datetime(2026, 3, 27, 6, 0, tzinfo=dt.timezone.utc))],
                                   "code string, date string, price decimal(18,4), open decimal(18,4), "
                                   "high decimal(18,4), low decimal(18,4), polled_at timestamp")
    assert mk.candles_with_live_bar(bars, quotes).count() == 2
    assert [r.is_live for r in mk.candles_with_live_bar(bars, quotes, prefer_live=True).collect()] == [True]


@pytest.mark.parametrize("job,sql", [
    (plans.candle_history, plans.CANDLE_HISTORY_SQL),
    (plans.candle_chart, plans.CANDLE_CHART_SQL),
    (plans.candles_with_live_bar, plans.CANDLES_WITH_LIVE_BAR_SQL),
    (plans.ohlc_from_ticks, plans.OHLC_FROM_TICKS_SQL),
    (plans.ohlc_minute_bars, plans.OHLC_MINUTE_BARS_SQL),
    (plans.moving_average_floor, plans.FLOORED_MOVING_AVERAGES_SQL),
    (plans.moving_average_raw, plans.RAW_MOVING_AVERAGES_SQL),
    (plans.price_extremes, plans.PRICE_EXTREMES_SQL),
    (plans.latest_quote, plans.LATEST_QUOTE_SQL),
    (plans.market_snapshot, plans.MARKET_SNAPSHOT_SQL),
    (plans.watchlist_quotes, plans.WATCHLIST_QUOTES_SQL),
    (plans.trading_session_filter, plans.TRADING_SESSION_SQL),
    (plans.intraday_series, plans.INTRADAY_SERIES_SQL),
    (plans.ticks_with_live_quotes, plans.TICKS_WITH_QUOTES_SQL),
    (plans.price_rounding, plans.PRICE_ROUNDING_SQL),
    (plans.tick_timestamps, plans.TICK_TIMESTAMPS_SQL),
    (plans.revenue_leaderboard, plans.REVENUE_LEADERBOARD_SQL),
    (plans.latest_news, plans.LATEST_NEWS_SQL),
    (plans.json_export, plans.QUOTE_JSON_SQL),
    (plans.chart_series, plans.CHART_SERIES_SQL),
    (plans.export_indicators, plans.EXPORT_INDICATORS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_chart_series_round_trip(spark, sf):
    series = plans.chart_series(spark, sf)
    back = mk.unpack_chart_series(series)
    assert sorted(back.collect()) == sorted(plans.candle_history(spark, sf).collect())


def test_export_csv_keeps_codes(spark, sf, scratch):
    folder = f"{scratch}/export"
    table = plans.export_indicators(spark, sf, out=folder)
    csv = spark.read.option("header", True).csv(f"{folder}/csv")
    assert csv.columns[:3] == ["date", "open", "close"]
    codes = {r[0] for r in spark.read.text(f"{folder}/csv").select(F.input_file_name()).collect()}
    assert all("code=" in c for c in codes)
    assert csv.count() == table.count()


def test_day_without_takings_has_no_shares(spark):
    # made-up takings for the test
    from tessera.operators import market as mk

    rows = spark.createDataFrame([("2026-02-01", "Film", "0", None)], "report_date string, title string, takings string, "
                                 "release_date string").selectExpr("report_date", "title", "cast(takings as decimal(18,4)) takings", "release_date")
    assert mk.revenue_leaderboard(rows).first().share is None
