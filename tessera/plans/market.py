"""Market jobs over ``daily_bars``, ``ticks``, ``quotes``, ``news`` and ``box_office``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import market as mk
from tessera.operators.ordering import global_positions
from tessera.session import work_dir
from tessera.sources.sinks import write_csv_by_key, write_json_lines
from tessera.sources.tables import read_table

_BARS_SQL = "WITH b AS (SELECT DISTINCT code, strptime(date, '%Y-%m-%d')::DATE AS date, open, high, close, low, " \
            "volume, turnover FROM daily_bars)\n"


def _floor_ma(n: int, order: str = "date") -> str:
    frame = f"OVER (PARTITION BY code ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    rn = f"row_number() OVER (PARTITION BY code ORDER BY {order})"
    return (f"CASE WHEN {rn} > {n} THEN ((((sum(close) {frame}) * 10000)::HUGEINT // {100 * n})"
            f" * 0.01)::DECIMAL(18,2) END AS ma{n}")


def _raw_ma(n: int, col: str = "close", name: str = "ma", blank: int = 0) -> str:
    frame = f"OVER (PARTITION BY code ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    rn = f"row_number() OVER (PARTITION BY code ORDER BY date)"
    return f"CASE WHEN {rn} > {n - blank} THEN avg({col}::DOUBLE) {frame} END AS {name}{n}"


CANDLE_HISTORY_SQL = _BARS_SQL + "SELECT code, date, open, close, low, high FROM b WHERE date >= DATE '2015-01-01'"

FLOORED_MOVING_AVERAGES_SQL = _BARS_SQL + "SELECT code, date, close, " + ", ".join(
    _floor_ma(n) for n in (5, 10, 20, 30)) + " FROM b"

RAW_MOVING_AVERAGES_SQL = _BARS_SQL + "SELECT code, date, " + ", ".join(
    _raw_ma(n) for n in (5, 10, 20, 30)) + " FROM b"

EXPORT_INDICATORS_SQL = _BARS_SQL + "SELECT code, date, open, close, high, low, turnover, volume, " + ", ".join(
    [_raw_ma(n, blank=1) for n in (5, 10, 20)] + [_raw_ma(n, "volume", "v_ma", blank=1) for n in (5, 10, 20)]) \
    + " FROM b"

_LATEST_QUOTES_SQL = """
WITH lq AS (SELECT DISTINCT q.* FROM quotes q
            JOIN (SELECT code, max(polled_at) AS polled_at FROM quotes GROUP BY code) m USING (code, polled_at))
"""

_CANDLES_LIVE_SQL = _BARS_SQL + """,
h AS (SELECT code, date, false AS is_live, open, close, low, high FROM b WHERE date >= DATE '{start}'),
""" + _LATEST_QUOTES_SQL.replace("WITH lq AS", "lq AS") + """,
l AS (SELECT code, strptime(date, '%Y-%m-%d')::DATE AS date, true AS is_live, open, price AS close, low, high
      FROM lq),
c AS (SELECT * FROM h UNION ALL SELECT * FROM l)
"""

CANDLE_CHART_SQL = _CANDLES_LIVE_SQL.format(start="2015-01-01") + \
    "SELECT code, date, is_live, open, close, low, high, " + ", ".join(
        _floor_ma(n, "date, is_live") for n in (5, 10, 20, 30)) + " FROM c"

CANDLES_WITH_LIVE_BAR_SQL = _CANDLES_LIVE_SQL.format(start="0001-01-01") + "SELECT * FROM c"

OHLC_FROM_TICKS_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks WHERE price IS NOT NULL)
SELECT code, strptime(date, '%Y-%m-%d')::DATE AS date,
       arg_min(price, (time, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, seq)) AS close, sum(volume)::BIGINT AS volume, count(*) AS prints
FROM t GROUP BY code, date
"""

OHLC_MINUTE_BARS_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks WHERE price IS NOT NULL)
SELECT code, strptime(date, '%Y-%m-%d')::DATE AS date, substr(time, 1, 5) AS minute,
       arg_min(price, (time, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, seq)) AS close, sum(volume)::BIGINT AS volume, count(*) AS prints
FROM t GROUP BY code, date, substr(time, 1, 5)
"""

PRICE_EXTREMES_SQL = _BARS_SQL + """
SELECT code, max(high) AS max_high, arg_min(date, (-high, date)) AS max_high_date,
       min(low) AS min_low, arg_min(date, (low, date)) AS min_low_date,
       min(close) AS min_close, max(close) AS max_close, avg(close::DOUBLE) AS avg_close
FROM b WHERE date >= DATE '2015-01-01' GROUP BY code
"""

LATEST_QUOTE_SQL = _LATEST_QUOTES_SQL + "SELECT code, date, time, price, polled_at FROM lq"

MARKET_SNAPSHOT_SQL = _BARS_SQL + """,
s AS (SELECT code, date, close, turnover,
             lead(close) OVER (PARTITION BY code ORDER BY date DESC) AS prev_close,
             row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn FROM b)
SELECT row_number() OVER (ORDER BY code)::INT AS row_no, code, date, close, prev_close,
       (close - prev_close)::DECIMAL(18,4) AS change,
       CASE WHEN prev_close <> 0 THEN 100 * (close - prev_close)::DOUBLE / prev_close::DOUBLE END AS pct_change,
       CASE WHEN prev_close IS NULL THEN NULL WHEN close >= prev_close THEN 'up' ELSE 'down' END AS direction,
       turnover
FROM s WHERE rn = 1
"""

WATCHLIST_QUOTES_SQL = _LATEST_QUOTES_SQL + """,
w AS (SELECT code, row_number() OVER (ORDER BY code) AS list_pos FROM (SELECT DISTINCT code FROM quotes))
SELECT w.list_pos::INT AS list_pos, code, name, price, pre_close,
       CASE WHEN price >= pre_close THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN pre_close <> 0 THEN 100 * (price - pre_close)::DOUBLE / pre_close::DOUBLE END AS pct_change
FROM lq JOIN w USING (code)
"""

TRADING_SESSION_SQL = """
SELECT code, date, time, price, polled_at FROM quotes
WHERE (time BETWEEN '09:26:00' AND '11:30:01' OR time BETWEEN '12:59:59' AND '15:00:00')
  AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
"""

INTRADAY_SERIES_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks WHERE price IS NOT NULL AND date = (SELECT max(date) FROM ticks))
SELECT code, row_number() OVER (PARTITION BY code ORDER BY time, seq)::INT AS pos, time, price, seq FROM t
"""

TICKS_WITH_QUOTES_SQL = """
WITH d AS (SELECT max(date) AS date FROM quotes)
SELECT code, time, price, 'tick' AS source FROM ticks WHERE date = (SELECT date FROM d)
UNION ALL
SELECT code, time, price, 'quote' AS source FROM quotes WHERE date = (SELECT date FROM d)
"""

PRICE_ROUNDING_SQL = _BARS_SQL + """
SELECT code, date, close, floor(close * 100)::BIGINT * 0.01 AS close_floor,
       floor(close + 0.5)::BIGINT AS close_label
FROM b
"""

TICK_TIMESTAMPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks)
SELECT seq, code, try_strptime(date || ' ' || time || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS ts, price, volume, side
FROM t
WHERE price IS NOT NULL AND try_strptime(date || ' ' || time || ' +0800', '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
"""

REVENUE_LEADERBOARD_SQL = """
WITH b AS (SELECT DISTINCT strptime(report_date, '%Y-%m-%d')::DATE AS report_date,
                  regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title, takings,
                  strptime(release_date, '%Y-%m-%d')::DATE AS release_date FROM box_office)
SELECT report_date, title, takings,
       rank() OVER (PARTITION BY report_date ORDER BY takings DESC)::INT AS rank,
       100 * takings::DOUBLE / (sum(takings) OVER (PARTITION BY report_date))::DOUBLE AS share,
       (date_diff('day', release_date, report_date) + 1)::INT AS days_on_release,
       (sum(takings) OVER (PARTITION BY title ORDER BY report_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(18,4) AS cumulative
FROM b
"""

LATEST_NEWS_SQL = """
WITH n AS (SELECT DISTINCT x.* FROM news x
           JOIN (SELECT url, max(fetched_at) AS fetched_at FROM news GROUP BY url) m USING (url, fetched_at)),
o AS (SELECT *, try_strptime('2026-' || time, '%Y-%m-%d %H:%M') AS t FROM n)
SELECT row_number() OVER (ORDER BY t DESC NULLS LAST, url)::INT AS pos, url, classify, title, time, content
FROM o ORDER BY t DESC NULLS LAST, url LIMIT 20
"""

QUOTE_JSON_SQL = _LATEST_QUOTES_SQL + """
SELECT code, json_object('code', code, 'name', name, 'date', date, 'time', time, 'price', price::VARCHAR)::VARCHAR
       AS json
FROM lq
"""

CHART_SERIES_SQL = _BARS_SQL + """
SELECT code, year(date)::INT AS year, list(strftime(date, '%Y-%m-%d') ORDER BY date) AS labels,
       list([open, close, low, high] ORDER BY date) AS candles
FROM b WHERE date >= DATE '2015-01-01' GROUP BY code, year(date)
"""


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks")


def candle_history(spark: SparkSession, root: str, start: str = mk.HISTORY_START) -> DataFrame:
    """Each symbol's daily candles from ``start`` as open, close, low, high."""
    return mk.distinct_bars(_bars(spark, root), start).select("code", "date", "open", "close", "low", "high")


def candle_chart(spark: SparkSession, root: str) -> DataFrame:
    """History from 2015 plus the live bar, with floored 5/10/20/30-row moving averages, all symbols."""
    rows = mk.candles_with_live_bar(_bars(spark, root), _quotes(spark, root), start=mk.HISTORY_START)
    return mk.moving_averages(rows, order=["date", "is_live"])


def candles_with_live_bar(spark: SparkSession, root: str, prefer_live: bool = False) -> DataFrame:
    """All history bars plus each symbol's live bar from its latest quote."""
    return mk.candles_with_live_bar(_bars(spark, root), _quotes(spark, root), prefer_live=prefer_live)


def ohlc_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLC, volume and print count per symbol from trade prints."""
    return mk.ohlc_from_ticks(_ticks(spark, root))


def ohlc_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC bars per symbol from trade prints (the intraday chart's candles)."""
    return mk.ohlc_from_ticks(_ticks(spark, root), per_minute=True)


def moving_average_floor(spark: SparkSession, root: str) -> DataFrame:
    """Floored 5/10/20/30-row moving averages of closes, blank on the first N rows."""
    rows = mk.distinct_bars(_bars(spark, root)).select("code", "date", "close")
    return mk.moving_averages(rows)


def moving_average_raw(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded 5/10/20/30-row moving averages of closes as doubles, blank on the first N rows."""
    rows = mk.distinct_bars(_bars(spark, root)).select("code", "date", "close")
    return mk.moving_averages(rows, floor_to_cents=False).drop("close")


def export_indicators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bars with 5/10/20-row averages of close and volume, exported as CSV per symbol."""
    rows = mk.distinct_bars(_bars(spark, root)).select("code", "date", "open", "close", "high", "low", "turnover",
                                                        "volume")
    with_ma = mk.moving_averages(rows, lengths=(5, 10, 20), floor_to_cents=False, blank_rows="n-1")
    result = mk.moving_averages(with_ma, lengths=(5, 10, 20), value="volume", floor_to_cents=False,
                                blank_rows="n-1", prefix="v_ma")
    folder = out or work_dir(spark, "export_indicators")
    result.write.mode("overwrite").parquet(f"{folder}/table")
    saved = spark.read.parquet(f"{folder}/table")
    write_csv_by_key(saved, f"{folder}/csv", "code",
                     ["date", "open", "close", "high", "low", "turnover", "volume", "ma5", "ma10", "ma20",
                      "v_ma5", "v_ma10", "v_ma20"])
    return saved


def price_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: highest high, lowest low with their dates, and close statistics since 2015."""
    return mk.price_extremes(_bars(spark, root))


def latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """The current price and quote time of every symbol."""
    return mk.latest_quotes(_quotes(spark, root)).select("code", "date", "time", "price", "polled_at")


def market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The market listing: latest bar per symbol with change against the previous close."""
    return mk.market_snapshot(_bars(spark, root))


def watchlist_quotes(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Latest quotes for a list of symbols in list order.

    Given ``codes``, that list is the watchlist; otherwise every quoted symbol is listed in
    code order, the list being derived from the quotes table itself.
    """
    quotes = _quotes(spark, root)
    if codes is not None:
        watchlist = spark.createDataFrame([(c, i + 1) for i, c in enumerate(codes)], "code string, list_pos long")
    else:
        watchlist = global_positions(quotes.select("code").distinct(), [F.col("code").asc()], name="list_pos")
    return mk.watchlist_quotes(quotes, watchlist)


def trading_session_filter(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose time lies in 09:26:00-11:30:01 or 12:59:59-15:00:00, bounds included."""
    quotes = _quotes(spark, root)
    return quotes.where(mk.in_sessions(F.col("time"))).select("code", "date", "time", "price", "polled_at")


def intraday_series(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """One day's prints per symbol in time order; the latest date in ticks by default."""
    ticks = _ticks(spark, root)
    day = F.lit(date) if date else ticks.select(F.max("date")).scalar()
    return mk.intraday_series(ticks, day)


def ticks_with_live_quotes(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """A day's prints followed by its polled quotes; the latest quote date by default."""
    quotes = _quotes(spark, root)
    day = F.lit(date) if date else quotes.select(F.max("date")).scalar()
    return mk.ticks_with_live_quotes(_ticks(spark, root), quotes, day)


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and year, aligned label and candle arrays for charting."""
    return mk.chart_series(_bars(spark, root))


def price_rounding(spark: SparkSession, root: str) -> DataFrame:
    """Closes floored to cents and rounded half-up to whole labels, in exact decimals."""
    rows = mk.distinct_bars(_bars(spark, root))
    return rows.select("code", "date", "close", mk.floor_cents(F.col("close")).alias("close_floor"),
                       mk.round_half_up(F.col("close")).alias("close_label"))


def tick_timestamps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ticks with typed UTC+8 instants, once per seq; unparseable or priceless rows quarantined."""
    good, bad = mk.conform_ticks(_ticks(spark, root))
    folder = out or work_dir(spark, "tick_timestamps")
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return good


def revenue_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Daily box-office rank, share, days on release and cumulative takings per film."""
    return mk.revenue_leaderboard(read_table(spark, root, "box_office"))


def latest_news(spark: SparkSession, root: str, top: int = 20, show_content: bool = True) -> DataFrame:
    """The newest ``top`` news items, with or without content."""
    return mk.latest_news(read_table(spark, root, "news"), top, show_content)


def json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each symbol's latest quote as a JSON record of strings, also written as JSON lines."""
    records = mk.quote_json(_quotes(spark, root))
    folder = out or work_dir(spark, "json_export")
    records.write.mode("overwrite").parquet(f"{folder}/table")
    saved = spark.read.parquet(f"{folder}/table")
    write_json_lines(saved, f"{folder}/json")
    return saved


DAILY_HISTORY_SQL = "WITH t AS (" + OHLC_FROM_TICKS_SQL + """),
p AS (SELECT DISTINCT code, strptime(date, '%Y-%m-%d')::DATE AS date, 'provider' AS source, open, high, low, close, volume
      FROM daily_bars),
h AS (SELECT * FROM p UNION ALL
      SELECT code, date, 'ticks', open, high, low, close, volume FROM t ANTI JOIN p USING (code, date))
SELECT *, """ + ", ".join(
    f"CASE WHEN row_number() OVER w >= {n} THEN avg(close::DOUBLE) OVER (w ROWS {n - 1} PRECEDING) END AS ma{n}"
    for n in (5, 10, 20)) + " FROM h WINDOW w AS (PARTITION BY code ORDER BY date)"


def daily_history_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The end-of-day history: gaps filled from trade prints, moving averages recomputed, written anew."""
    folder = out or work_dir(spark, "daily_history_refresh")
    mk.complete_history(_bars(spark, root), _ticks(spark, root)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


SIGNAL_RETURNS_SQL = f"""
WITH m AS ({FLOORED_MOVING_AVERAGES_SQL}),
h AS (SELECT code, date, lag(ma5) OVER w > lag(ma20) OVER w AS held,
             CASE WHEN lag(close) OVER w = 0 THEN 1 ELSE close::DOUBLE / lag(close::DOUBLE) OVER w END AS ratio
      FROM m WINDOW w AS (PARTITION BY code ORDER BY date)),
c AS (SELECT *, coalesce(lag(held) OVER (PARTITION BY code ORDER BY date), false) AS was FROM h WHERE held IS NOT NULL)
SELECT code, count(*) AS bars, count(*) FILTER (held) AS held, count(*) FILTER (held AND NOT was) AS trades,
       coalesce(product(ratio) FILTER (held), 1) AS signal_growth, product(ratio) AS hold_growth
FROM c GROUP BY code
"""


def chart_signal_returns(spark: SparkSession, root: str) -> DataFrame:
    """The chart's signal tested on the whole history: each code held only after its 5-day average topped the 20-day one."""
    return mk.signal_returns(mk.distinct_bars(_bars(spark, root)))
