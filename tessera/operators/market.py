"""Market time series for all symbols at once: candles, moving averages, quotes, leaderboards.

Every per-symbol computation is a window partitioned by ``code`` and ordered by date, so
one shuffle and sort serves all lengths of moving average; per-day rankings partition by
day. Prices stay DECIMAL(18,4) and all rounding is exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timefmt import local_instant, second_of_day, text_date
from tessera.operators.ordering import global_positions, group_positions

PRICE = "decimal(18,4)"
CENTS = "decimal(18,2)"
HISTORY_START = "2015-01-01"
MA_LENGTHS = (5, 10, 20, 30)
#: Trade prints that a task looks through for repeats, on average.
PRINTS_PER_TASK = 500_000


# ---------------------------------------------------------------- rounding (chart arithmetic)

def floor_cents(col: Column) -> Column:
    """Round a decimal down to 0.01, exactly (1.1500 stays 1.15)."""
    return F.floor(col, 2).cast(CENTS)


def round_half_up(col: Column) -> Column:
    """Round to an integer with halves going up (2.5 -> 3, -2.5 -> -2), exactly."""
    return F.floor(col + F.lit(0.5).cast("decimal(2,1)")).cast("long")


# ---------------------------------------------------------------- bars and candles

def distinct_prints(ticks: DataFrame, *groups: str) -> DataFrame:
    """Trade prints once each (repeats are exact copies), dealt out by ``groups`` or else by the whole row.

    Prints hardly ever repeat, so a task that looks for repeats holds all of its prints in memory. They are dealt out
    first, over so many tasks that a task's share stays the same however many prints there are.
    """
    tasks = max(1, -(-ticks.count() // PRINTS_PER_TASK))
    return ticks.repartition(tasks, *(groups or ticks.columns)).distinct()


def distinct_bars(bars: DataFrame, start: str | None = None) -> DataFrame:
    """Daily bars once per code and date (repeats are exact copies), ``date`` as DATE."""
    rows = bars.distinct().withColumn("date", text_date(F.col("date")))
    if start:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    return rows


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per code, the quote with the largest ``polled_at`` (repeats are identical copies).

    Planned as a hash aggregate of the latest poll time per code, joined back on
    ``(code, polled_at)`` and de-duplicated with ``distinct`` (copies are identical), so the
    quote columns never sit in a sort-based ``first`` aggregate.
    """
    latest = quotes.groupBy("code").agg(F.max("polled_at").alias("polled_at"))
    return quotes.join(latest, ["code", "polled_at"], "left_semi").distinct()


def live_bars(quotes: DataFrame) -> DataFrame:
    """Each code's live bar from its latest quote: date, open, close = price, low, high."""
    q = latest_quotes(quotes)
    return q.select("code", text_date(F.col("date")).alias("date"), F.lit(True).alias("is_live"),
                    "open", F.col("price").alias("close"), "low", "high")


def candles_with_live_bar(bars: DataFrame, quotes: DataFrame, start: str | None = None,
                          prefer_live: bool = False) -> DataFrame:
    """History bars (is_live false) plus each code's live bar (is_live true).

    With ``prefer_live`` a history bar on the live bar's date is dropped; otherwise both stay.
    """
    history = distinct_bars(bars, start).select("code", "date", F.lit(False).alias("is_live"),
                                                "open", "close", "low", "high")
    live = live_bars(quotes)
    if prefer_live:
        history = history.join(live.select("code", "date"), ["code", "date"], "left_anti")
    return history.unionByName(live)


def moving_averages(rows: DataFrame, lengths=MA_LENGTHS, value: str = "close", order: list[str] | None = None,
                    blank_rows: str = "n", floor_to_cents: bool = True, prefix: str = "ma") -> DataFrame:
    """Add ``<prefix>N`` per length N: the mean of ``value`` over the N rows ending at the row.

    ``blank_rows='n'`` leaves the first N rows of each code null (the chart's rule);
    ``'n-1'`` leaves the first N-1 (a full frame is enough). Frames count rows, not days.
    With ``floor_to_cents`` the mean is exact decimal, rounded down to 0.01; otherwise a double.
    """
    order = order or ["date"]
    w = Window.partitionBy("code").orderBy(*order)
    row_no = F.row_number().over(w)
    out = rows
    for n in lengths:
        frame = w.rowsBetween(-(n - 1), 0)
        total = F.sum(F.col(value)).over(frame)
        mean = floor_cents(F.floor(total * 100 / n) / 100) if floor_to_cents \
            else (total.cast("double") / n)
        enough = row_no > n if blank_rows == "n" else row_no >= n
        out = out.withColumn(f"{prefix}{n}", F.when(enough, mean))
    return out


def print_order_key(time_text: Column, seq: Column) -> Column:
    """One number ordering prints by time of day, then ``seq``: seconds * 10^19 + seq.

    A single DECIMAL(38,0) keeps ``min_by`` / ``max_by`` in a hash aggregate (a struct key
    would force a sort-based one). ``seq`` is a BIGINT, below 10^19, so the order is exact
    for ``HH:mm:ss`` times; a time of another shape has no key.
    """
    scale = F.lit("10000000000000000000").cast("decimal(38,0)")
    return (second_of_day(time_text).cast("decimal(38,0)") * scale + seq.cast("decimal(38,0)")).cast("decimal(38,0)")


def ohlc_from_ticks(ticks: DataFrame, per_minute: bool = False) -> DataFrame:
    """Open, high, low, close, volume and print count per code and day (or minute) from prints.

    Prints are counted once per ``seq``; null prices are left out; within a day prints are
    ordered by time, then ``seq``. With ``per_minute`` the bars are one-minute bars keyed by
    the ``HH:mm`` of the print time. Everything is one hash aggregate after the
    de-duplication. Days are de-duplicated by the row, which spreads a hot symbol over all
    tasks; minutes are small, so each stays whole and its prints are shuffled only once.
    """
    keys = ["code", "date"] + (["minute"] if per_minute else [])
    rows = ticks.withColumn("minute", F.substring("time", 1, 5)) if per_minute else ticks
    prints = distinct_prints(rows, *(keys if per_minute else [])).where(F.col("price").isNotNull())
    order_key = print_order_key(F.col("time"), F.col("seq"))
    daily = prints.groupBy(*keys).agg(
        F.min_by("price", order_key).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order_key).alias("close"), F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("prints"))
    return daily.select("code", text_date(F.col("date")).alias("date"), *(["minute"] if per_minute else []),
                        "open", "high", "low", "close", "volume", "prints")


def price_extremes(bars: DataFrame, start: str = HISTORY_START) -> DataFrame:
    """Per code: highest high and lowest low with their earliest dates, and close statistics."""
    rows = distinct_bars(bars, start)
    return rows.groupBy("code").agg(
        F.max("high").alias("max_high"),
        F.min_by("date", F.struct(-F.col("high"), "date")).alias("max_high_date"),
        F.min("low").alias("min_low"),
        F.min_by("date", F.struct("low", "date")).alias("min_low_date"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"),
        F.avg(F.col("close").cast("double")).alias("avg_close"))


def market_snapshot(bars: DataFrame) -> DataFrame:
    """Each code's latest bar with previous close, change, percent change, direction and list number."""
    rows = distinct_bars(bars)
    w = Window.partitionBy("code").orderBy(F.col("date").desc())
    latest = rows.select("code", "date", "close", "turnover", F.row_number().over(w).alias("rn"),
                         F.lead("close").over(w).alias("prev_close")).where(F.col("rn") == 1)
    change = (F.col("close") - F.col("prev_close")).cast(PRICE)
    snap = latest.select(
        "code", "date", "close", "prev_close", change.alias("change"),
        F.when(F.col("prev_close") != 0, (change * 100).cast("double") / F.col("prev_close").cast("double"))
        .alias("pct_change"),
        F.when(F.col("prev_close").isNull(), None).when(F.col("close") >= F.col("prev_close"), "up")
        .otherwise("down").alias("direction"),
        "turnover")
    numbered = global_positions(snap, [F.col("code").asc()], name="row_no")
    return numbered.select(F.col("row_no").cast("int"), "code", "date", "close", "prev_close", "change",
                           "pct_change", "direction", "turnover")


def watchlist_quotes(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Latest quotes for a watchlist ``(code, list_pos)``, a code listed twice keeping its first place."""
    first_place = watchlist.groupBy("code").agg(F.min("list_pos").alias("list_pos"))
    latest = latest_quotes(quotes).join(first_place, "code")
    up = F.col("price") >= F.col("pre_close")
    return latest.select(
        F.col("list_pos").cast("int"), "code", "name", "price", "pre_close",
        F.when(up, "up").otherwise("down").alias("direction"),
        F.when(F.col("pre_close") != 0,
               ((F.col("price") - F.col("pre_close")) * 100).cast("double") / F.col("pre_close").cast("double"))
        .alias("pct_change"))


# ---------------------------------------------------------------- quotes and ticks

SESSIONS = (("09:26:00", "11:30:01"), ("12:59:59", "15:00:00"))


def in_sessions(time_text: Column, sessions=SESSIONS) -> Column:
    """True when an ``HH:mm:ss`` time lies in one of the trading sessions, bounds included."""
    second = second_of_day(time_text)
    conds = [second.between(second_of_day(F.lit(a)), second_of_day(F.lit(b))) for a, b in sessions]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def conform_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ticks once per ``seq`` with a typed ``ts`` (UTC+8 local text); rejects set aside.

    Returns ``(good, quarantine)``; the quarantine holds rows with a null price or a date
    or time that does not parse, with a ``reason``.
    """
    rows = distinct_prints(ticks).withColumn("ts", local_instant(F.col("date"), F.col("time")))
    reason = F.when(F.col("price").isNull(), "null price").when(F.col("ts").isNull(), "bad date or time")
    tagged = rows.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select("seq", "code", "ts", "price", "volume", "side")
    bad = tagged.where(F.col("reason").isNotNull()).drop("ts")
    return good, bad


def intraday_series(ticks: DataFrame, date: Column) -> DataFrame:
    """One day's prints per code in time order, numbered from 1.

    The numbering is a global sort plus per-code offsets, so the busiest symbol's day is
    spread over many tasks.
    """
    rows = ticks.where(F.col("date") == date).distinct().where(F.col("price").isNotNull())
    numbered = group_positions(rows, ["code"], [F.col("time"), F.col("seq")])
    return numbered.select("code", F.col("pos").cast("int"), "time", "price", "seq")


def ticks_with_live_quotes(ticks: DataFrame, quotes: DataFrame, date: Column) -> DataFrame:
    """A day's trade prints followed by the day's polled quotes, everything kept as delivered."""
    t = ticks.where(F.col("date") == date).select("code", "time", "price", F.lit("tick").alias("source"))
    q = quotes.where(F.col("date") == date).select("code", "time", "price", F.lit("quote").alias("source"))
    return t.unionByName(q)


def chart_series(bars: DataFrame, start: str = HISTORY_START) -> DataFrame:
    """Per code and year: aligned ``labels`` (dates) and ``candles`` ([open, close, low, high]).

    A group is one symbol-year, at most 366 rows, so collecting it is bounded.
    """
    rows = distinct_bars(bars, start)
    packed = rows.groupBy("code", F.year("date").alias("year")).agg(
        F.sort_array(F.collect_list(F.struct("date", "open", "close", "low", "high"))).alias("bars"))
    return packed.select(
        "code", "year",
        F.transform("bars", lambda b: F.date_format(b["date"], "yyyy-MM-dd")).alias("labels"),
        F.transform("bars", lambda b: F.array(b["open"], b["close"], b["low"], b["high"])).alias("candles"))


def unpack_chart_series(series: DataFrame) -> DataFrame:
    """Inverse of :func:`chart_series`: one row per code and date again."""
    zipped = series.select("code", F.inline(F.arrays_zip("labels", "candles")))
    return zipped.select("code", F.col("labels").cast("date").alias("date"), F.col("candles")[0].alias("open"),
                         F.col("candles")[1].alias("close"), F.col("candles")[2].alias("low"),
                         F.col("candles")[3].alias("high"))


def revenue_leaderboard(box_office: DataFrame) -> DataFrame:
    """Daily box-office rank, share of the day, days on release and cumulative takings per film.

    On a day without any takings no film has a share (null).
    """
    from tessera.functions.text import strip_ws

    rows = box_office.withColumn("title", strip_ws(F.col("title"))).distinct() \
        .withColumn("report_date", text_date(F.col("report_date"))) \
        .withColumn("release_date", text_date(F.col("release_date")))
    day = Window.partitionBy("report_date")
    film = Window.partitionBy("title").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "report_date", "title", "takings",
        F.rank().over(day.orderBy(F.col("takings").desc())).cast("int").alias("rank"),
        F.try_divide(F.col("takings").cast("double") * 100, F.sum("takings").over(day).cast("double")).alias("share"),
        (F.datediff("report_date", "release_date") + 1).cast("int").alias("days_on_release"),
        F.sum("takings").over(film).cast(PRICE).alias("cumulative"))


def latest_news(news: DataFrame, top: int = 20, show_content: bool = True, year: int = 2026) -> DataFrame:
    """The newest ``top`` items (one per url, from its latest fetch) by their time text."""
    latest = news.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    items = news.join(latest, ["url", "fetched_at"], "left_semi").distinct()
    stamp = F.try_to_timestamp(F.concat(F.lit(f"{year}-"), F.col("time")), F.lit("yyyy-MM-dd HH:mm"))
    page = items.withColumn("_t", stamp).orderBy(F.col("_t").desc_nulls_last(), "url").limit(top)
    content = F.col("content") if show_content else F.lit(None).cast("string")
    return page.select(
        F.row_number().over(Window.orderBy(F.col("_t").desc_nulls_last(), "url")).cast("int").alias("pos"),
        "url", "classify", "title", "time", content.alias("content"))


def quote_json(quotes: DataFrame) -> DataFrame:
    """Each code's latest quote as one JSON object of strings: ``code, json``."""
    q = latest_quotes(quotes)
    record = F.struct(F.col("code"), F.col("name"), F.col("date"), F.col("time"),
                      F.col("price").cast("string").alias("price"))
    return q.select("code", F.to_json(record).alias("json"))


def complete_history(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Provider bars, and bars from trade prints for the days that the provider lacks, with averages.

    ``ma5, ma10, ma20`` run over the completed history and are null until enough rows exist.
    """
    columns = ["code", "date", "source", "open", "high", "low", "close", "volume"]
    provided = distinct_bars(bars).withColumn("source", F.lit("provider")).select(*columns)
    printed = ohlc_from_ticks(ticks).withColumn("source", F.lit("ticks")).select(*columns)
    missing = printed.join(provided.select("code", "date"), ["code", "date"], "left_anti")
    return moving_averages(provided.unionByName(missing), lengths=(5, 10, 20), floor_to_cents=False, blank_rows="n-1")


def signal_returns(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """What holding each code only after days with ``fast`` average above ``slow`` would have brought.

    ``code, bars, held, trades, signal_growth, hold_growth`` over the bars whose previous bar has both averages
    (floored to cents). That bar alone decides whether the next is held, so no close decides about itself.
    """
    w = Window.partitionBy("code").orderBy("date")
    rows = moving_averages(bars.select("code", "date", "close"), (fast, slow))
    before = {c: F.lag(c).over(w) for c in ("close", f"ma{fast}", f"ma{slow}")}
    last = F.col("last_close").cast("double")
    rows = rows.select("code", "date", "close", before["close"].alias("last_close"),
                       (before[f"ma{fast}"] > before[f"ma{slow}"]).alias("held")).where("held is not null")
    rows = rows.withColumn("ratio", F.when(last == 0, 1.0).otherwise(F.col("close").cast("double") / last)).withColumn(
        "bought", F.col("held") & ~F.coalesce(F.lag("held").over(w), F.lit(False)))
    return rows.groupBy("code").agg(
        F.count("*").alias("bars"), F.count_if("held").alias("held"), F.count_if("bought").alias("trades"),
        F.product(F.when(F.col("held"), F.col("ratio")).otherwise(1.0)).alias("signal_growth"),
        F.product("ratio").alias("hold_growth"))
