"""Price streams: polled quotes inside trading sessions, and a day's chart of trade prints and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.timefmt import local_instant
from tessera.operators.market import floor_cents, in_sessions


def live_prices(quotes_stream: DataFrame) -> DataFrame:
    """``code, ts, price, polled_at`` for every quote whose time lies in a trading session."""
    kept = quotes_stream.where(in_sessions(F.col("time")))
    return kept.select("code", local_instant(F.col("date"), F.col("time")).alias("ts"),
                       floor_cents(F.col("price")).alias("price"), "polled_at")


def run_live_prices(quotes_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Append live prices to ``out``; the file sink and checkpoint make each source row land once."""
    return (live_prices(quotes_stream).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def run_intraday_chart(prints_stream: DataFrame, quotes_stream: DataFrame, date: str, out: str, checkpoint: str,
                       trigger: dict | None = None):
    """A day's chart points under ``out``: all trade prints of ``date`` first, then its quotes as they arrive.

    The prints are read to their end before the quotes start. Each part has its own checkpoint, so after a stop
    anywhere the next call goes on where the last one was: prints already written are not read again. Every source
    row inside the day (for quotes, inside the trading sessions) becomes one point, repeats included.
    """
    def points(stream: DataFrame, source: str):
        ts = local_instant(F.col("date"), F.col("time")).alias("ts")
        return (stream.select("code", ts, floor_cents(F.col("price")).alias("price"), F.lit(source).alias("source"))
                .writeStream.format("parquet").option("path", f"{out}/{source}s").option("checkpointLocation", f"{checkpoint}/{source}s"))

    points(prints_stream.where(F.col("date") == date), "tick").trigger(availableNow=True).start().awaitTermination()
    day = quotes_stream.where((F.col("date") == date) & in_sessions(F.col("time")))
    return points(day, "quote").trigger(**(trigger or {"processingTime": "2 seconds"})).start()
