"""Streaming jobs run as a replay of the stored tables.

Each job lands the first half of its table in arrival order, runs the stream over it, stops, lands the rest and
runs again from the same checkpoint, then returns everything the stream published. The stop and restart is part
of every run, so recovery from the checkpoint is exercised each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources.replay import replay
from tessera.sources.tables import read_table
from tessera.streaming import feeds as sf
from tessera.streaming import prices as sp
from tessera.streaming import windows as sw

REPLAY = {"availableNow": True}

# Counts of windows that closed: end + 10 minutes at or before the last arrival.
_LATE_TOKENS_SQL = """
WITH p AS (SELECT post_id, any_value(created_at) AS created_at, any_value(received_at) AS received_at,
                  any_value(text) AS text FROM posts GROUP BY post_id),
tok AS (SELECT floor(epoch(created_at))::BIGINT AS s, epoch_us(received_at) AS recv,
               unnest(string_split(rtrim(text, ' '), ' ')) AS token
        FROM p WHERE NOT (length(text) > 0 AND length(rtrim(text, ' ')) = 0)),
win AS (SELECT (s // 2) * 2 + 2 * k AS we, token FROM tok, range(1, {steps} + 1) r(k)
        WHERE recv < ((s // 2) * 2 + 2 * k + 600) * 1000000),
cnt AS (SELECT we, token, count(*) AS n FROM win
        WHERE (we + 600) * 1000000 <= (SELECT epoch_us(max(received_at)) FROM posts) GROUP BY we, token)
"""

STREAM_COUNTS_60S_SQL = _LATE_TOKENS_SQL.format(steps=30) + """
SELECT to_timestamp(we - 60) AS window_start, to_timestamp(we) AS window_end, token, n FROM cnt
"""

STREAM_COUNTS_10S_SQL = _LATE_TOKENS_SQL.format(steps=5) + """
SELECT to_timestamp(we - 10) AS window_start, to_timestamp(we) AS window_end, token, n FROM cnt
"""

STREAM_TRENDING_SQL = _LATE_TOKENS_SQL.format(steps=30) + """
SELECT to_timestamp(we) AS window_end, rank::INT AS rank, token, n, distinct_tokens
FROM (SELECT we, token, n, row_number() OVER (PARTITION BY we ORDER BY n DESC, token) AS rank,
             count(*) OVER (PARTITION BY we) AS distinct_tokens FROM cnt)
WHERE rank <= 5
"""

POST_DEDUP_SQL = """
SELECT DISTINCT post_id, created_at, received_at, text, feature, "user".id AS user_id, "user".name AS user_name
FROM posts
"""

LIVE_PRICES_SQL = """
SELECT code, strptime(date || ' ' || time || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS ts,
       (floor(price * 100)::BIGINT * 0.01)::DECIMAL(18,2) AS price, polled_at
FROM quotes
WHERE (time BETWEEN '09:26:00' AND '11:30:01' OR time BETWEEN '12:59:59' AND '15:00:00')
  AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
"""


def _window_stream(spark: SparkSession, root: str, job: str, report, window_seconds: int, schema: str,
                   out: str | None) -> DataFrame:
    folder = out or work_dir(spark, job)
    posts = read_table(spark, root, "posts")

    def start(stream: DataFrame):
        return sw.run_window_counts(stream, f"{folder}/out", f"{folder}/checkpoint", report,
                                    window_seconds=window_seconds, trigger=REPLAY)

    replay(posts, "received_at", f"{folder}/landing", start)
    return sw.read_report(spark, f"{folder}/out", schema)


def stream_token_counts_60s(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Token counts per 60 s window sliding by 2 s over the post stream, 10 minutes' lateness."""
    return _window_stream(spark, root, "stream_counts_60s", sw.counts_report(60), 60,
                          "window_start timestamp, window_end timestamp, token string, n long", out)


def stream_token_counts_10s(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Token counts per 10 s window sliding by 2 s over the post stream, 10 minutes' lateness."""
    return _window_stream(spark, root, "stream_counts_10s", sw.counts_report(10), 10,
                          "window_start timestamp, window_end timestamp, token string, n long", out)


def stream_trending_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each closed 60 s window's top five, reported once, across a stop and restart."""
    return _window_stream(spark, root, "stream_trending", sw.top_k_report(5), 60,
                          "window_end timestamp, rank int, token string, n long, distinct_tokens long", out)


def post_stream_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The post stream with redelivered copies dropped, appended to a Parquet folder."""
    folder = out or work_dir(spark, "post_dedup")

    def start(stream: DataFrame):
        return sf.run_post_dedup(stream, f"{folder}/out", f"{folder}/checkpoint", trigger=REPLAY)

    replay(read_table(spark, root, "posts"), "received_at", f"{folder}/landing", start)
    return spark.read.parquet(f"{folder}/out/posts").drop("batch_id")


def stream_feed_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Poll responses flattened into new posts batch by batch, never repeating a post."""
    folder = out or work_dir(spark, "feed_ingest_stream")

    def start(stream: DataFrame):
        return sf.run_feed_ingest(stream, f"{folder}/out", f"{folder}/checkpoint", trigger=REPLAY)

    replay(read_table(spark, root, "feed_polls"), "fetched_at", f"{folder}/landing", start)
    return spark.read.schema(sf.POSTS_OUT + ", batch_id long").parquet(f"{folder}/out/posts").drop("batch_id")


def stream_live_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Polled quotes streamed into a live price table inside trading sessions."""
    folder = out or work_dir(spark, "live_prices")

    def start(stream: DataFrame):
        return sp.run_live_prices(stream, f"{folder}/prices", f"{folder}/checkpoint", trigger=REPLAY)

    replay(read_table(spark, root, "quotes"), "polled_at", f"{folder}/landing", start)
    return spark.read.parquet(f"{folder}/prices")


def stream_intraday_chart(spark: SparkSession, root: str, date: str | None = None, out: str | None = None) -> DataFrame:
    """Every symbol's chart of one day (by default the latest quoted): trade prints, then polled quotes as they arrive."""
    folder = out or work_dir(spark, "intraday_chart")
    quotes, prints = read_table(spark, root, "quotes"), read_table(spark, root, "ticks")
    day = date or quotes.agg(F.max("date")).first()[0] or ""
    prints.where(F.col("date") == day).write.parquet(f"{folder}/prints")

    def start(stream: DataFrame):
        ticks = spark.readStream.schema(prints.schema).parquet(f"{folder}/prints")
        return sp.run_intraday_chart(ticks, stream, day, f"{folder}/points", f"{folder}/checkpoint", trigger=REPLAY)

    replay(quotes, "polled_at", f"{folder}/landing", start)
    return spark.read.parquet(f"{folder}/points/ticks", f"{folder}/points/quotes")
