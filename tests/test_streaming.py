"""Streaming jobs: replayed with a stop and restart, compared with the same result in SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.plans import feeds as feed_plans
from tessera.plans import streaming as plans


@pytest.mark.parametrize("job,sql", [
    (plans.stream_token_counts_60s, plans.STREAM_COUNTS_60S_SQL),
    (plans.stream_token_counts_10s, plans.STREAM_COUNTS_10S_SQL),
    (plans.stream_trending_report, plans.STREAM_TRENDING_SQL),
    (plans.post_stream_dedup, plans.POST_DEDUP_SQL),
    (plans.stream_live_prices, plans.LIVE_PRICES_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_matches_sql(spark, request, scratch, job, sql, which):
    root = request.getfixturevalue(which)
    got = job(spark, root, out=f"{scratch}/{job.__name__}-{which}")
    assert_same(got, duck(root, sql))


def test_feed_ingest_stream_matches_batch(spark, sf, scratch):
    got = plans.stream_feed_ingest(spark, sf, out=f"{scratch}/feed-stream")
    batch = feed_plans.feed_ingest_batch(spark, sf, out=f"{scratch}/feed-batch")
    assert got.count() == got.select("post_id").distinct().count()
    cols = ["post_id", "created_at", "text", "feature", "user_id", "user_name"]
    assert got.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(got.select(*cols)).count() == 0
    polls = spark.read.parquet(f"{sf}/feed_polls.parquet")
    first = got.join(polls.select(F.col("poll_id").alias("first_poll_id"), "fetched_at"), "first_poll_id")
    assert first.join(batch.select("post_id", "first_fetched_at"), "post_id") \
        .where("fetched_at <> first_fetched_at").count() == 0


def test_window_report_is_idempotent_on_rerun(spark, sf, scratch):
    folder = f"{scratch}/rerun"
    once = plans.stream_trending_report(spark, sf, out=folder).count()
    # a second run delivers every post again: all are known, and no window is reported twice
    again = plans.stream_trending_report(spark, sf, out=folder)
    assert again.count() == once


def test_streamed_text_archive_equals_batch_archive(spark, sf, scratch):
    from tessera.sources.archive import archive_texts, read_archive_lines
    from tessera.sources.replay import replay
    from tessera.sources.tables import read_table
    from tessera.streaming.feeds import run_text_archive

    posts = read_table(spark, sf, "posts")
    replay(posts, "received_at", f"{scratch}/archive-landing", lambda stream: run_text_archive(
        stream, f"{scratch}/archive-stream", f"{scratch}/archive-ck", trigger={"availableNow": True}), slices=3)
    archive_texts(posts, f"{scratch}/archive-batch")
    streamed = read_archive_lines(spark, f"{scratch}/archive-stream")
    batch = read_archive_lines(spark, f"{scratch}/archive-batch")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_out_of_order_delivery_repeats_no_window(spark, scratch):
    # made-up posts: the second file brings older arrivals, and a copy of the first post
    from tessera.sources.tables import SCHEMAS
    from tessera.streaming import windows as sw

    def post(key, at, text):
        return (key, at, at, text, 1, None)

    times = spark.sql("SELECT timestamp'2026-03-02 10:00:00' AS a, timestamp'2026-03-02 11:00:00' AS b").first()
    folder = f"{scratch}/out-of-order"
    for rows in ([post(1, times.a, "x"), post(2, times.b, "y")], [post(3, times.a, "late"), post(1, times.a, "x")]):
        spark.createDataFrame(rows, SCHEMAS["posts"]).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        stream = spark.readStream.schema(SCHEMAS["posts"]).parquet(f"{folder}/landing")
        sw.run_window_counts(stream, f"{folder}/out", f"{folder}/checkpoint", sw.counts_report(60),
                             trigger={"availableNow": True}).awaitTermination()
    found = sw.read_report(spark, f"{folder}/out", "window_end timestamp, token string, n long")
    assert found.count() == found.select("window_end", "token").distinct().count() == 30
    late = spark.read.parquet(f"{folder}/out/late")  # a post delivered after its windows were reported
    assert late.where("token = 'late' and n = 1").count() == late.count() == 30


def test_intraday_chart_matches_its_tables(spark, sf, scratch):
    got = plans.stream_intraday_chart(spark, sf, out=f"{scratch}/intraday")
    assert_same(got, duck(sf, """
        WITH day AS (SELECT max(date) AS d FROM quotes),
        rows AS (SELECT code, date, time, price, 'tick' AS source FROM ticks, day WHERE date = d
                 UNION ALL SELECT code, date, time, price, 'quote' FROM quotes, day WHERE date = d
                   AND (time BETWEEN '09:26:00' AND '11:30:01' OR time BETWEEN '12:59:59' AND '15:00:00'))
        SELECT code, strptime(date || ' ' || time || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS ts,
               (floor(price * 100)::BIGINT * 0.01)::DECIMAL(18,2) AS price, source FROM rows"""))
