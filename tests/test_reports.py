"""Reports that join several of the feed, market and site jobs, each against its SQL statement."""

from __future__ import annotations

import random

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.operators import site as site_tables
from tessera.operators.trending import trending_runs
from tessera.plans import feeds, market, site, trending


@pytest.mark.parametrize("job,sql", [
    (trending.trending_runs, trending.TRENDING_RUNS_SQL),
    (site.blog_engagement, site.BLOG_ENGAGEMENT_SQL),
    (site.refresh_author_copies, site.STALE_AUTHOR_COPIES_SQL),
    (market.daily_history_refresh, market.DAILY_HISTORY_SQL),
    (feeds.feed_coverage, feeds.FEED_COVERAGE_SQL),
    (trending.breaking_topics, trending.BREAKING_TOPICS_SQL),
    (site.related_blogs, site.RELATED_BLOGS_SQL),
    (market.chart_signal_returns, market.SIGNAL_RETURNS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_a_stay_over_the_hour_is_one_run(spark):
    rows = [(s, "a", 1 + s % 3, 5) for s in range(3590, 3612, 2)] + [(3616, "a", 1, 9), (3618, "b", 2, 1)]
    top = spark.createDataFrame(rows, "s long, token string, rank int, n long").withColumn("window_end", F.timestamp_seconds("s"))
    got = [(r.token, r.windows, r.best_rank, r.peak_n, r.peak) for r in trending_runs(top).select(
        "*", F.unix_timestamp("peak_end").alias("peak")).orderBy("token", "first_end").collect()]
    assert got == [("a", 11, 1, 5, 3590), ("a", 1, 1, 9, 3616), ("b", 1, 2, 1, 3618)]


@pytest.mark.parametrize("busy", [0, 3, 100])
def test_related_blogs_need_no_pairs_of_busy_readers(spark, scratch, monkeypatch, busy):
    """Made-up readers: one reads everything, some read much, most read little."""
    monkeypatch.setattr(site_tables, "BUSY_READER", busy)
    draw = random.Random(5)
    read = {(f"b{b}", f"u{u}") for u in range(40) for b in draw.sample(range(60), 25 if u < 4 else draw.randint(1, 4))}
    read |= {(f"b{b}", "all") for b in range(60)}
    of = {b: {u for x, u in read if x == b} for b, _ in read}
    expected = set()
    for a in of:
        near = sorted((-len(of[a] & of[b]) / len(of[a] | of[b]), -len(of[a] & of[b]), b) for b in of if b != a)[:5]
        expected |= {(a, k, b, -n, -s) for k, (s, n, b) in enumerate(near, 1)}
    folder = f"{scratch}/related-{busy}"
    found = site_tables.related_blogs(spark.createDataFrame([(b,) for b in of], "id string"),
                                         spark.createDataFrame(sorted(read), "blog_id string, user_id string"), folder)
    assert {tuple(r) for r in found.collect()} == expected
    if busy == 100:
        assert spark.read.parquet(f"{folder}/met").count() == 0


def test_blogs_with_the_same_busy_reader_are_not_paired(spark, scratch):
    n = site_tables.BUSY_READER + 50
    blogs = spark.range(n).selectExpr("cast(id as string) as id")
    folder = f"{scratch}/related-one"
    found = site_tables.related_blogs(blogs, blogs.selectExpr("id as blog_id", "'reader' as user_id"), folder)
    assert found.count() == 5 * n and spark.read.parquet(f"{folder}/met").count() == 1
