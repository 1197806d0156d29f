"""Plan checks: no cross products or nested-loop joins, no row-at-a-time Python, partial top-k,
and results that do not depend on the session time zone."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tessera.operators import market as operators
from tessera.plans import changes, corpus, feeds, market, site, trending, weblogs

BATCH_JOBS = {
    "trending": [trending.trending_top5_60s, trending.hashtag_trending_60s, trending.window_distinct_tokens,
                 trending.token_counts, trending.post_tokens, trending.trending_top5_approx,
                 trending.window_distinct_tokens_approx],
    "feeds": [feeds.feed_error_split, feeds.status_texts, feeds.feed_trending_top5, feeds.timeline_slice],
    "market": [market.candle_chart, market.ohlc_from_ticks, market.market_snapshot, market.watchlist_quotes,
               market.intraday_series, market.revenue_leaderboard, market.latest_news, market.chart_series],
    "site": [site.blog_threads, site.latest_comments, site.table_counts, site.blog_key_lookup,
             site.comment_admin_listing],
    "changes": [changes.validate_registrations, changes.change_permissions, changes.parent_check,
                changes.update_blogs],
    "corpus": [corpus.corpus_outline, corpus.corpus_footnotes, corpus.corpus_table_cells, corpus.corpus_render],
    "weblogs": [weblogs.route_classify, weblogs.request_params, weblogs.request_cookies],
}
ALL = [job for jobs in BATCH_JOBS.values() for job in jobs]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", ALL, ids=lambda j: j.__name__)
def test_no_cross_products_or_row_udfs(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if job is not corpus.corpus_outline:
        assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [trending.trending_top5_60s, trending.hashtag_trending_60s, site.latest_comments],
                         ids=lambda j: j.__name__)
def test_top_k_limits_before_the_shuffle(spark, data_dir, job):
    assert "WindowGroupLimit" in _plan(job(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("job", [site.comment_admin_listing, weblogs.route_traffic, market.tick_timestamps,
                                 feeds.feed_ingest_batch, changes.time_ordered_ids],
                         ids=lambda j: j.__name__)
def test_results_ignore_session_time_zone(spark, sf, job):
    def run():
        df = job(spark, sf)
        cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
                else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    before = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@pytest.mark.parametrize("job", [market.tick_timestamps, market.ohlc_from_ticks, market.ohlc_minute_bars], ids=lambda j: j.__name__)
def test_prints_are_dealt_out_before_repeats_are_removed(spark, data_dir, job):
    tree = _plan(job(spark, f"{data_dir}/sf0.001")).split("\n\n")[0]
    assert tree.rindex("HashAggregate") < tree.rindex("Exchange")  # the deepest steps come last


def test_minutes_are_shuffled_once(spark, data_dir):
    assert _plan(market.ohlc_minute_bars(spark, f"{data_dir}/sf0.001")).split("\n\n")[0].count("Exchange") == 1


@pytest.mark.parametrize("groups", [[], ["code", "date"]])
def test_more_prints_take_more_tasks(spark, monkeypatch, groups):
    monkeypatch.setattr(operators, "PRINTS_PER_TASK", 100)
    ticks = spark.range(1000).selectExpr("id % 950 as seq", "string(id % 950 % 90) as code", "'2026-03-02' as date")
    found = operators.distinct_prints(ticks, *groups)
    assert ", 10), REPARTITION_BY_NUM" in _plan(found) and found.count() == 950
