"""Trending jobs: tokenising rules, window arithmetic and the SQL statements of each report."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.functions.text import split_tokens
from tessera.operators import trending as tr
from tessera.plans import trending as plans


def _posts(spark, rows):
    return spark.createDataFrame(rows, "post_id long, created_at timestamp, text string")


def test_split_follows_java_split(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x\ty\nz",), ("a a B b",)], "text string")
    got = [r[0] for r in df.select(split_tokens(F.col("text"))).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty\nz"], ["a", "a", "B", "b"]]


def test_one_post_counts_occurrences(spark):
    t = dt.datetime(2026, 3, 26, 0, 0, 7, tzinfo=dt.timezone.utc)
    out = tr.trending_top_k(_posts(spark, [(1, t, "a a B b")])).where(F.col("rank") <= 5)
    rows = out.orderBy("window_end", "rank").collect()
    ends = sorted({r.window_end for r in rows})
    # second 7 lies in the 30 windows ending at seconds 8, 10, ..., 66
    assert len(ends) == 30
    assert ends[0].astimezone(dt.timezone.utc).second == 8
    first = [(r.token, r.n, r.distinct_tokens) for r in rows if r.window_end == ends[0]]
    assert first == [("a", 2, 3), ("B", 1, 3), ("b", 1, 3)]


def test_repeated_posts_count_once(spark):
    t = dt.datetime(2026, 3, 26, 0, 0, 1, tzinfo=dt.timezone.utc)
    once = tr.window_distinct_tokens(_posts(spark, [(1, t, "x y")]))
    twice = tr.window_distinct_tokens(_posts(spark, [(1, t, "x y"), (1, t, "x y")]))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_hot_token_spans_buckets(spark):
    # one token every second for two hours crosses bucket edges of the event sweep
    start = dt.datetime(2026, 3, 26, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(seconds=i), "hot") for i in range(7200)]
    counts = tr.sliding_counts(tr.pane_counts(tr.post_tokens(_posts(spark, rows), keep=["created_at"]),
                                              "created_at"), bucket_seconds=600)
    full = counts.where(F.col("window_end_s") - 60 >= int(start.timestamp())) \
        .where(F.col("window_end_s") <= int(start.timestamp()) + 7200)
    assert {r.n for r in full.collect()} == {60}


@pytest.mark.parametrize("job,sql", [
    (plans.trending_top5_60s, plans.TOP5_TOKENS_PER_WINDOW_SQL),
    (plans.hashtag_trending_60s, plans.TOP5_HASHTAGS_PER_WINDOW_SQL),
    (plans.window_distinct_tokens, plans.DISTINCT_TOKENS_PER_WINDOW_SQL),
    (plans.post_tokens, plans.POST_TOKENS_SQL),
    (plans.token_counts, plans.TOKEN_COUNTS_SQL),
    (plans.hashtag_counts, plans.HASHTAG_COUNTS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_report_lines(spark, sf, scratch):
    got = plans.trending_report_lines(spark, sf, out=f"{scratch}/report")
    assert_same(got, duck(sf, plans.REPORT_LINES_SQL))
    # tokens may hold newlines, so compare the whole text rather than line counts
    files = spark.read.text(f"{scratch}/report/report", wholetext=True) \
        .withColumn("f", F.input_file_name()).orderBy("f").collect()
    written = "".join(r.value for r in files)
    expected = "".join(r.line + "\n" for r in got.orderBy("window_end", "line_no").collect())
    assert written == expected


def test_approx_bounds(spark, sf):
    exact = duck(sf, plans.TOP5_TOKENS_PER_WINDOW_SQL.replace("WHERE rank <= 5", ""))
    approx = plans.trending_top5_approx(spark, sf).toPandas()
    exact["we"] = exact.window_end.dt.tz_convert("UTC").dt.tz_localize(None)
    approx["we"] = approx.window_end.dt.tz_localize(None) if approx.window_end.dt.tz is None else \
        approx.window_end.dt.tz_convert("UTC").dt.tz_localize(None)
    totals = exact.groupby("we").n.sum()
    fifth = exact[exact["rank"] == 5].set_index("we").n
    c = exact.set_index(["we", "token"]).n
    for r in approx.itertuples():
        cap = 0.01 * totals[r.we]
        true = c.get((r.we, r.token), 0)
        assert true <= r.est <= true + cap
        assert true >= fifth.get(r.we, 0) - cap
    got = set(zip(approx.we, approx.token))
    for r in exact.itertuples():
        if r.n > fifth.get(r.we, 0) + 0.01 * totals[r.we]:
            assert (r.we, r.token) in got


def test_approx_distinct_within_error(spark, sf):
    exact = duck(sf, plans.DISTINCT_TOKENS_PER_WINDOW_SQL)
    approx = plans.window_distinct_tokens_approx(spark, sf).toPandas()
    assert len(approx) == len(exact)
    exact["we"] = exact.window_end.dt.tz_convert("UTC").dt.tz_localize(None)
    approx["we"] = approx.window_end.dt.tz_localize(None) if approx.window_end.dt.tz is None else \
        approx.window_end.dt.tz_convert("UTC").dt.tz_localize(None)
    merged = exact.merge(approx, on="we")
    rel = (merged.approx_distinct - merged.distinct_tokens).abs() / merged.distinct_tokens
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15
