"""Feed jobs: body classification, status flattening, the posts table and the timeline."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS
from tessera.functions.text import decode_unicode_escapes
from tessera.operators import feeds as fd
from tessera.plans import feeds as plans


def test_classify_hand_made_bodies(spark):
    # made-up bodies covering each kind, including truncated and trailing-junk ones
    bodies = [
        (1, '{"statuses":[{"id":5,"text":"a"}]}'), (2, '{"statuses":[]}'),
        (3, '{"error_code":21327,"error":"expired_token","request":"/x"}'),
        (4, '{"error":"value:invalid","data":"since_id","message":"m"}'),
        (5, '<html>bad gateway</html>'), (6, ''), (7, '{"statuses":[{"id":1'),
        (8, '{"statuses":[]} junk'), (9, '{"statuses":[]}{"a":1}'), (10, '[1,2]'),
        (11, '{"other":1}'), (12, None), (13, '  {"statuses":[{"id":"7"}]}\n'),
        (14, '{"statuses":[]}]'), (15, '{"statuses":"x"}'),
    ]
    polls = spark.createDataFrame(bodies, "poll_id long, body string")
    got = {r.poll_id: r.kind for r in fd.classify_polls(polls).collect()}
    assert got == {1: "ok", 2: "empty", 3: "upstream_error", 4: "api_error", 5: "malformed", 6: "malformed",
                   7: "malformed", 8: "malformed", 9: "malformed", 10: "malformed", 11: "malformed",
                   12: "malformed", 13: "ok", 14: "malformed", 15: "malformed"}
    elements = fd.status_elements(fd.classify_polls(polls)).orderBy("poll_id").collect()
    assert [(r.poll_id, r.post_id, r.text) for r in elements] == [(1, 5, "a"), (13, None, None)]


def test_decode_unicode_escapes(spark):
    rows = [("a\\u7bb4\\u70e2b",), ("plain",), ("\\ud83d\\ude00!",), ("\\ud83d only",), ("bad \\u12",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(decode_unicode_escapes(F.col("t"))).collect()]
    assert got == ["a箴烢b", "plain", "\U0001F600!", "\\ud83d only", "bad \\u12"]


def test_created_at_parses_with_offset(spark):
    df = spark.createDataFrame([("Thu Mar 26 10:04:14 +0800 2026",), ("garbage",)], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(fd.parse_created_at(F.col("t")))).collect()]
    assert got == [1774490654, None]


@pytest.mark.parametrize("job,sql", [
    (plans.feed_error_split, plans.POLL_KINDS_SQL),
    (plans.status_texts, plans.STATUS_TEXTS_SQL),
    (plans.feed_trending_top5, plans.FEED_TOP5_SQL),
    (plans.timeline_slice, plans.TIMELINE_PAGE_SQL),
    (plans.timeline_feature_filter, plans.TIMELINE_ALL_POSTS_SQL),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root, sql))


def test_ingest_batch_outputs(spark, sf, scratch):
    folder = f"{scratch}/ingest"
    posts = plans.feed_ingest_batch(spark, sf, out=folder)
    assert_same(posts, duck(sf, plans.FEED_POSTS_SQL))
    errors = spark.read.parquet(f"{folder}/errors")
    kinds = duck(sf, plans.POLL_KINDS_SQL)
    assert errors.count() == int((~kinds.kind.isin(["ok", "empty"])).sum())
    assert spark.read.parquet(f"{folder}/quarantine").count() == int((kinds.kind == "malformed").sum())


def test_timeline_page_bounds(spark, sf):
    ids = sorted({r.post_id for r in spark.read.parquet(f"{sf}/posts.parquet").select("post_id").collect()},
                 reverse=True)
    page2 = plans.timeline_slice(spark, sf, since_id=ids[50], max_id=ids[5], count=10, page=2).collect()
    assert [r.post_id for r in sorted(page2, key=lambda r: r.pos)] == ids[15:25]
    assert [r.pos for r in sorted(page2, key=lambda r: r.pos)] == list(range(1, 11))
    assert plans.timeline_slice(spark, sf, count=500, page=10 ** 6).count() == 0


def test_feature_filter_trims_user(spark, sf):
    trimmed = plans.timeline_feature_filter(spark, sf, feature=2, trim_user=1)
    assert trimmed.where("user_name IS NOT NULL OR feature <> 2").count() == 0
    assert trimmed.count() == spark.read.parquet(f"{sf}/posts.parquet").where("feature = 2") \
        .select("post_id").distinct().count()


def test_archive_roundtrip(spark, sf, scratch):
    got = plans.text_archive_roundtrip(spark, sf, out=f"{scratch}/archive")
    assert_same(got, duck(sf, plans.ARCHIVE_LINES_SQL))


def test_repeated_key_and_empty_timeline_are_good(spark):
    # made-up poll bodies for the test
    from tessera.operators import feeds as fd

    rows = [(1, "e", None, 200, '{"statuses": [], "total": 1, "total": 2}'), (2, "e", None, 200, '{"statuses": [')]
    polls = fd.classify_polls(spark.createDataFrame(rows, SCHEMAS["feed_polls"]))
    assert {r.poll_id: r.kind for r in polls.collect()} == {1: "empty", 2: "malformed"}
    assert [r.poll_id for r in fd.poll_errors(polls).collect()] == [2]
