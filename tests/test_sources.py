"""Polled and requested timelines: the readers of real endpoints, and the feed jobs on recorded answers."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import feeds as feed_plans
from tessera.plans import sources as plans
from tessera.sources import http


def test_fetch_never_raises(scratch):
    path = os.path.join(scratch, "one.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"statuses":[]}')
    assert http.fetch("file://" + path) == (200, '{"statuses":[]}', None)
    status, body, error = http.fetch("http://127.0.0.1:9/unreachable", timeout=1)
    assert status is None and body is None and error


def test_polls_never_fall_behind_a_checkpoint(monkeypatch):
    now, options = [1000.0], {"endpoints": json.dumps(["x", "y"]), "interval_seconds": "10"}
    monkeypatch.setattr(http.time, "time", lambda: now[0])
    first = http.PollReader(options)
    start, end = first.initialOffset(), first.latestOffset()
    assert [p.number for p in first.partitions(start, end)] == [100, 100] and first.partitions(end, end) == []
    now[0] += 35
    again = http.PollReader(options)  # after a restart
    assert [(p.endpoint, p.number) for p in again.partitions(end, again.latestOffset())] == [("x", 103), ("y", 103)]


def test_poll_stream_goes_on_after_a_restart(spark, scratch):
    path = os.path.join(scratch, "timeline.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("{}")
    for _ in range(2):
        query = http.poll_stream(spark, [f"file://{path}"], 0.01).writeStream.format("parquet").option(
            "path", f"{scratch}/polls").option("checkpointLocation", f"{scratch}/polls-checkpoint").trigger(availableNow=True)
        query.start().awaitTermination()
    found = spark.read.parquet(f"{scratch}/polls")
    assert found.select("poll_id").distinct().count() == found.where("http_status = 200 and body = '{}'").count() == 2


def test_bounds_limit_what_is_requested(spark, scratch):
    log = os.path.join(scratch, "sent.txt")

    def transport(url, timeout):
        with open(log, "a", encoding="utf-8") as fh:
            fh.write(url + "\n")
        return (500, None, "down") if "count=7" in url else (200, "{}", None)

    rows = [(1, 0, 50, 7, None), (2, 90, 120, None, 2), (3, None, None, None, None), (4, 300, 0, None, None)]
    requests = spark.createDataFrame(rows, "n int, since_id long, max_id long, count int, page int").selectExpr(
        "*", "null as feature", "null as trim_user")
    bounded = http.bound_requests(requests, since_id=100, max_id=200)
    sent = http.fetch_requests(bounded.withColumn("url", http.request_address(F.lit("a/b"))), transport=transport)
    assert {r["n"]: r["http_status"] for r in sent.collect()} == {2: 200, 3: 200}
    with open(log, encoding="utf-8") as fh:
        assert sorted(fh.read().split()) == ["a/b.json?since_id=100&max_id=120&page=2", "a/b.json?since_id=100&max_id=200"]
    everyone = http.fetch_requests(requests.withColumn("url", http.request_address(F.lit("a/b"))), transport=transport)
    assert {r["n"]: r["http_status"] for r in everyone.collect()} == {1: 500, 2: 200, 3: 200, 4: 200}


def statuses(body):
    """Numeric post ids of a good answer, or None."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or "error" in doc or not isinstance(doc.get("statuses"), list):
        return None
    return {s["id"] for s in doc["statuses"] if isinstance(s, dict) and isinstance(s.get("id"), int)}


@pytest.mark.parametrize("slices", [1, 3])
def test_polled_feed_credits_every_post_once(spark, sf, scratch, slices):
    folder = f"{scratch}/polled-feed-{slices}"
    log = plans.poll_feed_to_posts(spark, sf, folder, slices).collect()
    places, seen, expected = defaultdict(int), set(), {}
    for r in spark.read.parquet(f"{sf}/feed_polls.parquet").orderBy("fetched_at", "poll_id").collect():
        places[r["endpoint"]] += 1
        held = statuses(r["body"]) or set()
        expected[r["endpoint"], places[r["endpoint"]]] = (r["http_status"], len(held), len(held - seen))
        seen |= held
    assert {(r["endpoint"], r["poll_no"]): (r["http_status"], r["n_posts"], r["new_posts"]) for r in log} == expected
    posts = spark.read.parquet(f"{folder}/posts")
    assert posts.count() == sum(r["new_posts"] for r in log) == len(seen)
    assert spark.read.parquet(f"{folder}/responses").count() == len(log)


def test_requests_and_backfill_match_a_plain_count(spark, sf, scratch):
    requests = spark.read.parquet(f"{sf}/timeline_requests.parquet").collect()
    sent = {r["request_id"]: r["request"] for r in plans.rest_batch_source(spark, sf).collect()}
    assert len(sent) == len(requests)
    names = ["since_id", "max_id", "count", "page", "feature", "trim_user"]
    for r in requests:
        query = "&".join(f"{n}={r[n]}" for n in names if r[n] is not None)
        assert sent[r["request_id"]] == re.sub(r"\?$", "", f"{r['resource']}.json?{query}")

    known = set().union(*(statuses(r[0]) or set() for r in spark.read.parquet(f"{sf}/feed_polls.parquet").select("body").collect()))
    pages, posts, expected = defaultdict(dict), defaultdict(set), {}
    for r in requests:
        held, page = statuses(r["body"]), r["page"] or 1
        posts[r["crawl_id"]] |= held or set()
        if held is not None:
            pages[r["crawl_id"]][page] = pages[r["crawl_id"]].get(page, False) or not held
    for crawl in sorted(posts):
        page = 1
        while pages[crawl].get(page) is False:
            page += 1
        expected[crawl] = (len(posts[crawl]), len(posts[crawl] - known), None if page in pages[crawl] else page)
        known |= posts[crawl]
    found = plans.timeline_backfill(spark, sf, f"{scratch}/backfill")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    added = spark.read.parquet(f"{scratch}/backfill/posts")
    assert added.count() == sum(n for _, n, _ in expected.values())
    assert added.columns == feed_plans.feed_ingest_batch(spark, sf, out=f"{scratch}/backfill-form").columns
