"""Jobs over polled and requested timelines, replaying the provider's recorded answers.

The tables hold what the provider answered, so the jobs run on them as they would on live answers of
``tessera.sources.http``: a polling stream, and one answer per request row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import feeds as fd
from tessera.operators.ordering import group_positions
from tessera.session import work_dir
from tessera.sources.http import request_address
from tessera.sources.replay import replay
from tessera.sources.tables import read_table
from tessera.streaming.feeds import run_polled_feed

NOW = {"availableNow": True}


def poll_feed_to_posts(spark: SparkSession, root: str, out: str | None = None, slices: int = 2) -> DataFrame:
    """Poll the endpoints, land and flatten the responses, and tell what each response brought.

    The posts, errors and responses are tables beside the returned log, under ``out``. The stream is stopped and
    restarted between slices.
    """
    folder = out or work_dir(spark, "polled_feed")
    replay(read_table(spark, root, "feed_polls"), "fetched_at", f"{folder}/polled",
           lambda stream: run_polled_feed(stream, folder, f"{folder}/checkpoint", trigger=NOW), slices)
    log = group_positions(spark.read.parquet(f"{folder}/log"), ["endpoint"], [F.col("fetched_at"), F.col("poll_id")], "poll_no")
    return log.select("endpoint", "poll_no", "http_status", "kind", "n_posts", "new_posts")


def http_poll_source(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per polled response: ``endpoint, poll_id, fetched_at, http_status, body``."""
    folder = out or work_dir(spark, "http_poll")

    def start(stream: DataFrame):
        return (stream.select("endpoint", "poll_id", "fetched_at", "http_status", "body").writeStream.format("parquet")
                .option("path", f"{folder}/responses").option("checkpointLocation", f"{folder}/checkpoint").trigger(**NOW).start())

    replay(read_table(spark, root, "feed_polls"), "fetched_at", f"{folder}/polled", start)
    return spark.read.parquet(f"{folder}/responses")


def rest_batch_source(spark: SparkSession, root: str) -> DataFrame:
    """One row per timeline request: the address sent, and the answer's status, kind and body."""
    answers = fd.classify_polls(read_table(spark, root, "timeline_requests"))
    return answers.select("request_id", request_address(F.col("resource")).alias("request"), "http_status", "kind", "body")


def timeline_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the older posts that crawls found and polling missed, and tell where each crawl must resume.

    Returns ``crawl_id, posts, new_posts, next_page``; the added posts and the failed answers are written under ``out``.
    A post that several crawls found counts as new for the one with the smallest id. ``next_page`` is the first page
    without a good answer, or null if an empty page before it shows that the crawl reached the end.
    """
    folder = out or work_dir(spark, "backfill")
    answers = fd.classify_polls(read_table(spark, root, "timeline_requests").withColumns(
        {"page": F.coalesce("page", F.lit(1)), "poll_id": F.col("request_id"), "endpoint": F.col("resource"),
         "fetched_at": F.col("requested_at")}))
    fd.poll_errors(answers).write.parquet(f"{folder}/errors")
    found = fd.status_elements(answers, keep=["crawl_id", "poll_id", "fetched_at"]).where("post_id is not null")
    polled = fd.status_elements(fd.classify_polls(read_table(spark, root, "feed_polls"))).select("post_id").distinct()
    owners = found.groupBy("post_id").agg(F.min("crawl_id").alias("crawl_id")).join(polled, "post_id", "left_anti")
    owners.write.parquet(f"{folder}/owners")
    owners = spark.read.parquet(f"{folder}/owners")
    fd.feed_posts(found.join(owners.select("post_id"), "post_id", "left_semi")).write.parquet(f"{folder}/posts")

    with_posts = found.select("poll_id").distinct().withColumn("held", F.lit(True))
    good = answers.where(F.col("kind").isin("ok", "empty")).join(with_posts, "poll_id", "left")
    pages = good.where("page >= 1").groupBy("crawl_id", "page").agg(F.bool_or(F.col("held").isNull()).alias("ended"))
    place = F.row_number().over(Window.partitionBy("crawl_id").orderBy("page"))  # one crawl's pages
    unbroken = pages.withColumn("place", place).where("page = place").groupBy("crawl_id").agg(
        (F.max("page") + 1).alias("next"), F.bool_or("ended").alias("ended"))
    return (
        answers.select("crawl_id").distinct()
        .join(found.groupBy("crawl_id").agg(F.countDistinct("post_id").alias("posts")), "crawl_id", "left")
        .join(owners.groupBy("crawl_id").agg(F.count("*").alias("new_posts")), "crawl_id", "left")
        .join(unbroken, "crawl_id", "left").fillna(0, ["posts", "new_posts"])
        .select("crawl_id", "posts", "new_posts",
                F.when(F.coalesce("ended", F.lit(False)), None).otherwise(F.coalesce("next", F.lit(1))).cast("int").alias("next_page")))
