"""Feed streams: redelivered posts removed, poll responses flattened into new posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import feeds as fd
from tessera.streaming.seen import unseen

POSTS_OUT = "post_id long, created_at timestamp, text string, feature int, user_id long, user_name string, " \
            "first_poll_id long"


def run_post_dedup(posts_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Publish each post once under ``out/posts``, however late its redelivered copies come."""
    def process(batch: DataFrame, batch_id: int) -> None:
        unique = unseen(batch, batch_id, "post_id", "received_at", f"{out}/seen")
        unique.select("post_id", "created_at", "received_at", "text", "feature", F.col("user.id").alias("user_id"),
                      F.col("user.name").alias("user_name")).write.mode("overwrite").parquet(f"{out}/posts/batch_id={batch_id}")
        unique.unpersist()

    return (posts_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def publish_posts(classified: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Write a batch's errors and its posts that no earlier batch held; returns them with their first ``endpoint``."""
    fd.poll_errors(classified).write.mode("overwrite").parquet(f"{out}/errors/batch_id={batch_id}")
    elements = fd.status_elements(classified, keep=["endpoint", "poll_id", "fetched_at"]).where(F.col("post_id").isNotNull())
    content = F.struct(fd.parse_created_at(F.col("created_at_text")).alias("created_at"), "text", "feature",
                       "user_id", "user_name", F.col("poll_id").alias("first_poll_id"), "endpoint")
    first = F.min_by(content, F.struct("fetched_at", "poll_id", "endpoint"))
    firsts = elements.groupBy("post_id").agg(first.alias("c")).select("post_id", "c.*")
    firsts = unseen(firsts, batch_id, "post_id", "created_at", f"{out}/seen")
    firsts.drop("endpoint").write.mode("overwrite").parquet(f"{out}/posts/batch_id={batch_id}")
    return firsts


def run_polled_feed(polls_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """The feed job end to end: land each response of a polling source, publish its posts, and log what it brought.

    Under ``out``: ``responses`` as fetched, ``posts`` (one row per post id), ``errors``, and ``log`` with one row per
    response: n_posts, the distinct posts it held, and new_posts, those that no earlier response of any endpoint
    held. Everything is written under the batch id, so a batch that is run again replaces its own output. A
    response is known by its endpoint and poll_id.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        landed, key = f"{out}/responses/batch_id={batch_id}", ["endpoint", "poll_id"]
        batch.select(*key, "fetched_at", "http_status", "body").dropDuplicates(key).write.mode("overwrite").parquet(landed)
        classified = fd.classify_polls(batch.sparkSession.read.parquet(landed))
        firsts = publish_posts(classified, batch_id, out)
        held = fd.status_elements(classified, keep=key).groupBy(*key).agg(F.countDistinct("post_id").alias("n_posts"))
        new = firsts.groupBy("endpoint", F.col("first_poll_id").alias("poll_id")).agg(F.count("*").alias("new_posts"))
        classified.select(*key, "fetched_at", "http_status", "kind").join(held, key, "left").join(new, key, "left").fillna(
            0, ["n_posts", "new_posts"]).write.mode("overwrite").parquet(f"{out}/log/batch_id={batch_id}")
        firsts.unpersist()

    return (polls_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def run_feed_ingest(polls_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Flatten poll responses into new posts, one row per post id over the whole stream.

    Per micro-batch: classify the bodies, take each post's first good poll in stream order
    (fetched_at, then poll_id), drop posts already published by earlier batches, and write posts and errors under the batch id, so a
    retried batch replaces its own output.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        publish_posts(fd.classify_polls(batch), batch_id, out).unpersist()

    return (polls_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def run_text_archive(posts_stream: DataFrame, out: str, checkpoint: str, text_col: str = "text",
                     trigger: dict | None = None):
    """Append each micro-batch's texts to text files under ``out`` (exactly once with the checkpoint).

    Read the folder back with :func:`tessera.sources.archive.read_archive_lines`.
    """
    return (posts_stream.select(text_col).writeStream.format("text").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
