"""Sliding-window token counts over a post stream, finalised by the arrival frontier.

A post counts in a window only if it arrived (``received_at``) before the window's end plus
the allowed lateness. Windows are keyed by event time (``created_at``) but close by arrival
time, which a single Spark watermark cannot express, so each micro-batch runs through
``foreachBatch``:

1. the batch's tokens are counted per ``(window_end_s, token)`` with the lateness rule
   applied per window (native aggregation, map-side combine);
2. the counts are merged into the open-window state saved by the previous batch;
3. windows whose ``end + lateness`` is at or before the arrival frontier are closed: they
   are reported once and leave the state;
4. the new state and the batch's report are written under the batch id.

Everything a batch writes lives in folders named by its batch id and is written in
overwrite mode, so a retried batch replaces its own output and a restart from the
checkpoint neither loses nor repeats a window. State that should exist but does not is an error.
Redelivered posts are recognised by the post ids of their arrival day, however late they come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import trending as tr
from tessera.streaming.seen import unseen

STATE_SCHEMA = "window_end_s long, token string, n long"
FRONTIER_SCHEMA = "frontier_us long"


def _previous(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What batch ``batch_id - 1`` saved under ``folder`` (nothing before the first batch)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id - 1}")


def late_window_counts(batch: DataFrame, window_seconds: int, slide_seconds: int, lateness_seconds: int,
                       hashtags_only: bool = False) -> DataFrame:
    """``(window_end_s, token, n)`` of one batch, counting a post only in windows it reached in time.

    A post in pane ``p`` that arrived at ``r`` counts in the windows ending at
    ``p + slide .. p + window`` whose end ``e`` satisfies ``r < e + lateness``: one run of
    window ends, trimmed at the front. Occurrences are first counted per
    ``(token, first_end, last_end)`` and the runs summed with :func:`interval_counts`.
    """
    tokens = tr.post_tokens(batch, keep=["created_at", "received_at"])
    if hashtags_only:
        tokens = tokens.where(tr.is_hashtag(F.col("token")))
    second = tr.epoch_second(F.col("created_at"))
    pane = (F.floor(second / slide_seconds) * slide_seconds).cast("long")
    # smallest window end e on the slide grid with received_at < e + lateness
    earliest = (F.floor((F.unix_micros("received_at") - lateness_seconds * 1_000_000) /
                        (slide_seconds * 1_000_000)) + 1).cast("long") * slide_seconds
    runs = tokens.select("token", F.greatest(pane + slide_seconds, earliest).alias("first_end"),
                         (pane + window_seconds).alias("last_end")) \
        .groupBy("token", "first_end", "last_end").agg(F.count(F.lit(1)).alias("n"))
    return tr.interval_counts(runs, slide_seconds)


def run_window_counts(posts_stream: DataFrame, out: str, checkpoint: str, report: Callable[[DataFrame], DataFrame],
                      window_seconds: int = 60, slide_seconds: int = 2, lateness_seconds: int = 600,
                      hashtags_only: bool = False, trigger: dict | None = None, delivery_seconds: int = 0):
    """Start the windowed count stream; closed windows go through ``report`` into ``out/report``.

    ``report`` turns closed ``(window_end_s, token, n)`` counts into the rows to publish.
    ``trigger`` defaults to a micro-batch every ``slide_seconds`` seconds. Windows wait
    ``delivery_seconds`` longer for posts that are delivered out of order; a window that has been
    reported never comes up again. What a post delivered still later would have added to it is kept in
    ``out/late`` (window_end_s, token, n). Returns the ``StreamingQuery``.
    """
    spark = posts_stream.sparkSession
    wait = lateness_seconds + delivery_seconds

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = unseen(batch.select("post_id", "created_at", "received_at", "text"), batch_id, "post_id",
                       "received_at", f"{out}/seen")
        prev_state = _previous(spark, f"{out}/state", batch_id, STATE_SCHEMA)
        prev_front = _previous(spark, f"{out}/frontier", batch_id, FRONTIER_SCHEMA)
        counts = late_window_counts(batch, window_seconds, slide_seconds, lateness_seconds, hashtags_only)
        reported_to = prev_front.agg(F.max("frontier_us")).first()[0]
        if reported_to is not None:
            open_still = (F.col("window_end_s") + wait) * 1_000_000 > reported_to
            counts.where(~open_still).write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
            counts = counts.where(open_still)
        merged = prev_state.unionByName(counts).groupBy("window_end_s", "token").agg(F.sum("n").alias("n"))
        # the arrival frontier is one number per batch; it travels through the driver as such
        seen = [v for v in (reported_to, batch.agg(F.max(F.unix_micros("received_at"))).first()[0]) if v is not None]
        front = max(seen) if seen else None
        spark.createDataFrame([(front,)], FRONTIER_SCHEMA).write.mode("overwrite") \
            .parquet(f"{out}/frontier/batch_id={batch_id}")
        saved = merged.persist()
        if front is None:
            closed = F.lit(False)
        else:
            closed = (F.col("window_end_s") + wait) * 1_000_000 <= F.lit(front)
        report(saved.where(closed)).write.mode("overwrite").parquet(f"{out}/report/batch_id={batch_id}")
        saved.where(~closed).write.mode("overwrite").parquet(f"{out}/state/batch_id={batch_id}")
        saved.unpersist()
        batch.unpersist()

    return (posts_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{slide_seconds} seconds"})).start())


def counts_report(window_seconds: int) -> Callable[[DataFrame], DataFrame]:
    """Publish every closed window's counts: ``window_start, window_end, token, n``."""
    def report(closed: DataFrame) -> DataFrame:
        return closed.select(F.timestamp_seconds(F.col("window_end_s") - window_seconds).alias("window_start"),
                             F.timestamp_seconds("window_end_s").alias("window_end"), "token",
                             F.col("n").cast("long"))
    return report


def top_k_report(k: int = 5, distinct_name: str = "distinct_tokens") -> Callable[[DataFrame], DataFrame]:
    """Publish each closed window's top ``k`` with its distinct-token count."""
    def report(closed: DataFrame) -> DataFrame:
        top = tr.top_k_per_window(closed, k, distinct_name=distinct_name)
        return tr.with_window_end(top).select("window_end", F.col("rank").cast("int"), "token",
                                              F.col("n").cast("long"), F.col(distinct_name).cast("long"))
    return report


def read_report(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All published rows of a window stream (every batch's report); none if it never had a batch."""
    try:
        return spark.read.schema(schema + ", batch_id long").parquet(f"{out}/report").drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
