"""Approximate trending for very high post rates: mergeable per-pane summaries.

Both jobs summarise each 2-second pane once and merge the 30 pane summaries of a window,
so the cost of sliding windows no longer grows with the number of distinct tokens.

* Distinct tokens: one HLL sketch per pane, unioned per window (``hll_union_agg``).
* Top k: per pane, tokens whose pane count is at most ``theta_p = floor(error * T_p)``
  (``T_p`` = token occurrences in the pane) are pruned, leaving at most ``1 / error`` tokens
  per pane. A token's window estimate is its kept pane counts plus ``theta_p`` for every
  pane where it was pruned or absent. Hence ``c <= est <= c + sum(theta_p) <= c + error*T``,
  and every token that was never kept has ``c <= error * T``, which is what bounds the
  ranking error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import trending as tr


def _pane(ts_col: str, slide_seconds: int):
    return (F.floor(tr.epoch_second(F.col(ts_col)) / slide_seconds) * slide_seconds).cast("long")


def approx_window_distinct(posts: DataFrame, ts_col: str = "created_at", window_seconds: int = 60,
                           slide_seconds: int = 2, lg_config_k: int = 12) -> DataFrame:
    """``window_end, approx_distinct`` from per-pane HLL sketches (relative error about 1.6%)."""
    tokens = tr.post_tokens(tr.distinct_posts(posts, [ts_col, "text"]), keep=[ts_col])
    sketches = tokens.groupBy(_pane(ts_col, slide_seconds).alias("pane_s")).agg(
        F.hll_sketch_agg("token", lg_config_k).alias("sketch"))
    expanded = sketches.select(
        tr._window_ends(F.col("pane_s"), window_seconds, slide_seconds).alias("window_end_s"), "sketch")
    merged = expanded.groupBy("window_end_s").agg(F.hll_union_agg("sketch").alias("sketch"))
    return tr.with_window_end(merged).select(
        "window_end", F.hll_sketch_estimate("sketch").cast("long").alias("approx_distinct"))


def approx_trending_top_k(posts: DataFrame, ts_col: str = "created_at", k: int = 5, error: float = 0.01,
                          window_seconds: int = 60, slide_seconds: int = 2) -> DataFrame:
    """``window_end, rank, token, est`` with ``c <= est <= c + error * T`` for each row."""
    tokens = tr.post_tokens(tr.distinct_posts(posts, [ts_col, "text"]), keep=[ts_col])
    panes = tr.pane_counts(tokens, ts_col, slide_seconds)
    # pane totals from the pane counts (a small re-aggregation, not a second pass over posts)
    pane_totals = panes.groupBy("pane_s").agg(F.sum("n").alias("pane_tokens")).withColumn(
        "theta", F.floor(F.col("pane_tokens") * F.lit(error)).cast("long"))
    kept = panes.join(pane_totals.select("pane_s", "theta"), "pane_s").where(F.col("n") > F.col("theta"))
    ends = tr._window_ends(F.col("pane_s"), window_seconds, slide_seconds).alias("window_end_s")
    slack = pane_totals.select(ends, "theta").groupBy("window_end_s").agg(F.sum("theta").alias("slack"))
    # kept excess counts summed per window with the same interval sweep as the exact counts
    runs = kept.select("token", (F.col("n") - F.col("theta")).alias("n"),
                       (F.col("pane_s") + slide_seconds).alias("first_end"),
                       (F.col("pane_s") + window_seconds).alias("last_end"))
    partial = tr.interval_counts(runs, slide_seconds)
    estimates = partial.join(slack, "window_end_s").select(
        "window_end_s", "token", (F.col("n") + F.col("slack")).cast("long").alias("est"))
    top = tr.top_k_per_window(estimates, k, value_col="est", distinct_name=None)
    return tr.with_window_end(top).select("window_end", F.col("rank").cast("int").alias("rank"), "token", "est")
