"""Trending tokens over sliding time windows.

The batch plan is: posts (one per id) -> tokens -> exact counts per 2-second pane ->
each pane count added into the windows that contain the pane -> top k per window.

Counting per pane first is the map-side pre-aggregation that keeps the sliding windows
cheap: a token repeated many times inside one pane is expanded into the 30 windows once,
not once per occurrence. Windows are identified by their exclusive end in epoch seconds
(``window_end_s``) until the last step, which keeps the shuffle keys narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import is_hashtag, split_tokens
from tessera.operators.ordering import global_positions


def distinct_posts(posts: DataFrame, columns: list[str], key: str = "post_id") -> DataFrame:
    """One row per ``key``. Redelivered posts are exact copies, so any copy will do.

    Because copies are identical, ``distinct`` over the projected columns equals
    de-duplication on the key, and it plans as a hash aggregate with a map-side partial
    step (``dropDuplicates`` would keep text in a sort-based ``first`` aggregate), so a key
    with a very large number of copies collapses before the shuffle.
    """
    cols = [key] + [c for c in columns if c != key]
    return posts.select(*cols).distinct()


def post_tokens(posts: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Explode each post into ``(…keep, pos, token)`` rows, ``pos`` 0-based in the post."""
    keep = keep or []
    return posts.select(*keep, F.posexplode(split_tokens(F.col(text_col))).alias("pos", "token"))


def epoch_second(ts: Column) -> Column:
    """Whole epoch second of a timestamp, rounded down (independent of the session time zone)."""
    return F.unix_seconds(ts)


def pane_counts(tokens: DataFrame, ts_col: str, slide_seconds: int = 2,
                token_filter: Column | None = None) -> DataFrame:
    """Exact occurrence counts per ``(pane_s, token)``; a pane is ``slide_seconds`` long.

    ``pane_s`` is the pane start in epoch seconds: ``slide * floor(s / slide)``.
    """
    second = epoch_second(F.col(ts_col))
    pane = (F.floor(second / slide_seconds) * slide_seconds).cast("long")
    rows = tokens if token_filter is None else tokens.where(token_filter)
    return rows.groupBy(pane.alias("pane_s"), "token").agg(F.count(F.lit(1)).alias("n"))


def _window_ends(pane_s: Column, window_seconds: int, slide_seconds: int) -> Column:
    """Explode a pane start into the ends of all windows that hold the pane."""
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    return F.explode(F.sequence(pane_s + slide_seconds, pane_s + window_seconds, F.lit(slide_seconds).cast("long")))


def sliding_counts(panes: DataFrame, window_seconds: int = 60, slide_seconds: int = 2,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Exact ``(window_end_s, token, n)`` for every window and token with ``n >= 1``.

    A pane starting at ``p`` lies in the windows ending at ``p + slide * k``,
    ``k = 1 .. window / slide``: one contiguous run of window ends, handed to
    :func:`interval_counts`.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    runs = panes.select("token", "n", (F.col("pane_s") + slide_seconds).alias("first_end"),
                        (F.col("pane_s") + window_seconds).alias("last_end"))
    return interval_counts(runs, slide_seconds, bucket_seconds)


def interval_counts(runs: DataFrame, slide_seconds: int = 2, bucket_seconds: int = 3600) -> DataFrame:
    """Per-window counts from runs ``(token, n, first_end, last_end)`` of window ends.

    Each run adds ``n`` to the windows ending at ``first_end, first_end + slide, ..,
    last_end``. Instead of expanding every run into its windows and aggregating, each run
    becomes two events on the window-end axis: ``+n`` at ``first_end`` and ``-n`` just after
    ``last_end``. A running sum of the events per token gives the token's count as a step
    function; every step with a positive count expands into its windows directly, so there
    is no aggregate over the expanded rows.

    The running sum is partitioned by ``(token, bucket)``, where buckets cut the time axis
    into ``bucket_seconds`` slices and events are clipped to the slice. A hot token is thus
    spread over many tasks, each holding at most ``bucket_seconds / slide`` window ends.
    """
    if bucket_seconds % slide_seconds:
        raise ValueError("bucket length must be a multiple of the slide")
    runs = runs.where(F.col("first_end") <= F.col("last_end"))
    first_bucket = F.floor(F.col("first_end") / bucket_seconds).cast("long")
    last_bucket = F.floor(F.col("last_end") / bucket_seconds).cast("long")
    by_bucket = runs.select("token", "n", "first_end", "last_end",
                            F.explode(F.sequence(first_bucket, last_bucket)).alias("bucket"))
    start = F.greatest(F.col("first_end"), F.col("bucket") * bucket_seconds)
    stop = F.least(F.col("last_end") + slide_seconds, (F.col("bucket") + 1) * bucket_seconds)
    events = by_bucket.select(
        "token", "bucket",
        F.explode(F.array(F.struct(start.alias("e"), F.col("n").alias("d")),
                          F.struct(stop.alias("e"), (-F.col("n")).alias("d")))).alias("ev")) \
        .select("token", "bucket", "ev.e", "ev.d") \
        .groupBy("token", "bucket", "e").agg(F.sum("d").alias("d"))
    axis = Window.partitionBy("token", "bucket").orderBy("e")
    steps = events.select(
        "token", "e",
        F.sum("d").over(axis.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.lead("e").over(axis).alias("next_e"))
    live = steps.where((F.col("n") > 0) & F.col("next_e").isNotNull())
    return live.select(
        F.explode(F.sequence(F.col("e"), F.col("next_e") - slide_seconds, F.lit(slide_seconds).cast("long")))
        .alias("window_end_s"), "token", "n")


def top_k_per_window(counts: DataFrame, k: int = 5, value_col: str = "n",
                     distinct_name: str | None = "distinct_tokens") -> DataFrame:
    """The ``k`` tokens with the largest ``value_col`` per window, ties by token code-point order.

    ``row_number() <= k`` plans as a ``WindowGroupLimit``, whose partial step keeps only the
    local top ``k`` per window before the shuffle, so the exchange carries at most
    ``k`` rows per window and map task. The window's distinct-token total is a separate
    partial aggregate joined back on the window key.
    """
    order = Window.partitionBy("window_end_s").orderBy(F.col(value_col).desc(), F.col("token").asc())
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    if distinct_name is None:
        return top
    totals = counts.groupBy("window_end_s").agg(F.count(F.lit(1)).alias(distinct_name))
    return top.join(totals, "window_end_s")


def with_window_end(df: DataFrame) -> DataFrame:
    """Turn ``window_end_s`` into a ``window_end`` TIMESTAMP column."""
    return df.withColumn("window_end", F.timestamp_seconds(F.col("window_end_s")))


def trending_top_k(posts: DataFrame, ts_col: str = "created_at", k: int = 5, window_seconds: int = 60,
                   slide_seconds: int = 2, hashtags_only: bool = False,
                   distinct_name: str = "distinct_tokens") -> DataFrame:
    """Top ``k`` tokens per sliding window of distinct posts, with the window's distinct count.

    Output: ``window_end, rank, token, n, <distinct_name>``.
    """
    unique = distinct_posts(posts, [ts_col, "text"])
    tokens = post_tokens(unique, keep=[ts_col])
    panes = pane_counts(tokens, ts_col, slide_seconds, is_hashtag(F.col("token")) if hashtags_only else None)
    counts = sliding_counts(panes, window_seconds, slide_seconds)
    ranked = top_k_per_window(counts, k, distinct_name=distinct_name)
    return with_window_end(ranked).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "token", F.col("n").cast("long").alias("n"),
        F.col(distinct_name).cast("long").alias(distinct_name))


def window_distinct_tokens(posts: DataFrame, ts_col: str = "created_at", window_seconds: int = 60,
                           slide_seconds: int = 2) -> DataFrame:
    """Per window: number of distinct tokens and total token occurrences."""
    unique = distinct_posts(posts, [ts_col, "text"])
    counts = sliding_counts(pane_counts(post_tokens(unique, keep=[ts_col]), ts_col, slide_seconds),
                            window_seconds, slide_seconds)
    per_window = counts.groupBy("window_end_s").agg(F.count(F.lit(1)).alias("distinct_tokens"),
                                                    F.sum("n").alias("tokens"))
    return with_window_end(per_window).select("window_end", "distinct_tokens", F.col("tokens").cast("long"))


def token_counts(posts: DataFrame, hashtags_only: bool = False) -> DataFrame:
    """Occurrences of every token (or hashtag) over all distinct posts: ``pos, token, n``.

    ``pos`` is the 1-based place in the order n descending, token ascending; it is computed
    by :func:`global_positions`, never by a window over the whole table.
    """
    unique = distinct_posts(posts, ["text"])
    tokens = post_tokens(unique)
    if hashtags_only:
        tokens = tokens.where(is_hashtag(F.col("token")))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_positions(counts, [F.col("n").desc(), F.col("token").asc()])
    return ranked.select("pos", "token", "n")


def report_lines(top: DataFrame, distinct_col: str = "distinct_tokens", seconds: int = 60) -> DataFrame:
    """Render a top-k table as report lines: a header (line 0) and one line per rank."""
    header = top.where(F.col("rank") == 1).select(
        "window_end", F.lit(0).alias("line_no"),
        F.format_string(f"Popular topics in last {seconds} seconds (%d total):", F.col(distinct_col)).alias("line"))
    body = top.select("window_end", F.col("rank").cast("int").alias("line_no"),
                      F.format_string("%s (%d tweets)", F.col("token"), F.col("n")).alias("line"))
    return header.unionByName(body)


def trending_runs(top: DataFrame, slide_seconds: int = 2) -> DataFrame:
    """Unbroken stays of tokens among the top rows ``window_end, rank, token, n``, with best rank and peak.

    Stays are first found within each hour, then joined where one hour's stay goes on in the next, so a
    token that never leaves the list is spread over many tasks.
    """
    at = F.unix_timestamp("window_end")
    rows = top.select("token", "rank", at.alias("at"), F.struct((-F.col("n")).alias("minus_n"), at.alias("at")).alias("peak"),
                      F.floor(at / 3600).alias("hour"))
    place = F.row_number().over(Window.partitionBy("token", "hour").orderBy("at"))
    pieces = rows.withColumn("stay", F.col("at") - place * slide_seconds).groupBy("token", "hour", "stay").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("windows"),
        F.min("rank").alias("best_rank"), F.min("peak").alias("peak"))
    in_order = Window.partitionBy("token").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > slide_seconds, F.lit(True)).cast("int")
    runs = pieces.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order)).groupBy("token", "run").agg(
        F.timestamp_seconds(F.min("first")).alias("first_end"), F.timestamp_seconds(F.max("last")).alias("last_end"),
        F.sum("windows").alias("windows"), F.min("best_rank").alias("best_rank"), F.min("peak").alias("peak"))
    return runs.select("token", "first_end", "last_end", "windows", "best_rank", (-F.col("peak.minus_n")).alias("peak_n"),
                       F.timestamp_seconds("peak.at").alias("peak_end"))


def breaking_topics(tokens: DataFrame, first_second: Column, top: int = 5, before_minutes: int = 30) -> DataFrame:
    """Per minute the ``top`` tokens that rise most above their own last half hour: ``minute, rank, token, n, before, rise``.

    ``tokens`` holds one row per token occurrence (created_at, token), without empty tokens; ``first_second`` is the
    second of the earliest post. A token's minutes are few, so its history is one ordered range, not a join.
    """
    minute = F.floor(epoch_second(F.col("created_at")) / 60).cast("long")
    counts = tokens.select(minute.alias("m"), "token").groupBy("m", "token").agg(F.count("*").alias("n"))
    history = Window.partitionBy("token").orderBy("m").rangeBetween(-before_minutes, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(history), F.lit(0)))
    counts = counts.where(F.col("m") >= F.floor(first_second / 60) + before_minutes).withColumn(
        "rise", F.lit(float(before_minutes)) * F.col("n") / (F.col("before") + before_minutes))
    rank = F.row_number().over(Window.partitionBy("m").orderBy(F.desc("rise"), F.desc("n"), "token"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.timestamp_seconds(F.col("m") * 60).alias("minute"), "rank", "token", "n", "before", "rise")
