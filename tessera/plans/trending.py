"""Trending jobs over the ``posts`` table: the flagship top-5 report and its relatives.

Each job reads the raw tables under ``root`` and returns a DataFrame. The SQL constants
state the same results in plain SQL over views named after the tables; the test-suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import trending as tr
from tessera.operators import approx
from tessera.session import work_dir
from tessera.sources.sinks import write_text_lines
from tessera.sources.tables import read_table

# Tokens of the distinct posts, with Java split semantics, and the 30 windows of each token.
_TOKENS_SQL = """
WITH p AS (SELECT post_id, any_value(created_at) AS created_at, any_value(text) AS text
           FROM posts GROUP BY post_id),
tok AS (SELECT post_id, floor(epoch(created_at))::BIGINT AS s,
               unnest(string_split(rtrim(text, ' '), ' ')) AS token
        FROM p WHERE NOT (length(text) > 0 AND length(rtrim(text, ' ')) = 0)),
win AS (SELECT (s // 2) * 2 + 2 * k AS we, token FROM tok, range(1, 31) r(k)),
cnt AS (SELECT we, token, count(*) AS n FROM win GROUP BY we, token)
"""

TOP5_TOKENS_PER_WINDOW_SQL = _TOKENS_SQL + """
SELECT to_timestamp(we) AS window_end, rank::INT AS rank, token, n, distinct_tokens
FROM (SELECT we, token, n,
             row_number() OVER (PARTITION BY we ORDER BY n DESC, token) AS rank,
             count(*) OVER (PARTITION BY we) AS distinct_tokens
      FROM cnt)
WHERE rank <= 5
"""

DISTINCT_TOKENS_PER_WINDOW_SQL = _TOKENS_SQL + """
SELECT to_timestamp(we) AS window_end, count(*) AS distinct_tokens, sum(n)::BIGINT AS tokens
FROM cnt GROUP BY we
"""

TOP5_HASHTAGS_PER_WINDOW_SQL = _TOKENS_SQL.replace(
    "cnt AS (SELECT we, token, count(*) AS n FROM win GROUP BY we, token)",
    "cnt AS (SELECT we, token, count(*) AS n FROM win "
    "WHERE starts_with(token, '#') AND length(token) >= 2 GROUP BY we, token)") + """
SELECT to_timestamp(we) AS window_end, rank::INT AS rank, token, n, distinct_tags
FROM (SELECT we, token, n,
             row_number() OVER (PARTITION BY we ORDER BY n DESC, token) AS rank,
             count(*) OVER (PARTITION BY we) AS distinct_tags
      FROM cnt)
WHERE rank <= 5
"""

POST_TOKENS_SQL = """
WITH p AS (SELECT post_id, any_value(text) AS text FROM posts GROUP BY post_id)
SELECT post_id, (i - 1)::INT AS pos, parts[i] AS token
FROM (SELECT post_id, string_split(rtrim(text, ' '), ' ') AS parts FROM p
      WHERE NOT (length(text) > 0 AND length(rtrim(text, ' ')) = 0)),
     LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
"""

TOKEN_COUNTS_SQL = """
WITH p AS (SELECT post_id, any_value(text) AS text FROM posts GROUP BY post_id),
tok AS (SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS token FROM p
        WHERE NOT (length(text) > 0 AND length(rtrim(text, ' ')) = 0))
SELECT row_number() OVER (ORDER BY count(*) DESC, token) AS pos, token, count(*) AS n
FROM tok GROUP BY token
"""

HASHTAG_COUNTS_SQL = """
WITH p AS (SELECT post_id, any_value(text) AS text FROM posts GROUP BY post_id),
tok AS (SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS token FROM p
        WHERE NOT (length(text) > 0 AND length(rtrim(text, ' ')) = 0))
SELECT row_number() OVER (ORDER BY count(*) DESC, token) AS pos, token, count(*) AS n
FROM tok WHERE starts_with(token, '#') AND length(token) >= 2 GROUP BY token
"""

REPORT_LINES_SQL = """
WITH top AS (""" + TOP5_TOKENS_PER_WINDOW_SQL + """)
SELECT window_end, 0 AS line_no,
       'Popular topics in last 60 seconds (' || distinct_tokens || ' total):' AS line
FROM top WHERE rank = 1
UNION ALL
SELECT window_end, rank AS line_no, token || ' (' || n || ' tweets)' AS line FROM top
"""


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def trending_top5_60s(spark: SparkSession, root: str) -> DataFrame:
    """Top five tokens per 60 s window sliding by 2 s, with the window's distinct-token count."""
    return tr.trending_top_k(_posts(spark, root), "created_at", k=5, window_seconds=60, slide_seconds=2)


def hashtag_trending_60s(spark: SparkSession, root: str) -> DataFrame:
    """Top five hashtags ('#tag' and '#tag#' kept apart) per 60 s window sliding by 2 s."""
    return tr.trending_top_k(_posts(spark, root), "created_at", k=5, window_seconds=60, slide_seconds=2,
                             hashtags_only=True, distinct_name="distinct_tags")


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence of every distinct post: ``post_id, pos, token``."""
    unique = tr.distinct_posts(_posts(spark, root), ["text"])
    return tr.post_tokens(unique, keep=["post_id"]).select("post_id", F.col("pos").cast("int"), "token")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per token over the whole table, numbered by count then token."""
    return tr.token_counts(_posts(spark, root))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per hashtag over the whole table, numbered by count then hashtag."""
    return tr.token_counts(_posts(spark, root), hashtags_only=True)


def window_distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tokens and token occurrences per 60 s window sliding by 2 s."""
    return tr.window_distinct_tokens(_posts(spark, root))


def window_distinct_tokens_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tokens per window from mergeable per-pane HLL sketches."""
    return approx.approx_window_distinct(_posts(spark, root))


def trending_top5_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top five per window from pruned per-pane counts, error at most 1% of the window."""
    return approx.approx_trending_top_k(_posts(spark, root), k=5, error=0.01)


def trending_report_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The printed report: header and '<token> (<n> tweets)' lines per window, also written as text.

    The lines are saved once as a table in the work folder; the text report is written from
    that table and the same table is returned, so nothing is computed twice.
    """
    folder = out or work_dir(spark, "trending_report")
    lines = tr.report_lines(trending_top5_60s(spark, root))
    lines.write.mode("overwrite").parquet(f"{folder}/lines")
    saved = spark.read.parquet(f"{folder}/lines")
    write_text_lines(saved, f"{folder}/report", order=["window_end", "line_no"])
    return saved


TRENDING_RUNS_SQL = "WITH top AS (" + TOP5_TOKENS_PER_WINDOW_SQL + """),
g AS (SELECT *, epoch(window_end)::BIGINT // 2 - row_number() OVER (PARTITION BY token ORDER BY window_end) AS run FROM top)
SELECT token, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS windows, min(rank) AS best_rank,
       max(n) AS peak_n, arg_min(window_end, (-n, window_end)) AS peak_end
FROM g GROUP BY token, run
"""


def trending_runs(spark: SparkSession, root: str) -> DataFrame:
    """How long each token stayed in the top five without a break, its best rank and its peak."""
    return tr.trending_runs(trending_top5_60s(spark, root))


BREAKING_TOPICS_SQL = """
WITH p AS (SELECT post_id, any_value(created_at) AS t, any_value(text) AS text FROM posts GROUP BY post_id),
w AS (SELECT floor(epoch(t) / 60)::BIGINT AS m, unnest(string_split(text, ' ')) AS token FROM p),
c AS (SELECT m, token, count(*) AS n FROM w WHERE token <> '' GROUP BY m, token),
b AS (SELECT c.m, c.token, c.n, coalesce(sum(o.n), 0)::BIGINT AS before
      FROM c LEFT JOIN c o ON o.token = c.token AND o.m BETWEEN c.m - 30 AND c.m - 1 GROUP BY ALL),
r AS (SELECT *, 30.0::DOUBLE * n / (before + 30) AS rise FROM b WHERE m >= (SELECT min(floor(epoch(t) / 60)) FROM p) + 30)
SELECT to_timestamp(m * 60) AS minute, row_number() OVER (PARTITION BY m ORDER BY rise DESC, n DESC, token)::INT AS rank,
       token, n, before, rise
FROM r QUALIFY rank <= 5
"""


def breaking_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each minute's five tokens that rise most above their own last half hour."""
    unique = tr.distinct_posts(_posts(spark, root), ["created_at", "text"])
    first = unique.agg(F.min(tr.epoch_second(F.col("created_at")))).first()[0]
    return tr.breaking_topics(tr.post_tokens(unique, keep=["created_at"]).where("token <> ''"), F.lit(first))
