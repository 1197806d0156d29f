"""Feed jobs over landed timeline polls (``feed_polls``) and the delivered ``posts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import feeds as fd
from tessera.operators import trending as tr
from tessera.session import work_dir
from tessera.sources.tables import read_table

# A body is good when it is one complete JSON object; the kinds follow in rule order.
_KINDS_SQL = """
WITH k AS (
  SELECT poll_id, body,
    CASE
      WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN json_exists(body, '$.error_code') AND json_exists(body, '$.error') THEN 'upstream_error'
      WHEN json_exists(body, '$.error') THEN 'api_error'
      WHEN json_type(body, '$.statuses') = 'ARRAY' AND json_array_length(body, '$.statuses') > 0 THEN 'ok'
      WHEN json_type(body, '$.statuses') = 'ARRAY' THEN 'empty'
      ELSE 'malformed' END AS kind
  FROM feed_polls)
"""

POLL_KINDS_SQL = _KINDS_SQL + """
SELECT poll_id, kind,
  CASE WHEN kind = 'upstream_error' THEN (body ->> '$.error_code')::BIGINT END AS error_code,
  CASE WHEN kind IN ('upstream_error', 'api_error') THEN body ->> '$.error' END AS error,
  CASE WHEN kind IN ('ok', 'empty') THEN json_array_length(body, '$.statuses')::INT END AS n_statuses
FROM k
"""

_ELEMENTS_SQL = _KINDS_SQL + """,
e AS (SELECT poll_id, unnest(json_extract(body, '$.statuses[*]')) AS el,
             generate_subscripts(json_extract(body, '$.statuses[*]'), 1) - 1 AS pos
      FROM k WHERE kind = 'ok'),
s AS (SELECT poll_id, pos::INT AS pos,
             CASE WHEN json_type(el, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (el ->> '$.id')::BIGINT END
               AS post_id,
             el ->> '$.text' AS text, el ->> '$.created_at' AS created_at_text,
             (el ->> '$.feature')::INT AS feature, (el ->> '$.user.id')::BIGINT AS user_id,
             el ->> '$.user.name' AS user_name
      FROM e)
"""

STATUS_TEXTS_SQL = _ELEMENTS_SQL + "SELECT poll_id, pos, post_id, text FROM s"

FEED_POSTS_SQL = _ELEMENTS_SQL + """,
f AS (SELECT s.*, p.fetched_at FROM s JOIN feed_polls p USING (poll_id) WHERE post_id IS NOT NULL)
SELECT post_id,
       arg_min(strptime(created_at_text, '%a %b %d %H:%M:%S %z %Y'), fetched_at) AS created_at,
       arg_min(text, fetched_at) AS text, arg_min(feature, fetched_at) AS feature,
       arg_min(user_id, fetched_at) AS user_id, arg_min(user_name, fetched_at) AS user_name,
       min(fetched_at) AS first_fetched_at, count(DISTINCT poll_id) AS polls
FROM f GROUP BY post_id
"""

FEED_TOP5_SQL = """
WITH posts AS (""" + FEED_POSTS_SQL + """)
""" + """
, p AS (SELECT post_id, any_value(created_at) AS created_at, any_value(text) AS text FROM posts GROUP BY post_id),
tok AS (SELECT post_id, floor(epoch(created_at))::BIGINT AS s,
               unnest(string_split(rtrim(text, ' '), ' ')) AS token
        FROM p WHERE NOT (length(text) > 0 AND length(rtrim(text, ' ')) = 0)),
win AS (SELECT (s // 2) * 2 + 2 * k AS we, token FROM tok, range(1, 31) r(k)),
cnt AS (SELECT we, token, count(*) AS n FROM win GROUP BY we, token)
SELECT to_timestamp(we) AS window_end, rank::INT AS rank, token, n, distinct_tokens
FROM (SELECT we, token, n, row_number() OVER (PARTITION BY we ORDER BY n DESC, token) AS rank,
             count(*) OVER (PARTITION BY we) AS distinct_tokens FROM cnt)
WHERE rank <= 5
"""

TIMELINE_PAGE_SQL = """
SELECT (row_number() OVER (ORDER BY post_id DESC))::INT AS pos, post_id, created_at, text, feature, user_id
FROM (SELECT DISTINCT post_id, created_at, text, feature, "user".id AS user_id FROM posts WHERE post_id > 0)
ORDER BY post_id DESC LIMIT 20
"""

TIMELINE_ALL_POSTS_SQL = """
SELECT DISTINCT post_id, feature, "user".id AS user_id, "user".name AS user_name FROM posts
"""

ARCHIVE_LINES_SQL = """
WITH l AS (SELECT regexp_replace(unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')),
                                 '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line FROM posts)
SELECT line, count(*) AS copies FROM l WHERE line <> '' GROUP BY line
"""


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_polls")


def feed_error_split(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every poll (ok, empty, upstream_error, api_error, malformed) with its error fields."""
    return fd.classify_polls(_polls(spark, root)).select("poll_id", "kind", "error_code", "error", "n_statuses")


def status_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every status element of every good body in array order: ``poll_id, pos, post_id, text``."""
    return fd.status_elements(fd.classify_polls(_polls(spark, root))).select("poll_id", "pos", "post_id", "text")


def feed_ingest_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed polls to a clean posts table, an errors table and a quarantine of malformed bodies.

    The polls are parsed once and saved with their kind; the three outputs are derived from
    that saved table, and the posts table is returned as written.
    """
    folder = out or work_dir(spark, "feed_ingest")
    fd.classify_polls(_polls(spark, root)).write.mode("overwrite").parquet(f"{folder}/classified")
    classified = spark.read.parquet(f"{folder}/classified")
    fd.poll_errors(classified).write.mode("overwrite").parquet(f"{folder}/errors")
    fd.malformed_bodies(classified).write.mode("overwrite").parquet(f"{folder}/quarantine")
    posts = fd.feed_posts(fd.status_elements(classified, keep=["poll_id", "fetched_at"]))
    posts.write.mode("overwrite").parquet(f"{folder}/posts")
    return spark.read.parquet(f"{folder}/posts")


def unescape_text(spark: SparkSession, root: str) -> DataFrame:
    r"""Every poll body with its literal ``\uXXXX`` escapes decoded: ``poll_id, escapes, text``."""
    return fd.unescape_bodies(_polls(spark, root))


def feed_trending_top5(spark: SparkSession, root: str) -> DataFrame:
    """From landed polls straight to the top five tokens per 60 s window sliding by 2 s."""
    elements = fd.status_elements(fd.classify_polls(_polls(spark, root)))
    posts = elements.where(F.col("post_id").isNotNull()).select(
        "post_id", fd.parse_created_at(F.col("created_at_text")).alias("created_at"), "text")
    return tr.trending_top_k(posts)


def timeline_slice(spark: SparkSession, root: str, since_id: int = 0, max_id: int = 0, count: int = 20,
                   page: int = 1) -> DataFrame:
    """One page of the home timeline, newest first."""
    return fd.timeline_slice(read_table(spark, root, "posts"), since_id, max_id, count, page)


def timeline_feature_filter(spark: SparkSession, root: str, feature: int = 0, trim_user: int = 0) -> DataFrame:
    """Posts of one content type (0 = all) with the author in full, or trimmed to the id."""
    return fd.timeline_feature_filter(read_table(spark, root, "posts"), feature, trim_user)


def text_archive_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive every delivered text as text files, read the folder back as trimmed non-blank lines."""
    from tessera.sources.archive import archive_texts, read_archive_lines

    folder = out or work_dir(spark, "text_archive")
    archive_texts(read_table(spark, root, "posts"), folder)
    return read_archive_lines(spark, folder).groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


FEED_COVERAGE_SQL = "WITH f AS (" + FEED_POSTS_SQL + """),
s AS (SELECT post_id, min(created_at) AS created_at FROM posts GROUP BY post_id)
SELECT date_trunc('minute', coalesce(s.created_at, f.created_at)) AS minute, count(s.post_id) AS streamed,
       count(f.post_id) AS polled, count(*) FILTER (f.post_id IS NULL) AS missed, count(*) FILTER (s.post_id IS NULL) AS extra
FROM s FULL JOIN f ON s.post_id = f.post_id GROUP BY 1
"""


def feed_coverage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Minute by minute, which posts the polling missed; the missed posts are written for backfilling."""
    folder, posts = out or work_dir(spark, "feed_coverage"), read_table(spark, root, "posts")
    polled = fd.feed_posts(fd.status_elements(fd.classify_polls(_polls(spark, root)), keep=["poll_id", "fetched_at"]))
    fd.match_posts(posts, polled).write.mode("overwrite").parquet(f"{folder}/matched")
    matched = spark.read.parquet(f"{folder}/matched")
    posts.distinct().join(matched.where("streamed AND NOT polled").select("post_id"), "post_id", "left_semi") \
        .write.mode("overwrite").parquet(f"{folder}/missed")
    return fd.coverage_by_minute(matched)
