"""Blog-site jobs over ``users``, ``blogs`` and ``blog_comments``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import site as st
from tessera.operators.weblogs import classify_routes
from tessera.session import work_dir
from tessera.sources import snapshots
from tessera.sources.tables import read_table

SITE_TABLES = ("users", "blogs", "blog_comments")

BLOG_THREADS_SQL = """
SELECT b.id AS blog_id, b.user_id AS blog_user_id, c.id AS comment_id, c.user_id AS comment_user_id,
       CASE WHEN c.id IS NULL THEN NULL ELSE c.user_id = b.user_id END AS is_author
FROM blogs b LEFT JOIN blog_comments c ON c.blog_id = b.id
"""

LATEST_COMMENTS_SQL = """
SELECT blog_id, rank::INT AS rank, comment_id, created_at FROM (
  SELECT c.blog_id, c.id AS comment_id, c.created_at,
         row_number() OVER (PARTITION BY c.blog_id ORDER BY c.created_at DESC, c.id DESC) AS rank
  FROM blog_comments c WHERE c.blog_id IN (SELECT id FROM blogs))
WHERE rank <= 1000
"""

TABLE_COUNTS_SQL = """
SELECT 'users' AS name, count(*) AS n FROM users
UNION ALL SELECT 'admins', count(*) FILTER (WHERE admin) FROM users
UNION ALL SELECT 'blogs', count(*) FROM blogs
UNION ALL SELECT 'blog_comments', count(*) FROM blog_comments
UNION ALL SELECT 'orphan_comments', count(*) FROM blog_comments WHERE blog_id NOT IN (SELECT id FROM blogs)
"""

BLOG_KEY_LOOKUP_SQL = """
SELECT id, user_id, name, created_at FROM blogs WHERE id IN (SELECT blog_id FROM blog_comments)
"""

PAGE_METADATA_SQL = """
WITH c AS (SELECT 'users' AS table_name, count(*) AS item_count FROM users
           UNION ALL SELECT 'blogs', count(*) FROM blogs
           UNION ALL SELECT 'blog_comments', count(*) FROM blog_comments),
p AS (SELECT table_name, item_count, ceil(item_count / 15)::BIGINT AS page_count FROM c),
r AS (SELECT *, (item_count = 0 OR 1 > page_count) AS out FROM p)
SELECT table_name, item_count, page_count, 1::BIGINT AS page_index, 0::BIGINT AS "offset",
       CASE WHEN out THEN 0 ELSE 15 END::BIGINT AS "limit", 1 < page_count AS has_next, false AS has_previous
FROM r
"""

BLOG_LISTING_SQL = """
SELECT pos, id, name, summary, user_name, created_at FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS pos FROM blogs)
WHERE pos <= 15
"""

USER_LISTING_SQL = """
SELECT pos, id, email, '******' AS password, admin, name, image, created_at FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS pos FROM users)
WHERE pos <= 15
"""

USER_BY_EMAIL_SQL = """
WITH probe AS (SELECT email FROM users ORDER BY created_at, id LIMIT 1)
SELECT id, email, name, admin FROM users
WHERE lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))
      = (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM probe)
ORDER BY created_at, id LIMIT 1
"""

AVATAR_URLS_SQL = """
SELECT id, 'http://avatar.example.invalid/avatar/' || md5(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) || '?d=mm&s=120' AS image_url
FROM users
"""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def blog_listing_page(spark: SparkSession, root: str, page: str = "1", page_size: int = 15) -> DataFrame:
    """One page of the blog listing, newest first, with positions in the whole order."""
    blogs = _table(spark, root, "blogs")
    rows = st.newest_first_page(blogs, page, page_size)
    return rows.select("pos", "id", "name", "summary", "user_name", "created_at")


def page_metadata(spark: SparkSession, root: str, page_index: str = "1", page_size: int = 15) -> DataFrame:
    """Paging figures of a requested page for each of the three site tables."""
    counts = None
    for name in SITE_TABLES:
        one = _table(spark, root, name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        counts = one if counts is None else counts.unionByName(one)
    return counts.select("table_name", *st.page_columns(F.col("n"), page_index, page_size))


def blog_threads(spark: SparkSession, root: str) -> DataFrame:
    """Every blog with its comments, flagging comments by the blog's own author."""
    return st.blog_threads(_table(spark, root, "blogs"), _table(spark, root, "blog_comments"))


def latest_comments(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The newest ``n`` comments of every blog."""
    return st.latest_comments(_table(spark, root, "blogs"), _table(spark, root, "blog_comments"), n)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the site tables, admins and orphaned comments."""
    return st.table_counts(_table(spark, root, "users"), _table(spark, root, "blogs"),
                           _table(spark, root, "blog_comments"))


def blog_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The blogs that comments point to, each once."""
    return st.blog_key_lookup(_table(spark, root, "blogs"), _table(spark, root, "blog_comments"))


def user_by_email(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """The account for an email as sign-in finds it.

    Without ``email`` the lookup is for the email of the earliest account, read from the
    table itself.
    """
    users = _table(spark, root, "users")
    probe = F.lit(email) if email is not None else \
        users.orderBy("created_at", "id").limit(1).select("email").scalar()
    return st.user_by_email(users, probe)


def user_listing_masked(spark: SparkSession, root: str, page: str = "1", page_size: int = 15) -> DataFrame:
    """One page of users, newest first, passwords masked."""
    users = st.mask_passwords(_table(spark, root, "users"))
    rows = st.newest_first_page(users, page, page_size)
    return rows.select("pos", "id", "email", "password", "admin", "name", "image", "created_at")


def comment_admin_listing(spark: SparkSession, root: str, as_of: float | None = None) -> DataFrame:
    """Comment management list; ``as_of`` (epoch seconds) defaults to the newest comment's time."""
    comments = _table(spark, root, "blog_comments")
    clock = F.lit(as_of) if as_of is not None else comments.select(F.max("created_at")).scalar()
    return st.comment_admin_listing(comments, clock)


def avatar_urls(spark: SparkSession, root: str, template: str = st.DEFAULT_AVATAR) -> DataFrame:
    """Each user's default avatar address from the MD5 of the normalised email."""
    users = _table(spark, root, "users")
    return users.select("id", st.avatar_url(F.col("email"), template).alias("image_url"))


def parameterized_select(spark: SparkSession, root: str,
                         sql: str = "SELECT id, name, created_at FROM users WHERE admin = ? AND created_at >= ? "
                                    "ORDER BY created_at DESC, id",
                         args: list | None = None) -> DataFrame:
    """Caller SQL with positional ``?`` values over views of the site tables.

    Values are bound by Spark, never spliced into the text, so a value holding SQL is just
    a value; no match gives an empty result.
    """
    for name in SITE_TABLES:
        _table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(sql, args=args if args is not None else [True, 0.0])


def table_snapshot(spark: SparkSession, root: str, snapshot_id: str = "1", base: str | None = None) -> DataFrame:
    """Back up the three site tables under ``snapshot_id`` and restore each into a new location."""
    folder = base or work_dir(spark, "table_snapshot")
    tables = {name: _table(spark, root, name) for name in SITE_TABLES}
    source_rows = {name: df.count() for name, df in tables.items()}
    written = snapshots.backup_tables(tables, f"{folder}/snapshots", snapshot_id)
    restored = {name: snapshots.restore_table(spark, f"{folder}/snapshots", snapshot_id, name,
                                              f"{folder}/restored/{name}") for name in SITE_TABLES}
    rows = [(name, source_rows[name], written[name], restored[name]) for name in SITE_TABLES]
    return spark.createDataFrame(rows, "table_name string, source_rows long, snapshot_rows long, "
                                       "restored_rows long")


def bulk_reload(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reload the users collection wholesale into ``target`` and confirm the row count."""
    folder = target or f"{work_dir(spark, 'bulk_reload')}/users"
    written, read = snapshots.reload_collection(spark, _table(spark, root, "users"), folder)
    return spark.createDataFrame([(written, read)], "written_rows long, read_rows long")


BLOG_ENGAGEMENT_SQL = """
WITH v AS (SELECT id, (SELECT count(*) FROM request_log r WHERE method = 'GET'
                       AND url_decode(split_part(url, '?', 1)) = '/blog/' || b.id) AS views FROM blogs b)
SELECT b.id AS blog_id, b.name, any_value(v.views) AS views, count(c.id) AS comments,
       count(DISTINCT c.user_id) AS commenters, max(c.created_at) AS last_comment_at
FROM blogs b JOIN v USING (id) LEFT JOIN blog_comments c ON c.blog_id = b.id GROUP BY b.id, b.name
"""

STALE_AUTHOR_COPIES_SQL = """
SELECT table_name, r.id, u.name AS user_name, coalesce(u.image, '') AS user_image
FROM (SELECT 'blogs' AS table_name, id, user_id, user_name, user_image FROM blogs
      UNION ALL SELECT 'blog_comments', id, user_id, user_name, user_image FROM blog_comments) r
JOIN users u ON u.id = r.user_id
WHERE r.user_name IS DISTINCT FROM u.name OR r.user_image IS DISTINCT FROM coalesce(u.image, '')
"""


def blog_engagement(spark: SparkSession, root: str) -> DataFrame:
    """How often each blog is read and discussed."""
    return st.blog_engagement(read_table(spark, root, "blogs"), read_table(spark, root, "blog_comments"),
                              classify_routes(read_table(spark, root, "request_log")))


def refresh_author_copies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both tables written with current author names and images; returns the rows that were out of date."""
    folder, users, stale = out or work_dir(spark, "refresh_author_copies"), read_table(spark, root, "users"), []
    for name in ("blogs", "blog_comments"):
        st.refresh_author_copies(read_table(spark, root, name), users).write.mode("overwrite").parquet(f"{folder}/checked/{name}")
        checked = spark.read.parquet(f"{folder}/checked/{name}")
        checked.drop("stale").write.mode("overwrite").parquet(f"{folder}/{name}")
        stale.append(checked.where("stale").select(F.lit(name).alias("table_name"), "id", "user_name", "user_image"))
    return stale[0].unionByName(stale[1])


RELATED_BLOGS_SQL = """
WITH r AS (SELECT DISTINCT blog_id, user_id FROM blog_comments WHERE blog_id IN (SELECT id FROM blogs)),
s AS (SELECT blog_id, count(*) AS n FROM r GROUP BY blog_id),
p AS (SELECT a.blog_id, b.blog_id AS related_id, count(*) AS shared FROM r a JOIN r b USING (user_id)
      WHERE a.blog_id <> b.blog_id GROUP BY ALL),
q AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN s x ON x.blog_id = p.blog_id JOIN s y ON y.blog_id = p.related_id)
SELECT blog_id, row_number() OVER (PARTITION BY blog_id ORDER BY similarity DESC, shared DESC, related_id)::INT AS rank,
       related_id, shared, similarity
FROM q QUALIFY rank <= 5
"""


def related_blogs(spark: SparkSession, root: str) -> DataFrame:
    """Further reading under every blog: the five others that share most of its commenters."""
    return st.related_blogs(read_table(spark, root, "blogs"), read_table(spark, root, "blog_comments"), work_dir(spark, "related_blogs"))
