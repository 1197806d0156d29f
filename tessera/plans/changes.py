"""Change-batch jobs: ``change_requests`` checked and applied against the site tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import batches
from tessera.operators import changes as ch
from tessera.operators.site import MASK
from tessera.operators import statements as st
from tessera.session import work_dir
from tessera.sources.tables import read_table

# Python's str.strip() white space, as an RE2 class, and null read as ''.
_WS = "[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\p{Z}]"


def _strip(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


_CHANGES = "WITH r AS (SELECT DISTINCT * FROM change_requests)\n"

REGISTRATIONS_SQL = _CHANGES + f""",
c AS (SELECT seq, lower({_strip('email')}) AS em, {_strip('name')} AS nm, coalesce(password, '') AS pw
      FROM r WHERE target = 'users' AND op = 'insert'),
e AS (SELECT *, CASE WHEN nm = '' THEN 'name'
                     WHEN NOT regexp_full_match(em, '[a-z0-9._-]+@[a-z0-9_-]+(\\.[a-z0-9_-]+){{1,4}}') THEN 'email'
                     WHEN NOT regexp_full_match(pw, '[0-9a-f]{{32}}') THEN 'password' END AS f FROM c),
s AS (SELECT DISTINCT lower({_strip('email')}) AS em FROM users),
k AS (SELECT e.*, s.em IS NOT NULL AS stored FROM e LEFT JOIN s USING (em)),
fst AS (SELECT em, min(seq) AS first_seq FROM k WHERE f IS NULL AND NOT stored GROUP BY em),
o AS (SELECT k.*, CASE WHEN f IS NOT NULL THEN f WHEN stored OR seq <> first_seq THEN 'email' END AS ef,
             CASE WHEN f IS NOT NULL THEN 'value:invalid' WHEN stored OR seq <> first_seq THEN 'register:failed' END
               AS ec
      FROM k LEFT JOIN fst USING (em))
SELECT seq, ef IS NULL AS accepted, ef AS error_field, ec AS error_code, em AS email FROM o
"""

CONTENT_SQL = _CHANGES + f"""
SELECT seq, f IS NULL AS ok, f AS error_field, CASE WHEN f IS NOT NULL THEN 'value:invalid' END AS error_code
FROM (SELECT seq, CASE WHEN target = 'blogs' THEN
                         CASE WHEN {_strip('name')} = '' THEN 'name' WHEN {_strip('summary')} = '' THEN 'summary'
                              WHEN {_strip('content')} = '' THEN 'content' END
                       ELSE CASE WHEN {_strip('content')} = '' THEN 'content' END END AS f
      FROM r WHERE (target = 'blogs' AND op IN ('insert', 'update')) OR (target = 'comments' AND op = 'insert'))
"""

PERMISSIONS_SQL = _CHANGES + """,
a AS (SELECT r.seq, CASE WHEN target = 'users' AND op = 'insert' THEN true
                         WHEN target = 'comments' AND op = 'insert' THEN u.id IS NOT NULL
                         ELSE coalesce(u.admin, false) END AS allowed
      FROM r LEFT JOIN users u ON u.id = r.actor_id)
SELECT seq, allowed, CASE WHEN NOT allowed THEN 'permission:forbidden' END AS error_code FROM a
"""

PARENT_CHECK_SQL = _CHANGES + """,
k AS (SELECT 'users' AS tbl, id AS key FROM users UNION ALL SELECT 'blogs', id FROM blogs
      UNION ALL SELECT 'comments', id FROM blog_comments),
p AS (SELECT seq, CASE WHEN op = 'insert' THEN 'blogs' ELSE target END AS tbl,
             CASE WHEN op = 'insert' THEN blog_id ELSE row_id END AS key
      FROM r WHERE (target = 'comments' AND op = 'insert') OR op IN ('update', 'delete')),
f AS (SELECT seq, EXISTS (SELECT 1 FROM k WHERE k.tbl = p.tbl AND k.key = p.key) AS found FROM p)
SELECT seq, found, CASE WHEN NOT found THEN 'value:notfound' END AS error_code FROM f
"""

AUTHOR_ENRICH_SQL = _CHANGES + """
SELECT r.seq, u.id AS user_id, u.name AS user_name, coalesce(u.image, '') AS user_image
FROM r JOIN users u ON u.id = r.actor_id
WHERE (target = 'blogs' OR target = 'comments') AND op = 'insert'
"""

CONFORM_USERS_SQL = """
SELECT id, reason IS NULL AS accepted, reason FROM (
  SELECT id, CASE WHEN id IS NULL OR length(id) > 50 THEN 'id'
                  WHEN email IS NULL OR length(email) > 50 THEN 'email'
                  WHEN password IS NULL OR length(password) > 50 THEN 'password'
                  WHEN admin IS NULL THEN 'admin'
                  WHEN name IS NULL OR length(name) > 50 THEN 'name'
                  WHEN length(image) > 500 THEN 'image'
                  WHEN created_at IS NULL THEN 'created_at' END AS reason
  FROM users)
"""

INSERT_COMMENTS_SQL = _CHANGES + """,
i AS (SELECT * FROM r WHERE target = 'comments' AND op = 'insert'),
fr AS (SELECT row_id, min(seq) AS first_seq FROM i
       WHERE row_id IS NOT NULL AND row_id NOT IN (SELECT id FROM blog_comments) GROUP BY row_id)
SELECT seq, row_id AS id, coalesce(seq = first_seq, false) AS accepted FROM i LEFT JOIN fr USING (row_id)
"""

UPDATE_BLOGS_SQL = _CHANGES + """,
u AS (SELECT row_id AS id, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS n,
             arg_max(summary, seq) FILTER (WHERE summary IS NOT NULL) AS s,
             arg_max(content, seq) FILTER (WHERE content IS NOT NULL) AS c
      FROM r WHERE target = 'blogs' AND op = 'update' GROUP BY row_id)
SELECT b.id, coalesce(u.n, b.name) AS name, coalesce(u.s, b.summary) AS summary,
       coalesce(u.c, b.content) AS content, u.id IS NOT NULL AS updated
FROM blogs b LEFT JOIN u USING (id)
"""

DELETE_BLOGS_SQL = """
SELECT id, user_id, name, created_at FROM blogs
WHERE id NOT IN (SELECT row_id FROM change_requests WHERE target = 'blogs' AND op = 'delete' AND row_id IS NOT NULL)
"""

TIME_ORDERED_IDS_SQL = _CHANGES + """
SELECT seq, lpad((epoch_us(requested_at) // 1000)::VARCHAR, 15, '0') || md5(seq::VARCHAR) || '000' AS id
FROM r WHERE target = 'users' AND op = 'insert'
"""


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return ch.distinct_changes(read_table(spark, root, "change_requests"))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _masked_rejects(checked: DataFrame) -> DataFrame:
    """Mask rejected rows' passwords before anything is written."""
    return checked.withColumn("password", F.when(F.col("accepted"), F.col("password")).otherwise(F.lit(MASK)))


def validate_registrations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sign-up checks; accepted and rejected rows are written apart, rejects with masked passwords."""
    result = _masked_rejects(ch.validate_registrations(_changes(spark, root), _t(spark, root, "users")))
    folder = out or work_dir(spark, "registrations")
    result.write.mode("overwrite").parquet(f"{folder}/checked")
    saved = spark.read.parquet(f"{folder}/checked")
    saved.where("accepted").write.mode("overwrite").parquet(f"{folder}/accepted")
    saved.where("NOT accepted").write.mode("overwrite").parquet(f"{folder}/rejected")
    return saved.drop("password")


def validate_content(spark: SparkSession, root: str) -> DataFrame:
    """Required-field checks of new and edited blogs and new comments."""
    return ch.validate_content(_changes(spark, root))


def change_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Which changes their actor may make."""
    return ch.change_permissions(_changes(spark, root), _t(spark, root, "users"))


def parent_check(spark: SparkSession, root: str) -> DataFrame:
    """Comments on missing blogs and changes to missing rows, flagged not found."""
    keys = ch.table_keys(_t(spark, root, "users"), _t(spark, root, "blogs"), _t(spark, root, "blog_comments"))
    return ch.parent_check(_changes(spark, root), keys)


def author_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Author name and image copied onto new blogs and comments."""
    return ch.author_enrich(_changes(spark, root), _t(spark, root, "users"))


def conform_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users checked against the declared column spec; conforming rows and rejects written apart."""
    from tessera.sources.tables import SCHEMAS

    checked = _masked_rejects(ch.conform_users(_t(spark, root, "users")))
    folder = out or work_dir(spark, "conform_users")
    checked.write.mode("overwrite").parquet(f"{folder}/checked")
    saved = spark.read.parquet(f"{folder}/checked")
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS["users"].fields]
    saved.where("accepted").select(*typed).write.mode("overwrite").parquet(f"{folder}/users")
    saved.where("NOT accepted").write.mode("overwrite").parquet(f"{folder}/rejects")
    return saved.select("id", "accepted", "reason")


def insert_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Comment inserts with fresh keys added to a new comments table; the rest rejected."""
    comments = _t(spark, root, "blog_comments")
    outcome, new_rows = ch.insert_comments(_changes(spark, root), comments, _t(spark, root, "users"))
    folder = out or work_dir(spark, "insert_comments")
    outcome.write.mode("overwrite").parquet(f"{folder}/outcome")
    saved = spark.read.parquet(f"{folder}/outcome")
    comments.unionByName(new_rows).write.mode("overwrite").parquet(f"{folder}/blog_comments")
    saved.where("NOT accepted").withColumn("reason", F.lit(ch.DUPLICATE_KEY)) \
        .write.mode("overwrite").parquet(f"{folder}/rejected")
    return saved


def update_blogs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Blog edits applied field by field; the updated table written to a new location."""
    updated = ch.update_blogs(_changes(spark, root), _t(spark, root, "blogs"))
    folder = out or work_dir(spark, "update_blogs")
    updated.write.mode("overwrite").parquet(f"{folder}/blogs")
    return spark.read.parquet(f"{folder}/blogs").select("id", "name", "summary", "content", "updated")


def delete_blogs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requested blogs deleted, comments left in place; the new blogs table written."""
    remaining = ch.delete_blogs(_changes(spark, root), _t(spark, root, "blogs"))
    folder = out or work_dir(spark, "delete_blogs")
    remaining.write.mode("overwrite").parquet(f"{folder}/blogs")
    return spark.read.parquet(f"{folder}/blogs").select("id", "user_id", "name", "created_at")


def time_ordered_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable, time-ordered 50-character ids for registrations."""
    return ch.time_ordered_ids(_changes(spark, root))


def _apply(spark: SparkSession, root: str, grouped: bool, out: str | None, job: str) -> tuple[DataFrame, DataFrame]:
    """Decide and apply the batch; returns the outcome of every request and the new tables as rows."""
    changes = read_table(spark, root, "change_requests")
    site = [_t(spark, root, n) for n in ("users", "blogs", "blog_comments")]
    folder = out or work_dir(spark, job)
    batches.decide_batch(changes, *site, work_dir(spark, f"{job}-rounds"), grouped).withColumn(
        "password", F.when(F.col("accepted"), F.col("password")).when(F.col("password").isNotNull(), F.lit(MASK))
    ).write.mode("overwrite").parquet(f"{folder}/decided")
    decided = spark.read.parquet(f"{folder}/decided")
    decided.where("NOT accepted").write.mode("overwrite").parquet(f"{folder}/rejected")
    rows = None
    for name, table in batches.apply_decisions(decided, *site, grouped).items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
        named = spark.read.parquet(f"{folder}/{name}").withColumn("table_name", F.lit(name))
        rows = named if rows is None else rows.unionByName(named, allowMissingColumns=True)
    return (decided.select("seq", "txn_id", "target", "op", "row_id", "accepted", "error_code"),
            rows.select("table_name", "id", "email", "admin", "name", "image", "blog_id", "user_id", "user_name",
                        "user_image", "summary", "content", "created_at"))


def apply_change_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the batch in seq order; new tables and rejects are written, every request's outcome returned."""
    return _apply(spark, root, False, out, "apply_change_batch")[0]


def apply_change_batch_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the batch in seq order; returns the new users, blogs and blog_comments tables as rows."""
    return _apply(spark, root, False, out, "apply_change_batch_tables")[1]


def atomic_change_groups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply each transaction group wholly or not at all; a rolled-back group's first failure has its reason."""
    return _apply(spark, root, True, out, "atomic_change_groups")[0]


def atomic_change_groups_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply each transaction group wholly or not at all; returns the new site tables as rows."""
    return _apply(spark, root, True, out, "atomic_change_groups_tables")[1]


def apply_update_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the updates by condition in order; one row per table row that a statement matched, with its final values.

    Under ``out``: ``tables`` holds the three new tables whole, and ``report`` how many rows each statement matched,
    or why it failed.
    """
    folder = out or work_dir(spark, "update_statements")
    tables = {name: read_table(spark, root, name) for name in st.TARGETS.values()}
    checked = st.check_statements(read_table(spark, root, "update_statements"), tables)
    members, applied = st.run_statements(checked.where("reason is null"), tables, f"{folder}/work")
    checked.join(st.matched_rows(members, applied), "seq", "left").select(
        "seq", F.when(F.col("reason").isNull(), F.coalesce("rows", F.lit(0))).alias("rows"), "reason").write.parquet(f"{folder}/report")
    st.updated_rows(members, applied).write.parquet(f"{folder}/updated")
    updated, found = spark.read.parquet(f"{folder}/updated"), None
    for name, table in tables.items():
        st.with_updates(table, name, updated).write.parquet(f"{folder}/tables/{name}")
        new = spark.read.parquet(f"{folder}/tables/{name}").where("last_seq is not null")
        shown = ["name", "image", "user_name", "user_image", "summary", "content"]
        new = new.select(F.lit(name).alias("table_name"), "id", *(
            F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in shown), "statements", "last_seq")
        found = new if found is None else found.union(new)
    return found
