"""Requested changes to the site tables: validate, authorise, check, apply to one table.

A change batch is a table ``change_requests`` (one row per ``seq``; replays are exact copies).
Every rule is a column expression or a join, so a batch of any size is checked at once:

* field validation (registrations, blog and comment content),
* permissions (admins, known users),
* parent and key checks against the tables as given.

Whole batches, where changes depend on earlier ones, are in ``tessera.operators.batches``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import blank_to_empty, md5_hex, strip_ws
from tessera.operators.site import normalise_email

# Sign-up rules: the email pattern and the client-side password digest (32 lower-case hex digits).
EMAIL_PATTERN = r"^[a-z0-9._-]+@[a-z0-9_-]+(\.[a-z0-9_-]+){1,4}\z"
PASSWORD_PATTERN = r"^[0-9a-f]{32}\z"

# Error codes the site's API reports.
INVALID = "value:invalid"
NOT_FOUND = "value:notfound"
FORBIDDEN = "permission:forbidden"
REGISTER_FAILED = "register:failed"
DUPLICATE_KEY = "duplicate key"

# Column widths and required flags of the users table, in declared column order.
USER_SPEC = (
    ("id", True, 50), ("email", True, 50), ("password", True, 50), ("admin", True, None),
    ("name", True, 50), ("image", False, 500), ("created_at", True, None),
)

# Table name of each change target, and which of its columns an update may change.
TARGET_TABLE = {"users": "users", "blogs": "blogs", "comments": "blog_comments"}
UPDATABLE = {"users": ("password", "admin", "name", "image"), "blogs": ("name", "summary", "content"),
             "comments": ("content",)}


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` (replayed rows are exact copies)."""
    return changes.distinct()


def _is(target: str, *ops: str) -> Column:
    return (F.col("target") == target) & F.col("op").isin(*ops)


def epoch_seconds(ts: Column) -> Column:
    """An instant as fractional epoch seconds (DOUBLE), as the site tables store times."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def _error(field: str, code: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(code).alias("code"))


# ---------------------------------------------------------------- field validation

def registration_field_error(name: Column, email: Column, password: Column) -> Column:
    """The first failing sign-up field check as ``struct(field, code)``, or null."""
    n, e, p = blank_to_empty(name), F.lower(blank_to_empty(email)), F.coalesce(password, F.lit(""))
    return (F.when(n == "", _error("name", INVALID))
            .when(~e.rlike(EMAIL_PATTERN), _error("email", INVALID))
            .when(~p.rlike(PASSWORD_PATTERN), _error("password", INVALID)))


def validate_registrations(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Sign-up checks for user inserts: ``seq, accepted, error_field, error_code, email``.

    After the field checks, an email already stored, or already taken by an accepted
    registration with a smaller seq, fails with ``register:failed``. The first claimant of
    each email is found with a hash aggregate (min seq), not a window, so a very popular
    email does not pile into one task.
    """
    regs = changes.where(_is("users", "insert")).select(
        "seq", "password", F.lower(blank_to_empty(F.col("email"))).alias("email"),
        registration_field_error(F.col("name"), F.col("email"), F.col("password")).alias("err"))
    stored = users.select(normalise_email(F.col("email")).alias("email")).distinct() \
        .withColumn("stored", F.lit(True))
    flagged = regs.join(stored, "email", "left")
    candidates = flagged.where(F.col("err").isNull() & F.col("stored").isNull())
    first = candidates.groupBy("email").agg(F.min("seq").alias("first_seq"))
    out = flagged.join(first, "email", "left")
    err = F.coalesce(F.col("err"), F.when(F.col("stored") | (F.col("seq") != F.col("first_seq")),
                                          _error("email", REGISTER_FAILED)))
    return out.select("seq", err.isNull().alias("accepted"), err["field"].alias("error_field"),
                      err["code"].alias("error_code"), "email", "password")


def content_error(target: Column, name: Column, summary: Column, content: Column) -> Column:
    """First missing required field: blogs need name, summary, content; comments need content."""
    blog = (F.when(blank_to_empty(name) == "", _error("name", INVALID))
            .when(blank_to_empty(summary) == "", _error("summary", INVALID))
            .when(blank_to_empty(content) == "", _error("content", INVALID)))
    comment = F.when(blank_to_empty(content) == "", _error("content", INVALID))
    return F.when(target == "blogs", blog).when(target == "comments", comment)


def validate_content(changes: DataFrame) -> DataFrame:
    """Required-field checks of blog inserts and updates and comment inserts: ``seq, ok, error_*``."""
    rows = changes.where(_is("blogs", "insert", "update") | _is("comments", "insert"))
    err = content_error(F.col("target"), F.col("name"), F.col("summary"), F.col("content"))
    return rows.select("seq", err.isNull().alias("ok"), err["field"].alias("error_field"),
                       err["code"].alias("error_code"))


def conform_users(users: DataFrame, spec=USER_SPEC) -> DataFrame:
    """Check each user row against the column spec: ``id, accepted, reason`` (first broken column)."""
    reason = None
    for column, required, width in spec:
        broken = F.lit(False)
        if required:
            broken = broken | F.col(column).isNull()
        if width is not None:
            broken = broken | (F.length(F.col(column)) > width)
        reason = F.when(broken, F.lit(column)) if reason is None else reason.when(broken, F.lit(column))
    return users.select("*", reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


# ---------------------------------------------------------------- permissions and parents

def permission_need(target: Column, op: Column) -> Column:
    """'none' for registrations, 'user' for new comments, 'admin' for every other change."""
    return (F.when((target == "users") & (op == "insert"), "none")
            .when((target == "comments") & (op == "insert"), "user")
            .otherwise("admin"))


def change_permissions(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Whether each change's actor may make it: ``seq, allowed, error_code``."""
    actors = users.select(F.col("id").alias("actor_id"), F.col("admin").alias("actor_admin"),
                          F.lit(True).alias("actor_known"))
    joined = changes.join(actors, "actor_id", "left")
    need = permission_need(F.col("target"), F.col("op"))
    allowed = (F.when(need == "none", True)
               .when(need == "user", F.coalesce(F.col("actor_known"), F.lit(False)))
               .otherwise(F.coalesce(F.col("actor_admin"), F.lit(False))))
    return joined.select("seq", allowed.alias("allowed"),
                         F.when(~allowed, F.lit(FORBIDDEN)).alias("error_code"))


def table_keys(users: DataFrame, blogs: DataFrame, comments: DataFrame) -> DataFrame:
    """All stored keys as ``(tbl, key)``, ``tbl`` being the change target name."""
    return users.select(F.lit("users").alias("tbl"), F.col("id").alias("key")) \
        .unionByName(blogs.select(F.lit("blogs").alias("tbl"), F.col("id").alias("key"))) \
        .unionByName(comments.select(F.lit("comments").alias("tbl"), F.col("id").alias("key")))


def parent_check(changes: DataFrame, keys: DataFrame) -> DataFrame:
    """Comment inserts need their blog; updates and deletes need their row: ``seq, found, error_code``."""
    rows = changes.where(_is("comments", "insert") | F.col("op").isin("update", "delete"))
    probe = rows.select(
        "seq",
        F.when(F.col("op") == "insert", F.lit("blogs")).otherwise(F.col("target")).alias("tbl"),
        F.when(F.col("op") == "insert", F.col("blog_id")).otherwise(F.col("row_id")).alias("key"))
    found = probe.join(keys.withColumn("hit", F.lit(True)), ["tbl", "key"], "left") \
        .select("seq", F.coalesce(F.col("hit"), F.lit(False)).alias("found"))
    return found.withColumn("error_code", F.when(~F.col("found"), F.lit(NOT_FOUND)))


def author_enrich(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Author name and image copied onto blog and comment inserts with a known actor."""
    inserts = changes.where(_is("blogs", "insert") | _is("comments", "insert")).select("seq", "actor_id")
    authors = users.select(F.col("id").alias("actor_id"), F.col("name").alias("user_name"),
                           F.coalesce(F.col("image"), F.lit("")).alias("user_image"))
    return inserts.join(authors, "actor_id").select("seq", F.col("actor_id").alias("user_id"), "user_name",
                                                    "user_image")


def time_ordered_ids(changes: DataFrame) -> DataFrame:
    """50-character ids for registrations: 15-digit epoch ms, MD5 of the seq, '000'."""
    regs = changes.where(_is("users", "insert"))
    ident = F.format_string("%015d%s000", F.unix_millis(F.col("requested_at")),
                            md5_hex(F.col("seq").cast("string")))
    return regs.select("seq", ident.alias("id"))


# ---------------------------------------------------------------- single-table appliers

def first_claims(rows: DataFrame, key: str, taken: DataFrame) -> DataFrame:
    """Mark ``accepted`` on the smallest-seq row of each non-null ``key`` not already in ``taken``."""
    free = rows.where(F.col(key).isNotNull()).join(taken, key, "left_anti")
    first = free.groupBy(key).agg(F.min("seq").alias("_first"))
    marked = rows.join(first, key, "left")
    return marked.withColumn("accepted", F.coalesce(F.col("seq") == F.col("_first"), F.lit(False))).drop("_first")


def insert_comments(changes: DataFrame, comments: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Comment inserts with fresh keys become rows; returns ``(outcome, new_rows)``.

    ``outcome`` is ``seq, id, accepted``; ``new_rows`` has the comment table's columns.
    """
    inserts = changes.where(_is("comments", "insert"))
    taken = comments.select(F.col("id").alias("row_id")).distinct()
    outcome = first_claims(inserts, "row_id", taken)
    authors = users.select(F.col("id").alias("actor_id"), F.col("name").alias("_name"),
                           F.coalesce(F.col("image"), F.lit("")).alias("_image"))
    accepted = outcome.where("accepted").join(authors, "actor_id", "left")
    new_rows = accepted.select(
        F.col("row_id").alias("id"), F.coalesce("blog_id", F.lit("")).alias("blog_id"),
        F.coalesce("actor_id", F.lit("")).alias("user_id"), F.coalesce("_name", F.lit("")).alias("user_name"),
        F.coalesce("_image", F.lit("")).alias("user_image"), F.coalesce("content", F.lit("")).alias("content"),
        epoch_seconds(F.col("requested_at")).alias("created_at"))
    return outcome.select("seq", F.col("row_id").alias("id"), "accepted"), new_rows


def last_supplied(updates: DataFrame, key: str, fields) -> DataFrame:
    """Per key, each field's value from the largest-seq update that supplies it (non-null)."""
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f) for f in fields]
    return updates.groupBy(key).agg(*aggs)


def update_blogs(changes: DataFrame, blogs: DataFrame) -> DataFrame:
    """Blogs after the batch's updates: each updatable field from its last supplying update."""
    updates = changes.where(_is("blogs", "update")).withColumnRenamed("row_id", "id")
    fields = UPDATABLE["blogs"]
    latest = last_supplied(updates, "id", fields).select("id", *[F.col(f).alias(f"_{f}") for f in fields]) \
        .withColumn("updated", F.lit(True))
    merged = blogs.join(latest, "id", "left")
    return merged.select("id", "user_id", "user_name", "user_image",
                         *[F.coalesce(F.col(f"_{f}"), F.col(f)).alias(f) for f in fields], "created_at",
                         F.coalesce(F.col("updated"), F.lit(False)).alias("updated"))


def delete_blogs(changes: DataFrame, blogs: DataFrame) -> DataFrame:
    """Blogs minus those a delete request names; comments are not touched (no cascade)."""
    doomed = changes.where(_is("blogs", "delete")).select(F.col("row_id").alias("id")).distinct()
    return blogs.join(doomed, "id", "left_anti")
