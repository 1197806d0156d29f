"""Whole batches of requested changes, applied to the site tables in order.

Requests are judged as if they ran one after another: each sees the tables as the accepted requests
before it left them. Requests may form groups that take effect wholly or not at all.

The batch is not replayed row by row. All requests are judged at once against an assumed set of
rejected groups, which gives a new set, until the set no longer changes. A decision depends only on
earlier groups, so every round settles at least the first open one and the set that stays is the
one-by-one result. The number of rounds is the length of the longest chain of requests that hinge on
each other's rejection, in practice a handful.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import blank_to_empty, strip_ws
from tessera.operators.changes import (
    DUPLICATE_KEY, FORBIDDEN, INVALID, NOT_FOUND, REGISTER_FAILED, TARGET_TABLE, content_error, distinct_changes,
    epoch_seconds, permission_need, registration_field_error, table_keys)
from tessera.operators.site import avatar_url, normalise_email

#: Consecutive positions that one task scans for one key, as a power of two.
SEGMENT_BITS = 12
#: The position of rows that were stored before the batch.
STORED = -(1 << 62)


def _is(target: str, *ops: str) -> Column:
    return (F.col("target") == target) & F.col("op").isin(*ops)


def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def total_before(events: DataFrame, keys: list[str], place: str, values: dict[str, Column],
                 total: Callable = F.max, merge: Callable = F.greatest, bits: int = SEGMENT_BITS) -> DataFrame:
    """Add, per name in ``values``, the ``total`` of its column over the key's events at smaller places.

    Each key's events are cut into segments of 2**bits places. A running total inside the segment is
    merged with the total of the key's earlier segments, which needs one row per segment, so a key that
    holds a large share of the events is spread over many tasks.
    """
    rows = events.withColumns({"_segment": F.shiftright(F.col(place).cast("long"), bits),
                               **{f"_{n}": column for n, column in values.items()}})
    segments = rows.groupBy(*keys, "_segment").agg(*[total(f"_{n}").alias(f"_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.select(*keys, "_segment", *[total(f"_{n}").over(before).alias(f"_{n}_carried") for n in values])
    inside = Window.partitionBy(*keys, "_segment").orderBy(place).rangeBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumns({f"_{n}_inside": total(f"_{n}").over(inside) for n in values})
    return scanned.join(carried, [*keys, "_segment"], "left").select(
        *events.columns, *[merge(F.col(f"_{n}_inside"), F.col(f"_{n}_carried")).alias(n) for n in values])


def _seen(events: DataFrame, keys: list[str], values: dict[str, Column], grouped: bool,
          total: Callable = F.max, merge: Callable = F.greatest) -> DataFrame:
    """``total_before`` over applied earlier groups and, within its group, all earlier requests."""
    applied = {n: F.when(F.col("applied"), column) for n, column in values.items()}
    found = total_before(events, keys, "place", applied, total, merge)
    if not grouped:
        return found
    own = total_before(found, ["place", *keys], "seq", {f"own_{n}": c for n, c in values.items()}, total, merge)
    return own.select(*events.columns, *[merge(F.col(n), F.col(f"own_{n}")).alias(n) for n in values])


def _version(*columns: Column) -> Column:
    """Values with the position that set them, so that the largest is the latest."""
    return F.struct("place", "seq", *columns)


def prepare_requests(changes: DataFrame, users: DataFrame, grouped: bool) -> DataFrame:
    """Distinct requests with their group's place in the order and all checks that need no state.

    Groups are ordered by their smallest seq; without groups every request stands alone.
    """
    rows = distinct_changes(changes)
    if grouped:
        rows = rows.join(rows.groupBy("txn_id").agg(F.min("seq").alias("place")), "txn_id")
    else:
        rows = rows.withColumn("place", F.col("seq"))
    registration = registration_field_error(F.col("name"), F.col("email"), F.col("password"))["code"]
    fields = content_error(F.col("target"), F.col("name"), F.col("summary"), F.col("content"))["code"]
    error = (F.when(_is("users", "insert"), registration)
             .when(_is("comments", "update"), F.lit(INVALID))
             .when(F.col("op").isin("insert", "update") & (F.col("target") != "users"), fields))
    no_key = (F.col("op") == "insert") & F.col("row_id").isNull()
    rows = rows.withColumns({
        "need": permission_need(F.col("target"), F.col("op")),
        "field_error": F.coalesce(error, F.when(no_key, F.lit(DUPLICATE_KEY))),
        "new_email": F.when(_is("users", "insert"), F.lower(blank_to_empty(F.col("email"))))})
    holders = users.groupBy(normalise_email(F.col("email")).alias("new_email")).agg(F.count("*").alias("stored_holders"))
    return rows.join(holders, "new_email", "left")


def row_events(requests: DataFrame, users: DataFrame, blogs: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per request and table row that it changes or depends on, with that row as stored."""
    own = requests.select(
        "seq", "place", F.lit("own").alias("role"), F.col("target").alias("tbl"), F.col("row_id").alias("key"),
        F.when(F.col("op") == "insert", True).when(F.col("op") == "delete", False).alias("sets_row"),
        F.col("new_email").alias("sets_email"),
        F.when(_is("users", "insert"), False).when(_is("users", "update"), F.col("admin")).alias("sets_admin"))
    actors = requests.where("need <> 'none'").select(
        "seq", "place", F.lit("actor").alias("role"), F.lit("users").alias("tbl"), F.col("actor_id").alias("key"))
    parents = requests.where(_is("comments", "insert")).select(
        "seq", "place", F.lit("parent").alias("role"), F.lit("blogs").alias("tbl"), F.col("blog_id").alias("key"))
    events = own.unionByName(actors, allowMissingColumns=True).unionByName(parents, allowMissingColumns=True)
    people = users.select(F.lit("users").alias("tbl"), F.col("id").alias("key"), F.lit(True).alias("stored"),
                          F.col("admin").alias("stored_admin"), normalise_email(F.col("email")).alias("stored_email"))
    others = table_keys(users, blogs, comments).where("tbl <> 'users'").withColumn("stored", F.lit(True))
    return events.where("key IS NOT NULL").join(
        people.unionByName(others, allowMissingColumns=True), ["tbl", "key"], "left")


def judge(requests: DataFrame, events: DataFrame, rejected: DataFrame, grouped: bool) -> DataFrame:
    """``seq, place, error_code`` of every request, taking the groups in ``rejected`` as not applied."""
    off = rejected.withColumn("off", F.lit(True))
    seen = _seen(
        events.join(off, "place", "left").withColumn("applied", F.col("off").isNull()), ["tbl", "key"],
        {"row": F.when(F.col("sets_row").isNotNull(), _version("sets_row", "sets_email")),
         "rights": F.when(F.col("sets_admin").isNotNull(), _version("sets_admin"))}, grouped)
    exists = F.coalesce(F.col("row.sets_row"), "stored", F.lit(False))
    admin = exists & F.coalesce(F.col("rights.sets_admin"), "stored_admin", F.lit(False))
    email = F.when(exists, F.when(F.col("row").isNotNull(), F.col("row.sets_email")).otherwise(F.col("stored_email")))

    def of(role: str, value: Column) -> Column:
        return F.max(F.when(F.col("role") == role, value))

    states = seen.groupBy("seq").agg(
        of("own", exists).alias("row_exists"), of("own", email).alias("row_email"), of("actor", exists).alias("known"),
        of("actor", admin).alias("is_admin"), of("parent", exists).alias("parent_exists"))
    rows = requests.join(states, "seq", "left").join(off, "place", "left").withColumn("applied", F.col("off").isNull())

    holders = rows.where(_is("users", "insert", "delete")).select(
        "seq", "place", "applied", F.coalesce("new_email", "row_email").alias("held"), "stored_holders",
        F.when(F.col("op") == "insert", 1).otherwise(-1).alias("change")).where("held IS NOT NULL")
    taken = _seen(holders, ["held"], {"holders": F.col("change")}, grouped, F.sum, _plus).where("change = 1").select(
        "seq", (_plus(F.col("stored_holders"), F.col("holders")) > 0).alias("taken"))

    def no(column: str) -> Column:
        return ~F.coalesce(F.col(column), F.lit(False))

    op = F.col("op")
    error = F.coalesce(
        F.when(((F.col("need") == "admin") & no("is_admin")) | ((F.col("need") == "user") & no("known")), FORBIDDEN),
        F.col("field_error"),
        F.when((op == "insert") & F.col("row_exists"), DUPLICATE_KEY)
        .when((op != "insert") & no("row_exists"), NOT_FOUND)
        .when(_is("comments", "insert") & no("parent_exists"), NOT_FOUND)
        .when(F.col("taken"), REGISTER_FAILED))
    return rows.join(taken, "seq", "left").select("seq", "place", error.alias("error_code"))


def decide_batch(changes: DataFrame, users: DataFrame, blogs: DataFrame, comments: DataFrame, folder: str,
                 grouped: bool = False) -> DataFrame:
    """All requests with ``accepted`` and the ``error_code`` of the request that failed.

    In a group that is rolled back, only the first request that failed carries an error. Every round's
    decisions are kept under ``folder``, a new folder that all executors share.
    """
    spark = changes.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    requests = keep(prepare_requests(changes, users, grouped), "requests")
    events = keep(row_events(requests, users, blogs, comments), "events")
    rejected, turn, before = requests.where("field_error IS NOT NULL").select("place").distinct(), 0, None
    while True:
        judged = keep(judge(requests, events, rejected, grouped), f"round-{turn}")
        rejected = judged.where("error_code IS NOT NULL").select("place").distinct()
        now = rejected.agg(F.count("*"), F.sum(F.xxhash64("place").cast("decimal(38,0)"))).first()
        if now == before:
            break
        turn, before = turn + 1, now
    failed = judged.where("error_code IS NOT NULL").groupBy("place").agg(
        F.min("seq").alias("failed_seq"), F.min_by("error_code", "seq").alias("reason"))
    return requests.join(failed, "place", "left").select(
        *changes.columns, "place", F.col("failed_seq").isNull().alias("accepted"),
        F.when(F.col("seq") == F.col("failed_seq"), F.col("reason")).alias("error_code"))


def _with_authors(accepted: DataFrame, users: DataFrame, grouped: bool) -> DataFrame:
    """Accepted blog and comment inserts with their author's name and image at that moment."""
    inserts = accepted.where(_is("blogs", "insert") | _is("comments", "insert"))
    image = F.when(F.col("op") == "insert", avatar_url(F.lower(blank_to_empty(F.col("email"))))).otherwise(F.col("image"))
    name = F.when(F.col("op") == "insert", strip_ws(F.col("name"))).otherwise(F.col("name"))
    edits = accepted.where(_is("users", "insert", "update")).select(
        "seq", "place", F.col("row_id").alias("user_id"), name.alias("set_name"), image.alias("set_image"))
    probes = inserts.select("seq", "place", F.col("actor_id").alias("user_id"), F.lit(True).alias("asks"))
    seen = _seen(edits.unionByName(probes, allowMissingColumns=True).withColumn("applied", F.lit(True)), ["user_id"],
                 {f"last_{c}": F.when(F.col(f"set_{c}").isNotNull(), _version(f"set_{c}")) for c in ("name", "image")},
                 grouped).where("asks")
    stored = users.select(F.col("id").alias("user_id"), F.col("name").alias("old_name"), F.col("image").alias("old_image"))
    authors = seen.join(stored, "user_id", "left").select(
        "seq", "user_id", F.coalesce(F.col("last_name.set_name"), "old_name").alias("user_name"),
        F.coalesce(F.col("last_image.set_image"), "old_image", F.lit("")).alias("user_image"))
    return inserts.join(authors, "seq")


def apply_decisions(decided: DataFrame, users: DataFrame, blogs: DataFrame, comments: DataFrame,
                    grouped: bool = False) -> dict[str, DataFrame]:
    """The site tables, by name, after the accepted requests of ``decided``.

    Rows that no request touches pass unchanged. Of the others every column keeps the value set last.
    """
    accepted = decided.where("accepted")
    email, created = F.lower(blank_to_empty(F.col("email"))), epoch_seconds(F.col("requested_at")).alias("created_at")
    at = ["place", "seq", F.col("row_id").alias("id")]
    written = _with_authors(accepted, users, grouped)
    text = {c: strip_ws(F.col(c)).alias(c) for c in ("name", "summary", "content")}
    author = ["user_id", "user_name", "user_image"]
    inserts = {
        "users": accepted.where(_is("users", "insert")).select(
            *at, email.alias("email"), "password", F.lit(False).alias("admin"), text["name"],
            avatar_url(email).alias("image"), created),
        "blogs": written.where("target = 'blogs'").select(*at, *author, *text.values(), created),
        "comments": written.where("target = 'comments'").select(*at, *author, "blog_id", text["content"], created)}
    updates = {
        "users": accepted.where(_is("users", "update")).select(*at, "name", "image", "password", "admin"),
        "blogs": accepted.where(_is("blogs", "update")).select(*at, *text.values())}
    result = {}
    for target, table in {"users": users, "blogs": blogs, "comments": comments}.items():
        touched = accepted.where(F.col("target") == target).select(F.col("row_id").alias("id")).distinct()
        old = table.join(touched, "id", "left_semi").withColumns({"place": F.lit(STORED), "seq": F.lit(STORED)})
        steps = old.unionByName(inserts[target]).withColumn("step", F.lit("row"))
        if target in updates:
            steps = steps.unionByName(updates[target].withColumn("step", F.lit("update")), allowMissingColumns=True)
        gone = accepted.where(_is(target, "delete")).select(*at, F.lit("delete").alias("step"))
        steps = steps.unionByName(gone, allowMissingColumns=True)
        columns = [c for c in table.columns if c != "id"]
        sets = {c: (F.col("step") == "row") | ((F.col("step") == "update") & F.col(c).isNotNull()) for c in columns}
        latest = steps.groupBy("id").agg(
            F.max(F.when(F.col("step") != "update", _version((F.col("step") == "row").alias("there")))).alias("_row"),
            *[F.max(F.when(sets[c], _version(F.col(c).alias("value")))).alias(c) for c in columns])
        changed = latest.where("_row.there").select("id", *[F.col(f"{c}.value").alias(c) for c in columns])
        result[TARGET_TABLE[target]] = table.join(touched, "id", "left_anti").select(*table.columns).unionByName(changed)
    return result
