"""Timeline poll responses: classify bodies, flatten statuses, build the posts table.

Every body is parsed once into a VARIANT. To accept only bodies that are *one complete*
JSON object (no truncation, no trailing junk), the body is parsed inside an array that ends
with a sentinel string: the parser then has to find the object's end exactly where the
body ends, followed by our comma and sentinel. Fields are read from the variant with
declared types, so there is no schema inference and no second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import decode_unicode_escapes

_SENTINEL = "\\u0000end-of-body"  # JSON text of the sentinel string placed after the body

# Declared types of the fields read from one status element.
STATUS_FIELDS: dict[str, str] = {
    "created_at": "string",
    "id": "bigint",
    "text": "string",
    "feature": "int",
    "user.id": "bigint",
    "user.name": "string",
}

_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def parse_body(body: Column) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_SENTINEL}"]')))
    first = _get(wrapped, "$[0]", "variant")
    complete = (F.array_size(_get(wrapped, "$", "array<variant>")) == 2) \
        & (_get(wrapped, "$[1]", "string") == F.lit("\u0000end-of-body")) \
        & _get(first, "$", "map<string,variant>").isNotNull()
    return F.when(complete, first)


def classify_polls(polls: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``kind``, ``error_code``, ``error`` and ``n_statuses``.

    The first rule that applies gives ``kind``: malformed (not one complete object),
    upstream_error (both ``error_code`` and ``error``), api_error (``error`` only),
    ok (non-empty ``statuses`` array), empty (empty array), else malformed.
    """
    # a repeated key is allowed in JSON (the last one counts), but Spark's parser refuses it by default
    polls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = parse_body(F.col("body"))
    parsed = polls.withColumn("doc", doc)
    has_code = _get(F.col("doc"), "$.error_code", "variant").isNotNull()
    has_error = _get(F.col("doc"), "$.error", "variant").isNotNull()
    statuses = F.array_size(_get(F.col("doc"), "$.statuses", "array<variant>"))
    kind = (F.when(F.col("doc").isNull(), "malformed")
            .when(has_code & has_error, "upstream_error")
            .when(has_error, "api_error")
            .when(statuses > 0, "ok")
            .when(statuses == 0, "empty")
            .otherwise("malformed"))
    return parsed.select(
        "*", kind.alias("kind"),
        F.when(kind == "upstream_error", _get(F.col("doc"), "$.error_code", "bigint")).alias("error_code"),
        F.when(kind.isin("upstream_error", "api_error"), _get(F.col("doc"), "$.error", "string")).alias("error"),
        F.when(kind.isin("ok", "empty"), statuses).cast("int").alias("n_statuses"))


def status_elements(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of every ok body: ``…keep, pos, post_id, created_at_text, text, …``.

    ``post_id`` is the element's id when it is a JSON number, else null.
    """
    keep = keep or ["poll_id"]
    ok = classified.where(F.col("kind") == "ok")
    elements = ok.select(*keep, F.posexplode(_get(F.col("doc"), "$.statuses", "array<variant>")).alias("pos", "e"))
    e = F.col("e")
    id_type = F.schema_of_variant(_get(e, "$.id", "variant"))
    post_id = F.when(id_type.isin(*_NUMERIC_VARIANT_TYPES) | id_type.startswith("DECIMAL"),
                     _get(e, "$.id", STATUS_FIELDS["id"]))
    return elements.select(
        *keep, F.col("pos").cast("int").alias("pos"), post_id.alias("post_id"),
        _get(e, "$.created_at", STATUS_FIELDS["created_at"]).alias("created_at_text"),
        _get(e, "$.text", STATUS_FIELDS["text"]).alias("text"),
        _get(e, "$.feature", STATUS_FIELDS["feature"]).alias("feature"),
        _get(e, "$.user.id", STATUS_FIELDS["user.id"]).alias("user_id"),
        _get(e, "$.user.name", STATUS_FIELDS["user.name"]).alias("user_name"))


def parse_created_at(text: Column) -> Column:
    """Instant of a timeline time like 'Thu Mar 26 10:04:14 +0800 2026' (null if it does not parse).

    Spark parses no day-of-week names, so the leading weekday is cut off first; the
    explicit offset makes the result independent of the session time zone.
    """
    return F.try_to_timestamp(F.regexp_replace(text, r"^\s*[A-Za-z]{3}\s+", ""), F.lit("MMM dd HH:mm:ss Z yyyy"))


def feed_posts(elements: DataFrame) -> DataFrame:
    """One row per post id from status elements that carry ``poll_id`` and ``fetched_at``.

    ``first_fetched_at`` is the earliest fetch of a good poll holding the post and
    ``polls`` the number of distinct polls holding it. Posts repeat with the same content,
    so the copy of the earliest poll is kept.
    """
    posts = elements.where(F.col("post_id").isNotNull())
    content = F.struct(parse_created_at(F.col("created_at_text")).alias("created_at"), "text", "feature",
                       "user_id", "user_name")
    grouped = posts.groupBy("post_id").agg(
        F.min_by(content, F.struct("fetched_at", "poll_id")).alias("c"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count_distinct("poll_id").alias("polls"))
    return grouped.select("post_id", "c.created_at", "c.text", "c.feature", "c.user_id", "c.user_name",
                          "first_fetched_at", "polls")


def poll_errors(classified: DataFrame) -> DataFrame:
    """Polls that are neither good nor an empty timeline: ``poll_id, endpoint, fetched_at, http_status, kind, error_code, error``."""
    return classified.where(~F.col("kind").isin("ok", "empty")).select(
        "poll_id", "endpoint", "fetched_at", "http_status", "kind", "error_code", "error")


def malformed_bodies(classified: DataFrame) -> DataFrame:
    """Quarantine: malformed polls with their body kept whole."""
    return classified.where(F.col("kind") == "malformed").select(
        "poll_id", "endpoint", "fetched_at", "http_status", "body")


def unescape_bodies(polls: DataFrame) -> DataFrame:
    r"""Per poll: the body with literal ``\uXXXX`` escapes decoded, and how many there were."""
    return polls.select(
        "poll_id",
        F.regexp_count(F.col("body"), F.lit(r"\\u[0-9a-fA-F]{4}")).cast("int").alias("escapes"),
        decode_unicode_escapes(F.col("body")).alias("text"))


def timeline_slice(posts: DataFrame, since_id: int = 0, max_id: int = 0, count: int = 20,
                   page: int = 1) -> DataFrame:
    """One page of the home timeline, newest first: ``pos, post_id, created_at, text, feature, user_id``."""
    from tessera.operators.ordering import page_rows

    count = max(0, min(int(count), 100))
    page = max(1, int(page))
    unique = posts.select("post_id", "created_at", "text", "feature", F.col("user.id").alias("user_id")).distinct()
    eligible = unique.where(F.col("post_id") > F.lit(since_id))
    if max_id > 0:
        eligible = eligible.where(F.col("post_id") <= F.lit(max_id))
    offset = (page - 1) * count
    rows = page_rows(eligible, [F.col("post_id").desc()], offset, count, name="_pos")
    return rows.select((F.col("_pos") - offset).cast("int").alias("pos"), "post_id", "created_at", "text",
                       "feature", "user_id")


def timeline_feature_filter(posts: DataFrame, feature: int = 0, trim_user: int = 0) -> DataFrame:
    """Posts of one content type (0 = all); the author trimmed to the id when ``trim_user`` is 1."""
    rows = posts if feature == 0 else posts.where(F.col("feature") == F.lit(feature))
    name = F.lit(None).cast("string") if trim_user else F.col("user.name")
    return rows.select("post_id", "feature", F.col("user.id").alias("user_id"), name.alias("user_name")).distinct()


def match_posts(posts: DataFrame, polled: DataFrame) -> DataFrame:
    """Every post id of either side once: ``post_id, created_at, streamed, polled``."""
    streamed = posts.groupBy("post_id").agg(F.min("created_at").alias("_streamed_at"), F.lit(True).alias("streamed"))
    found = polled.select("post_id", F.col("created_at").alias("_polled_at"), F.lit(True).alias("polled"))
    both = streamed.join(found, "post_id", "full")
    return both.select("post_id", F.coalesce("_streamed_at", "_polled_at").alias("created_at"),
                       *[F.coalesce(c, F.lit(False)).alias(c) for c in ("streamed", "polled")])


def coverage_by_minute(matched: DataFrame) -> DataFrame:
    """Per minute of creation: posts streamed, polled, missed by the polls, and polled only."""
    s, p = F.col("streamed"), F.col("polled")
    return matched.groupBy(F.date_trunc("minute", "created_at").alias("minute")).agg(
        F.count_if(s).alias("streamed"), F.count_if(p).alias("polled"), F.count_if(s & ~p).alias("missed"),
        F.count_if(p & ~s).alias("extra"))
