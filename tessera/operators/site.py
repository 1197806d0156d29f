"""Blog-site table jobs: paging, listings, threads, lookups, counts and display columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import md5_hex, preview, strip_ws
from tessera.functions.timefmt import wall_clock
from tessera.operators.ordering import page_rows

DEFAULT_PAGE_SIZE = 15
MASK = "******"
DEFAULT_AVATAR = "http://avatar.example.invalid/avatar/%s?d=mm&s=120"

# Relative age labels of the comment list, as the site shows them: "1 minute ago",
# "N minutes ago", "N hours ago", "N days ago", and a Chinese date (year, month, day).
AGE_MINUTE = "1分钟前"
AGE_MINUTES = "分钟前"
AGE_HOURS = "小时前"
AGE_DAYS = "天前"
DATE_YEAR, DATE_MONTH, DATE_DAY = "年", "月", "日"


# ---------------------------------------------------------------- paging

def parse_page_index(text) -> int:
    """A requested page: a whole number as given, anything else means page 1."""
    try:
        return int(str(text).strip())
    except (TypeError, ValueError):
        return 1


def page_figures(item_count: int, page_index, page_size: int = DEFAULT_PAGE_SIZE) -> dict:
    """Page count, reported index, offset, limit and neighbours for one requested page.

    An empty table, or a page below 1 or past the last, gives offset 0 and limit 0 and
    reports index 1 (so ``has_next`` can be true on an out-of-range request).
    """
    index = parse_page_index(page_index)
    page_count = -(-item_count // page_size) if page_size > 0 else 0
    if item_count == 0 or index < 1 or index > page_count:
        index, offset, limit = 1, 0, 0
    else:
        offset, limit = page_size * (index - 1), page_size
    return {"item_count": item_count, "page_count": page_count, "page_index": index, "offset": offset,
            "limit": limit, "has_next": index < page_count, "has_previous": index > 1}


def page_columns(item_count: Column, page_index, page_size: int = DEFAULT_PAGE_SIZE) -> list[Column]:
    """:func:`page_figures` as columns over an ``item_count`` column."""
    asked = parse_page_index(page_index)
    page_count = F.ceil(item_count / F.lit(page_size)).cast("long")
    out_of_range = (item_count == 0) | F.lit(asked < 1) | (F.lit(asked) > page_count)
    index = F.when(out_of_range, F.lit(1)).otherwise(F.lit(asked)).cast("long")
    return [
        item_count.cast("long").alias("item_count"), page_count.alias("page_count"), index.alias("page_index"),
        F.when(out_of_range, 0).otherwise(F.lit(page_size * (asked - 1))).cast("long").alias("offset"),
        F.when(out_of_range, 0).otherwise(F.lit(page_size)).cast("long").alias("limit"),
        (index < page_count).alias("has_next"), (index > 1).alias("has_previous"),
    ]


def newest_first_page(rows: DataFrame, page_index, page_size: int = DEFAULT_PAGE_SIZE,
                      order: list[Column] | None = None) -> DataFrame:
    """One page of ``rows`` newest first (created_at, then id, both descending), with ``pos``.

    Only the item count travels to the driver; the page itself is a top-(offset + limit).
    """
    order = order or [F.col("created_at").desc(), F.col("id").desc()]
    fig = page_figures(rows.count(), page_index, page_size)
    return page_rows(rows, order, fig["offset"], fig["limit"])


# ---------------------------------------------------------------- joins and lookups

def blog_threads(blogs: DataFrame, comments: DataFrame) -> DataFrame:
    """Every blog with each of its comments; blogs without comments once with nulls.

    An inner join (which adaptive execution can split on a hot blog) plus the blogs that
    have no comment (an anti join against the pre-aggregated distinct comment keys),
    instead of an outer join whose preserved side cannot be split.
    """
    b = blogs.select(F.col("id").alias("blog_id"), F.col("user_id").alias("blog_user_id"))
    c = comments.select("blog_id", F.col("id").alias("comment_id"), F.col("user_id").alias("comment_user_id"))
    matched = b.join(c, "blog_id").withColumn("is_author", F.col("comment_user_id") == F.col("blog_user_id"))
    keys = comments.select("blog_id").distinct()
    lonely = b.join(keys, "blog_id", "left_anti").select(
        "blog_id", "blog_user_id", F.lit(None).cast("string").alias("comment_id"),
        F.lit(None).cast("string").alias("comment_user_id"), F.lit(None).cast("boolean").alias("is_author"))
    return matched.unionByName(lonely)


def latest_comments(blogs: DataFrame, comments: DataFrame, n: int = 1000) -> DataFrame:
    """The newest ``n`` comments of every existing blog, ranked 1..n.

    ``row_number() <= n`` plans as a window group limit: each map task keeps at most
    ``n`` rows per blog before the shuffle, so a heavily commented blog stays cheap.
    """
    live = comments.join(blogs.select(F.col("id").alias("blog_id")), "blog_id", "left_semi")
    w = Window.partitionBy("blog_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    ranked = live.select("blog_id", F.row_number().over(w).alias("rank"), F.col("id").alias("comment_id"),
                         "created_at").where(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def blog_key_lookup(blogs: DataFrame, comments: DataFrame) -> DataFrame:
    """Blogs whose id is one of the distinct ``blog_id`` keys of the comments (exact match)."""
    keys = comments.select(F.col("blog_id").alias("id")).distinct()
    return blogs.join(keys, "id", "left_semi").select("id", "user_id", "name", "created_at")


def table_counts(users: DataFrame, blogs: DataFrame, comments: DataFrame) -> DataFrame:
    """Row counts of the site tables plus admins and comments on missing blogs."""
    def count(df: DataFrame, name: str, where: Column | None = None) -> DataFrame:
        rows = df if where is None else df.where(where)
        return rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")

    orphans = comments.join(blogs.select(F.col("id").alias("blog_id")), "blog_id", "left_anti")
    return count(users, "users").unionByName(count(users, "admins", F.col("admin"))) \
        .unionByName(count(blogs, "blogs")).unionByName(count(comments, "blog_comments")) \
        .unionByName(count(orphans, "orphan_comments"))


def normalise_email(col: Column) -> Column:
    """An email as sign-in compares it: white space stripped, lower-cased."""
    return F.lower(strip_ws(col))


def user_by_email(users: DataFrame, email: Column) -> DataFrame:
    """At most one account for an email (earliest created, then smallest id)."""
    matches = users.where(normalise_email(F.col("email")) == normalise_email(email))
    return matches.orderBy("created_at", "id").limit(1).select("id", "email", "name", "admin")


def mask_passwords(users: DataFrame) -> DataFrame:
    """Replace every password with six asterisks."""
    return users.withColumn("password", F.lit(MASK))


def avatar_url(email: Column, template: str = DEFAULT_AVATAR) -> Column:
    """The template with every ``%s`` replaced by the hex MD5 of the normalised email."""
    parts = template.split("%s")
    digest = md5_hex(normalise_email(email))
    pieces: list[Column] = [F.lit(parts[0])]
    for part in parts[1:]:
        pieces += [digest, F.lit(part)]
    return F.concat(*pieces)


# ---------------------------------------------------------------- display columns

def age_label(created_at: Column, as_of: Column) -> Column:
    """Relative age of an epoch-seconds time against ``as_of`` (epoch seconds)."""
    return age_label_of(F.floor(as_of - created_at).cast("long"), created_at)


def age_label_of(d: Column, created_at: Column) -> Column:
    """Relative age label for an age of ``d`` whole seconds of a time ``created_at``."""
    local = wall_clock(created_at)
    full_date = F.concat(F.year(local).cast("string"), F.lit(DATE_YEAR), F.month(local).cast("string"),
                         F.lit(DATE_MONTH), F.dayofmonth(local).cast("string"), F.lit(DATE_DAY))
    return (F.when(d < 60, F.lit(AGE_MINUTE))
            .when(d < 3600, F.concat((d / 60).cast("long").cast("string"), F.lit(AGE_MINUTES)))
            .when(d < 86400, F.concat((d / 3600).cast("long").cast("string"), F.lit(AGE_HOURS)))
            .when(d < 604800, F.concat((d / 86400).cast("long").cast("string"), F.lit(AGE_DAYS)))
            .otherwise(full_date))


def created_text(created_at: Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm' (24-hour) at UTC+8."""
    return F.date_format(wall_clock(created_at), "yyyy-MM-dd HH:mm")


def comment_admin_listing(comments: DataFrame, as_of: Column) -> DataFrame:
    """Every comment with a 20-character preview, a relative age label and a formatted time.

    The age is computed once per row, so ``as_of`` (possibly a scalar subquery) is
    evaluated in one place.
    """
    aged = comments.withColumn("_age", F.floor(as_of - F.col("created_at")).cast("long"))
    return aged.select("id", "blog_id", "user_name", preview(F.col("content")).alias("preview"),
                       age_label_of(F.col("_age"), F.col("created_at")).alias("age_label"),
                       created_text(F.col("created_at")).alias("created_text"))


def blog_engagement(blogs: DataFrame, comments: DataFrame, requests: DataFrame) -> DataFrame:
    """Views, comments and commenters of every blog; ``requests`` are classified by route.

    Both sides are counted before they meet, so neither multiplies the other and a popular blog is one row.
    """
    views = requests.where((F.col("status") == 200) & (F.col("route") == "/blog/:blog_id")) \
        .groupBy(F.get("args", F.lit(0)).alias("blog_id")).agg(F.count("*").alias("views"))
    talk = comments.groupBy("blog_id").agg(
        F.count("*").alias("comments"), F.count_distinct("user_id").alias("commenters"),
        F.max("created_at").alias("last_comment_at"))
    found = blogs.select(F.col("id").alias("blog_id"), "name").join(views, "blog_id", "left").join(talk, "blog_id", "left")
    return found.select("blog_id", "name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "comments", "commenters")],
                        "last_comment_at")


def refresh_author_copies(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` with their author's current name and image, and ``stale`` where the stored copy differed.

    Rows whose author no longer exists keep their copy.
    """
    authors = users.select(F.col("id").alias("user_id"), F.col("name").alias("_name"),
                           F.coalesce("image", F.lit("")).alias("_image"), F.lit(True).alias("_known"))
    same = F.col("user_name").eqNullSafe(F.col("_name")) & F.col("user_image").eqNullSafe(F.col("_image"))
    joined = rows.join(authors, "user_id", "left").withColumn("stale", F.col("_known").isNotNull() & ~same)
    return joined.withColumns({c: F.when(F.col("_known"), F.col(new)).otherwise(F.col(c))
                               for c, new in (("user_name", "_name"), ("user_image", "_image"))}) \
        .select(*rows.columns, "stale")


#: Readers of more blogs than this are looked at by groups of blogs, not by pairs.
BUSY_READER = 100


def related_blogs(blogs: DataFrame, comments: DataFrame, folder: str, top: int = 5) -> DataFrame:
    """For every blog the ``top`` others that share most of its commenters: ``blog_id, rank, related_id, shared, similarity``.

    Similarity is the number of users who comment on both, divided by those who comment on at least one.

    Pairs of blogs are only listed for users who read few. Blogs with the same busy readers form a group. Of a group
    that shares nobody else with a blog, the ``top`` with the fewest readers are the most similar ones, so a blog meets
    just these. Intermediate tables are kept under ``folder``.
    """
    spark = blogs.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    readers = keep(comments.join(blogs.select(F.col("id").alias("blog_id")), "blog_id", "left_semi")
                   .select("blog_id", "user_id").distinct(), "readers")
    busy = readers.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > BUSY_READER).select("user_id")
    few = readers.join(busy, "user_id", "left_anti")
    crowd = readers.join(busy, "user_id", "left_semi").groupBy("blog_id").agg(F.sort_array(F.collect_set("user_id")).alias("busy"))
    sizes = readers.groupBy("blog_id").agg(F.count("*").alias("n")).join(crowd, "blog_id", "left")
    groups = sizes.where("busy is not null").groupBy("busy").agg(F.min("blog_id").alias("group"))
    sizes = keep(sizes.join(groups, "busy", "left").select("blog_id", "n", "group"), "sizes")

    member = keep(groups.select("group", F.explode("busy").alias("user_id")), "groups")
    met = keep(member.join(member.withColumnRenamed("group", "other"), "user_id").groupBy("group", "other").agg(
        F.count("*").alias("common")), "met")
    least = Window.partitionBy("group").orderBy("n", "blog_id")
    first = sizes.where("group is not null").withColumn("k", F.row_number().over(least)).where(F.col("k") <= top + 1)  # one may be the blog itself
    first = first.select(F.col("group").alias("other"), F.col("blog_id").alias("related_id"), F.col("n").alias("m"))
    best = Window.partitionBy("group", "common").orderBy("m", "related_id")
    offers = met.join(first, "other").withColumn("k", F.row_number().over(best)).where(F.col("k") <= top + 1)
    by_group = sizes.join(offers, "group").where("blog_id <> related_id").select(
        "blog_id", "related_id", "n", "m", F.col("common").alias("shared"))

    other = few.select(F.col("blog_id").alias("related_id"), "user_id")
    pairs = few.join(other, "user_id").where("blog_id <> related_id").groupBy("blog_id", "related_id").agg(F.count("*").alias("shared"))
    pairs = pairs.join(sizes, "blog_id").join(
        sizes.select(F.col("blog_id").alias("related_id"), F.col("n").alias("m"), F.col("group").alias("other")), "related_id")
    by_pair = pairs.join(met, ["group", "other"], "left").select(
        "blog_id", "related_id", "n", "m", (F.col("shared") + F.coalesce("common", F.lit(0))).alias("shared"))

    # a pair that also came by its groups counted only busy readers there
    found = by_pair.union(by_group).groupBy("blog_id", "related_id", "n", "m").agg(F.max("shared").alias("shared"))
    found = found.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared")))
    rank = F.row_number().over(Window.partitionBy("blog_id").orderBy(F.desc("similarity"), F.desc("shared"), "related_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("blog_id", "rank", "related_id", "shared", "similarity")
