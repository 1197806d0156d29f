"""Request-log jobs: route each logged request, split query strings and cookie headers.

Routes are a short list, by default the site's own, so classification is a chain of column
expressions evaluated row by row (no join against a route table). Query strings and cookie
headers are split with array functions inside the row, so neither needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import percent_decode, strip_ws
from tessera.functions.timefmt import utc_date

# The site's routes per method: static paths, then ':name' patterns in matching order.
GET_STATIC = (
    "/", "/signin", "/signout", "/register", "/manage/", "/manage/comments", "/manage/blogs",
    "/manage/blogs/create", "/manage/users", "/api/chart1", "/api/blogs", "/api/comments", "/api/users",
    "/api/stock", "/api/stats", "/api/stocknews",
)
GET_DYNAMIC = (
    "/blog/:blog_id", "/manage/blogs/edit/:blog_id", "/api/blogs/:blog_id", "/api/chart/:stock_code",
    "/api/stock/today/:stock_code", "/api/stock/real/:stock_code", "/api/feed/statuses/:since_id", "/static/:rest",
)
POST_STATIC = ("/api/authenticate", "/api/users", "/api/blogs")
POST_DYNAMIC = (
    "/api/blogs/:blog_id", "/api/blogs/:blog_id/delete", "/api/blogs/:blog_id/comments",
    "/api/comments/:comment_id/delete",
)
REST = "/static/:rest"
ROUTES = {"GET": (GET_STATIC, GET_DYNAMIC), "POST": (POST_STATIC, POST_DYNAMIC)}


def match_route(path: Column, segments: Column, pattern: str) -> tuple[Column, Column]:
    """Whether a path fits a ':name' route, and its arguments.

    Paths are compared segment by segment: named segments take any text but none at all, the others
    must be equal. ``REST`` alone takes everything after its folder, slashes included.
    """
    if pattern == REST:
        folder = pattern[: pattern.index(":")]
        return path.startswith(folder), F.array(F.substring(path, len(folder) + 1, 1 << 30))
    wanted = pattern.split("/")
    named = [k for k, name in enumerate(wanted) if name.startswith(":")]
    fits = F.size(segments) == len(wanted)
    for k, name in enumerate(wanted):
        fits &= F.get(segments, F.lit(k)) != "" if k in named else F.get(segments, F.lit(k)) == name
    return fits, F.array(*[F.get(segments, F.lit(k)) for k in named])


def request_path(url: Column) -> Column:
    """The path of a logged URL: text before the first '?', percent-decoded ('+' kept)."""
    return percent_decode(F.split(url, r"\?", 2)[0])


def classify_routes(requests: DataFrame, routes: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = ROUTES) -> DataFrame:
    """Add ``status``, ``route`` and ``args`` for every request.

    ``routes`` holds static paths and ':name' patterns per method; a method that it lacks is 400. A static route equal to the path wins;
    otherwise the first matching ':name' route. No match is 404 with a null route.
    """
    path = F.col("_path")
    route = F.lit(None).cast("string")
    args = F.lit(None).cast("array<string>")
    for method, (static, dynamic) in reversed(list(routes.items())):
        m_route = F.when(path.isin(*static), path)
        m_args = F.when(path.isin(*static), F.array().cast("array<string>"))
        for pattern in dynamic:
            fits, values = match_route(path, F.col("_segments"), pattern)
            m_route = m_route.when(fits, F.lit(pattern))
            m_args = m_args.when(fits, values)
        route = F.when(F.col("method") == method, m_route).otherwise(route)
        args = F.when(F.col("method") == method, m_args).otherwise(args)
    known = F.col("method").isin(*routes)
    status = F.when(~known, 400).when(route.isNull(), 404).otherwise(200)
    return requests.withColumn("_path", request_path(F.col("url"))) \
        .withColumn("_segments", F.split("_path", "/", -1)) \
        .withColumn("route", F.when(known, route)).withColumn("args", F.when(known, args)) \
        .withColumn("status", status.cast("int")).drop("_path", "_segments")


def route_traffic(classified: DataFrame) -> DataFrame:
    """Requests per UTC day, route (null kept as its own group) and status."""
    return classified.groupBy(utc_date(F.col("ts")).alias("day"), "route", "status") \
        .agg(F.count(F.lit(1)).alias("n"))


def query_params(requests: DataFrame) -> DataFrame:
    """Decoded query pairs: ``request_id, pos, key, value, first`` (blank values, repeats kept).

    ``first`` marks the first pair of each key in its request: the key's first position
    in the request's own key array, so no window or shuffle is needed.
    """
    query = F.when(F.col("url").contains("?"), F.split(F.col("url"), r"\?", 2)[1])
    pieces = F.filter(F.split(query, "[&;]"), lambda p: p != "")
    pairs = F.transform(pieces, lambda p: F.struct(
        percent_decode(F.split(p, "=", 2)[0], plus_as_space=True).alias("key"),
        percent_decode(F.coalesce(F.get(F.split(p, "=", 2), F.lit(1)), F.lit("")), plus_as_space=True).alias("value")))
    rows = requests.select("request_id", pairs.alias("pairs")) \
        .select("request_id", "pairs", F.posexplode("pairs").alias("pos", "kv"))
    first = F.array_position(F.col("pairs.key"), F.col("kv.key")) == F.col("pos") + 1
    return rows.select("request_id", F.col("pos").cast("int"), F.col("kv.key").alias("key"),
                       F.col("kv.value").alias("value"), first.alias("first"))


def cookie_pairs(requests: DataFrame) -> DataFrame:
    """Cookie header pairs, one per request and name, a repeated name keeping its last value.

    A piece counts when it holds '=' after its first character; the name is trimmed, the
    value is percent-decoded with '+' kept. The last piece of a name is found from the
    request's own name array, so no window or shuffle is needed.
    """
    pieces = F.filter(F.split(F.col("cookie"), ";"), lambda p: F.locate("=", p) > 1)
    pairs = F.transform(pieces, lambda p: F.struct(
        strip_ws(F.substring_index(p, "=", 1)).alias("name"),
        percent_decode(F.substring(p, F.locate("=", p) + 1, 1 << 30)).alias("value")))
    rows = requests.where(F.col("cookie").isNotNull()).select("request_id", pairs.alias("pairs")) \
        .select("request_id", "pairs", F.posexplode("pairs").alias("pos", "kv"))
    last = F.size("pairs") - F.array_position(F.reverse(F.col("pairs.name")), F.col("kv.name"))
    return rows.where(F.col("pos") == last).select("request_id", F.col("kv.name").alias("name"),
                                                   F.col("kv.value").alias("value"))
