"""Declared schemas of the raw tables and the reader that loads them without inference.

Every job reads its input through :func:`read_table`, so a file whose columns drift from the
declared types fails at the scan instead of producing silently different results. Codes and
dates stay text exactly as the feeds deliver them (leading zeros matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_PX = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USER_REF = _schema(("id", _L), ("name", _S))

SCHEMAS: dict[str, T.StructType] = {
    # Feed
    "posts": _schema(("post_id", _L), ("created_at", _TS), ("received_at", _TS), ("text", _S),
                     ("feature", _I), ("user", USER_REF)),
    "feed_polls": _schema(("poll_id", _L), ("endpoint", _S), ("fetched_at", _TS), ("http_status", _I),
                          ("body", _S)),
    "timeline_requests": _schema(("request_id", _L), ("crawl_id", _L), ("resource", _S), ("since_id", _L), ("max_id", _L),
                                 ("count", _I), ("page", _I), ("feature", _I), ("trim_user", _I), ("requested_at", _TS),
                                 ("http_status", _I), ("body", _S)),
    # Market
    "ticks": _schema(("seq", _L), ("code", _S), ("date", _S), ("time", _S), ("price", _PX), ("volume", _L),
                     ("side", _S)),
    "quotes": _schema(("code", _S), ("name", _S), ("date", _S), ("time", _S), ("price", _PX), ("open", _PX),
                      ("pre_close", _PX), ("high", _PX), ("low", _PX), ("volume", _L), ("amount", _PX),
                      ("polled_at", _TS)),
    "daily_bars": _schema(("code", _S), ("date", _S), ("open", _PX), ("high", _PX), ("close", _PX), ("low", _PX),
                          ("volume", _L), ("turnover", _PX)),
    "news": _schema(("url", _S), ("classify", _S), ("title", _S), ("time", _S), ("content", _S),
                    ("fetched_at", _TS)),
    "box_office": _schema(("report_date", _S), ("title", _S), ("takings", _PX), ("release_date", _S)),
    # Blog site
    "users": _schema(("id", _S), ("email", _S), ("password", _S), ("admin", _B), ("name", _S), ("image", _S),
                     ("created_at", _D)),
    "blogs": _schema(("id", _S), ("user_id", _S), ("user_name", _S), ("user_image", _S), ("name", _S),
                     ("summary", _S), ("content", _S), ("created_at", _D)),
    "blog_comments": _schema(("id", _S), ("blog_id", _S), ("user_id", _S), ("user_name", _S), ("user_image", _S),
                             ("content", _S), ("created_at", _D)),
    "change_requests": _schema(("seq", _L), ("txn_id", _L), ("requested_at", _TS), ("target", _S), ("op", _S),
                               ("row_id", _S), ("actor_id", _S), ("name", _S), ("email", _S), ("password", _S),
                               ("summary", _S), ("content", _S), ("blog_id", _S), ("image", _S), ("admin", _B)),
    "update_statements": _schema(("seq", _L), ("target", _S), ("set_column", _S), ("set_value", _S), ("where_column", _S),
                                 ("where_value", _S)),
    "request_log": _schema(("request_id", _L), ("ts", _TS), ("method", _S), ("url", _S), ("cookie", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
