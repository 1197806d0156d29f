"""Request-log jobs over ``request_log``: routing, traffic, query parameters and cookies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import weblogs as wl
from tessera.sources.tables import read_table


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_log")


def route_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its route pattern, path arguments and router status."""
    return wl.classify_routes(_requests(spark, root)).select("request_id", "status", "route", "args")


def route_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily request counts per route and status."""
    return wl.route_traffic(wl.classify_routes(_requests(spark, root)))


def request_params(spark: SparkSession, root: str) -> DataFrame:
    """Decoded query-string pairs of every request, blanks and repeats kept."""
    return wl.query_params(_requests(spark, root))


def request_cookies(spark: SparkSession, root: str) -> DataFrame:
    """Cookie pairs of every request, a repeated name keeping its last value."""
    return wl.cookie_pairs(_requests(spark, root))
