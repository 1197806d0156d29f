"""HTTP sources: a polling stream source and a batch fetch of request tables.

* ``http_poll`` is a Python data source for Structured Streaming. A poll's number is the number of whole
  intervals since 1970, so it goes on rising after a stop, and a restart never falls behind its checkpoint. A
  server only answers for now: polls that fell due while the stream was down are not made up for.
* :func:`fetch_requests` sends one request per row of a table inside tasks, so a long list of requests is
  spread like any other data.

A failed fetch becomes a row with the error text, and the others go on.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

POLL_SCHEMA = "endpoint string, poll_id long, fetched_at timestamp, http_status int, body string, error string"
FETCH_SCHEMA = "url string, fetched_at timestamp, http_status int, body string, error string"


#: Request parameters in the order in which they are sent.
PARAMETERS = ["since_id", "max_id", "count", "page", "feature", "trim_user"]

Answer = tuple[int | None, str | None, str | None]


def fetch(url: str, timeout: float = 10.0) -> Answer:
    """GET ``url``: ``(status, body, error)``. Never raises; errors are returned as text."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status or 200, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace"), str(exc)
    except Exception as exc:  # network and parsing failures are data, not job failures
        return None, None, repr(exc)


class _Poll(InputPartition):
    def __init__(self, endpoint: str, number: int):
        self.endpoint = endpoint
        self.number = number


class PollReader(DataSourceStreamReader):
    """Offsets are poll numbers; each micro-batch polls every endpoint once, in a task of its own."""

    def __init__(self, options: dict):
        self.endpoints = json.loads(options["endpoints"])
        self.interval = float(options.get("interval_seconds", "10"))
        self.timeout = float(options.get("timeout_seconds", "10"))
        self.latest = 0

    def initialOffset(self) -> dict:
        return {"poll": (self.latest or int(time.time() // self.interval)) - 1}

    def latestOffset(self) -> dict:
        self.latest = max(self.latest, int(time.time() // self.interval))
        return {"poll": self.latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [_Poll(url, end["poll"]) for url in self.endpoints] if end["poll"] > start["poll"] else []

    def read(self, partition: _Poll) -> Iterator[tuple]:
        fetched_at = dt.datetime.now(dt.timezone.utc)
        yield partition.endpoint, partition.number, fetched_at, *fetch(partition.endpoint, self.timeout)

    def commit(self, end: dict) -> None:
        pass


class HttpPollSource(DataSource):
    """``spark.readStream.format("http_poll").option("endpoints", json_list)``.

    Options: ``endpoints`` (JSON list of URLs), ``interval_seconds`` and ``timeout_seconds`` (both 10 by default).
    """

    @classmethod
    def name(cls) -> str:
        return "http_poll"

    def schema(self) -> str:
        return POLL_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("http_poll")`` available in this session."""
    spark.dataSource.register(HttpPollSource)


def poll_stream(spark: SparkSession, endpoints: list[str], interval_seconds: float = 10.0) -> DataFrame:
    """A stream of poll responses: ``endpoint, poll_id, fetched_at, http_status, body, error``."""
    register(spark)
    return (spark.readStream.format("http_poll").option("endpoints", json.dumps(endpoints))
            .option("interval_seconds", str(interval_seconds)).load())


def request_address(resource: Column) -> Column:
    """A request row's address without the provider's base: ``resource.json?name=value&...``; nulls are not sent."""
    sent = F.concat_ws("&", *(F.concat(F.lit(f"{p}="), F.col(p).cast("string")) for p in PARAMETERS))
    return F.concat(resource, F.lit(".json"), F.when(sent != "", F.concat(F.lit("?"), sent)).otherwise(""))


def bound_requests(requests: DataFrame, since_id: int | None = None, max_id: int | None = None) -> DataFrame:
    """``requests`` that ask for ids above ``since_id`` and up to ``max_id`` only.

    Their own bounds are narrowed, and requests that could bring nothing within the bounds are left out. A
    provider takes 0, like an absent parameter, as no bound.
    """
    low = F.greatest(F.nullif("since_id", F.lit(0)), F.lit(since_id).cast("long"))
    high = F.least(F.nullif("max_id", F.lit(0)), F.lit(max_id).cast("long"))
    return requests.withColumns({"since_id": F.coalesce(low, "since_id"), "max_id": F.coalesce(high, "max_id")}).where(
        F.coalesce(high > low, F.lit(True)))


def fetch_requests(requests: DataFrame, url_col: str = "url", timeout: float = 10.0,
                   transport: Callable[[str, float], Answer] = fetch) -> DataFrame:
    """One response per request row: the request's columns plus ``fetched_at, http_status, body, error``.

    Each task works through its own partition of the requests table; ``transport`` sends one request.
    """
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema)
    extra = "fetched_at timestamp, http_status int, body string, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [transport(u, timeout) for u in pdf[url_col]]
            yield pdf.assign(
                fetched_at=pd.Timestamp.now(tz="UTC"), http_status=pd.array([a[0] for a in answers], dtype="Int32"),
                body=[a[1] for a in answers], error=[a[2] for a in answers])

    return requests.mapInPandas(run, f"{out_schema}, {extra}")
