"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """At most ``most`` rows with different keys, those whose keys have the smallest hashes.

    Hashes are spread evenly, so a threshold leaves about twice as many rows as are wanted before any
    are sorted. What tasks send on is bounded by ``most``, whatever the number of rows, partitions or
    repeated keys. Null keys count as one key.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    keys = hashed.agg(F.approx_count_distinct("_hash")).first()[0]
    share = (2 * most + 100) / max(1, keys)
    if share < 1:
        hashed = hashed.where(F.col("_hash") <= int(share * 2**64) - 2**63)
    return hashed.dropDuplicates(["_hash"]).orderBy("_hash").limit(most).drop("_hash")
