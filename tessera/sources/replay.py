"""Replay a stored table as a file stream, in consecutive time slices with a stop and restart between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay(table: DataFrame, time_col: str, folder: str, start: Callable[[DataFrame], object], slices: int = 2) -> None:
    """Land ``table`` under ``folder`` slice by slice and run ``start(stream)`` to its end after each.

    All rows of a slice are earlier than those of the next, and equal times share a slice; rows without a time come
    first. A slice is written by as many tasks as the table has, and arrives as one micro-batch.
    """
    spark, micros = table.sparkSession, F.unix_micros(F.col(time_col))
    cuts = table.select(F.percentile_approx(micros, [k / slices for k in range(1, slices)], 10_000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:], strict=False):
        kept = F.lit(True) if low is None else micros > low
        if high is not None:
            kept &= micros <= high
        if low is None:
            kept |= micros.isNull()
        table.where(kept).write.mode("append").parquet(folder)
        start(spark.readStream.schema(table.schema).parquet(folder)).awaitTermination()
