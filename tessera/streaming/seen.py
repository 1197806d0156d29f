"""De-duplication of a stream against everything it has already published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unseen(batch: DataFrame, batch_id: int, key: str, time_col: str, folder: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` no earlier batch has held; one row per key.

    Copies of a row share ``time_col``, so keys are kept by the day of that time, and a batch is only
    compared with its own days. However late a row comes, it is neither dropped nor repeated. Each batch
    keeps its keys under its own id, so a retried batch replaces them; a missing folder is an error.
    """
    spark, day = batch.sparkSession, F.coalesce(F.to_date(time_col).cast("string"), F.lit("none"))
    fresh = batch.dropDuplicates([key])
    if batch_id > 0:
        days = [r[0] for r in batch.select(day).distinct().collect()]  # a few days per batch
        kind = batch.schema[key].dataType.simpleString()
        old = spark.read.schema(f"{key} {kind}, batch_id long, day string").parquet(folder)
        fresh = fresh.join(old.where((F.col("batch_id") < batch_id) & F.col("day").isin(days)).select(key), key, "left_anti")
    fresh = fresh.persist()
    fresh.select(key, day.alias("day")).write.mode("overwrite").partitionBy("day").parquet(f"{folder}/batch_id={batch_id}")
    return fresh
