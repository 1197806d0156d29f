"""File sinks: text reports, CSV and JSON-lines exports, read-back helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, order: list[str], line_col: str = "line") -> None:
    """Write ``line_col`` as text files in ``order`` (a global, range-partitioned sort)."""
    df.orderBy(*order).select(line_col).write.mode("overwrite").text(path)


def write_csv_by_key(df: DataFrame, path: str, key: str, columns: list[str]) -> None:
    """CSV with a header, one folder per value of ``key`` (``path/key=value/part-*.csv``).

    Rows are clustered by ``key`` first so that each key's rows land in few files.
    """
    df.repartition(key).sortWithinPartitions(key, *columns[:1]).select(key, *columns) \
        .write.mode("overwrite").partitionBy(key).option("header", True).csv(path)


def read_csv_by_key(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """Read back a :func:`write_csv_by_key` export with a declared schema (key kept as text)."""
    return spark.read.schema(schema).option("header", True).csv(path) \
        .withColumn(key, F.col(key).cast("string"))


def write_json_lines(df: DataFrame, path: str, json_col: str = "json") -> None:
    """Write a column that already holds JSON text as JSON-lines files."""
    df.select(json_col).write.mode("overwrite").text(path)
