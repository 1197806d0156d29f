"""Text archives of delivered posts, and reading them back as clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: every code point up to and including U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def archive_texts(posts: DataFrame, folder: str, text_col: str = "text") -> None:
    """Write every text, repeats included, as text files under ``folder``."""
    posts.select(text_col).write.mode("overwrite").text(folder)


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the archive (broken at \\n, \\r\\n and \\r), edge-trimmed, blanks dropped: ``line``.

    The text reader breaks lines the same way wherever the files are split, so the result
    does not depend on file or split sizes.
    """
    lines = spark.read.text(folder).select(F.regexp_replace("value", _EDGE_CONTROL, "").alias("line"))
    return lines.where(F.col("line") != "")
