"""Markdown corpus jobs over the ``content`` column of ``blogs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import corpus as cp
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blogs").select("id", "content")


def _normalised(spark: SparkSession, root: str) -> DataFrame:
    return cp.normalize(_docs(spark, root))


def corpus_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every blog body with LF line ends, tabs expanded and space-only lines emptied."""
    return _normalised(spark, root)


def corpus_front_matter(spark: SparkSession, root: str) -> DataFrame:
    """Key-value front matter at the top of each blog body."""
    return cp.front_matter(_normalised(spark, root))


def corpus_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Top-level Markdown blocks of each blog body with type, order and fence language."""
    return cp.blocks(_normalised(spark, root))


def corpus_outline(spark: SparkSession, root: str) -> DataFrame:
    """Each blog's headings with level, text and a unique slug."""
    return cp.outline(_normalised(spark, root))


def corpus_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link of each blog body, reference links resolved against its definitions."""
    return cp.links(_normalised(spark, root))


def corpus_footnotes(spark: SparkSession, root: str) -> DataFrame:
    """Resolved footnote references numbered in order of first use."""
    return cp.footnotes(_normalised(spark, root))


def corpus_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the double-bar tables in blog bodies."""
    return cp.table_cells(_normalised(spark, root))


def corpus_escape_html(spark: SparkSession, root: str) -> DataFrame:
    """Blog bodies with bare ampersands and all angle brackets encoded."""
    return cp.escape_html(_docs(spark, root))


def corpus_pattern_links(spark: SparkSession, root: str, rules=cp.DEFAULT_LINK_RULES) -> DataFrame:
    """Matches of caller-supplied patterns in blog bodies, each turned into a link target."""
    return cp.pattern_links(_docs(spark, root), rules)


def corpus_render(spark: SparkSession, root: str) -> DataFrame:
    """Each blog's Markdown rendered to HTML (flat, top-level blocks)."""
    normalised = _normalised(spark, root)
    html = cp.render(cp.blocks(normalised), cp.link_definitions(normalised))
    # a blog without any block still has a page: an empty one
    return normalised.select("id").join(html, "id", "left").select("id", F.coalesce("html", F.lit("")).alias("html"))


def corpus_toc(spark: SparkSession, root: str, prefix: str = "", demote: int = 0, out: str | None = None) -> DataFrame:
    """Each blog's nested table of contents, also written as one HTML list of links per blog."""
    folder = out or work_dir(spark, "corpus_toc")
    cp.contents_table(cp.outline(_normalised(spark, root)), prefix, demote).write.mode("overwrite").parquet(f"{folder}/table")
    saved = spark.read.parquet(f"{folder}/table")
    cp.contents_html(saved).write.mode("overwrite").parquet(f"{folder}/html")
    return saved
