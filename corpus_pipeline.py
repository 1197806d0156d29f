"""Corpus pipeline: from raw documents to clean, distinct, redacted text and its token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes a stage's result as
Parquet and gives it, read again, to the next stage, so a failure costs one stage. All stages but the
last return the columns of ``docs``. Rows with a null doc_id can be judged by no stage that goes by
ids; those stages let them pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, pieces, private_data, shingle_join, winnowing
from tessera.llm.queries import PIECE_MODEL, read_corpus, tokenizer_path
from tessera.session import work_dir


def _without(docs: DataFrame, removed: DataFrame, folder: str) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``removed``, which is saved first so that its size is known."""
    removed.write.parquet(folder)
    return docs.join(docs.sparkSession.read.parquet(folder), "doc_id", "left_anti").select(*docs.columns)


def _without_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with rows that repeat both doc_id and text only once; other rows stay where they are."""
    docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").write.parquet(folder)
    twice = docs.sparkSession.read.parquet(folder)
    once = docs.join(twice, "doc_id", "left_anti").select(*docs.columns)
    return once.union(docs.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told: without letters, or as close to one language as to another."""
    samples = language.fit_dictionaries(docs)
    return language.identify_languages(docs, samples).where(~F.col("lang_rejected")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by doc_id, of every group of near duplicates, and of a repeated row one."""
    folder = work_dir(spark, "pipeline-near-duplicates")
    docs = _without_repeats(docs, f"{folder}/repeated")
    groups = shingle_join.near_duplicates(docs, f"{folder}/join")
    return _without(docs, groups.where("component_id <> doc_id").select("doc_id"), f"{folder}/removed")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark table."""
    folder = work_dir(spark, "pipeline-benchmark")
    found = winnowing.decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"), f"{folder}/join")
    return _without(docs, found.where("contaminated").select("doc_id"), f"{folder}/removed")


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return private_data.redact(docs, work_dir(spark, "pipeline-private-data"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text that is left, and check that decoding gives it back."""
    return pieces.encode_and_decode(docs, tokenizer_path(PIECE_MODEL))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("private-data", redact_private_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs, folder = read_corpus(spark, sf_dir), work_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
