"""Corpus jobs ``job(spark, root) -> DataFrame`` over the ``documents`` table and its companions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    divergence, language, licences, pieces, private_data, quality, resampling, sharding, shingle_join, simhash, spotsigs,
    token_files, winnowing)
from tessera.session import work_dir
from tessera.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fifth of the corpus that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licence families that every document states."""
    docs = read_corpus(spark, root)
    return licences.scan_licences(docs, licences.fit_families(spark, docs))


def spot_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how it holds against an edited copy and another text."""
    found = spotsigs.fingerprints_with_edits(read_corpus(spark, root))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), spotsigs.as_text(F.col("own")).alias("fingerprint"),
        spotsigs.as_text(F.col("changed")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        spotsigs.likeness(F.col("own"), F.col("following")).alias("near_next"))


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded with the SentencePiece vocabulary."""
    return pieces.encode_and_decode(read_corpus(spark, root), tokenizer_path(PIECE_MODEL))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in SHARDS shards of near equal bytes."""
    dealt = sharding.shard_records(spark, read_corpus(spark, root), SHARDS, work_dir(spark, "shard-map"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest doc_id."""
    return shingle_join.near_duplicates(read_corpus(spark, root), work_dir(spark, "near-duplicates"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Token-id files of the corpus, written and read back: where each document lies, and its checksum."""
    docs, folder = read_corpus(spark, root), work_dir(spark, "token-files")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token_files.write_token_files(docs, tokenizer_path(BYTE_TOKENIZER), 0, folder, partitions)
    return token_files.read_token_files(spark, folder)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    docs = private_data.with_key(read_corpus(spark, root).select("doc_id", "text"))
    spans = private_data.find_private_data(docs, work_dir(spark, "private-data"))
    rank = F.array_position(F.array(*map(F.lit, private_data.GENERATORS)), F.col("kind"))
    found = spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("s"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("s", lambda s: s["rank"] <= len(private_data.PROVEN))
    out = docs.select("doc_id", "key").join(found, "key", "left").withColumn(
        "s", F.coalesce("s", F.expr("cast(array() as array<struct<rank:bigint,start:bigint,end:bigint,kind:string>>)")))
    return out.select(
        "doc_id", *map(count, private_data.PROVEN),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("s")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from the known languages of the documents not held out."""
    docs = read_corpus(spark, root)
    samples = language.fit_dictionaries(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    found = winnowing.decontaminate(
        read_corpus(spark, root), read_corpus(spark, root, "benchmark"), work_dir(spark, "benchmark-overlap"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labels of the documents not held out."""
    docs, outside = read_corpus(spark, root), ~held_out(F.col("doc_id"))
    model = quality.fit_quality(docs.where(outside), read_corpus(spark, root, "labels").where(outside))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth of the corpus drawn by it."""
    return resampling.resample(
        read_corpus(spark, root), read_corpus(spark, root, "benchmark"), work_dir(spark, "resampling"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash in hexadecimal, and its group of near duplicates by it."""
    found = simhash.near_duplicates(read_corpus(spark, root), work_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and each source's telling terms."""
    return divergence.source_divergence(read_corpus(spark, root), work_dir(spark, "source-divergence"))
