"""Importance resampling: draw the documents whose words are most like those of a target text collection.

A text's features are all runs of one to three consecutive words, hashed into BUCKETS buckets. A bucket
that is more frequent in the target than in the corpus gains a document weight, and Gumbel noise from the
document's id turns the highest scores into a sample without replacement.

Separators are collapsed to single spaces, so one overlapped scan whose lookahead starts behind a word
boundary gives the spans of the one, two and three words from there.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import global_positions

BUCKETS = 10_000
#: Shorter texts are scored but never drawn.
LEAST_WORDS = 20
_SEPARATORS = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_SPANS = regex.compile(rb" (?=([^ ]+)(?:( [^ ]+)( [^ ]+)?)?)")


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every feature of a text, repeats included."""
    line, found, words = b" " + _SEPARATORS.sub(b" ", text.lower()).strip(b" "), array("I"), 0
    for match in _SPANS.finditer(line, overlapped=True):
        one, two, three = match.groups()
        words += 1
        found.append(value := crc32(one))
        if two:  # a longer run goes on from the checksum of the shorter one
            found.append(value := crc32(two, value))
            if three:
                found.append(crc32(three, value))
    return words, (np.frombuffer(found, dtype=np.uint32) % BUCKETS).astype("<u2")


def scan(texts: DataFrame) -> DataFrame:
    """``texts`` (text, and columns to keep) with n_words, n_features and the packed buckets in place of text."""
    kept = [c for c in texts.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets((text.as_py() or "").encode()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([len(b) for _, b in found], pa.int64()),
                 pa.array([b.tobytes() for _, b in found], pa.binary())], [*kept, "n_words", "n_features", "buckets"])

    types = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in texts.schema if f.name != "text")
    return texts.mapInArrow(run, f"{types}n_words long, n_features long, buckets binary")


def bucket_counts(scanned: DataFrame) -> list[int]:
    """Features of the whole table in each bucket. Tasks send one row per bucket at most."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column(0):
                counts += np.bincount(np.frombuffer(packed.as_buffer(), dtype="<u2"), minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    out = [0] * BUCKETS
    for bucket, n in scanned.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """What a feature in each bucket adds to a weight: 1000 times the log of its relative frequency, floored."""
    s, t = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, target, strict=True)]


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = 5, seed: int = 42) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text).

    Drawn are the ``percent`` in a hundred (rounded down) of the documents with LEAST_WORDS words or more
    that have the highest scores, ties to the smaller doc_id; rank numbers them and is null for all others. A
    null text has no words, a null doc_id draws its noise from an empty id, and equal rows are scored alike and
    drawn each for itself. Other columns are ignored. Intermediate tables are kept under ``folder``.
    """
    spark = docs.sparkSession
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("long")
    scan(docs.select("doc_id", "text", noise.alias("noise"))).write.parquet(f"{folder}/features")
    scanned = spark.read.parquet(f"{folder}/features")
    gains = np.array(bucket_gains(bucket_counts(scanned), bucket_counts(scan(target.select("text")))), dtype=np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(b.as_buffer(), dtype="<u2")].sum()) for b in batch.column("buckets")]
            scores = [w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
                      for w, h in zip(weights, batch.column("noise").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_features"), pa.array(weights, pa.int64()),
                 pa.array(scores, pa.int64()), batch.column("n_words")], ["doc_id", "n_features", "weight", "score", "n_words"])

    key = docs.schema["doc_id"].dataType.simpleString()
    scanned.select("doc_id", "n_features", "n_words", "noise", "buckets").mapInArrow(
        run, f"doc_id {key}, n_features long, weight long, score long, n_words long").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores").withColumn("fit", F.col("n_words") >= LEAST_WORDS)
    drawn = scored.where("fit").count() * percent // 100
    placed = global_positions(scored, [F.desc("fit"), F.desc("score"), F.asc("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("fit") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
