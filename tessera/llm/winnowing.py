"""Benchmark decontamination by winnowing.

Of every WINDOW consecutive word k-grams of a text the one with the smallest hash is kept as a
fingerprint. Two texts that share at least K + WINDOW - 1 words share a fingerprint there, so no
such passage goes unseen. Where a document's fingerprint is also a benchmark fingerprint, the hit is
extended: the runs of SPAN words around it are looked up among the benchmark items' runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import in_small_batches, release_models
from tessera.llm.words import byte_table, gram_hashes, mix, slices, word_hashes

#: Words of a contaminating run, words of a fingerprint, and k-grams it is the smallest of.
SPAN, K = 10, 5
WINDOW = SPAN - K + 1
#: Slots of the benchmark filter: a fixed bitmap that only spares work. It passes more when fuller, never less.
FILTER_SLOTS = 1 << 22
_SEPARATORS = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def _smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """Whether each k-gram is the (rightmost) smallest of some ``width`` consecutive ones."""
    chosen = np.zeros(len(grams), dtype=bool)
    if len(grams) >= width:
        runs = np.lib.stride_tricks.sliding_window_view(grams, width)[:, ::-1]
        chosen[np.arange(len(runs)) + width - 1 - runs.argmin(axis=1)] = True
    return chosen


def _runs(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, words' text rows, whether a run of ``length`` starts there, its hash, fingerprints."""
    k, width = (K, length - K + 1) if length >= SPAN else (length, 1)
    for first, part in slices(texts):
        words, starts = word_hashes(part, _SEPARATORS)
        row = np.repeat(np.arange(len(part)), np.diff(starts))
        left = starts[1:][row] - np.arange(len(words)) if len(words) else row  # words from here to the text's end
        runs, grams = (np.concatenate((gram_hashes(words, n), np.zeros(min(n - 1, len(words)), dtype=np.uint64)))
                       for n in (length, k))
        yield first, row, left >= length, mix(runs ^ np.uint64(length)), np.where(_smallest(grams, width), grams, 0)


def item_runs(benchmark: DataFrame) -> DataFrame:
    """Distinct runs of the items: item_id, length, run (its hash) and fingerprints inside it.

    An item with fewer than SPAN words is a single run of all its words; one without words has none.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                text = pa.array([text.as_py()], pa.string())
                size = sum(len(word_hashes(part, _SEPARATORS)[0]) for _, part in slices(text))
                if not size:
                    continue
                length = min(size, SPAN)
                for _, _, whole, runs, prints in _runs(text, length):
                    width = length - K + 1 if length >= SPAN else 1
                    at = np.flatnonzero(whole)
                    inside = [[int(x) for x in np.unique(prints[a : a + width]).view(np.int64) if x] for a in at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(at), item.type), pa.array([length] * len(at), pa.int32()),
                         pa.array(runs[at].view(np.int64)), pa.array(inside, pa.list_(pa.int64()))],
                        ["item_id", "length", "run", "prints"])

    key = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").transform(in_small_batches).mapInArrow(
        run, f"item_id {key}, length int, run long, prints array<long>").distinct()


def find_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words and candidate runs (at, length, run) that lie around shared fingerprints."""
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # at most SPAN of them
    slots = items.select(F.explode("prints").alias("p")).select(F.pmod("p", F.lit(FILTER_SLOTS)).cast("int")).distinct()
    bitmap = np.zeros(FILTER_SLOTS, dtype=bool)
    bitmap[[r[0] for r in slots.collect()]] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap))
    kind = pa.list_(pa.struct([("at", pa.int64()), ("length", pa.int32()), ("run", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        known = np.unpackbits(sent.value).view(bool)
        for batch in batches:
            texts = batch.column(1)
            n_words, found = np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
            for length in lengths or [SPAN]:
                for first, row, whole, runs, prints in _runs(texts, length):
                    if length == (lengths or [SPAN])[0]:
                        counts = np.bincount(row)
                        n_words[first : first + len(counts)] += counts
                    if not lengths:
                        continue
                    hits = np.flatnonzero((prints != 0) & known[(prints.view(np.int64) % FILTER_SLOTS)])
                    width = length - K + 1 if length >= SPAN else 1
                    around = np.unique((hits[:, None] - np.arange(width)).ravel())
                    around = around[around >= 0]
                    for at in around[whole[around]]:
                        found[first + row[at]].append((int(at), length, int(runs.view(np.int64)[at])))
            rows = [[{"at": a, "length": n, "run": r} for a, n, r in x] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(rows, kind)],
                                             ["doc_id", "n_words", "runs"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(in_small_batches).mapInArrow(
        run, f"doc_id {key}, n_words long, runs array<struct<at:long,length:int,run:long>>")


def decontaminate(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """Words of every document that lie in a benchmark run, and the items whose runs occur.

    Returns doc_id, n_words, n_hit, item_ids (distinct, sorted as strings) and contaminated. Null
    and empty texts have no words; an empty benchmark hits nothing. doc_id must name one document.
    Candidates are kept under ``folder``, so that texts are read once.
    """
    spark = docs.sparkSession
    items = item_runs(benchmark)
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    find_hits(docs, items).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    runs = found.select("doc_id", F.explode("runs").alias("r")).select("doc_id", "r.*")
    hits = runs.join(items.select("length", "run").distinct(), ["length", "run"], "left_semi")
    ends = F.max(F.col("at") + F.col("length")).over(
        Window.partitionBy("doc_id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("at") + F.col("length") - F.greatest("at", F.coalesce(ends, F.lit(0)))
    covered = hits.select("doc_id", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("doc_id").agg(
        F.sum("fresh").alias("n_hit"))
    named = (
        runs.select("doc_id", "length", "run").distinct().join(items.select("item_id", "length", "run"), ["length", "run"])
        .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return found.select("doc_id", "n_words").join(covered, "doc_id", "left").join(named, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
