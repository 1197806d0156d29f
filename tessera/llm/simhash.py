"""Near duplicates by SimHash: 64-bit fingerprints that differ in very few bits.

Finding them: a fingerprint is cut into segments of four bits, and the numbers of set bits in its segments
are a point. Points lie no further apart (sum of absolute differences) than the fingerprints differ in bits,
so fingerprints that differ in two bits share a grid cell at most one step from either. Every fingerprint is
placed in its own cell and those one step away, and pairs that share a cell are compared exactly.

A cell with many fingerprints is not compared pair by pair. There, two fingerprints differ in at most two
bits just when flipping one bit or none leads both to the same value, and at most 65 lead to one value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components

WORDS, SEED, MOST_BITS = 3, 42, 2
#: Fingerprints of a grid cell that are still compared pair by pair.
CROWD = 32
#: Shingles hashed at once.
BLOCK = 1 << 16
_ONE_PER_SEGMENT = 0x1111111111111111


def fingerprint(text: bytes) -> int:
    """A bit is set if it is set in more than half of the text's shingle hashes, repeats included."""
    line = b" ".join(text.lower().split())
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 0x20)
    size = min(WORDS, len(gaps) + 1)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(line)]))[size - 1:]
    bits = np.zeros(64, dtype=np.int64)
    for k in range(0, len(ends), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(
            starts[k:k + BLOCK].tolist(), ends[k:k + BLOCK].tolist(), strict=False)], dtype="<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint (a signed long) of every row's whole text; without words it is zero."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((text.as_py() or "").encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, fingerprint long")


def _cells(bits: Column) -> Column:
    """The grid cell of a fingerprint and all cells one step away, as longs of 16 counts (plus one) of four bits."""
    ones = F.lit(_ONE_PER_SEGMENT)
    own = sum((F.shiftrightunsigned(bits, k).bitwiseAND(ones) for k in range(4)), ones)
    return F.array(own, *(own + F.lit(step << 4 * k) for k in range(16) for step in (1, -1)))


def close_pairs(points: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between the nodes of ``points`` (node, bits: all different) that join all close fingerprints.

    Every link is between fingerprints that differ in MOST_BITS bits or fewer, and any two of those are tied by
    a link or by links through a third.

    The joins here are never broadcast: Spark judges by the small table of points, not by the 33 cells of each.
    """
    placed = points.select("node", "bits", F.explode(_cells(F.col("bits"))).alias("cell"))
    crowds = placed.groupBy("cell").agg(F.count("*").alias("crowd")).where("crowd > 1")
    placed.join(crowds.hint("merge"), "cell").write.parquet(f"{folder}/cells")
    cells = points.sparkSession.read.parquet(f"{folder}/cells")
    few = cells.where(F.col("crowd") <= CROWD)
    one, two = (few.select("cell", F.col("node").alias(a), F.col("bits").alias(f"bits_{a}")) for a in "ab")
    near = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= MOST_BITS
    pairs = one.join(two.hint("merge"), (one["cell"] == two["cell"]) & (F.col("a") < F.col("b")) & near).select("a", "b")

    flips = F.array(F.col("bits"), *(F.col("bits").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(64)))
    crowded = cells.where(F.col("crowd") > CROWD).select("node", "bits").distinct()
    met = crowded.select("node", F.explode(flips).alias("value")).groupBy("value").agg(
        F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)  # 65 nodes at most
    return pairs.union(met.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b")).distinct()


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id that links lead to) of every row of ``docs``.

    Rows link when their fingerprints differ in MOST_BITS bits or fewer; texts without words all have the
    fingerprint zero and link like any other. Repeated rows share a component. A row without doc_id gets the
    component of its fingerprint, but no component is named by it. Other columns are ignored.
    Intermediate tables are kept under ``folder``.
    """
    spark = docs.sparkSession
    fingerprints(docs).write.parquet(f"{folder}/fingerprints")
    found = spark.read.parquet(f"{folder}/fingerprints")
    found.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("node")).where(
        "node is not null").write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    parts = connected_components(close_pairs(points, folder), f"{folder}/components")
    named = points.join(parts.hint("merge"), points["node"] == parts["id"], "left").select(
        F.col("bits").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return found.join(named.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
