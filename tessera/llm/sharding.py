"""Balanced shards over fixed virtual slots, with a versioned slot-to-shard map.

Records hash into a fixed number of virtual slots, for good. Only the map from slots to shards
changes: it is edited when sizes drift or a shard is added, so few slots move, and every version is
kept as a table. The map and the sizes per slot have ``slots`` rows whatever the corpus holds, so
they are planned on the driver; records never leave the executors.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots. More slots give finer balance; the driver plans with one number per slot.
SLOTS = 8192


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The record's virtual slot, decided by its key alone (a null key has a slot too)."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> dict[int, int]:
    """Bytes per virtual slot (at most one entry per slot)."""
    return {r[0]: r[1] for r in records.groupBy(slot).agg(F.sum(size)).collect()}


def rebalance(shard_of: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a slot map until no single move from the fullest to the emptiest shard evens them out.

    Each step moves the slot whose size is nearest to half the gap between the two shards, so the
    largest gap shrinks with every edit and slots stay where they are unless a move helps. Shards
    that the map does not know yet start empty. Slots without records are dealt out by number.
    """
    new = {slot: shard_of.get(slot, slot % shards) % shards for slot in range(max(SLOTS, len(shard_of)))}
    held: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(shards)}
    for slot, shard in new.items():
        if sizes.get(slot):
            held[shard].append((sizes[slot], slot))
    load = {shard: sum(size for size, _ in slots) for shard, slots in held.items()}
    while shards > 1:
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        fitting = [x for x in held[full] if x[0] < gap]
        if not fitting:
            break
        size, slot = min(fitting, key=lambda x: (abs(2 * x[0] - gap), x[1]))
        held[full].remove((size, slot))
        held[empty].append((size, slot))
        load[full] -= size
        load[empty] += size
        new[slot] = empty
    return new


def save_map(spark: SparkSession, folder: str, version: int, shard_of: dict[int, int]) -> None:
    """Write one version of the map (virtual_slot, shard) under ``folder``, in one file, so whole or not at all."""
    rows = [(slot, shard) for slot, shard in sorted(shard_of.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(
        f"{folder}/version={version}")


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The newest version under ``folder`` and its map; version 0 and an empty map where there is none."""
    try:
        saved = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    version = saved.agg(F.max("version")).first()[0] or 0
    return version, {r["virtual_slot"]: r["shard"] for r in saved.where(F.col("version") == version).collect()}


def shard_records(spark: SparkSession, docs: DataFrame, shards: int, folder: str) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has none), text_crc32,
    virtual_slot, shard and position, which numbers each shard's records from 0 without gaps.
    The newest map under ``folder`` is edited by the measured sizes, and saved as the next version if
    that changed it, so a later run moves few records. Version 1 deals slots out evenly. Equal rows are
    separate records; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        slot_of(F.col("doc_id")).alias("virtual_slot"))
    per_slot = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    sizes = {r["virtual_slot"]: r["bytes"] for r in per_slot}
    version, current = latest_map(spark, folder)
    if not version:
        version, current = 1, {slot: slot % shards for slot in range(SLOTS)}
        save_map(spark, folder, version, current)
    shard_of = rebalance(current, sizes, shards)
    if shard_of != current:
        save_map(spark, folder, version + 1, shard_of)

    before, starts = [0] * shards, []
    for r in sorted(per_slot, key=lambda r: r["virtual_slot"]):
        shard = shard_of[r["virtual_slot"]]
        starts.append((r["virtual_slot"], shard, before[shard]))
        before[shard] += r["n"]
    places = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return records.withColumn("in_slot", in_slot).join(F.broadcast(places), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard",
        (F.col("start") + F.col("in_slot") - 1).alias("position"))
