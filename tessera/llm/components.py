"""Connected components of a link table, without ever holding a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): component is the smallest id reachable.

    Alternates two rewirings until only stars are left: every node hands its larger neighbours, then its
    smaller ones, to the smallest id it knows. The number of rounds grows with the logarithm of the
    longest chain, and each round is kept under ``folder``, so a lost executor costs one round.
    """
    spark = links.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def rewire(edges: DataFrame, larger: bool) -> DataFrame:
        # edges are (high, low); a large step looks at both ends, a small step at the higher one
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
        if larger:
            both = both.union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        linked = both.join(least.hint("merge"), "node")  # links pack so well in files that Spark would broadcast millions
        if larger:
            moved = linked.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        else:
            moved = linked.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
                least.select("node", "least"))
        return moved.where("high > low").distinct()

    def only_stars(edges: DataFrame) -> bool:
        """Whether every node either has links to larger ids only, or a single one to a smaller id."""
        ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            edges.select("low", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 and up + down > 1").isEmpty()

    edges = keep(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .where("high > low").distinct(), "start")
    turn = 0
    while not only_stars(edges):
        edges = keep(rewire(rewire(edges, larger=True), larger=False), f"round-{turn}")
        turn += 1
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
