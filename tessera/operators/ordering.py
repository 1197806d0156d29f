"""Positions in a total order, without funnelling the table through one task.

``row_number()`` over an unpartitioned window moves every row into a single task. Instead
:func:`global_positions` sorts with a range-partitioned ``orderBy``, saves the sorted table
(so its partitioning is fixed), counts rows per partition (one small row per partition),
turns the counts into offsets and adds each row's index within its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id() = partition index << 33 | row index


def global_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows in ``order`` (which must be total).

    The sorted table is checkpointed to the session's shared checkpoint folder, which also
    cuts the lineage, so a lost executor recomputes from the saved sort and never from a
    re-sampled range partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    local_index = F.col("_mid") - F.shiftleft(part, _PARTITION_SHIFT)
    per_partition = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, so one task and a broadcast are safe here.
    offsets = per_partition.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    offsets = offsets.fillna(0, ["_offset"])
    numbered = sorted_rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + local_index + 1).cast("long")) \
        .drop("_mid", "_part", "_offset")


def page_rows(df: DataFrame, order: list[Column], offset: int, limit: int, name: str = "pos") -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of ``order`` with their position in the whole order.

    Planned as a top-(offset + limit) per task and one merge, so it never sorts the whole
    table; the page itself is at most ``limit`` rows, which is what gets numbered.
    """
    if limit <= 0:
        return df.limit(0).withColumn(name, F.lit(None).cast("long"))
    page = df.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + offset).cast("long"))


def group_positions(df: DataFrame, group: list[str], order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based ``name`` numbering rows within each ``group`` in ``order``.

    Rows are numbered by one global sort on (group, order) with :func:`global_positions`;
    each group's numbers are then shifted by its first position (one small aggregate row
    per group). Unlike ``row_number()`` over a window partitioned by the group, a group
    holding a large share of the table is spread over many tasks.
    """
    ranked = global_positions(df, [F.col(g) for g in group] + list(order), name="_gpos")
    first = ranked.groupBy(*group).agg(F.min("_gpos").alias("_first"))
    return ranked.join(first, group).withColumn(name, (F.col("_gpos") - F.col("_first") + 1).cast("long")) \
        .drop("_gpos", "_first")
