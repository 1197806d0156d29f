"""Table snapshots, restores and wholesale reloads, with row counts taken while writing.

Row counts come from ``DataFrame.observe`` on the write itself, so checking a copy costs no
extra pass over the source; the read-back count is an independent check of what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def snapshot_path(base: str, snapshot_id: str, table: str) -> str:
    """Folder of one table inside one snapshot: ``base/snapshot_id=<id>/<table>``."""
    return f"{base.rstrip('/')}/snapshot_id={snapshot_id}/{table}"


def backup_tables(tables: dict[str, DataFrame], base: str, snapshot_id: str) -> dict[str, int]:
    """Copy each table whole into snapshot ``snapshot_id``; other snapshots are left alone.

    Re-running the same snapshot id rewrites only that snapshot. Returns rows written per table.
    """
    return {name: _write_counted(df, snapshot_path(base, snapshot_id, name), f"backup_{name}")
            for name, df in tables.items()}


def restore_table(spark: SparkSession, base: str, snapshot_id: str, table: str, target: str) -> int:
    """Overwrite ``target`` with ``table`` from snapshot ``snapshot_id``; returns rows written.

    The snapshot folder is never the target, so a path being read is never overwritten.
    """
    source = snapshot_path(base, snapshot_id, table)
    if target.rstrip("/") == source.rstrip("/") or target.rstrip("/").startswith(base.rstrip("/") + "/snapshot_id="):
        raise ValueError("restore target must lie outside the snapshot folders")
    return _write_counted(spark.read.parquet(source), target, f"restore_{table}")


def reload_collection(spark: SparkSession, rows: DataFrame, target: str) -> tuple[int, int]:
    """Empty ``target``, load every row into it, read it back; returns (written, read) counts.

    Overwrite mode makes the job idempotent: running it twice never doubles the rows.
    """
    written = _write_counted(rows, target, "reload")
    return written, spark.read.parquet(target).count()
