"""Session set-up and the shared work folder that jobs write intermediate tables to."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tessera",
                  checkpoint_dir: str | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings these jobs expect: AQE on, UI off, UTC session clock.

    Master, memory and the number of shuffle partitions are the cluster's to decide: they are only
    set when given. ``spark.checkpoint.dir`` must name a folder that all executors share.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    given = {"spark.master": master, "spark.sql.shuffle.partitions": shuffle_partitions,
             "spark.driver.memory": driver_memory, CHECKPOINT_CONF: checkpoint_dir}
    for key, value in given.items():
        if value is not None:
            builder = builder.config(key, str(value))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session without one gets a folder beside its warehouse. On a cluster that could be one
    machine's disk, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tessera_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Each call gets its own unique sub-folder, so concurrent or repeated runs never share
    state unless a caller passes an explicit folder to resume a stream.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


__all__ = ["build_session", "ensure_checkpoint_dir", "work_dir"]
