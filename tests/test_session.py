"""Session settings: the cluster's choices stand, and work folders must be shared."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tessera.session import build_session, ensure_checkpoint_dir


def test_given_settings_survive(spark):
    before = (spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"))
    again = build_session()
    assert (again.sparkContext.master, again.conf.get("spark.sql.shuffle.partitions")) == before


def test_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://head.example:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
