"""What runs in Python workers: Arrow batches of bounded size, and models that tasks share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: Most bytes of a batch; a single row may be larger.
BATCH_BYTES = 4 << 20
#: Characters of text from which a group of texts is full; a single text may be longer.
GROUP_CHARS = 2 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_models: list[Callable] = []


def kept_in_worker(make: Callable) -> Callable:
    """``make`` with its last result kept, so that a worker's next tasks find the model as it was left."""
    _models.append(kept := lru_cache(maxsize=1)(make))
    return kept


def release_models() -> None:
    """Let go of the models that earlier jobs left in this worker, which outlives them."""
    for kept in _models:
        kept.cache_clear()


def in_small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, in a session that hands at most BATCH_BYTES at once to a Python worker.

    By Spark's default a batch of long texts takes up to 64 MB, in each running task once in the JVM and once in
    its worker. A limit that the session was given stands.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SETTING, None) is None:
        conf.set(_SETTING, str(BATCH_BYTES))
    return rows


def text_groups(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of an Arrow column in order, in groups small enough to hold their words at once."""
    group, held = [], 0
    for text in column:
        group.append(text.as_py())
        held += len(group[-1] or "")
        if held >= GROUP_CHARS:
            yield group
            group, held = [], 0
    if group:
        yield group
