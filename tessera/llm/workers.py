"""Memory of Python workers, which Spark uses again for the tasks of later operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of a batch that Spark hands to a worker under ``small_batches``.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_owner: str | None = None
_caches: list[dict] = []


def cache() -> dict:
    """A dictionary for what one operator's tasks hand on to the next; it is emptied when another operator begins."""
    _caches.append({})
    return _caches[-1]


def _begin(owner: str) -> None:
    global _owner
    if _owner != owner:
        _owner = owner
        for held in _caches:
            held.clear()


def give_back() -> None:
    """Return freed memory to the system instead of keeping it for this worker's next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Callable) -> Callable:
    """A function over Arrow batches that leaves little behind in its worker.

    It first empties the caches that another operator filled, and at its end gives back what it freed.
    """
    owner = f"{run.__module__}.{run.__qualname__}"

    def tidied(batches):
        _begin(owner)
        yield from run(batches)
        give_back()

    return tidied


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let queries that run inside hand rows to workers a few megabytes at a time.

    By default only the rows of a batch are limited, so one of whole texts can be large, and both Spark and the worker
    hold it. A limit that the session already has stays.
    """
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)
