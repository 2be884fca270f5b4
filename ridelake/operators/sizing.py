"""Broadcast only what a measurement proves small."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS

_kept: list[DataFrame] = []


def _cached_bytes(df: DataFrame) -> int:
    """Size of a persisted and materialised DataFrame, as its cache reports it."""
    plan = df.sparkSession._jsparkSession.sessionState().executePlan(
        df._jdf.logicalPlan(), df._jdf.queryExecution().mode())
    return int(plan.optimizedPlan().stats().sizeInBytes())


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast if it is within both bounds.

    The side is persisted and counted first, so the decision rests on its real
    size, not on an estimate.  Beyond a bound the plain DataFrame comes back
    and the join shuffles on its keys, with AQE splitting skewed partitions.
    It stays persisted until the session ends or :func:`released` lets it go.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _kept.append(kept)
    if kept.count() <= max_rows and _cached_bytes(kept) <= max_bytes:
        return F.broadcast(kept)
    return kept


@contextmanager
def released() -> Iterator[None]:
    """Unpersist, on leaving the block, the sides that were persisted inside it."""
    before = len(_kept)
    try:
        yield
    finally:
        while len(_kept) > before:
            _kept.pop().unpersist()
