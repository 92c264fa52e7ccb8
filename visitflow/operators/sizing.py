"""Broadcast only what has a checked size bound, and group large tables in bounded tasks.

The bound is the optimizer's size estimate of the plan, which for file
sources starts from the files' sizes and never shrinks through filters or
aggregates without statistics: an upper-bound style estimate that costs no
Spark job. Unknown sizes are reported as huge, so they are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated plan size (bytes) shipped to every executor as a broadcast
# hash table. Parquet expands in memory, so this is kept well below executor
# memory.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated bytes of a table whose rows one task groups; in memory they take many times that.
GROUPING_BYTES = 2 * 1024 * 1024
# Estimates from here on stand for an unknown size.
UNKNOWN_BYTES = 1 << 50


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def dealt_for_grouping(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its size asks for.

    For groupings with nearly as many groups as rows: combining before the
    shuffle saves nothing there, and with a fixed number of partitions the
    groups that one task holds grow with the table. Without a known size the
    session's number of partitions is used.
    """
    size = estimated_bytes(df)
    if size >= UNKNOWN_BYTES:
        return df.repartition(*keys)
    tasks = max(1 + size // GROUPING_BYTES, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    Above the bound the plain DataFrame is returned and the planner falls back
    to a shuffled join, where adaptive execution splits skewed partitions and
    may still broadcast a side that turns out small at run time.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
