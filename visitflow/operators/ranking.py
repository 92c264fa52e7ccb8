"""Exact top-k per group without ranking a whole group in one task.

Rows are first ranked inside (group, hash bucket) partitions and only the
best ``k`` of each bucket survive; the final ranking per group then sees at
most ``k × buckets`` rows. The result is the same as one ranking window per
group, because every row of the true top ``k`` is also in the top ``k`` of
its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    spread_cols: Sequence[str], rank_col: str = "rank",
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a group (end it with a unique
    key) so the answer is deterministic. ``spread_cols`` pick each row's
    bucket.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    best = staged.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = best.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
    return ranked.drop("_bucket", "_local_rank")
