"""Exact order statistics without gathering a group into one task.

Values are first counted per (group, value); a running sum over the distinct
values of each group gives every value's rank range. Memory per task is then
bounded by the number of distinct values of a group, not by its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], col: str, out: str = "median") -> DataFrame:
    """Median of ``col`` per ``keys``: the mean of the two middle values for an even count."""
    hist = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    agg = cum.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(col))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(col))).alias("_hi"))
    return agg.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias(out))
