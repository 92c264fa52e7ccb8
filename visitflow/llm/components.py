"""Groups of linked rows whose ids may repeat, and of linked rows within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def grouped_by_row(rows: DataFrame, id_col: str, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``group`` for rows whose ids may repeat.

    ``group`` takes rows with distinct ids and returns ``id_col``,
    ``component_id``, ``kept`` and other columns for each. If ids repeat it
    gets a number for each row instead. Then ``component_id`` is the smallest
    id of a group's rows, and one of the rows that have it is kept.
    """
    if rows.groupBy(id_col).count().where("count > 1").isEmpty():
        return group(rows)
    numbered = _stored(rows.withColumn("row", F.monotonically_increasing_id()))
    found = group(numbered.drop(id_col).withColumnRenamed("row", id_col))
    named = found.withColumnRenamed(id_col, "row").join(numbered.select("row", id_col), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(id_col, "row")).alias("first"))
    return (named.join(first, "component_id").withColumns({"component_id": F.col("first")[id_col], "kept": F.col("row") == F.col("first.row")})
            .select(found.columns))


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the first row that links reach."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
