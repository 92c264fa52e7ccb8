"""Bulk insert of documents by unique id.

Ids already stored are refused and never overwritten. Within a batch, the
row with the smallest caller position (``batch_pos``) of each id is inserted
and the other rows of that id are refused as repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_COLUMNS = ("_id", "platform", "name", "introduce")


def first_per_id(batch: DataFrame) -> DataFrame:
    """The row with the smallest ``batch_pos`` for each id (an aggregate, combined map-side)."""
    first = batch.groupBy("_id").agg(
        F.min(F.struct("batch_pos", "platform", "name", "introduce")).alias("_f"))
    return first.select("_id", F.col("_f.platform").alias("platform"), F.col("_f.name").alias("name"),
                        F.col("_f.introduce").alias("introduce"), F.col("_f.batch_pos").alias("batch_pos"))


def new_documents(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the batch to insert: first row of each id the store does not hold."""
    fresh = batch.join(stored.select("_id"), "_id", "left_anti")
    return first_per_id(fresh)


def refused_documents(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the batch not inserted, with ``exists`` or ``repeated``."""
    ids = stored.select("_id").distinct().withColumn("_stored", F.lit(True))
    firsts = first_per_id(batch).select("_id", F.col("batch_pos").alias("_first_pos"))
    flagged = batch.join(ids, "_id", "left").join(firsts, "_id", "left")
    refused = flagged.where(F.col("_stored").isNotNull() | (F.col("batch_pos") != F.col("_first_pos")))
    reason = F.when(F.col("_stored").isNotNull(), F.lit("exists")).otherwise(F.lit("repeated"))
    return refused.select(*DOC_COLUMNS, "batch_pos", reason.alias("reason"))
