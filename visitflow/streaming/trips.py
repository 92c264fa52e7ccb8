"""Keyed trip table maintained from a stream of change records.

Every micro-batch is merged into the keyed table as a batch of changes would
be: only the cities it touches are written, each into a new folder, which the
catalog then names as the place of that city. A stop before that leaves a
folder that no reader sees, and merging a micro-batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import keyed
from visitflow.plans.trips import merge_into_table, merged_table
from visitflow.session import new_work_dir
from visitflow.streaming.runner import run_query
from visitflow.streaming.sources import TRIP_CHANGE_DDL, trip_change_stream


def run_trip_merge_stream(spark: SparkSession, source_dir: str, table: str, location: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = 1, max_batches: int | None = None,
                          timeout_seconds: int | None = None) -> DataFrame:
    """Merge all change files available now (or ``max_batches`` micro-batches) into ``table``; return its rows."""
    def merge(batch: DataFrame, _: int) -> None:
        # Spark plans micro-batches without adaptive execution, which splits large cities; stored changes get it.
        path = new_work_dir(spark, "trip-changes")
        batch.select(*keyed.CHANGE_COLUMNS).write.parquet(path)
        merge_into_table(spark, table, location, spark.read.schema(TRIP_CHANGE_DDL).parquet(path))

    stream = trip_change_stream(spark, source_dir, max_files_per_trigger)
    run_query(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir), max_batches, timeout_seconds)
    return merged_table(spark, table, location)
