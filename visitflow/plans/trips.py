"""Plans over the keyed trips table (record key uuid, version ts, partition city)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import keyed
from visitflow.operators.sizing import broadcast_if_small
from visitflow.session import new_work_dir
from visitflow.sinks import catalog
from visitflow.sources import tables

DEFAULT_BATCH = 6
TRIP_DDL = "ts BIGINT, uuid STRING, rider STRING, driver STRING, fare DOUBLE, city STRING"
TRIP_PROPERTIES = {"primaryKey": "uuid", "preCombineField": "ts"}


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_trip_changes(spark, data_dir).select(*keyed.CHANGE_COLUMNS)


def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All appended changes resolved to one current row per (city, uuid), without storing it."""
    return keyed.resolve_latest(_changes(spark, data_dir))


MERGED_DDL = "ts BIGINT, uuid STRING, rider STRING, driver STRING, fare DOUBLE, batch_seq INT, city STRING"


def merged_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """The current rows of the keyed table ``name``, created empty unless it exists."""
    catalog.register_parquet_table(spark, name, MERGED_DDL, ("city",), location, TRIP_PROPERTIES)
    return spark.table(name).select(*keyed.TRIP_COLUMNS)


def merge_into_table(spark: SparkSession, name: str, location: str, changes: DataFrame) -> DataFrame:
    """Merge change records into the keyed table ``name`` and return its current rows.

    The table keeps the batch that delivered each row, so later merges apply
    the same tie rules, and merging the same changes again changes nothing.
    Only the cities that the changes touch are read and rewritten, each into a
    new folder that the catalog then names as the place of its partition.
    Large cities are split over several tasks, small ones share a task.
    """
    merged_table(spark, name, location)
    touched = changes.select("city").distinct()
    stored = spark.table(name).join(broadcast_if_small(touched.withColumnRenamed("city", "new")),
                                    F.col("city").eqNullSafe(F.col("new")), "left_semi")
    version = f"{location.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    (keyed.merge_batch(stored, changes).select("ts", "uuid", "rider", "driver", "fare", "batch_seq", "city")
     .hint("rebalance", "city").write.partitionBy("city").parquet(version))
    catalog.place_partitions(spark, name, "city", version)
    return merged_table(spark, name, location)


def trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed trips table after merging every batch of changes in turn."""
    name, location = f"visitflow_trips_{uuid.uuid4().hex[:10]}", new_work_dir(spark, "trips")
    changes = _changes(spark, data_dir)
    for row in changes.select("batch_seq").distinct().orderBy("batch_seq").collect():
        merge_into_table(spark, name, location, changes.where(F.col("batch_seq") == row.batch_seq))
    return spark.table(name).select(*keyed.TRIP_COLUMNS)


def trip_snapshot_after_batch(spark: SparkSession, data_dir: str, batch: int = DEFAULT_BATCH) -> DataFrame:
    """The table as of right after ``batch`` was merged."""
    return keyed.snapshot_after_batch(_changes(spark, data_dir), batch)


def trip_fare_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips with fare above 20.0, columns reordered."""
    return keyed.fare_filter(current_trips(spark, data_dir))


def trip_fare_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: current trips, fares present, fare total and mean."""
    return keyed.fare_by_city(current_trips(spark, data_dir))


def trip_superseded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records that lost the merge, with the reason."""
    return keyed.superseded_changes(_changes(spark, data_dir))


def trip_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip key: changes, versions, batches, times and late arrivals."""
    return keyed.key_history(_changes(spark, data_dir))


def create_trip_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the keyed, city-partitioned trips table (key uuid, version ts)."""
    catalog.register_parquet_table(spark, name, TRIP_DDL, ("city",), location, TRIP_PROPERTIES)


def insert_trips(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Insert rows, resolved per key first, each routed to its city partition."""
    resolved = keyed.resolve_latest(rows).select(*keyed.TRIP_COLUMNS)
    resolved.write.insertInto(name)


def trip_table_create_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trips table and insert batch 1; the table as read afterwards."""
    name = f"visitflow_trips_{uuid.uuid4().hex[:10]}"
    create_trip_table(spark, name, new_work_dir(spark, "trips"))
    insert_trips(spark, name, _changes(spark, data_dir).where(F.col("batch_seq") == 1))
    return spark.table(name).select(*keyed.TRIP_COLUMNS)


def trip_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batch changed in the keyed trips table, for a copy that follows it."""
    return keyed.change_feed(_changes(spark, data_dir))
