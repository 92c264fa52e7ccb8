"""Parquet table readers.

Each input table is a Parquet dataset named ``<name>.parquet`` under a data
folder. Readers select only the columns a job needs so the scan prunes the
rest, and partition filters are applied as Column predicates so they reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PING_SOURCE_COLUMNS = ("msisdn", "county_code", "occur_time", "cell_key", "prov_code")
PING_COLUMNS = PING_SOURCE_COLUMNS + ("day_id", "hour_id")
TRIP_COLUMNS = ("ts", "uuid", "rider", "driver", "fare", "city")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_pings(spark: SparkSession, data_dir: str, day_id: str | None = None,
               hour_id: str | None = None) -> DataFrame:
    """Pings, optionally restricted to one filed day and hour.

    The period is matched by string equality, so hour '7' does not match '07'
    and day '2026022' does not match '20260228'.
    """
    df = read_table(spark, data_dir, "pings").select(*PING_COLUMNS)
    if day_id is not None:
        df = df.where(F.col("day_id") == F.lit(day_id))
    if hour_id is not None:
        df = df.where(F.col("hour_id") == F.lit(hour_id))
    return df


def read_skip_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skip_subscribers")


def read_season_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longer and thinner ping feed, with the columns of pings."""
    return read_table(spark, data_dir, "season_pings").select(*PING_COLUMNS)


def read_cell_area_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_area_lines").select("seq", "line")


def read_residence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "residence_lines").select("month_id", "line")


def read_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_changes")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles").select("_id", "platform", "name", "introduce")


def read_profile_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_inserts").select(
        "_id", "platform", "name", "introduce", "batch_pos")


def read_catalog_pings(spark: SparkSession, table: str, day_id: str, hour_id: str) -> DataFrame:
    """The ping columns of one (day_id, hour_id) partition of a catalog table.

    The period is matched as strings through Column predicates, which prune
    partitions; no values are spliced into SQL text.
    """
    return (spark.table(table)
            .where((F.col("day_id") == F.lit(day_id)) & (F.col("hour_id") == F.lit(hour_id)))
            .select(*PING_COLUMNS))
