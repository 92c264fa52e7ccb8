"""Catalog registration and partition sync for folder-partitioned tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from visitflow.sinks import fs

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")

HOURLY_SCHEMA = "msisdn STRING, enter_time BIGINT, area_id STRING, county_code STRING, prov_code STRING"
DAILY_SCHEMA = ("msisdn STRING, enter_time BIGINT, leave_time BIGINT, stay_seconds BIGINT, "
                "county_code STRING, work_region_code STRING, area_id STRING, trip_flag INT, "
                "prov_code STRING")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def register_delimited_table(spark: SparkSession, name: str, columns_ddl: str,
                             partitions: Sequence[str], location: str) -> None:
    """Create an external CSV table over ``location`` unless it exists."""
    parts = ", ".join(f"{p} STRING" for p in partitions)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_check_name(name)} ({columns_ddl}, {parts}) USING csv "
        f"OPTIONS (header 'false', sep ',', quote '') "
        f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{_quote_path(location)}'")


def register_parquet_table(spark: SparkSession, name: str, columns_ddl: str,
                           partitions: Sequence[str], location: str,
                           properties: dict[str, str] | None = None) -> None:
    """Create an external Parquet table over ``location`` unless it exists."""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_check_name(name)} ({columns_ddl}) USING parquet"
              f"{part} LOCATION '{_quote_path(location)}'{props}")


def write_bucketed(df: DataFrame, name: str, location: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a table in ``buckets`` by ``key``, one sorted file each, and return it as read from there.

    Tables with as many buckets of the same key join on it, and group by it, without a shuffle.
    """
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", location)
     .saveAsTable(_check_name(name)))
    return df.sparkSession.table(name)


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Make the catalog list exactly the partition folders present in storage.

    ``SYNC PARTITIONS`` adds folders found in storage and drops catalog
    entries whose folder is gone (``recoverPartitions`` only adds).
    """
    spark.sql(f"MSCK REPAIR TABLE {_check_name(name)} SYNC PARTITIONS")


def place_partitions(spark: SparkSession, name: str, column: str, folder: str) -> None:
    """Make the ``column=`` folders in ``folder`` the places of those partitions of ``name``."""
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_check_name(name)}").collect()}
    for found in fs.list_dirs(spark, folder):
        if not found.startswith(f"{column}="):
            continue
        value = unquote(found.removeprefix(f"{column}="))
        spec = "null" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{_quote_path(value)}'"
        place = f"LOCATION '{_quote_path(f'{folder}/{found}')}'"
        action = f"PARTITION ({column} = {spec}) SET {place}" if found in known else f"ADD PARTITION ({column} = {spec}) {place}"
        spark.sql(f"ALTER TABLE {name} {action}")
    spark.catalog.refreshTable(name)


def listed_partitions(spark: SparkSession, name: str, partitions: Sequence[str]) -> DataFrame:
    """The catalog's partitions of ``name`` as one string column per partition key."""
    from pyspark.sql import functions as F
    shown = spark.sql(f"SHOW PARTITIONS {_check_name(name)}")
    specs = F.split(F.col("partition"), "/")
    cols = []
    for i, p in enumerate(partitions):
        cols.append(F.url_decode(F.substring_index(F.get(specs, i), "=", -1)).alias(p))
    return shown.select(*cols)
