"""The batch jobs: ingest, hourly change points and daily visits.

Each job reads its inputs as DataFrames, writes its output under a table
root as partition folders, registers the table in the catalog and syncs its
partitions with storage. Jobs are restartable: a job can refuse to touch an
existing partition (the default, as a scheduled run should), replace the
partitions it covers, or resume from the record of complete partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import lookup, residence, trajectory, validate
from visitflow.operators.sizing import dealt_for_grouping
from visitflow.sinks import catalog, fs, text
from visitflow.sources import tables

HOURLY_FILES = 8
DAILY_FILES = 16
ATTEMPTS_FOLDER = "_attempts"


def parse_period(period: str) -> tuple[str, str]:
    """``yyyyMMddHH`` to (day_id, hour_id)."""
    if len(period) != 10 or not period.isdigit():
        raise ValueError(f"period must be yyyyMMddHH, got {period!r}")
    return period[:8], period[8:]


def parse_day(day: str) -> str:
    if len(day) != 8 or not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    return day


def filed_hours(pings: DataFrame) -> list[tuple[str, str]]:
    """The (day_id, hour_id) partitions present in a ping feed (one row per hour)."""
    rows = pings.select("day_id", "hour_id").distinct().orderBy("day_id", "hour_id").collect()
    return [(r["day_id"], r["hour_id"]) for r in rows]


def filed_days(pings: DataFrame) -> list[str]:
    return [r["day_id"] for r in pings.select("day_id").distinct().orderBy("day_id").collect()]


def restrict_hours(pings: DataFrame, hours: Sequence[tuple[str, str]]) -> DataFrame:
    """Pings of the given filed hours, matched by string equality."""
    wanted = pings.sparkSession.createDataFrame(list(hours), "day_id string, hour_id string")
    days = sorted({day for day, _ in hours})
    return (pings.where(F.col("day_id").between(days[0], days[-1]) if days else F.lit(False))
            .join(F.broadcast(wanted), ["day_id", "hour_id"], "left_semi"))


def hourly_changes_from_inputs(pings: DataFrame, config_lines: DataFrame, skip: DataFrame) -> DataFrame:
    """The change points, from pings that are moved once, to tasks that don't grow with the feed."""
    valid = dealt_for_grouping(validate.validate_pings(pings, skip), *trajectory.HOURLY_GROUP)
    return trajectory.hourly_change_points(lookup.tag_areas(valid, lookup.cell_area_lookup(config_lines)))


# ---------------------------------------------------------------- hourly job

def _hourly_values(hours: Sequence[tuple[str, str]]) -> list[tuple[str, str, str]]:
    return [(day, trajectory.AREA_TYPE, hour) for day, hour in hours]


def write_hourly(spark: SparkSession, changes: DataFrame, hours: Sequence[tuple[str, str]], root: str,
                 table: str | None, mode: str = "error", files_per_hour: int = HOURLY_FILES) -> None:
    """Write change points as five-field text under day_id=/area_type=area/hour_id= folders."""
    text.write_partitioned_lines(spark, text.render_hourly_lines(changes), root, text.HOURLY_PARTITIONS,
                                 _hourly_values(hours), mode=mode, files_per_partition=files_per_hour)
    if table:
        register_hourly_table(spark, table, root)


def run_hourly_job(spark: SparkSession, pings: DataFrame, config_lines: DataFrame, skip: DataFrame,
                   root: str, table: str | None = None, period: str | None = None,
                   mode: str = "error", files_per_hour: int = HOURLY_FILES,
                   resume: bool = False) -> list[tuple[str, str]]:
    """Compute and write the change points of one period, or of every filed hour.

    With ``period`` (``yyyyMMddHH``) only that partition of the feed is read
    and written; without it every hour present in the feed is, one day at a
    time. Each hour is recorded as complete once it is written. With
    ``resume``, complete hours are skipped and the others, which a stopped
    run may have left in part, are replaced; running it again finds nothing
    to do. Returns the hours written.
    """
    hours = [parse_period(period)] if period else filed_hours(pings)
    if resume:
        done = completed_hours(spark, root)
        hours, mode = [h for h in hours if h not in done], "overwrite"
    if mode == "error":
        text.refuse_existing(spark, root, text.HOURLY_PARTITIONS, _hourly_values(hours))
    for _, day in groupby(hours, key=lambda hour: hour[0]):
        own = list(day)
        attempt = start_hours(spark, root, own)
        changes = hourly_changes_from_inputs(restrict_hours(pings, own), config_lines, skip)
        write_hourly(spark, changes, own, root, None, mode=mode, files_per_hour=files_per_hour)
        finish_hours(spark, root, own, attempt)
    if table:
        register_hourly_table(spark, table, root)
    return hours


def register_hourly_table(spark: SparkSession, table: str, root: str) -> None:
    catalog.register_delimited_table(spark, table, catalog.HOURLY_SCHEMA, text.HOURLY_PARTITIONS, root)
    catalog.sync_partitions(spark, table)


def _attempts(spark: SparkSession, root: str) -> dict[str, dict[tuple[str, str], int]]:
    """The last attempt that started, and the last that finished, for each hour.

    Attempts are empty folders ``<started|finished>-<period>-<number>`` under
    ``root/_attempts``, which the table never reads. Nothing is ever removed:
    an hour is complete when its last started attempt has finished.
    """
    found: dict[str, dict[tuple[str, str], int]] = {"started": {}, "finished": {}}
    for name in fs.list_dirs(spark, f"{root.rstrip('/')}/{ATTEMPTS_FOLDER}"):
        state, period, number = name.split("-")
        hour = parse_period(period)
        found[state][hour] = max(found[state].get(hour, 0), int(number))
    return found


def completed_hours(spark: SparkSession, root: str) -> set[tuple[str, str]]:
    """Hours whose last attempt has finished."""
    found = _attempts(spark, root)
    return {hour for hour, number in found["finished"].items() if number == found["started"].get(hour)}


def start_hours(spark: SparkSession, root: str, hours: Sequence[tuple[str, str]]) -> int:
    """Record that the hours are about to be written; the number of this attempt."""
    number = max(_attempts(spark, root)["started"].values(), default=0) + 1
    for day, hour in hours:
        fs.mkdirs(spark, f"{root.rstrip('/')}/{ATTEMPTS_FOLDER}/started-{day}{hour}-{number}")
    return number


def finish_hours(spark: SparkSession, root: str, hours: Sequence[tuple[str, str]], number: int) -> None:
    for day, hour in hours:
        fs.mkdirs(spark, f"{root.rstrip('/')}/{ATTEMPTS_FOLDER}/finished-{day}{hour}-{number}")


def store_rejected_lines(rejected: DataFrame, path: str) -> DataFrame:
    """Malformed hourly lines written to a table of their own, and that table."""
    rejected.select("line", *text.HOURLY_PARTITIONS).write.mode("append").parquet(path)
    return rejected.sparkSession.read.parquet(path)


def read_hourly_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Hourly text output read back: (change points, rejected lines)."""
    lines = text.read_partitioned_lines(spark, root, text.HOURLY_PARTITIONS)
    rows, rejected = text.parse_hourly_lines(lines)
    return rows.select(*trajectory.CHANGE_COLUMNS), rejected


# ----------------------------------------------------------------- daily job

def daily_visits_from_changes(changes: DataFrame, residence_lines: DataFrame,
                              month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    intervals = trajectory.daily_visit_intervals(changes)
    return residence.daily_visits(intervals, residence.parse_residence(residence_lines), month_id)


def write_daily(spark: SparkSession, visits: DataFrame, days: Sequence[str], root: str,
                table: str | None, mode: str = "error", files_per_day: int = DAILY_FILES) -> None:
    """Write visits as nine-field text under day_id= folders."""
    text.write_partitioned_lines(spark, text.render_daily_lines(visits), root, text.DAILY_PARTITIONS,
                                 [(d,) for d in days], mode=mode, files_per_partition=files_per_day)
    if table:
        catalog.register_delimited_table(spark, table, catalog.DAILY_SCHEMA, text.DAILY_PARTITIONS, root)
        catalog.sync_partitions(spark, table)


def run_daily_job(spark: SparkSession, changes: DataFrame, residence_lines: DataFrame, root: str,
                  table: str | None = None, day: str | None = None,
                  month_id: str = residence.DEFAULT_RES_MONTH, mode: str = "error",
                  files_per_day: int = DAILY_FILES, days: Sequence[str] | None = None) -> list[str]:
    """Build and write the visits of one day, or of the given/all days of ``changes``.

    ``changes`` are hourly change points with string ``day_id``; only those of
    the days to write are read (exact string match).
    """
    if day:
        run_days = [parse_day(day)]
    else:
        run_days = list(days) if days is not None else filed_days(changes)
    visits = daily_visits_from_changes(changes.where(F.col("day_id").isin(run_days)), residence_lines, month_id)
    write_daily(spark, visits, run_days, root, table, mode=mode, files_per_day=files_per_day)
    return run_days


def read_daily_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines = text.read_partitioned_lines(spark, root, text.DAILY_PARTITIONS)
    rows, rejected = text.parse_daily_lines(lines)
    return rows.select(*residence.VISIT_COLUMNS), rejected


# ---------------------------------------------------------------- ingest job

PING_SOURCE_DDL = "msisdn STRING, county_code STRING, occur_time STRING, cell_key STRING, prov_code STRING"
PING_TABLE_DDL = PING_SOURCE_DDL + ", day_id STRING, hour_id STRING"


def read_source_partition(spark: SparkSession, source_root: str, day_id: str, hour_id: str,
                          fmt: str = "parquet") -> DataFrame:
    """One source partition with the five-column ping schema."""
    leaf = f"{source_root.rstrip('/')}/day_id={day_id}/hour_id={hour_id}"
    return spark.read.schema(PING_SOURCE_DDL).format(fmt).load(leaf)


def ingest_partition(spark: SparkSession, source_root: str, day_id: str, hour_id: str, table_root: str,
                     table: str | None = None, mode: str = "append", fmt: str = "parquet") -> None:
    """Ingest one source partition; see :func:`ingest_partitions`."""
    ingest_partitions(spark, source_root, [(day_id, hour_id)], table_root, mode, fmt)
    if table:
        register_ping_table(spark, table, table_root)


def ingest_partitions(spark: SparkSession, source_root: str, hours: Sequence[tuple[str, str]], table_root: str,
                      mode: str = "append", fmt: str = "parquet") -> None:
    """Ingest source partitions side by side into the table partitioned by day_id then hour_id.

    Each is read by itself and its partition values are stamped as constant
    columns. ``mode='append'`` adds the rows (the table has no record key);
    ``mode='overwrite'`` replaces those partitions only. The attempt is
    recorded before and after.
    """
    attempt = start_hours(spark, table_root, hours)
    parts = [read_source_partition(spark, source_root, day_id, hour_id, fmt).withColumns({"day_id": F.lit(day_id), "hour_id": F.lit(hour_id)})
             for day_id, hour_id in hours]
    writer = reduce(DataFrame.union, parts).write.partitionBy("day_id", "hour_id").format("parquet")
    if mode == "overwrite":
        leaves = [f"{table_root.rstrip('/')}/day_id={day_id}/hour_id={hour_id}" for day_id, hour_id in hours]
        held = {leaf for leaf in leaves if fs.exists(spark, leaf)}
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(table_root)
        # An empty source partition still replaces what a stopped run left.
        for leaf, part in zip(leaves, parts):
            if part.isEmpty() if leaf in held else not fs.exists(spark, leaf):
                spark.createDataFrame([], PING_SOURCE_DDL).write.mode("overwrite").parquet(leaf)
    else:
        writer.mode("append").save(table_root)
    finish_hours(spark, table_root, hours, attempt)


def register_ping_table(spark: SparkSession, table: str, table_root: str) -> None:
    catalog.register_parquet_table(spark, table, PING_TABLE_DDL, ("day_id", "hour_id"), table_root)
    catalog.sync_partitions(spark, table)


def source_partitions(spark: SparkSession, source_root: str) -> list[tuple[str, str]]:
    """(day_id, hour_id) folders present under a source root."""
    out = []
    for d in sorted(fs.list_dirs(spark, source_root)):
        if not d.startswith("day_id="):
            continue
        for h in sorted(fs.list_dirs(spark, f"{source_root.rstrip('/')}/{d}")):
            if h.startswith("hour_id="):
                out.append((d[len("day_id="):], h[len("hour_id="):]))
    return out


def ingest_all(spark: SparkSession, source_root: str, table_root: str, table: str | None = None,
               fmt: str = "parquet", resume: bool = False) -> list[tuple[str, str]]:
    """Ingest every source partition, the hours of a day in one write.

    An hour alone is too small to keep a cluster busy. With ``resume``, complete partitions are skipped and the others
    (including any a stopped run wrote in part) are replaced, so every
    partition ends up present exactly once.
    """
    done = completed_hours(spark, table_root) if resume else set()
    todo = [p for p in source_partitions(spark, source_root) if p not in done]
    for _, day in groupby(todo, key=lambda hour: hour[0]):
        ingest_partitions(spark, source_root, list(day), table_root, "overwrite" if resume else "append", fmt)
    if table:
        register_ping_table(spark, table, table_root)
    return todo


def read_ping_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The ingested ping table with string partition columns."""
    return spark.read.schema(PING_TABLE_DDL).option("basePath", table_root).parquet(table_root) \
        .select(*tables.PING_COLUMNS)
