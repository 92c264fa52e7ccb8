"""Plans that run the batch jobs end to end and read their tables back.

Each plan writes into a fresh folder under the cluster's shared checkpoint
folder and registers a uniquely named catalog table, so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import residence, trajectory
from visitflow.plans import jobs
from visitflow.session import new_work_dir
from visitflow.sinks import catalog, text
from visitflow.sources import tables

DEFAULT_PERIOD = "2026022812"
DEFAULT_DAY = "20260228"


def _table_name(kind: str) -> str:
    return f"visitflow_{kind}_{uuid.uuid4().hex[:10]}"


def _inputs(spark: SparkSession, data_dir: str):
    return (tables.read_pings(spark, data_dir), tables.read_cell_area_lines(spark, data_dir),
            tables.read_skip_subscribers(spark, data_dir))


def run_hourly_everywhere(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Run the hourly job over every filed hour; returns (table root, table name)."""
    root, table = new_work_dir(spark, "hourly"), _table_name("hourly")
    pings, conf, skip = _inputs(spark, data_dir)
    jobs.run_hourly_job(spark, pings, conf, skip, root, table)
    return root, table


def hourly_area_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job over every hour, read back from its text table."""
    root, _ = run_hourly_everywhere(spark, data_dir)
    rows, _ = jobs.read_hourly_table(spark, root)
    return rows


def hourly_job_for_period(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The hourly job launched for one ``yyyyMMddHH`` period."""
    root, table = new_work_dir(spark, "hourly"), _table_name("hourly")
    pings, conf, skip = _inputs(spark, data_dir)
    jobs.run_hourly_job(spark, pings, conf, skip, root, table, period=period)
    rows, _ = jobs.read_hourly_table(spark, root)
    return rows


def hourly_change_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written hourly lines with the folder partition values."""
    root, _ = run_hourly_everywhere(spark, data_dir)
    return text.read_partitioned_lines(spark, root, text.HOURLY_PARTITIONS)


def hourly_text_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly text folders parsed with the fixed five-field schema; malformed lines set aside."""
    root, _ = run_hourly_everywhere(spark, data_dir)
    rows, rejected = jobs.read_hourly_table(spark, root)
    jobs.store_rejected_lines(rejected, new_work_dir(spark, "rejected-lines"))
    return rows


def hourly_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of a stored hourly text table, written to a table of their own."""
    _, rejected = text.parse_hourly_lines(tables.read_table(spark, data_dir, "area_change_lines"))
    return jobs.store_rejected_lines(rejected, new_work_dir(spark, "rejected-lines"))


def catalog_partition_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions the catalog lists for the hourly table after the job and a sync."""
    _, table = run_hourly_everywhere(spark, data_dir)
    return catalog.listed_partitions(spark, table, text.HOURLY_PARTITIONS)


def hourly_changes_resume(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Resume the hourly job over every filed hour, then read the table back."""
    root = root or new_work_dir(spark, "hourly")
    table = _table_name("hourly")
    pings, conf, skip = _inputs(spark, data_dir)
    jobs.run_hourly_job(spark, pings, conf, skip, root, table, resume=True)
    rows, _ = jobs.read_hourly_table(spark, root)
    return rows


def _changes_table(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The stored change points of the hourly job over every hour, or over one day's."""
    root = new_work_dir(spark, "hourly")
    _, conf, skip = _inputs(spark, data_dir)
    jobs.run_hourly_job(spark, tables.read_pings(spark, data_dir, day), conf, skip, root, _table_name("hourly"))
    rows, _ = jobs.read_hourly_table(spark, root)
    return rows


def daily_visits(spark: SparkSession, data_dir: str, month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """The daily job over every day, reading the hourly job's table, read back from its own."""
    changes = _changes_table(spark, data_dir)
    root, table = new_work_dir(spark, "daily"), _table_name("daily")
    jobs.run_daily_job(spark, changes, tables.read_residence_lines(spark, data_dir), root, table,
                       month_id=month_id, days=jobs.filed_days(tables.read_pings(spark, data_dir)))
    rows, _ = jobs.read_daily_table(spark, root)
    return rows


def daily_visits_colocated(spark: SparkSession, data_dir: str, month_id: str = residence.DEFAULT_RES_MONTH,
                           buckets: int | None = None) -> DataFrame:
    """Daily visits from change points and a home/work snapshot that both lie in buckets by subscriber.

    Once stored so, any number of days is built and joined without moving the
    snapshot, which is as large as the number of subscribers. ``buckets``
    defaults to the session's shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(df: DataFrame, kind: str) -> DataFrame:
        return catalog.write_bucketed(df, _table_name(kind), new_work_dir(spark, kind), "msisdn", buckets)

    pings, conf, skip = _inputs(spark, data_dir)
    changes = stored(jobs.hourly_changes_from_inputs(pings, conf, skip), "changes")
    lines = tables.read_residence_lines(spark, data_dir).where(F.col("month_id") == month_id)
    snapshot = stored(residence.parse_residence(lines), "snapshot")
    return residence.daily_visits(trajectory.daily_visit_intervals(changes), snapshot, month_id)


def daily_job_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                      month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """The daily job launched for one ``yyyyMMdd`` day."""
    changes = _changes_table(spark, data_dir, day)
    root, table = new_work_dir(spark, "daily"), _table_name("daily")
    jobs.run_daily_job(spark, changes, tables.read_residence_lines(spark, data_dir), root, table,
                       day=day, month_id=month_id)
    rows, _ = jobs.read_daily_table(spark, root)
    return rows


def daily_visit_text_lines(spark: SparkSession, data_dir: str,
                           month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """The written daily lines with their day folder."""
    changes = _changes_table(spark, data_dir)
    root, table = new_work_dir(spark, "daily"), _table_name("daily")
    jobs.run_daily_job(spark, changes, tables.read_residence_lines(spark, data_dir), root, table,
                       month_id=month_id, days=jobs.filed_days(tables.read_pings(spark, data_dir)))
    return text.read_partitioned_lines(spark, root, text.DAILY_PARTITIONS)


def daily_visits_rerun_overwrite(spark: SparkSession, data_dir: str, root: str | None = None,
                                 month_id: str = residence.DEFAULT_RES_MONTH, changes: DataFrame | None = None) -> DataFrame:
    """Rerun the daily job for every day with per-day overwrite, then read the table back.

    ``changes`` are the stored change points of the hourly job, which runs first without them.
    """
    changes = _changes_table(spark, data_dir) if changes is None else changes
    root = root or new_work_dir(spark, "daily")
    table = _table_name("daily")
    jobs.run_daily_job(spark, changes, tables.read_residence_lines(spark, data_dir), root, table,
                       month_id=month_id, mode="overwrite",
                       days=jobs.filed_days(tables.read_pings(spark, data_dir)))
    rows, _ = jobs.read_daily_table(spark, root)
    return rows


def ingest_ping_partition(spark: SparkSession, source_root: str, table_root: str | None = None,
                          fmt: str = "orc") -> DataFrame:
    """Ingest every source partition of ``source_root`` one at a time; read the table back."""
    table_root = table_root or new_work_dir(spark, "pings")
    jobs.ingest_all(spark, source_root, table_root, _table_name("pings"), fmt=fmt)
    return jobs.read_ping_table(spark, table_root)


def ingest_resume_after_stop(spark: SparkSession, source_root: str, table_root: str,
                             fmt: str = "orc") -> DataFrame:
    """Rerun the ingest after a stop: skip complete partitions, replace the rest."""
    jobs.ingest_all(spark, source_root, table_root, _table_name("pings"), fmt=fmt, resume=True)
    return jobs.read_ping_table(spark, table_root)


def visits_from_inputs(spark: SparkSession, pings: DataFrame, config_lines: DataFrame, skip: DataFrame,
                       residence_lines: DataFrame, month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """The hourly job for every hour, then the daily job for every day, each over stored text."""
    root = new_work_dir(spark, "hourly")
    hours = jobs.run_hourly_job(spark, pings, config_lines, skip, root, _table_name("hourly"))
    changes, rejected = jobs.read_hourly_table(spark, root)
    jobs.store_rejected_lines(rejected, new_work_dir(spark, "rejected-lines"))
    root = new_work_dir(spark, "daily")
    jobs.run_daily_job(spark, changes, residence_lines, root, _table_name("daily"), month_id=month_id, days=sorted({day for day, _ in hours}))
    return jobs.read_daily_table(spark, root)[0]
