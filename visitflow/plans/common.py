"""Shared building blocks of the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import lookup, residence, trajectory, validate
from visitflow.operators.sizing import dealt_for_grouping
from visitflow.sources import tables


def valid_pings(spark: SparkSession, data_dir: str, day_id: str | None = None,
                hour_id: str | None = None) -> DataFrame:
    pings = tables.read_pings(spark, data_dir, day_id, hour_id)
    return validate.validate_pings(pings, tables.read_skip_subscribers(spark, data_dir))


def area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.cell_area_lookup(tables.read_cell_area_lines(spark, data_dir))


def tagged_pings(spark: SparkSession, data_dir: str, day_id: str | None = None,
                 hour_id: str | None = None) -> DataFrame:
    return lookup.tag_areas(valid_pings(spark, data_dir, day_id, hour_id), area_lookup(spark, data_dir))


def hourly_changes(spark: SparkSession, data_dir: str, day_id: str | None = None,
                   hour_id: str | None = None) -> DataFrame:
    # Tagging leaves pings in their place, so each is moved once, to a task that doesn't grow with the feed.
    dealt = dealt_for_grouping(valid_pings(spark, data_dir, day_id, hour_id), *trajectory.HOURLY_GROUP)
    return trajectory.hourly_change_points(lookup.tag_areas(dealt, area_lookup(spark, data_dir)))


def visit_intervals(spark: SparkSession, data_dir: str, day_id: str | None = None) -> DataFrame:
    return trajectory.daily_visit_intervals(hourly_changes(spark, data_dir, day_id))


def parsed_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    return residence.parse_residence(tables.read_residence_lines(spark, data_dir))


def visits(spark: SparkSession, data_dir: str, month_id: str = residence.DEFAULT_RES_MONTH,
           day_id: str | None = None) -> DataFrame:
    return residence.daily_visits(visit_intervals(spark, data_dir, day_id),
                                  parsed_residence(spark, data_dir), month_id)


def closed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    return visit_intervals(spark, data_dir).where(F.col("trip_flag") == trajectory.CLOSED)


def season_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits over the longer ping feed, which covers weeks."""
    valid = validate.validate_pings(tables.read_season_pings(spark, data_dir), tables.read_skip_subscribers(spark, data_dir))
    tagged = lookup.tag_areas(valid, area_lookup(spark, data_dir))
    return trajectory.daily_visit_intervals(trajectory.hourly_change_points(tagged))
