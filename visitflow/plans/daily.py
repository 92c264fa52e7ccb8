"""Plans of the daily job: visits, work regions and their monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import residence, trajectory
from visitflow.operators.lookup import OUTSIDE
from visitflow.plans.common import hourly_changes, parsed_residence, visit_intervals, visits


def daily_visit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every subscriber-day, before the work region is attached."""
    return visit_intervals(spark, data_dir)


def daily_visits(spark: SparkSession, data_dir: str,
                 month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """The daily job over every day, with the work region of snapshot ``month_id``."""
    return visits(spark, data_dir, month_id)


def daily_visits_without_residue(spark: SparkSession, data_dir: str,
                                 month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """Daily visits without residue rows (incomplete rows whose area was cleared)."""
    return visits(spark, data_dir, month_id).where(F.col("area_id") != F.lit(OUTSIDE))


def daily_visits_by_residence_policy(spark: SparkSession, data_dir: str,
                                     policy: str = "lag_45_days",
                                     month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """Daily visits with the snapshot month chosen per day by ``policy``."""
    return residence.daily_visits_by_policy(
        visit_intervals(spark, data_dir), parsed_residence(spark, data_dir), policy, month_id)


def subscriber_day_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber-day's change points as one ordered array."""
    return trajectory.day_trajectories(hourly_changes(spark, data_dir))


def trajectory_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gathered trajectories as one row per change point again."""
    return trajectory.flatten_trajectories(subscriber_day_trajectories(spark, data_dir))


def visit_flag_counts(spark: SparkSession, data_dir: str,
                      month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """Per day: visits by flag and by how the work region was found."""
    v = visits(spark, data_dir, month_id)
    flag, area, region = F.col("trip_flag"), F.col("area_id"), F.col("work_region_code")
    is_county = region == F.col("county_code")
    is_none = region == F.lit(residence.UNKNOWN)
    return v.groupBy("day_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(flag == trajectory.CLOSED).alias("closed"),
        F.count_if((flag == trajectory.INCOMPLETE) & (area != F.lit(OUTSIDE))).alias("incomplete"),
        F.count_if((flag == trajectory.INCOMPLETE) & (area == F.lit(OUTSIDE))).alias("residue"),
        F.count_if(is_county).alias("region_county"),
        F.count_if(~is_county & is_none).alias("region_none"),
        F.count_if(~is_county & ~is_none).alias("region_other"),
    )
