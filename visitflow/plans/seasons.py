"""Plans over the longer ping feed: returning visitors, routes, parties, weekly reach and last known homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.dates import day_date
from visitflow.operators import crowds, parties, residence, routes, sketches, trajectory
from visitflow.plans.common import parsed_residence, season_intervals
from visitflow.session import new_work_dir
from visitflow.sources import tables


def _closed(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_intervals(spark, data_dir).where(F.col("trip_flag") == trajectory.CLOSED)


def visits_last_known_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits with each subscriber's latest earlier home/work record, so that gaps in the snapshots lose no one."""
    return residence.visits_last_known(season_intervals(spark, data_dir), parsed_residence(spark, data_dir))


def area_return_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until visitors come back to an area, counting those not yet back, to tell regulars from tourists."""
    last = tables.read_season_pings(spark, data_dir).agg(F.max(day_date(F.col("day_id")))).scalar()
    return crowds.return_intervals(_closed(spark, data_dir), last)


def area_frequent_routes(spark: SparkSession, data_dir: str, min_share: float = routes.MIN_SHARE) -> DataFrame:
    """Routes through scenic areas that many day visitors take, of any length, for signposting and shuttle buses."""
    return routes.frequent_routes(routes.tours(_closed(spark, data_dir)), min_share=min_share)


def area_party_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people come to each area alone, in pairs or in larger parties, for tickets, tables and transport."""
    return parties.party_sizes(_closed(spark, data_dir))


def area_weekly_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many different people each area had over every seven days, from stored daily summaries."""
    path = new_work_dir(spark, "reach")
    sketches.store_daily_reach(_closed(spark, data_dir), path)
    return sketches.reach_of_spans(spark.read.parquet(path), tables.read_season_pings(spark, data_dir), span=7)


def heavy_subscribers_from_hours(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Subscribers with a hundredth or more of a day's pings, from stored hourly summaries, to keep the denylist current."""
    path = new_work_dir(spark, "senders")
    sketches.store_hourly_senders(tables.read_season_pings(spark, data_dir), path)
    return sketches.heavy_in_period(spark.read.parquet(path), ["day_id"], threshold)
