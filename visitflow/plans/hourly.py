"""Plans of the hourly job: change points per subscriber and filed hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import trajectory
from visitflow.operators.lookup import OUTSIDE
from visitflow.plans.common import tagged_pings
from visitflow.sources import tables


def hourly_compression_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filed hour: pings, valid pings, pings outside every area, change points and subscribers.

    The counts of valid pings are carried through the reduction to seconds
    that finds the change points. Raw pings are counted by a separate
    column-pruned scan; the two small results join on the hour.
    """
    pings = tables.read_pings(spark, data_dir).select("day_id", "hour_id")
    read = pings.groupBy("day_id", "hour_id").agg(F.count(F.lit(1)).alias("pings"))
    seconds = trajectory.ping_seconds(tagged_pings(spark, data_dir), F.count(F.lit(1)).alias("valid"),
                                      F.count_if(F.col("area_id") == F.lit(OUTSIDE)).alias("outside"))
    counts = seconds.groupBy("day_id", "hour_id").agg(
        F.sum("valid").alias("valid"), F.sum("outside").alias("outside"),
        F.count_if("changes").alias("change_points"),
        F.count_distinct(F.when(F.col("changes"), F.col("msisdn"))).alias("subscribers"))
    out = read.join(counts, ["day_id", "hour_id"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("day_id", "hour_id", "pings",
                      F.coalesce("valid", zero).alias("valid"),
                      F.coalesce("outside", zero).alias("outside"),
                      F.coalesce("change_points", zero).alias("change_points"),
                      F.coalesce("subscribers", zero).alias("subscribers"))
