"""Next-day visitor forecast per area.

The forecast is the mean of the area's daily distinct visitors over the feed's
days, counting days without visits as zero. Few days are known of each area,
and their differences are mostly noise: weighting late days more, or adding a
trend, made held-out days worse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.dates import day_date


def next_day_visitors(daily: DataFrame, feed_days: DataFrame) -> DataFrame:
    """``area_id, forecast_day, visitors_forecast, history_days, last_visitors``.

    ``daily`` has ``day_id, area_id, visitors``; ``feed_days`` lists the days
    observed (``day_id``). The forecast is for the day after the last feed day.
    """
    last_day = feed_days.agg(F.max("day_id")).scalar()
    days = feed_days.agg(F.count_distinct("day_id")).scalar()
    found = daily.groupBy("area_id").agg(
        F.sum("visitors").alias("total"), F.count(F.lit(1)).alias("history_days"),
        F.sum(F.when(F.col("day_id") == last_day, F.col("visitors")).otherwise(0)).alias("last_visitors"))
    return found.select("area_id", F.date_format(F.date_add(day_date(last_day), 1), "yyyyMMdd").alias("forecast_day"),
                        (F.col("total") / days).alias("visitors_forecast"), "history_days", "last_visitors")
