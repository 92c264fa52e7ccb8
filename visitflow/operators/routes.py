"""Frequent routes through scenic areas, found by growing them area by area.

A route can only be frequent if it is so without its last area. So each round
extends the frequent routes of the round before, in the tours that contain
them, by every area that comes later in the tour. Of the places where a tour
fits a route only the earliest matters, so a tour holds one row for each route.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.sizing import broadcast_if_small
from visitflow.session import new_work_dir

MIN_SUPPORT, MIN_SHARE = 5, 0.001
TOUR = ("msisdn", "day_id")


def tours(closed: DataFrame) -> DataFrame:
    """The areas of each subscriber-day in order: ``msisdn, day_id, at, area_id``; an area after itself counts once."""
    order = Window.partitionBy(*TOUR).orderBy("enter_time", "area_id")
    before = F.lag("area_id").over(order)
    return (closed.withColumns({"before": before, "at": F.row_number().over(order)})
            .where(F.col("before").isNull() | (F.col("before") != F.col("area_id"))).select(*TOUR, "at", "area_id"))


def frequent_routes(tour_areas: DataFrame, min_support: int = MIN_SUPPORT, min_share: float = MIN_SHARE) -> DataFrame:
    """Routes of two or more areas that at least ``min_support`` tours, and ``min_share`` of them, contain in order.

    Other areas may lie between. Columns: ``route`` (areas joined by commas),
    ``n_areas``, ``support`` (tours, each counted once) and ``share``.
    """
    spark = tour_areas.sparkSession
    root = new_work_dir(spark, "routes")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    tour_areas = stored(tour_areas, "tours")
    total = tour_areas.select(*TOUR).distinct().count()
    support = F.count("*").alias("support")
    enough = (F.col("support") >= min_support) & (F.col("support") / F.lit(total) >= min_share)

    firsts = tour_areas.groupBy(*TOUR, "area_id").agg(F.min("at").alias("at"))
    common = broadcast_if_small(stored(firsts.groupBy("area_id").agg(support).where(enough), "areas").select("area_id"))
    tour_areas = stored(tour_areas.join(common, "area_id"), "common-tours")
    later = tour_areas.select(*TOUR, F.col("at").alias("next_at"), F.col("area_id").alias("next"))
    known = firsts.join(common, "area_id").select(*TOUR, F.col("area_id").alias("route"), "at")
    found = []
    while True:
        length = len(found) + 2
        grown = stored(known.join(later, list(TOUR)).where("next_at > at").groupBy(*TOUR, "route", "next").agg(F.min("next_at").alias("at")), f"grown-{length}")
        frequent = stored(grown.groupBy("route", "next").agg(support).where(enough), f"frequent-{length}")
        name = F.concat_ws(",", "route", "next").alias("route")
        found.append(frequent.select(name, F.lit(length).alias("n_areas"), "support", (F.col("support") / F.lit(total)).alias("share")))
        if frequent.isEmpty():
            return reduce(DataFrame.union, found)
        known = grown.join(broadcast_if_small(frequent.select("route", "next")), ["route", "next"]).select(*TOUR, name, "at")
