"""How many people are in an area at once, and how soon they come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.dates import day_date


def peak_presence(closed: DataFrame) -> DataFrame:
    """The largest number of people inside each area at one second of a day, and from when to when.

    A visit is inside from ``enter_time`` up to, but not including,
    ``leave_time``. Overlapping visits of one person count once. Columns:
    ``day_id, area_id, peak_visitors, peak_start`` (the first such second) and
    ``peak_end`` (the first one after it with fewer inside).

    Arrivals and departures are summed up per second before they are ordered,
    so an area's day is a bounded number of rows, however many people came.
    """
    own = Window.partitionBy("day_id", "area_id", "msisdn").orderBy("enter_time", "leave_time")
    until = F.max("leave_time").over(own.rowsBetween(Window.unboundedPreceding, -1))
    inside = closed.where("leave_time > enter_time").withColumn("until", until).where("until is null or leave_time > until")
    start = F.greatest("enter_time", F.coalesce("until", "enter_time"))
    moves = inside.select("day_id", "area_id", F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("more")),
                                                                F.struct(F.col("leave_time").alias("at"), F.lit(-1).alias("more")))).alias("move"))
    seconds = moves.groupBy("day_id", "area_id", "move.at").agg(F.sum("move.more").alias("more")).where("more <> 0")
    order = Window.partitionBy("day_id", "area_id").orderBy("at")
    counts = seconds.select("day_id", "area_id", "at", F.sum("more").over(order).alias("people"), F.lead("at").over(order).alias("end"))
    best = counts.groupBy("day_id", "area_id").agg(F.max(F.struct("people", (-F.col("at")).alias("sooner"), "end")).alias("best"))
    return best.select("day_id", "area_id", F.col("best.people").alias("peak_visitors"), (-F.col("best.sooner")).alias("peak_start"),
                       F.col("best.end").alias("peak_end"))


def return_intervals(closed: DataFrame, last_day: Column) -> DataFrame:
    """Days until visitors return to an area: a product-limit estimate that counts those not yet back.

    Each day of a person in an area starts an absence, which ends on their
    next day there, or stays open until ``last_day``. One row per area and
    length at which an absence ended, and one of length 0: ``area_id, days,
    at_risk`` (absences at least that long, open ones included), ``returns``
    (those that ended then) and ``still_away`` (the estimated share of people
    who stay away longer). Days that aren't dates are left out.
    """
    days = closed.select("msisdn", "area_id", day_date(F.col("day_id")).alias("day")).dropna().distinct()
    back = F.lead("day").over(Window.partitionBy("msisdn", "area_id").orderBy("day"))
    absences = days.select("area_id", F.date_diff(F.coalesce(back, last_day), "day").alias("days"), back.isNotNull().alias("returned"))
    lengths = absences.groupBy("area_id", "days").agg(F.count("*").alias("absences"), F.count_if("returned").alias("returns"))
    lengths = (lengths.union(lengths.select("area_id", F.lit(0), F.lit(0), F.lit(0)).distinct())
               .groupBy("area_id", "days").agg(F.sum("absences").alias("absences"), F.sum("returns").alias("returns")))
    order = Window.partitionBy("area_id").orderBy("days")
    known = lengths.withColumn("at_risk", F.sum("absences").over(Window.partitionBy("area_id").orderBy(F.desc("days"))))
    return (known.where("returns > 0 or days = 0").withColumn("still_away", F.product(1 - F.col("returns") / F.col("at_risk")).over(order))
            .select("area_id", "days", "at_risk", "returns", "still_away"))
