"""Scenic-area analytics over the daily visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.functions.dates import day_date
from visitflow.operators.lookup import OUTSIDE
from visitflow.operators import (crowds, forecast, graph, lookup, ranking, residence, sketches, smoothing,
                                 stats, trajectory)
from visitflow.operators.sizing import dealt_for_grouping
from visitflow.plans.common import area_lookup, closed_intervals, tagged_pings, valid_pings, visits
from visitflow.session import new_work_dir
from visitflow.sources import tables

HOUR = 3600
DAY = 24 * HOUR
UTC_OFFSET = 8 * HOUR


def area_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and day: closed visits, distinct visitors, total and longest dwell."""
    return daily_area_stats(closed_intervals(spark, data_dir))


def daily_area_stats(closed: DataFrame) -> DataFrame:
    return closed.groupBy("day_id", "area_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("msisdn").alias("visitors"),
        F.sum("stay_seconds").cast("bigint").alias("stay_total"),
        F.max("stay_seconds").cast("bigint").alias("stay_max"))


def area_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in distinct visitors against the previous calendar day.

    The previous day counts as 0 visitors when it is a day of the feed without
    visits to the area, and as unknown (null) when the feed has no such day.
    """
    daily = area_daily_visitors(spark, data_dir).select("day_id", "area_id", "visitors")
    feed_days = tables.read_pings(spark, data_dir).select(F.col("day_id").alias("_feed_day")).distinct() \
        .withColumn("_present", F.lit(True))
    prev_day = F.date_format(F.date_sub(day_date(F.col("day_id")), 1), "yyyyMMdd")
    # The day before is the row before, if the area has one; a self join would compute all visits twice.
    before = F.lag(F.struct("day_id", "visitors")).over(Window.partitionBy("area_id").orderBy("day_id"))
    cur = daily.withColumns({"_prev_day": prev_day, "_before": before})
    joined = cur.join(feed_days, cur["_prev_day"] == feed_days["_feed_day"], "left")
    known = F.when(F.col("_before.day_id") == F.col("_prev_day"), F.col("_before.visitors"))
    prev_visitors = F.when(F.col("_present"), F.coalesce(known, F.lit(0))).cast("bigint")
    return joined.select("day_id", "area_id", "visitors", prev_visitors.alias("prev_visitors"),
                         (F.col("visitors") - prev_visitors).alias("visitor_change"))


def area_distinct_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per area and day (HyperLogLog++)."""
    return sketches.approx_distinct(closed_intervals(spark, data_dir), ["day_id", "area_id"],
                                    "msisdn", "visitors_est")


def area_dwell_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th dwell percentiles of closed visits per area."""
    return sketches.approx_quantiles(closed_intervals(spark, data_dir), ["area_id"], "stay_seconds",
                                     [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def area_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact dwell statistics of closed visits per area."""
    closed = closed_intervals(spark, data_dir)
    basic = closed.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("stay_seconds").cast("bigint").alias("stay_min"),
        F.max("stay_seconds").cast("bigint").alias("stay_max"),
        F.avg("stay_seconds").alias("stay_avg"))
    median = stats.exact_median(closed, ["area_id"], "stay_seconds", "stay_median")
    return basic.join(median, "area_id").select(
        "area_id", "visits", "stay_min", "stay_max", "stay_avg", "stay_median")


def area_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers inside each area during each clock hour.

    A closed visit [enter, leave) is present in every hour it overlaps; it is
    expanded to one row per such hour and counted per (area, hour).
    """
    closed = closed_intervals(spark, data_dir).where(F.col("leave_time") > F.col("enter_time"))
    first = F.floor(F.col("enter_time") / HOUR).cast("bigint")
    last = F.floor((F.col("leave_time") - 1) / HOUR).cast("bigint")
    hours = closed.select("msisdn", "area_id", F.explode(F.sequence(first, last)).alias("_h"))
    return hours.groupBy("area_id", (F.col("_h") * HOUR).alias("hour_start")).agg(
        F.count_distinct("msisdn").alias("visitors"))


def area_top_by_day(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` areas of each day by distinct visitors, then visits, then area id."""
    daily = area_daily_visitors(spark, data_dir)
    order = [F.col("visitors").desc(), F.col("visits").desc(), F.col("area_id").asc()]
    ranked = ranking.top_k_per_group(daily, ["day_id"], order, top, ["area_id"])
    return ranked.select("day_id", "rank", "area_id", "visitors", "visits")


def transitions(closed: DataFrame) -> DataFrame:
    """Moves and movers per day and pair of areas visited one after the other."""
    day = Window.partitionBy("msisdn", "day_id").orderBy("enter_time", "area_id")
    moves = closed.withColumn("from_area", F.lag("area_id").over(day)).where("from_area is not null")
    return moves.groupBy("day_id", "from_area", F.col("area_id").alias("to_area")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("msisdn").alias("movers"))


def area_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one area's closed visit to the next within a subscriber-day."""
    return transitions(closed_intervals(spark, data_dir))


def area_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of areas over the visitor-flow graph (self moves ignored)."""
    # Nodes and edges both come from the moves, which are few once they are counted.
    path = new_work_dir(spark, "moves")
    transitions(closed_intervals(spark, data_dir)).select("from_area", "to_area", "moves").write.parquet(path)
    moves = spark.read.parquet(path)
    edges = moves.where(F.col("from_area") != F.col("to_area")).groupBy(
        F.col("from_area").alias("src"), F.col("to_area").alias("dst")).agg(
        F.sum("moves").cast("double").alias("weight"))
    nodes = moves.select(F.col("from_area").alias("node")).union(moves.select(F.col("to_area").alias("node")))
    ranks = graph.pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("area_id"), "rank")


def area_visit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day distinct visitors per area from the daily visitor history."""
    daily = area_daily_visitors(spark, data_dir).select("day_id", "area_id", "visitors")
    feed_days = tables.read_pings(spark, data_dir).select("day_id").distinct()
    return forecast.next_day_visitors(daily, feed_days)


def area_visitor_origin(spark: SparkSession, data_dir: str,
                        month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """Closed visits and visitors per area and work region."""
    v = visits(spark, data_dir, month_id).where(F.col("trip_flag") == trajectory.CLOSED)
    return v.groupBy("area_id", "work_region_code").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("msisdn").alias("visitors"))


def local_visit_share(spark: SparkSession, data_dir: str,
                      month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """Per area, the share of closed visits by subscribers living or working in the county."""
    v = visits(spark, data_dir, month_id).where(F.col("trip_flag") == trajectory.CLOSED)
    agg = v.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("work_region_code") == F.col("county_code")).alias("local_visits"),
        F.count_if(F.col("work_region_code") == F.lit(residence.UNKNOWN)).alias("unknown"))
    return agg.withColumn("local_share", F.col("local_visits") / F.col("visits"))


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with closed visits to the same area on two or more days."""
    closed = closed_intervals(spark, data_dir)
    agg = closed.groupBy("msisdn", "area_id").agg(
        F.count_distinct("day_id").alias("n_days"), F.count(F.lit(1)).alias("n_visits"),
        F.min("day_id").alias("first_day"), F.max("day_id").alias("last_day"))
    return agg.where(F.col("n_days") >= 2)


def subscriber_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and day: visit counts by flag, areas, dwell, first entry and last exit."""
    from visitflow.plans.common import visit_intervals
    iv = visit_intervals(spark, data_dir)
    closed = F.col("trip_flag") == trajectory.CLOSED
    return iv.groupBy("msisdn", "day_id").agg(
        F.count_if(closed).alias("closed"),
        F.count_if(F.col("trip_flag") == trajectory.INCOMPLETE).alias("incomplete"),
        F.count_distinct(F.when(closed, F.col("area_id"))).alias("areas"),
        F.coalesce(F.sum(F.when(closed, F.col("stay_seconds"))), F.lit(0)).cast("bigint").alias("stay_total"),
        F.min("enter_time").alias("first_enter"),
        F.max("leave_time").alias("last_leave"))


def area_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the clock hour with the most distinct subscribers inside.

    Built on the hourly occupancy; ties go to the earliest hour. One row per
    area with any closed visit.
    """
    occupancy = area_hourly_occupancy(spark, data_dir)
    best = occupancy.groupBy("area_id").agg(
        F.max(F.struct(F.col("visitors"), (-F.col("hour_start")).alias("_neg_hour"))).alias("_b"),
        F.count(F.lit(1)).alias("hours_present"))
    return best.select("area_id", (-F.col("_b._neg_hour")).alias("peak_hour_start"),
                       F.col("_b.visitors").alias("peak_visitors"), "hours_present")


def area_dwell_by_origin(spark: SparkSession, data_dir: str,
                         month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """Dwell of closed visits per area and visitor origin.

    ``origin`` is ``local`` when the work region equals the visited county,
    ``unknown`` when no home/work line was found (work region '0') and
    ``visitor`` otherwise. Repeats from duplicate snapshot lines are counted.
    """
    v = visits(spark, data_dir, month_id).where(F.col("trip_flag") == trajectory.CLOSED)
    origin = (F.when(F.col("work_region_code") == F.col("county_code"), F.lit("local"))
              .when(F.col("work_region_code") == F.lit(residence.UNKNOWN), F.lit("unknown"))
              .otherwise(F.lit("visitor")))
    v = v.withColumn("origin", origin)
    basic = v.groupBy("area_id", "origin").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("msisdn").alias("visitors"),
        F.avg("stay_seconds").alias("stay_avg"))
    median = stats.exact_median(v, ["area_id", "origin"], "stay_seconds", "stay_median")
    return basic.join(median, ["area_id", "origin"]).select(
        "area_id", "origin", "visits", "visitors", "stay_avg", "stay_median")


def area_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of areas that the same people visit, and how much more often than by chance.

    A subscriber counts once for each area they have a closed visit to. Only
    areas are paired, per subscriber; nobody visits more areas than there are.
    """
    closed = closed_intervals(spark, data_dir).select("msisdn", "area_id")
    visited = closed.groupBy("msisdn").agg(F.array_sort(F.collect_set("area_id")).alias("areas"))
    pairs = (visited.select("areas", F.posexplode("areas").alias("at", "area_a"))
             .select("area_a", F.explode(F.slice("areas", F.col("at") + 2, F.size("areas"))).alias("area_b"))
             .groupBy("area_a", "area_b").agg(F.count(F.lit(1)).alias("visitors_both")))
    each = visited.select(F.explode("areas").alias("area")).groupBy("area").agg(F.count(F.lit(1)).alias("visitors"))
    people = visited.agg(F.count(F.lit(1))).scalar()
    return (pairs.join(each.toDF("area_a", "visitors_a"), "area_a").join(each.toDF("area_b", "visitors_b"), "area_b")
            .select("area_a", "area_b", "visitors_both", "visitors_a", "visitors_b",
                    (F.col("visitors_both") * people / (F.col("visitors_a") * F.col("visitors_b"))).alias("lift")))


def overnight_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests of each area over each night, whom daily visits miss because they end with the day.

    A guest's last ping before local midnight and their first one from then on
    both lie in the area, however long they were silent in between.
    """
    seconds = tagged_pings(spark, data_dir).groupBy("msisdn", "enter_time").agg(F.max("area_id").alias("area_id"))
    day = F.floor((F.col("enter_time") + UTC_OFFSET) / DAY)
    # Of each day only the first and the last ping matter to the nights around it.
    days = seconds.groupBy("msisdn", day.alias("day")).agg(
        F.min_by("area_id", "enter_time").alias("first"), F.max_by("area_id", "enter_time").alias("last"))
    own = Window.partitionBy("msisdn").orderBy("day")
    stays = (days.withColumns({"next": F.lead("first").over(own), "next_day": F.lead("day").over(own)})
             .where((F.col("last") == F.col("next")) & (F.col("last") != OUTSIDE))
             .select("msisdn", F.col("last").alias("area_id"), F.explode(F.sequence("day", F.col("next_day") - 1)).alias("night")))
    return stays.groupBy(F.date_format(F.date_from_unix_date(F.col("night").cast("int")), "yyyyMMdd").alias("night"), "area_id").agg(
        F.count_distinct("msisdn").alias("guests"))


def area_peak_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most people inside each area at one moment of each day, and when, to hold against its capacity."""
    return crowds.peak_presence(closed_intervals(spark, data_dir))


def area_stays_smoothed(spark: SparkSession, data_dir: str, switch_cost: int = smoothing.SWITCH_COST) -> DataFrame:
    """Stays with brief handover flips to other cells removed, so that one long stay isn't cut into many."""
    # Tagging leaves pings in their place, so each is moved once, to a task that doesn't grow with the feed.
    dealt = dealt_for_grouping(valid_pings(spark, data_dir), "msisdn", "day_id")
    return smoothing.smoothed_stays(lookup.tag_areas(dealt, area_lookup(spark, data_dir)), switch_cost)
