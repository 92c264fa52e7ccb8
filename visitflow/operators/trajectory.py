"""Hourly change points and daily visits.

Hourly pass: within each subscriber's filed hour, in order of (time, county,
area, province), keep the first ping and every ping whose time and area both
differ from the previous ping's. Because the comparison is with the previous
input row, ``100A 100B 200B`` keeps only ``100A``.

Daily pass: the same rule over all change points of a subscriber's day in
order of (time, hour, county, area, province); then runs of equal areas are
turned into visits. Only rows inside an area emit:

* the last row of a run followed by another row: a closed visit (flag 1),
  entered at the run's start and left at the next row's time;
* the last row of a run of two or more that ends the day: an incomplete
  visit (flag 2) entered and left at the run's start;
* an interior row of a run of three or more: a residue row (flag 2, area
  ``'0'``), entered and left at the run's start.

A day with one row emits nothing, and a final stay without a later change is
dropped. The two passes cannot be fused: each hour keeps its own first row.

The hourly pass moves each ping once, to its subscriber's filed hour, and sorts
it there once. A machine number that pings many times a second is spread over
its hours. The daily pass moves change points only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.lookup import OUTSIDE

AREA_TYPE = "area"
DAILY_GROUP = ("msisdn", "day_id")
HOURLY_GROUP = (*DAILY_GROUP, "hour_id")
HOURLY_ORDER = ("enter_time", "county_code", "area_id", "prov_code")
DAILY_ORDER = ("enter_time", "hour_id", "county_code", "area_id", "prov_code")
CHANGE_COLUMNS = ("msisdn", "enter_time", "area_id", "county_code", "prov_code",
                  "day_id", "area_type", "hour_id")
INTERVAL_COLUMNS = ("msisdn", "day_id", "enter_time", "leave_time", "stay_seconds",
                    "county_code", "area_id", "trip_flag", "prov_code")

CLOSED = 1
INCOMPLETE = 2


def sorting_number(*keys: str) -> Column:
    """A number from 0 to 65535 made of a group's keys, to sort groups by before the keys themselves.

    Subscriber numbers begin alike, so as text they are slow to compare. It is
    small because it may be shuffled with every row.
    """
    return F.shiftrightunsigned(F.xxhash64(*keys), 48)


def ping_seconds(tagged: DataFrame, *counts: Column) -> DataFrame:
    """The first and last ping of each subscriber's second in a filed hour, marked if a change point.

    ``tagged`` has ``msisdn, enter_time, county_code, area_id, prov_code,
    day_id, hour_id``. A ping counts in the hour it was filed under. ``counts``
    are further aggregates over the pings of a second.
    """
    ping = F.struct("county_code", "area_id", "prov_code")
    seconds = (tagged.dropna(subset=[*HOURLY_GROUP, "enter_time"])
               .groupBy(*HOURLY_GROUP, "enter_time").agg(F.min(ping).alias("first"), F.max(ping).alias("last"), *counts)
               .repartition(*DAILY_GROUP))
    before = F.lag("last.area_id").over(Window.partitionBy(*HOURLY_GROUP).orderBy("enter_time"))
    return seconds.withColumn("changes", F.coalesce(before != F.col("first.area_id"), F.lit(True)))


def hourly_change_points(tagged: DataFrame) -> DataFrame:
    """Area change points per subscriber and filed hour."""
    hour = Window.partitionBy("group", *HOURLY_GROUP).orderBy(*HOURLY_ORDER)
    before = F.lag(F.struct("enter_time", "area_id")).over(hour)
    moved = (F.col("before.enter_time") != F.col("enter_time")) & (F.col("before.area_id") != F.col("area_id"))
    return (tagged.dropna(subset=[*HOURLY_GROUP, "enter_time"]).select(*HOURLY_GROUP, *HOURLY_ORDER)
            .withColumn("group", sorting_number(*HOURLY_GROUP)).withColumn("before", before).where(F.coalesce(moved, F.lit(True)))
            .select("msisdn", "enter_time", "area_id", "county_code", "prov_code", "day_id",
                    F.lit(AREA_TYPE).alias("area_type"), "hour_id"))


def daily_visit_intervals(changes: DataFrame) -> DataFrame:
    """Visits of each subscriber-day built from its hourly change points."""
    day = Window.partitionBy("group", *DAILY_GROUP).orderBy(*DAILY_ORDER)
    before = F.lag(F.struct("enter_time", "area_id")).over(day)
    kept = (changes.dropna(subset=[*DAILY_GROUP, "enter_time"])
            .withColumn("group", sorting_number(*DAILY_GROUP)).withColumn("before", before)
            .where((F.col("before.enter_time") != F.col("enter_time")) & (F.col("before.area_id") != F.col("area_id"))
                   | F.col("before").isNull()))

    area = F.col("area_id")
    kept = kept.withColumns({"prev_area": F.lag("area_id").over(day), "next_area": F.lead("area_id").over(day),
                             "next_time": F.lead("enter_time").over(day)})
    continues = F.coalesce(F.col("prev_area") == area, F.lit(False))
    closes = F.coalesce(F.col("next_area") != area, F.lit(False))
    interior = continues & F.coalesce(F.col("next_area") == area, F.lit(False))
    kept = kept.withColumn("run_start", F.max(F.when(~continues, F.col("enter_time"))).over(day))

    return (kept.where((area != OUTSIDE) & (closes | continues))
            .select("msisdn", "day_id", F.col("run_start").alias("enter_time"),
                    F.when(closes, F.col("next_time")).otherwise(F.col("run_start")).alias("leave_time"), "county_code",
                    F.when(interior, F.lit(OUTSIDE)).otherwise(area).alias("area_id"),
                    F.when(closes, F.lit(CLOSED)).otherwise(F.lit(INCOMPLETE)).cast("int").alias("trip_flag"), "prov_code")
            .withColumn("stay_seconds", F.col("leave_time") - F.col("enter_time"))
            .select(*INTERVAL_COLUMNS))


def day_trajectories(changes: DataFrame) -> DataFrame:
    """Each subscriber-day's change points gathered into one ordered array.

    The array is built by sorting (time, hour, county, area, province)
    structs, so equal points filed under different hours both appear.
    """
    point = F.struct(
        F.col("enter_time"), F.col("hour_id"), F.col("county_code"), F.col("area_id"),
        F.col("prov_code"))
    grouped = changes.groupBy("msisdn", "day_id").agg(F.array_sort(F.collect_list(point)).alias("_pts"))
    points = F.transform(
        F.col("_pts"),
        lambda p: F.struct(
            p["enter_time"].alias("enter_time"), p["area_id"].alias("area_id"),
            p["county_code"].alias("county_code"), p["hour_id"].alias("hour_id")))
    return grouped.select("msisdn", "day_id", points.alias("points"),
                          F.size("_pts").cast("int").alias("n_points"))


def flatten_trajectories(trajectories: DataFrame) -> DataFrame:
    """One row per point of gathered trajectories, with its ``position`` from 1 on."""
    return (trajectories.select("msisdn", "day_id", F.posexplode("points").alias("at", "point"))
            .select("msisdn", "day_id", (F.col("at") + 1).alias("position"), "point.*"))
