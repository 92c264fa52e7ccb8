"""Plans over the raw ping feed: validation, quarantine and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.dates import hour_start_epoch
from visitflow.operators import ranking, sketches, validate
from visitflow.operators.sizing import dealt_for_grouping
from visitflow.plans.common import valid_pings
from visitflow.session import new_work_dir
from visitflow.sources import tables


def ping_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings passing the time, county, cell and subscriber checks, time cut to seconds."""
    return valid_pings(spark, data_dir)


def ping_quarantine(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Pings failing validation, each with the first rule it breaks.

    The rejected rows are written to a quarantine table partitioned by
    day_id and hour_id (appended, so several runs can be inspected together)
    and the rows of this run are returned from it.
    """
    rejected = validate.quarantine_pings(tables.read_pings(spark, data_dir),
                                         tables.read_skip_subscribers(spark, data_dir))
    root = quarantine_root or new_work_dir(spark, "quarantine")
    return validate.write_quarantine(spark, rejected, root)


def ping_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filed hour: pings read, kept, and rejected by each rule."""
    return validate.validation_summary(tables.read_pings(spark, data_dir),
                                       tables.read_skip_subscribers(spark, data_dir))


def handset_number_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings of eleven-character handset numbers, machine prefixes excluded."""
    return validate.handset_pings(valid_pings(spark, data_dir))


def ping_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw volume per filed hour and province with distinct subscribers."""
    pings = tables.read_pings(spark, data_dir).select("msisdn", "prov_code", "day_id", "hour_id")
    return pings.groupBy("day_id", "hour_id", "prov_code").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("msisdn").alias("subscribers"))


def late_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours after a valid ping's own hour it was filed."""
    valid = valid_pings(spark, data_dir)
    own_hour = F.col("enter_time") - F.pmod(F.col("enter_time"), F.lit(3600))
    lag = F.floor((hour_start_epoch(F.col("day_id"), F.col("hour_id")) - own_hour) / 3600).cast("bigint")
    return valid.select("day_id", "hour_id", lag.alias("lag_hours")) \
        .groupBy("day_id", "hour_id", "lag_hours").agg(F.count(F.lit(1)).alias("pings"))


def duplicate_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of exactly repeated ping rows per filed hour."""
    pings = tables.read_pings(spark, data_dir)
    groups = dealt_for_grouping(pings, *pings.columns).groupBy(*pings.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return groups.groupBy("day_id", "hour_id").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.col("_n") - 1).cast("bigint").alias("extra_rows"))


def cross_hour_same_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber seconds filed under two or more hour partitions."""
    seconds = valid_pings(spark, data_dir).select("msisdn", "enter_time", "day_id", "hour_id")
    grouped = dealt_for_grouping(seconds, "msisdn", "enter_time").groupBy("msisdn", "enter_time").agg(
        F.count_distinct("day_id", "hour_id").alias("n_partitions"),
        F.count(F.lit(1)).alias("n_rows"))
    return grouped.where(F.col("n_partitions") >= 2)


def heavy_subscribers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Per day, the ``top`` subscribers by ping count, flagged if denylisted."""
    pings = tables.read_pings(spark, data_dir).select("msisdn", "day_id").where(F.col("msisdn").isNotNull())
    counts = pings.groupBy("day_id", "msisdn").agg(F.count(F.lit(1)).alias("pings"))
    top_rows = ranking.top_k_per_group(counts, ["day_id"], [F.col("pings").desc(), F.col("msisdn").asc()],
                                       top, ["msisdn"])
    # The day total is a separate aggregate joined to the few top rows.
    totals = counts.groupBy("day_id").agg(F.sum("pings").alias("_day_total"))
    ids = validate.denylist_ids(tables.read_skip_subscribers(spark, data_dir)).withColumn("_denied", F.lit(True))
    return (top_rows.join(totals, "day_id").join(ids, "msisdn", "left")
            .select("day_id", F.col("rank").cast("int").alias("rank"), "msisdn", "pings",
                    (F.col("pings") / F.col("_day_total")).alias("share"),
                    F.coalesce(F.col("_denied"), F.lit(False)).alias("denylisted")))


def heavy_subscribers_by_hour(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Per filed hour, the ``top`` subscribers by ping count, with their count of the whole day.

    A short burst shows as an hour that holds nearly all pings of the day.
    """
    pings = tables.read_pings(spark, data_dir).select("msisdn", "day_id", "hour_id").dropna(subset=["msisdn"])
    counts = pings.groupBy("day_id", "hour_id", "msisdn").agg(F.count(F.lit(1)).alias("pings"))
    best = ranking.top_k_per_group(counts, ["day_id", "hour_id"], [F.desc("pings"), F.asc("msisdn")], top, ["msisdn"])
    hours = counts.groupBy("day_id", "hour_id").agg(F.sum("pings").alias("hour_pings"))
    days = counts.groupBy("day_id", "msisdn").agg(F.sum("pings").alias("day_pings"))
    ids = validate.denylist_ids(tables.read_skip_subscribers(spark, data_dir)).withColumn("denied", F.lit(True))
    return (best.join(hours, ["day_id", "hour_id"]).join(days, ["day_id", "msisdn"]).join(ids, "msisdn", "left")
            .select("day_id", "hour_id", "rank", "msisdn", "pings", (F.col("pings") / F.col("hour_pings")).alias("share"),
                    "day_pings", F.coalesce("denied", F.lit(False)).alias("denylisted")))


def heavy_subscribers_approx(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Subscribers holding at least ``threshold`` of all pings, in one bounded-memory pass."""
    pings = tables.read_pings(spark, data_dir).select("msisdn")
    return sketches.frequent_items(pings, "msisdn", threshold)


def denylist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings the denylist removes, per denylisted number, with their share of all pings.

    Pings of listed numbers are counted after a semi join with the (checked,
    broadcast) list; the grand total is a scalar subquery.
    """
    skip = tables.read_skip_subscribers(spark, data_dir).select("msisdn", "added_on")
    ids = validate.denylist_ids(tables.read_skip_subscribers(spark, data_dir))
    pings = tables.read_pings(spark, data_dir).select("msisdn")
    hits = pings.join(ids, "msisdn", "left_semi").groupBy("msisdn").agg(F.count(F.lit(1)).alias("_n"))
    total = pings.agg(F.count(F.lit(1))).scalar()
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return skip.join(hits, "msisdn", "left").select(
        "msisdn", "added_on", n.alias("pings"), (n / total).alias("share"))
