"""Ping validation: the checks the hourly job applies before tagging.

A ping is kept when its time starts with ten digits, its county is six
digits, its cell key has five or more characters, and its subscriber is
present and not on the skew denylist. Kept pings carry ``enter_time``, the
first ten characters of the time as epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions import checks
from visitflow.operators.sizing import broadcast_if_small

VALID_COLUMNS = ("msisdn", "county_code", "enter_time", "cell_key", "prov_code", "day_id", "hour_id")

# The denylist is a short, hand-kept list; anything larger is joined by shuffle.
DENYLIST_BROADCAST_BYTES = 16 * 1024 * 1024


def denylist_ids(skip: DataFrame) -> DataFrame:
    """Distinct denylisted subscriber numbers, sized for a broadcast join."""
    ids = skip.select("msisdn").where(F.col("msisdn").isNotNull()).distinct()
    return broadcast_if_small(ids, DENYLIST_BROADCAST_BYTES)


def _row_checks_pass(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("msisdn").isNotNull()
        & checks.time_ok(F.col("occur_time"))
        & checks.county_ok(F.col("county_code"))
        & checks.cell_ok(F.col("cell_key"))
    )


def validate_pings(pings: DataFrame, skip: DataFrame) -> DataFrame:
    """Valid pings with ``occur_time`` cut to ``enter_time`` seconds.

    Row checks run first (they are pushed next to the scan); the denylist is
    a broadcast anti join, so no ping is shuffled.
    """
    passed = _row_checks_pass(pings)
    kept = passed.join(denylist_ids(skip), "msisdn", "left_anti")
    return kept.select(
        "msisdn", "county_code",
        checks.epoch_seconds(F.col("occur_time")).alias("enter_time"),
        "cell_key", "prov_code", "day_id", "hour_id",
    )


def with_reject_reason(pings: DataFrame, skip: DataFrame) -> DataFrame:
    """All pings plus ``reason``: the first failing check, null when valid."""
    ids = denylist_ids(skip).withColumn("_denied", F.lit(True))
    flagged = pings.join(ids, "msisdn", "left")
    reason = checks.first_failure(
        F.col("occur_time"), F.col("county_code"), F.col("cell_key"),
        F.coalesce(F.col("_denied"), F.lit(False)), F.col("msisdn"))
    return flagged.withColumn("reason", reason).drop("_denied")


def quarantine_pings(pings: DataFrame, skip: DataFrame) -> DataFrame:
    """Pings that fail validation, with the first rule each one breaks."""
    cols = list(pings.columns)
    return with_reject_reason(pings, skip).where(F.col("reason").isNotNull()).select(*cols, "reason")


def validation_summary(pings: DataFrame, skip: DataFrame) -> DataFrame:
    """Per filed hour: rows read, rows kept and rows rejected by each rule."""
    tagged = with_reject_reason(pings.select("msisdn", "county_code", "occur_time", "cell_key",
                                             "day_id", "hour_id"), skip)
    counts = [F.count(F.lit(1)).alias("total"),
              F.count_if(F.col("reason").isNull()).alias("valid")]
    counts += [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in checks.REJECT_REASONS]
    return tagged.groupBy("day_id", "hour_id").agg(*counts)


def handset_pings(valid: DataFrame) -> DataFrame:
    """Valid pings of handset numbers only (optional stricter check)."""
    return valid.where(checks.handset_number(F.col("msisdn")))


QUARANTINE_DDL = ("msisdn STRING, county_code STRING, occur_time STRING, cell_key STRING, prov_code STRING, "
                  "reason STRING, run_id STRING, day_id STRING, hour_id STRING")


def write_quarantine(spark, rejected: DataFrame, root: str) -> DataFrame:
    """Append rejected pings to the quarantine table under ``root`` and read this run back.

    The table is Parquet partitioned by day_id and hour_id; each row carries
    the ``run_id`` of the write, so one run's rows can be told apart.
    """
    import uuid
    run_id = uuid.uuid4().hex
    rejected.withColumn("run_id", F.lit(run_id)) \
        .select("msisdn", "county_code", "occur_time", "cell_key", "prov_code", "reason", "run_id",
                "day_id", "hour_id") \
        .write.mode("append").partitionBy("day_id", "hour_id").parquet(root)
    table = spark.read.schema(QUARANTINE_DDL).option("basePath", root).parquet(root)
    return table.where(F.col("run_id") == F.lit(run_id)).select(
        "msisdn", "county_code", "occur_time", "cell_key", "prov_code", "day_id", "hour_id", "reason")
