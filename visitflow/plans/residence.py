"""Plans over the monthly home/work snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.text import join_fields
from visitflow.operators import residence
from visitflow.plans.common import parsed_residence, valid_pings, visit_intervals
from visitflow.session import new_work_dir
from visitflow.sources import tables
from visitflow.sources.text import read_residence_text


def residence_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot lines parsed into subscriber, residence and workplace."""
    return parsed_residence(spark, data_dir)


def residence_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with two or more lines in one month."""
    return residence.residence_duplicates(parsed_residence(spark, data_dir))


def residence_month_policy(spark: SparkSession, data_dir: str,
                           month_id: str = residence.DEFAULT_RES_MONTH) -> DataFrame:
    """Per feed day and policy: the snapshot month chosen and whether it exists."""
    days = tables.read_pings(spark, data_dir).select("day_id").distinct()
    return residence.residence_month_policy(days, tables.read_residence_lines(spark, data_dir), month_id)


def residence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit day and snapshot month: visiting subscribers and how many have a line.

    Each day is expanded over the list of snapshot months, which is a
    subquery of the plan. A visitor counts once for the day and once for each
    month with a line, so the visits are computed only once.
    """
    parsed = parsed_residence(spark, data_dir)
    months = parsed.select(F.collect_set("month_id")).scalar()
    visitors = visit_intervals(spark, data_dir).select("day_id", "msisdn").distinct()
    lines = parsed.dropna(subset=["month_id", "msisdn"]).groupBy("msisdn").agg(F.collect_set("month_id").alias("own"))
    # The null month stands for the day as a whole.
    counted = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("own", F.array().cast("array<string>"))))
    counts = (visitors.join(lines, "msisdn", "left").select("day_id", counted.alias("month_id"))
              .groupBy("day_id", "month_id").agg(F.count(F.lit(1)).alias("n")))
    of_month = F.when(F.col("month_id").isNotNull(), F.struct("month_id", "n"))
    days = counts.groupBy("day_id").agg(F.max(F.when(F.col("month_id").isNull(), F.col("n"))).alias("subscribers"),
                                        F.map_from_entries(F.collect_list(of_month)).alias("with_line"))
    out = days.select("day_id", "subscribers", "with_line", F.explode(months).alias("month_id"))
    with_line = F.coalesce(F.try_element_at("with_line", F.col("month_id")), F.lit(0)).cast("bigint")
    return out.select("day_id", "month_id", "subscribers", with_line.alias("with_line"),
                      (with_line / F.col("subscribers")).alias("share"))


def home_work_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and work counties derived from the pings, stored as snapshot lines and read back."""
    path = new_work_dir(spark, "residence")
    snapshot = residence.snapshot_from_pings(valid_pings(spark, data_dir))
    (snapshot.select(join_fields(F.col("msisdn"), F.col("residence"), F.col("workplace")).alias("line"), "month_id")
     .write.partitionBy("month_id").text(path))
    return residence.parse_residence(read_residence_text(spark, path))
