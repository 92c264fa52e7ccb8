"""Live count of subscribers currently in each scenic area.

Each subscriber's current row is its valid tagged ping with the largest
``enter_time`` (ties: later filed day and hour, then the larger area). That
is a maximum over a struct, which Spark's own streaming aggregate keeps in its
state store and combines before the shuffle; arrival order does not change it.
Every micro-batch counts the current rows per area and writes the counts as a
new version, replacing an earlier attempt of the same batch, which a marker
then commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import lookup, validate
from visitflow.sinks import fs
from visitflow.streaming.runner import run_query
from visitflow.streaming.sources import ping_stream

COUNTS_DDL = "area_id STRING, present LONG"


class PresenceCounter:
    """foreachBatch handler keeping versioned per-area counts."""

    def __init__(self, spark: SparkSession, counts_dir: str):
        self.spark = spark
        self.counts_dir = counts_dir.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in fs.list_dirs(self.spark, f"{self.counts_dir}/_commits")
                      if n.startswith("batch="))

    def version_path(self, batch_id: int) -> str:
        return f"{self.counts_dir}/batch_id={batch_id:012d}"

    def process_batch(self, latest: DataFrame, batch_id: int) -> None:
        counts = latest.groupBy("latest.area_id").agg(F.count(F.lit(1)).alias("present"))
        counts.write.mode("overwrite").parquet(self.version_path(batch_id))
        fs.mkdirs(self.spark, f"{self.counts_dir}/_commits/batch={batch_id}")

    def result(self) -> DataFrame:
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], COUNTS_DDL)
        return self.spark.read.schema(COUNTS_DDL).parquet(self.version_path(done[-1]))


def run_presence_stream(spark: SparkSession, source_dir: str, config_lines: DataFrame, skip: DataFrame,
                        counts_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        max_batches: int | None = None, timeout_seconds: int | None = None) -> DataFrame:
    """Process all pings available now and return the current per-area counts."""
    table = lookup.cell_area_lookup(config_lines)
    valid = validate.validate_pings(ping_stream(spark, source_dir, max_files_per_trigger), skip)
    row = F.struct("enter_time", "day_id", "hour_id", "area_id")
    latest = lookup.tag_areas(valid, table).groupBy("msisdn").agg(F.max(row).alias("latest"))
    counter = PresenceCounter(spark, counts_dir)
    writer = (latest.writeStream.foreachBatch(counter.process_batch)
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("complete"))
    run_query(writer, max_batches, timeout_seconds)
    return counter.result()
