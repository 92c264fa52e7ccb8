"""Plans over the cell-to-area configuration and ping tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import lookup
from visitflow.plans.common import area_lookup, tagged_pings
from visitflow.sources import tables


def cell_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One area per (province prefix, cell), the last config line winning."""
    return area_lookup(spark, data_dir)


def cell_config_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Config lines the lookup drops, with the reason."""
    return lookup.config_rejects(tables.read_cell_area_lines(spark, data_dir))


def cell_config_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys mapped to two or more areas, with the winning area."""
    return lookup.config_conflicts(tables.read_cell_area_lines(spark, data_dir))


def area_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area of the resolved lookup: keys and province prefixes."""
    return lookup.area_key_counts(area_lookup(spark, data_dir))


def ping_area_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings tagged with the area of their cell, ``'0'`` outside every area."""
    return tagged_pings(spark, data_dir)


def unmapped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose valid pings found no area, with ping and subscriber counts."""
    outside = tagged_pings(spark, data_dir).where(F.col("area_id") == F.lit(lookup.OUTSIDE))
    return outside.groupBy("prov_code", "cell_key").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("msisdn").alias("subscribers"))
