"""The cell-to-area lookup and ping tagging.

Config lines have the layout ``area_id,area_name,region_code,cell_key``. The
lookup key is (first two characters of the region code, cell key): a cell key
is unique only within a province. Among lines with the same key the one read
last (largest ``seq``) wins. Pings whose key is in no area are tagged with
the outside area ``'0'`` and kept, because they close the visit before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.text import field, split_fields, strip_outer
from visitflow.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small

# Area tag for pings outside every scenic area.
OUTSIDE = "0"
# An area id spelled like this in the config means "no area".
NO_AREA_TEXT = "None"
MIN_CONFIG_FIELDS = 4
LOOKUP_COLUMNS = ("prov_prefix", "cell_key", "area_id", "seq")


def parse_config_lines(lines: DataFrame) -> DataFrame:
    """Config lines with their stripped text and fields (``seq, line, text, fields``)."""
    text = strip_outer(F.col("line"))
    return lines.select("seq", "line", text.alias("text")).withColumn("fields", split_fields(F.col("text")))


def config_entries(lines: DataFrame) -> DataFrame:
    """Usable config lines as lookup entries (``prov_prefix, cell_key, area_id, seq``).

    A usable line has at least four fields; fields after the fourth are
    ignored and single fields are not trimmed.
    """
    parsed = parse_config_lines(lines).where(F.size("fields") >= MIN_CONFIG_FIELDS)
    return parsed.select(
        F.substring(field(F.col("fields"), 2), 1, 2).alias("prov_prefix"),
        field(F.col("fields"), 3).alias("cell_key"),
        field(F.col("fields"), 0).alias("area_id"),
        "seq",
    )


def resolve_entries(entries: DataFrame) -> DataFrame:
    """One row per (prov_prefix, cell_key): the entry with the largest ``seq``.

    ``max(struct(seq, area_id))`` is a plain aggregate, so it combines
    map-side before the shuffle.
    """
    latest = entries.groupBy("prov_prefix", "cell_key").agg(
        F.max(F.struct("seq", "area_id")).alias("_latest"))
    return latest.select("prov_prefix", "cell_key",
                         F.col("_latest.area_id").alias("area_id"),
                         F.col("_latest.seq").alias("seq"))


def cell_area_lookup(lines: DataFrame) -> DataFrame:
    """The resolved lookup built from raw config lines."""
    return resolve_entries(config_entries(lines))


def positional_entries(table: DataFrame, area_pos: int = 5, region_pos: int = 7,
                       cell_pos: int = 8) -> DataFrame:
    """Lookup entries from a config table whose columns are read by position.

    Positions are 0-based over ``table.columns``; ``seq`` gives the reading
    order.
    """
    cols = table.columns
    return table.select(
        F.substring(F.col(cols[region_pos]).cast("string"), 1, 2).alias("prov_prefix"),
        F.col(cols[cell_pos]).cast("string").alias("cell_key"),
        F.col(cols[area_pos]).cast("string").alias("area_id"),
        F.col("seq"),
    )


def lookup_from_positional_table(table: DataFrame, area_pos: int = 5, region_pos: int = 7,
                                 cell_pos: int = 8) -> DataFrame:
    """The resolved lookup built from a positional config table."""
    return resolve_entries(positional_entries(table, area_pos, region_pos, cell_pos))


def config_rejects(lines: DataFrame) -> DataFrame:
    """Config lines the lookup cannot use: ``short`` (under four characters
    after stripping) or ``fields`` (under four fields)."""
    parsed = parse_config_lines(lines).where(F.size("fields") < MIN_CONFIG_FIELDS)
    reason = F.when(F.length("text") < 4, F.lit("short")).otherwise(F.lit("fields"))
    return parsed.select("seq", "line", reason.alias("reason"))


def config_conflicts(lines: DataFrame) -> DataFrame:
    """Lookup keys whose usable lines name two or more distinct areas."""
    entries = config_entries(lines)
    grouped = entries.groupBy("prov_prefix", "cell_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("area_id").alias("n_areas"),
        F.max(F.struct("seq", "area_id")).alias("_latest"),
    )
    return grouped.where(F.col("n_areas") >= 2).select(
        "prov_prefix", "cell_key", "n_lines", "n_areas", F.col("_latest.area_id").alias("area_id"))


def area_key_counts(lookup: DataFrame) -> DataFrame:
    """Per area id of the resolved lookup: keys and distinct province prefixes."""
    return lookup.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("prov_prefix").alias("prefixes"))


def tag_areas(valid: DataFrame, lookup: DataFrame,
              max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Tag valid pings with the area of their (province prefix, cell).

    Unmatched pings, and pings whose area is the text ``None``, get ``'0'``.
    A null province never matches. The lookup is broadcast after a size
    check, so the pings are not shuffled for the lookup.
    """
    dim = lookup.select(
        F.col("prov_prefix").alias("_prefix"),
        F.col("cell_key").alias("_cell"),
        F.col("area_id").alias("_area"),
    )
    dim = broadcast_if_small(dim, max_broadcast_bytes)
    joined = valid.join(
        dim,
        (F.substring(F.col("prov_code"), 1, 2) == F.col("_prefix")) & (F.col("cell_key") == F.col("_cell")),
        "left",
    )
    area = F.when(F.col("_area").isNull() | (F.col("_area") == F.lit(NO_AREA_TEXT)), F.lit(OUTSIDE)) \
        .otherwise(F.col("_area"))
    return joined.select("msisdn", "enter_time", "county_code", "cell_key", "prov_code",
                         area.alias("area_id"), "day_id", "hour_id")
