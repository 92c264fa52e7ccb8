"""Readers for raw text inputs kept as folders of files.

The cell-to-area config and the home/work snapshots arrive as plain text
lines. Reading order matters for the config (a later line overrides an
earlier one), so each line gets a ``seq`` ordered by file path, then by
position in the file, taken before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_config_lines(spark: SparkSession, path: str) -> DataFrame:
    """``seq, line`` for every line under ``path`` (a folder or a glob).

    ``seq`` is a struct (file path, byte offset of the split, position within
    the split) taken before any shuffle: comparing it follows reading order
    across files and splits, which is all the lookup needs to let later
    lines win. No global numbering pass is made.
    """
    raw = spark.read.text(path)
    seq = F.struct(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("offset"),
                   F.monotonically_increasing_id().alias("pos"))
    return raw.select(seq.alias("seq"), F.col("value").alias("line"))


def read_residence_text(spark: SparkSession, root: str) -> DataFrame:
    """``month_id, line`` from a folder of ``month_id=yyyyMM`` sub-folders of text files."""
    return spark.read.schema("value string, month_id string").option("basePath", root).text(root) \
        .select("month_id", F.col("value").alias("line"))
