"""Document lengths in flat files of token ids that have no index.

A file is nothing but ids of a fixed width, with an end-of-document id after
each document. Files are cut into blocks of equal size that tasks search on
their own with one array comparison each. A document that crosses blocks is
stitched by a prefix scan over short block summaries: how many documents ended
before a block, and where the last of them did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.session import new_work_dir

BLOCK_BYTES = 8 << 20


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it; a path without a scheme is local."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2) -> DataFrame:
    """The documents in the flat token files of folder ``path``.

    One row per document: ``file``, ``doc_no`` (from 0 in each file),
    ``start`` (its first id within the file) and ``n_tokens`` (its ids without
    the end id). Ids are little-endian and take ``width`` bytes.

    An end id right after another closes an empty document. Ids after the last
    end id are a document as well. Empty files have no documents, and a file
    whose size is no multiple of ``width`` is an error.
    """
    per_block = BLOCK_BYTES // width * width
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    blocks = (files.where("length > 0")
              .select("file", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / per_block))).alias("block"))
              .repartition("file", "block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']} doesn't hold whole ids")
                system, name = open_path(row["file"])
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(per_block, row["block"] * per_block), f"<u{width}")
                first = row["block"] * per_block // width
                ends = np.flatnonzero(ids == end_id) + first
                if first + len(ids) == row["length"] // width and ids[-1] != end_id:
                    ends = np.append(ends, first + len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["block"]], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "ends"])

    stored = new_work_dir(spark, "ends")
    blocks.mapInArrow(search, "file string, block long, ends array<long>").write.parquet(stored)
    found = spark.read.parquet(stored).where(F.size("ends") > 0)

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summaries = (found.select("file", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last"))
                 .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last")))
    starts = F.transform(F.concat(F.array("last"), F.slice("ends", F.lit(1), F.size("ends") - 1)), lambda end: end + 1)
    return (found.join(summaries, ["file", "block"])
            .select("file", "before", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("at", "span"))
            .select("file", (F.col("before") + F.col("at")).alias("doc_no"), "span.start",
                    (F.col("span.end") - F.col("span.start")).alias("n_tokens")))
