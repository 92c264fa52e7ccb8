"""File-system metadata calls through Spark's Hadoop configuration.

Only listing, existence checks and the creation of folders and empty files
are offered; data is always written by Spark's writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> set[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    return {s.getPath().getName() for s in fs.listStatus(p) if s.isFile()} if fs.exists(p) else set()


def fill_up_files(spark: SparkSession, folder: str, ending: str, count: int) -> None:
    """Create ``folder`` if missing, and empty files in it until it has ``count`` that end in ``ending``."""
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)
    there = sum(s.isFile() and s.getPath().getName().endswith(ending) for s in fs.listStatus(p))
    for i in range(there, count):
        fs.create(_fs(spark, f"{folder}/part-empty-{i:05}{ending}")[1], True).close()
