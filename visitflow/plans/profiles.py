"""Plans of the bulk profile insert (unique ``_id``, stored documents never overwritten)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import documents
from visitflow.session import new_work_dir
from visitflow.sources import tables


def copy_store(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Seed a document store folder with the stored profiles."""
    tables.read_profiles(spark, data_dir).write.mode("errorifexists").parquet(f"{store_dir}/base")


def insert_into_store(spark: SparkSession, store_dir: str, batch: DataFrame) -> DataFrame:
    """Insert the batch's new ids into the store; return the inserted documents.

    The inserted rows are written as their own folder and read back from
    there, so the answer does not depend on re-evaluating the anti join
    after the store has changed. Running the same insert again inserts
    nothing.
    """
    stored = read_store(spark, store_dir)
    fresh = documents.new_documents(stored, batch)
    batch_dir = f"{store_dir}/batch-{_next_batch(spark, store_dir):06d}"
    fresh.write.mode("errorifexists").parquet(batch_dir)
    return spark.read.parquet(batch_dir).select(*documents.DOC_COLUMNS, "batch_pos")


def _next_batch(spark: SparkSession, store_dir: str) -> int:
    from visitflow.sinks import fs
    names = [n for n in fs.list_dirs(spark, store_dir) if n.startswith("batch-")]
    return len(names) + 1


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored documents: the base folder plus every inserted batch."""
    from visitflow.sinks import fs
    folders = [f"{store_dir}/{n}" for n in sorted(fs.list_dirs(spark, store_dir))
               if n == "base" or n.startswith("batch-")]
    cols = list(documents.DOC_COLUMNS)
    return spark.read.schema("_id BIGINT, platform STRING, name STRING, introduce STRING") \
        .parquet(*folders).select(*cols)


def profile_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch into a copy of the store; the inserted documents."""
    store = new_work_dir(spark, "profiles")
    copy_store(spark, data_dir, store)
    return insert_into_store(spark, store, tables.read_profile_inserts(spark, data_dir))


def profile_insert_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows refused: ``exists`` (id stored) or ``repeated`` (earlier row of the id inserted)."""
    return documents.refused_documents(tables.read_profiles(spark, data_dir),
                                       tables.read_profile_inserts(spark, data_dir))


def profile_store_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after the insert: stored documents plus the inserted ones."""
    store = new_work_dir(spark, "profiles")
    copy_store(spark, data_dir, store)
    insert_into_store(spark, store, tables.read_profile_inserts(spark, data_dir))
    return read_store(spark, store)


