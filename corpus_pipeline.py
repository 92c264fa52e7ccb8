"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import fmindex, language, minhash, packing, pii
from visitflow.llm.tokens import read_tokenizer
from visitflow.operators.sizing import broadcast_if_small
from visitflow.session import new_work_dir
from visitflow.sources.tables import read_table


# Names each row within a stage, as document ids can be null or repeated.
ROW = "stage_row"
# Memory for known words in each Python worker; executors still hold what earlier stages needed.
WORD_BYTES = 50_000_000


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, packed tightly; joins with it then know its size."""
    path = new_work_dir(df.sparkSession, "stage")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that it stays the same."""
    return _stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose row isn't in ``found``, where it is called ``doc_id``."""
    rows = broadcast_if_small(_stored(found.select(F.col("doc_id").alias(ROW))))
    return docs.join(rows, ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without text in any language go."""
    docs = _numbered(docs)
    found = language.predict_language(docs, language.learn_profiles(docs), ROW)
    return _without(docs, found.where(F.col("lang_pred") == language.UNKNOWN))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays; rows without an id come last."""
    docs = _numbered(docs)
    groups = minhash.near_duplicates(docs, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW)
    first = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(place).alias("first"))
    # The few repeats are looked up, as a list of all others would be so long that the texts move to it.
    repeats = docs.select(ROW).join(first.select(f"first.{ROW}"), ROW, "left_anti")
    return _without(docs, repeats.withColumnRenamed(ROW, "doc_id"))


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark go."""
    docs = _numbered(docs)
    found = fmindex.find_contamination(docs, read_table(spark, data_dir, "benchmark"), id_col=ROW)
    return _without(docs, found.where("n_hit > 0"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    rows = _numbered(docs)
    found = _stored(pii.find_personal_data(rows, ROW).where(F.size("spans") > 0).select(F.col("doc_id").alias(ROW), "spans"))
    text = pii.redacted(F.col("text"), F.col("spans"))
    return (rows.join(found, ROW, "left").withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(text))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of 1024."""
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), cache_bytes=WORD_BYTES)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_test_items),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = _stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
