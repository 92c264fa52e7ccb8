"""Each operator applied to its whole table: functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import (divergence, fmindex, html, language, minhash, packing, pii, quality,
                           repetition, tokenfile, vectors)
from visitflow.llm.tokens import read_tokenizer
from visitflow.session import new_work_dir
from visitflow.sources.tables import read_table

# Labelled documents that the quality classifier is fitted on.
LABELLED_ROWS = 4000
# Scores from which a document counts as good.
GOOD = 0.3
# Shorter texts are rejected, and so are texts with more than this percentage of words in repeated sequences.
FEWEST_WORDS, REPEATED_WORDS = 50, 50


def _fold(folds: int) -> Column:
    """A stable part of the documents, for holding some out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0)
    model = quality.fit(*quality.labelled_sample(docs, labels, "quality", LABELLED_ROWS))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_main_text(read_table(spark, data_dir, "pages"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.98 or more within a label."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(_fold(4) != 2))
    return language.predict_language(docs, profiles).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by form, a digest of their spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)),
                        F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"), pii.span_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 1024 ids, with a checksum of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return packing.with_checksum(packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json")))


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as bit-packed token ids, then read back from the files."""
    path = new_work_dir(spark, "tokens")
    tokenfile.write_tokens(read_table(spark, data_dir, "documents"), path, read_tokenizer("word_bpe_49k.json"))
    return tokenfile.read_documents(spark, path)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats runs of ten words of the test items."""
    found = fmindex.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are long enough and don't repeat themselves too much."""
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_WORDS * F.col("n_words"))
    return (repetition.measure_repetition(read_table(spark, data_dir, "documents"))
            .withColumns({"base_failed": failed, "kept": ~failed & (F.col("excess") <= 1)}))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of terms, and by which terms."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))
