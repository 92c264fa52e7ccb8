"""The filtering stages of the corpus pipeline over rows with null and repeated ids."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_decide_by_row(spark, scratch):
    passage = "one two three four five six seven eight nine ten"
    story = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def left(stage, rows):
        docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)

    assert left(pipeline.known_language, [(None, "12"), (None, "the house"), (2, "34"), (2, "the tree")]) == [(2, "the tree"), (None, "the house")]
    assert left(pipeline.one_of_each, [(None, story), (7, story), (7, story), (5, story + " end"), (None, passage), (None, passage), (9, "alone")]) == [
        (5, story + " end"), (9, "alone"), (None, passage)]
    assert left(pipeline.without_test_items, [(None, passage), (None, "clean"), (3, passage), (3, "clean")]) == [(3, "clean"), (None, "clean")]
    # Addresses made up for the test.
    mail = "write to a.b@example.org now"
    assert left(pipeline.without_personal_data, [(None, mail), (4, mail), (4, mail), (4, "clean")]) == [
        (4, "clean"), *[(4, "write to [EMAIL] now")] * 2, (None, "write to [EMAIL] now")]


def test_short_lists_of_rows_are_looked_up_without_moving_the_texts(spark):
    docs = spark.range(10).select(F.col("id").alias(pipeline.ROW), F.lit("text").alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = pipeline._without(docs, spark.range(3).withColumnRenamed("id", "doc_id"))
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString() and left.count() == 7
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
