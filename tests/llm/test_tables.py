"""Rows kept by their numbers."""

from pyspark.sql import functions as F

from keelson.llm.tables import numbered_rows, only_rows


def test_kept_rows_are_found_without_shuffling_the_texts(spark):
    docs = spark.range(0, 100_000, 1, 3).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    numbered, row = numbered_rows(docs)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        kept = only_rows(numbered, row, numbered.where("doc_id % 7 = 3 OR doc_id = 0").select(row)).drop(row)
        assert {r["doc_id"] for r in kept.collect()} == {0, *range(3, 100_000, 7)}
        assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
