"""Positions over inputs that outgrow Spark's range sample, and the CSV forms found in real files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.operators.joins import CardinalityError
from keelson.operators.ranking import global_positions
from keelson.plans.gold import dim_customer
from keelson.sources.loading import load_directory


@pytest.mark.parametrize("partitions", ["16", "200"])
def test_positions_are_complete_on_large_inputs(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(400_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
        numbered = global_positions(rows, [F.col("text"), F.col("id")])
        found = numbered.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(found) == (400_000, 400_000, 1, 400_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_bad_value_is_reported_and_stops_the_load(spark, tmp_path):
    # Made up for the test: the second file's last value does not fit the saved type.
    folder, warehouse = tmp_path / "raw", str(tmp_path / "warehouse")
    folder.mkdir()
    (folder / "a.csv").write_text("id,n\n1,1\n")
    (folder / "b.csv").write_text("id,n\n1,1\n")
    (folder / "c.csv").write_text("id,n\n1,1\n")
    assert [r.status for r in load_directory(spark, str(folder), warehouse).collect()] == ["loaded"] * 3
    (folder / "b.csv").write_text("id,n\n1,1\n2,x\n")
    (folder / "c.csv").write_text("id,n\n1,1\n2,2\n")
    report = {r.table_name: r.status for r in load_directory(spark, str(folder), warehouse).collect()}
    assert report == {"a": "unchanged", "b": "failed"}


def test_customer_dimension_rejects_missing_and_repeated_ids(spark):
    schema = "id long, legal_name string, created_at timestamp_ntz, updated_at timestamp_ntz"
    for ids in ([1, None], [1, 1]):
        with pytest.raises(CardinalityError):
            dim_customer(spark.createDataFrame([(i, "x", None, None) for i in ids], schema))
