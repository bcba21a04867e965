"""Folders of CSV files as they come: line breaks in quoted text, zones behind times, empty and broken files."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keelson.sources import loading


@pytest.fixture
def small_splits(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def use(size: int) -> None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")

    yield use
    for key, value in before.items():
        spark.conf.set(key, value)


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_good_files_load_before_an_empty_one_and_the_rest_in_the_next_run(spark, tmp_path):
    folder, warehouse = tmp_path / "raw", str(tmp_path / "warehouse")
    folder.mkdir()
    (folder / "a.csv").write_text('id,at,note\n1,2024-01-01T10:00:00Z,"two\nlines"\n2,2024-01-01T11:00:00-03:00,"b"\n')
    (folder / "b.csv").write_text("")
    (folder / "c.csv").write_text("id\n1\n")
    report = loading.load_directory(spark, str(folder), warehouse)
    assert [tuple(r)[:3] for r in report.collect()] == [("a", "loaded", 2), ("b", "failed", None)]
    assert [tuple(r) for r in spark.read.parquet(f"{warehouse}/a").orderBy("id").collect()] == \
        [(1, dt.datetime(2024, 1, 1, 10), "two\nlines"), (2, dt.datetime(2024, 1, 1, 11), "b")]
    assert spark.read.parquet(f"{warehouse}/c").count() == 0
    (folder / "b.csv").write_text("id,x\n1,5\n")
    with (folder / "a.csv").open("a") as more:
        more.write('3,2024-01-02,"c\n"\n')
    report = loading.load_directory(spark, str(folder), warehouse)
    assert [tuple(r) for r in report.collect()] == [("a", "appended", 3, 1, 3), ("b", "loaded", 1, 1, 1), ("c", "loaded", 1, 1, 1)]
    assert {r.status for r in loading.load_directory(spark, str(folder), warehouse).collect()} == {"unchanged"}
