"""The stored reporting calendar: created once, extended without touching existing days."""

from __future__ import annotations

from pyspark.sql import SparkSession

from keelson.functions.calendar import calendar_dimension
from keelson.sources import files
from keelson.sources.loading import insert_if_absent


def store_reporting_calendar(spark: SparkSession, path: str, start: str = "2019-01-01",
                             end: str = "2027-12-31") -> int:
    """Add the days of ``start..end`` that the stored calendar at ``path`` lacks.

    Existing ``date_key`` rows win (insert-if-absent), so running it again adds
    nothing and widening the range adds only the new days.  Returns the number
    of rows added.
    """
    days = calendar_dimension(spark, start, end)
    if not files.exists(spark, path):
        days.write.parquet(path)
        return spark.read.parquet(path).count()
    fresh = insert_if_absent(days, spark.read.parquet(path), "date_key")
    added = fresh.count()
    if added:
        fresh.write.mode("append").parquet(path)
    return added
