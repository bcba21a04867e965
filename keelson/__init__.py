"""Retail analytics on Spark: ingest, profile, model and analyse a shop's sales data.

The package is a set of functions from DataFrames to DataFrames.  Everything is
declared with the DataFrame API so that Catalyst prunes columns, pushes filters
into the Parquet scans and lets adaptive execution pick join strategies at run
time.

Sub-packages:

* ``sources``   -- table readers, CSV scanning, schema inference, loading, export.
* ``functions`` -- column expressions: calendar parts, money rounding, quantiles.
* ``operators`` -- reusable relational building blocks (latest versions, ranking,
                   validated joins, multiset comparison).
* ``plans``     -- the analytics jobs: customers, sales, forecast, recommendations,
                   profiling and the Gold star schema.
* ``streaming`` -- Structured Streaming jobs that keep current orders and daily
                   sales up to date.
"""

__all__ = ["session"]
