"""Positions, top-k and extremes without single-partition windows over big data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` with a distributed sort.

    A window with ``orderBy`` and no ``partitionBy`` moves every row into one
    task.  Instead the rows are range-partitioned and sorted by Spark's
    ``orderBy``; each task tags its rows with their local index, a tiny
    per-partition count table (one row per shuffle partition, a size fixed by
    configuration rather than by the data) yields every partition's offset, and
    a broadcast join adds it back.  The tagged rows are stored once under
    ``spark.checkpoint.dir``: a second sort would draw other range limits, and
    its partitions would not match the counts.  ``order`` should end with a
    unique key so that positions are reproducible.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("int"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``row_number`` over a result already bounded in size (e.g. after ``limit``)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` with positions 1..k.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those are merged, so the input is never fully
    sorted or shuffled.
    """
    return rank_small(df.orderBy(*order).limit(k), order, name)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k.

    The ``row_number() <= k`` filter lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows
    per map task instead of all its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def extremes(df: DataFrame, value: str, tie: Sequence[Column], n: int = 5,
             side_col: str = "side", position_col: str = "position") -> DataFrame:
    """The ``n`` smallest and ``n`` largest rows by ``value`` (ties by ``tie``)."""
    smallest = top_k(df, [F.col(value).asc(), *tie], n, position_col).withColumn(side_col, F.lit("smallest"))
    largest = top_k(df, [F.col(value).desc(), *tie], n, position_col).withColumn(side_col, F.lit("largest"))
    return smallest.unionByName(largest)
