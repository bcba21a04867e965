"""Joins with declared cardinality, match indicators and multiset comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CardinalityError(ValueError):
    """A join key expected to be unique repeats."""


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many rows repeat a non-null key (occurrences after the first)."""
    return (df.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates")))


def assert_unique(df: DataFrame, keys: Sequence[str], label: str) -> None:
    """Raise ``CardinalityError`` when ``keys`` repeat in ``df`` (one aggregate job)."""
    dup = duplicate_key_count(df, keys).first()["duplicates"]
    if dup:
        raise CardinalityError(f"{label}: {dup} repeated values of {list(keys)}")


def validated_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left",
                   cardinality: str = "many_to_one", label: str = "join") -> DataFrame:
    """Join after checking that the "one" side(s) have unique keys.

    ``cardinality`` is ``one_to_one``, ``many_to_one`` or ``one_to_many``.
    The check is an aggregate per checked side, run before the join is
    declared, so a fan-out is reported instead of silently multiplying rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if cardinality in ("one_to_one", "one_to_many"):
        assert_unique(left, keys, f"{label} (left)")
    if cardinality in ("one_to_one", "many_to_one"):
        assert_unique(right, keys, f"{label} (right)")
    return left.join(right, keys, how)


def join_with_indicator(left: DataFrame, right: DataFrame, on: str | Sequence[str], name: str = "_merge",
                        how: str = "left") -> DataFrame:
    """Join and tag each row ``both`` or ``left_only``."""
    keys = [on] if isinstance(on, str) else list(on)
    marked = right.withColumn("_matched", F.lit(True))
    out = left.join(marked, keys, how)
    return out.withColumn(name, F.when(F.col("_matched"), F.lit("both")).otherwise(F.lit("left_only"))) \
        .drop("_matched")


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` not in ``b`` plus rows of ``b`` not in ``a``, as multisets.

    Nulls compare equal.  Empty exactly when the two inputs are equal
    multisets.
    """
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two inputs hold the same rows equally often; nulls equal, order ignored (one grouping)."""
    signed = a.withColumn("_sign", F.lit(1)).unionByName(b.withColumn("_sign", F.lit(-1)))
    return signed.groupBy(*a.columns).agg(F.sum("_sign").alias("_sum")).filter(F.col("_sum") != 0).isEmpty()


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_key: str, required: bool) -> DataFrame:
    """One row: child rows whose ``column`` matches no parent key.

    Nulls count as violations only when ``required``.  Child values are
    pre-aggregated to (value, count) before the anti-join, so only distinct
    values cross the shuffle.
    """
    values = child.select(F.col(column).alias("_v"))
    if not required:
        values = values.filter(F.col("_v").isNotNull())
    counted = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    orphans = counted.join(keys, "_v", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
