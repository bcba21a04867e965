"""Reduce repeated exports to one current row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    TimestampNTZType, TimestampType,
)

_FIXED = (BooleanType, ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DateType,
          TimestampType, TimestampNTZType)


def _fixed_width(dtype) -> bool:
    if isinstance(dtype, DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, _FIXED)


def dealt(df: DataFrame, key: str, in_order: bool = False) -> DataFrame:
    """``df`` with all rows of a key in one task; with ``in_order`` each task gets a range of keys.

    After dealing in ranges, grouping by the key and sorting by it move no row
    again.  The number of tasks is fixed: ids compress so well that Spark would
    merge many shares by their stored size, and their groups would fill its memory.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, key) if in_order else df.repartition(tasks, key)


def latest_versions(df: DataFrame, key: str = "id", version: str = "updated_at", in_order: bool = False) -> DataFrame:
    """One row per ``key``: the row with the largest ``version``.

    Rows sharing key and version are identical copies, so the pick is unique.
    When every carried column is fixed-width, each is picked with its own
    ``max_by``, which Spark runs as a hash aggregate (no sort).  Otherwise the
    columns travel together in one struct, which Spark aggregates by sorting.
    Nearly all keys are unique, so rows are dealt by key before they are
    grouped: a task then holds the keys of its share, not those of a whole file.
    """
    df = dealt(df, key, in_order)
    others = [c for c in df.columns if c != key]
    if all(_fixed_width(df.schema[c].dataType) for c in others):
        picks = [F.max_by(F.col(c), F.col(version)).alias(c) for c in others if c != version]
        return df.groupBy(key).agg(*picks, F.max(version).alias(version)).select(key, *others)
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_latest"))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def one_row_per_key(df: DataFrame, key: str = "id", in_order: bool = False) -> DataFrame:
    """Drop repeated copies of rows that share ``key`` (the copies are identical).

    Dealt by key first, for the reason given in ``latest_versions``.
    """
    return dealt(df, key, in_order).dropDuplicates([key])


def current_orders(shop_orders: DataFrame, columns: Sequence[str] | None = None,
                   flags: Mapping[str, Column] | None = None, in_order: bool = False) -> DataFrame:
    """Current state of every order: latest ``updated_at`` per order id.

    ``columns`` narrows the scan to what the caller needs (``id`` and
    ``updated_at`` are always read).  ``flags`` are boolean expressions over
    the raw row (e.g. ``status = 'paid'``) evaluated before the reduction, so
    text columns that only feed a predicate need not be carried through the
    shuffle -- that keeps the reduction a hash aggregate.
    """
    flags = dict(flags or {})
    if columns is not None or flags:
        base = list(columns) if columns is not None else [c for c in shop_orders.columns]
        keep = ["id", "updated_at"] + [c for c in base if c not in ("id", "updated_at")]
        shop_orders = shop_orders.select(*keep, *[expr.alias(name) for name, expr in flags.items()])
    return latest_versions(shop_orders, "id", "updated_at", in_order)


def unique_lines(order_lines: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per order-line id (repeated exports are identical)."""
    return one_row_per_key(order_lines, "id", in_order)


def unique_lines_by_order(order_lines: DataFrame) -> DataFrame:
    """Like ``unique_lines``, dealt by order: copies share their order, so a join with the orders moves no line again."""
    return dealt(order_lines, "order_id").dropDuplicates(["order_id", "id"])
