"""Current state of orders from repeated exports.

Exports repeat orders: identical copies, and older versions (e.g. an order
first exported as ``pending`` and later as ``paid``).  The current state keeps,
per id, the version with the largest ``updated_at``.  Merging is an upsert
that keeps the later version, so it is order-independent and idempotent:
merging the same rows again changes nothing.

The stored table is a list of runs.  An upsert writes its rows as a new run ``v=N``
and takes in the runs before it only while they are about as small, so a small
batch writes little and the number of runs grows with the logarithm of the table.
Readers merge the runs.  A run counts once it is complete, so readers never see
half an upsert and a failed one leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.versions import latest_versions
from keelson.plans.customers import CURRENT_ORDERS_CTE
from keelson.session import new_work_dir
from keelson.sources import files
from keelson.sources.tables import ORDER_COLUMNS_DDL, SHOP_ORDERS, read_table

# An upsert takes in the run before it if that holds at most this many times the rows gathered so far.
MERGE_RATIO = 2


def upsert_latest(current: DataFrame, batch: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """The table after upserting ``batch`` into ``current``, keeping the later version per key."""
    return latest_versions(current.unionByName(batch), key, version)


def complete_versions(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Paths of the completely written ``v=N`` folders, which hold the file ``marker``, oldest first."""
    if not files.exists(spark, folder):
        return []
    return [e.path for e in files.list_dir(spark, folder)
            if e.name.startswith("v=") and files.exists(spark, f"{e.path}/{marker}")]


def run_numbers(path: str) -> tuple[int, int]:
    """Number of a version folder, and of the oldest one whose rows it took in."""
    number, _, first = path.rpartition("/v=")[2].partition("-")
    return int(number), int(first or number)


def next_version(spark: SparkSession, folder: str) -> str:
    """A new ``v=N`` folder, later than all others, incomplete ones included."""
    taken = [e.path for e in files.list_dir(spark, folder) if e.name.startswith("v=")] if files.exists(spark, folder) else []
    return f"{folder}/v={run_numbers(taken[-1])[0] + 1 if taken else 0:012d}"


def live_runs(spark: SparkSession, table: str, marker: str = "_SUCCESS") -> list[str]:
    """The runs that make up the stored table, newest first: those that no later run took in."""
    live: list[str] = []
    for path in reversed(complete_versions(spark, table, marker)):
        if not live or run_numbers(path)[0] < run_numbers(live[-1])[1]:
            live.append(path)
    return live


def stored_versions(spark: SparkSession, runs: list[str]) -> DataFrame:
    """All rows of some runs; an order may have a version in each."""
    empty = spark.createDataFrame([], ORDER_COLUMNS_DDL)
    return spark.read.schema(ORDER_COLUMNS_DDL).parquet(*runs).select(empty.columns) if runs else empty


def current_orders_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per order id of the stored table: its latest version."""
    runs = live_runs(spark, table)
    rows = stored_versions(spark, runs)
    return latest_versions(rows) if len(runs) > 1 else rows


def upsert_orders(batch: DataFrame, table: str) -> str | None:
    """Upsert exported order rows into the stored table, which is created if missing.

    Returns the folder of the new run, or ``None`` for an empty batch.
    """
    spark = batch.sparkSession
    rows = batch.count()
    if not rows:
        return None
    merged: list[str] = []
    for run in live_runs(spark, table):
        size = spark.read.parquet(run).count()
        if size > MERGE_RATIO * rows:
            break
        merged.append(run)
        rows += size
    target = next_version(spark, table)
    if merged:
        target += f"-{run_numbers(merged[-1])[1]:012d}"
    upsert_latest(stored_versions(spark, merged), batch.select(stored_versions(spark, []).columns)).write.parquet(target)
    return target


def latest_order_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """All exported orders, upserted into a new current-orders table."""
    table = new_work_dir(spark, "current-orders")
    upsert_orders(read_table(spark, root, SHOP_ORDERS), table)
    return current_orders_table(spark, table)


LATEST_ORDER_VERSIONS_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur_orders"
