"""Keep a stored Gold layer up to date from the newest raw exports.

A layer is a folder of change sets ``v=N``.  Each refresh adds one, with only
the rows that its exports changed: new versions of orders, new order lines,
returns and returned lines, and what these change in two tables of sums, the
paid orders of each customer and the products each customer bought.  The
loyal-customer, loyal-category and recommendation tables are built from the
sums, so no refresh goes through all orders and lines again.

A change set counts once its report is stored, which happens last.  A job that
stops half-way leaves the layer as it was and can simply run again.
``merge_changes`` joins small change sets, so that their number stays low.
Nothing is deleted: readers may still use the change sets that were merged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.versions import latest_versions
from keelson.plans import customers, gold
from keelson.plans.orders import MERGE_RATIO, live_runs, next_version, run_numbers
from keelson.sources.loading import insert_if_absent
from keelson.sources.tables import (
    CATALOG_PRODUCTS, CATALOG_VARIANTS, ORDER_LINES, ORDER_RETURNS, RAW_COLUMNS, RETURN_LINES, SHOP_ORDERS,
)

INSERTED_FACTS = ("fact_order_items", "fact_returns", "fact_return_items")
FACTS = ("fact_orders", *INSERTED_FACTS)
RESULTS = ("aux_loyal_customers", "aux_loyal_categories", "aux_recommendations")

# Stored beside the facts: orders with their version, where each variant belongs, and the two tables of sums.
ORDERS = "order_versions"
PLACES = "variant_places"
SUM_KEYS = {"customer_sales": ("customer_id",), "customer_products": ("customer_id", "product_id", "category_id")}
REPORT = "report"
COMPLETE = f"{REPORT}/_SUCCESS"
# What an order's Gold row is made of.
ORDER_VALUES = tuple(c for c in RAW_COLUMNS[SHOP_ORDERS] if c not in ("id", "created_at", "updated_at"))


def _rows(spark: SparkSession, runs: list[str], name: str) -> DataFrame:
    return spark.read.parquet(*[f"{run}/{name}" for run in runs])


def _latest(rows: DataFrame, runs: list[str], key: str, version: str) -> DataFrame:
    """The latest row per key; within one change set keys are unique."""
    return latest_versions(rows, key, version) if len(runs) > 1 else rows


def _sums(spark: SparkSession, runs: list[str], name: str) -> DataFrame:
    """A table of sums: the changes of all change sets added up."""
    keys = SUM_KEYS[name]
    rows = _rows(spark, runs, name)
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c not in keys])


def layer_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A fact or result table of the layer as it is now."""
    runs = live_runs(spark, layer, COMPLETE)
    if name == "fact_orders":
        return gold.fact_orders(_rows(spark, runs, ORDERS).select(*RAW_COLUMNS[SHOP_ORDERS]))
    return _rows(spark, runs if name in INSERTED_FACTS else runs[:1], name)


# ---------------------------------------------------------------- changes

def order_changes(arrived: DataFrame, before: DataFrame) -> DataFrame:
    """The orders of ``arrived`` that are new or later versions, one row per id.

    ``before`` holds the stored values of such an order (null: none) and
    ``change`` is ``inserted``, ``updated``, or ``restated`` if only its version
    differs.  Nulls count as equal.
    """
    values = F.struct(*ORDER_VALUES)
    old = before.select("id", F.col("updated_at").alias("_version"), values.alias("before"))
    change = (F.when(F.col("_version").isNull(), "inserted")
              .when(F.col("before").eqNullSafe(values), "restated").otherwise("updated"))
    return (latest_versions(arrived.select(*RAW_COLUMNS[SHOP_ORDERS])).join(old, "id", "left")
            .filter(F.col("_version").isNull() | (F.col("updated_at") > F.col("_version")))
            .select(*RAW_COLUMNS[SHOP_ORDERS], "before", change.alias("change")))


def variant_places(variants: DataFrame, products: DataFrame, before: DataFrame | None) -> DataFrame:
    """Product and category of every variant, now and ``before``; variants without a product have none."""
    place = F.struct("product_id", "category_id")
    now = (variants.select(F.col("id").alias("product_variant_id"), "product_id")
           .join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id")
           .select("product_variant_id", place.alias("place")))
    if before is None:
        return now.withColumn("old_place", F.lit(None).cast(now.schema["place"].dataType))
    return now.join(before.select("product_variant_id", F.col("place").alias("old_place")), "product_variant_id", "full")


def _buyer(status: Column, customer: Column) -> Column:
    return F.when(status.isin(*customers.PAID), customer)


def sales_changes(changed: DataFrame) -> DataFrame:
    """What changed orders add to the paid orders and revenue of each customer, and take from them."""
    signed = changed.select(F.inline(F.array(
        F.struct(_buyer(F.col("status"), F.col("customer_id")).alias("customer_id"), F.col("total"), F.lit(1).alias("sign")),
        F.struct(_buyer(F.col("before.status"), F.col("before.customer_id")).alias("customer_id"),
                 (-F.col("before.total")).cast("decimal(18,2)").alias("total"), F.lit(-1).alias("sign")))))
    priced = F.when(F.col("total").isNotNull(), F.col("sign")).otherwise(0)
    return signed.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.sum("sign").alias("paid_orders"), F.sum(priced).alias("priced_orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def product_changes(lines: DataFrame, buyers: DataFrame, places: DataFrame) -> DataFrame:
    """What lines add to the products each customer bought, and take from them.

    ``lines(order_id, product_variant_id, quantity, stored)`` are all lines that
    are new (not ``stored``), or whose order or variant changed.
    ``buyers(order_id, buyer, old_buyer)`` and ``places`` give both states.
    """
    def part(buyer: str, place: str, sign: Column) -> Column:
        return F.struct(F.col(buyer).alias("customer_id"), F.col(f"{place}.product_id").alias("product_id"),
                        F.col(f"{place}.category_id").alias("category_id"), sign.alias("sign"))

    signed = (lines.join(buyers, "order_id").join(places, "product_variant_id")
              .select("quantity", F.inline(F.array(
                  part("buyer", "place", F.lit(1)), part("old_buyer", "old_place", F.when(F.col("stored"), -1).otherwise(0)))))
              .filter("customer_id IS NOT NULL AND product_id IS NOT NULL AND sign != 0"))
    counted = F.when(F.col("quantity").isNotNull(), F.col("sign")).otherwise(0)
    sums = signed.groupBy(*SUM_KEYS["customer_products"]).agg(
        F.sum("sign").alias("lines"), F.sum(counted).alias("counted_lines"),
        F.coalesce(F.sum(F.col("quantity").cast("long") * F.col("sign")), F.lit(0)).alias("units"))
    return sums.filter("lines != 0 OR counted_lines != 0 OR units != 0")


# ---------------------------------------------------------------- jobs

def refresh_layer(spark: SparkSession, layer: str, exports: Mapping[str, DataFrame],
                  catalogue: Mapping[str, DataFrame]) -> DataFrame:
    """Apply new exports to ``layer``, which is made if missing, and report the changes of each fact.

    Orders are replaced by later versions; order lines, returns and returned
    lines are inserted when their key is absent.  The order of the exported
    rows does not matter, and applying the same export again changes nothing.
    Products that moved to another category since are taken into account.
    """
    runs = live_runs(spark, layer, COMPLETE)
    run = next_version(spark, layer)
    number = run_numbers(run)[0]

    def store(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return _rows(spark, [run], name)

    arrived = exports[SHOP_ORDERS]
    known = _rows(spark, runs, ORDERS).select(*RAW_COLUMNS[SHOP_ORDERS]) if runs else arrived.limit(0)
    if len(runs) > 1:
        known = known.join(arrived.select("id"), "id", "left_semi")
    changed = store(ORDERS, order_changes(arrived, _latest(known, runs, "id", "updated_at")))

    old_places = _latest(_rows(spark, runs, PLACES), runs, "product_variant_id", "version") if runs else None
    places = variant_places(catalogue[CATALOG_VARIANTS], catalogue[CATALOG_PRODUCTS], old_places)
    moved = store(PLACES, places.filter(~F.col("place").eqNullSafe(F.col("old_place")))
                  .select("product_variant_id", "place", F.lit(number).cast("long").alias("version")))

    batches = {"fact_order_items": exports[ORDER_LINES].withColumnRenamed("id", "order_item_id"),
               "fact_returns": gold.fact_returns(exports[ORDER_RETURNS]),
               "fact_return_items": gold.fact_return_items(exports[RETURN_LINES])}
    inserted = {name: store(name, insert_if_absent(batch, _rows(spark, runs, name) if runs else batch.limit(0), gold.GOLD_KEYS[name]))
                for name, batch in batches.items()}

    store("customer_sales", sales_changes(changed))
    line = ("order_id", "product_variant_id", "quantity")
    lines = inserted["fact_order_items"].select(*line, F.lit(False).alias("stored"))
    buyer = _buyer(F.col("status"), F.col("customer_id")).alias("buyer")
    buyers = changed.select("id", "updated_at", buyer,
                            _buyer(F.col("before.status"), F.col("before.customer_id")).alias("old_buyer"))
    if runs:
        touched = F.col("_changed").isNotNull() | F.col("_moved").isNotNull()
        lines = lines.unionByName(
            _rows(spark, runs, "fact_order_items").select(*line)
            .join(changed.select(F.col("id").alias("order_id"), F.lit(True).alias("_changed")), "order_id", "left")
            .join(moved.select("product_variant_id", F.lit(True).alias("_moved")), "product_variant_id", "left")
            .filter(touched).select(*line, F.lit(True).alias("stored")))
        unchanged = _rows(spark, runs, ORDERS).select("id", "updated_at", buyer).withColumn("old_buyer", F.col("buyer"))
        buyers = latest_versions(buyers.unionByName(
            unchanged.join(lines.select(F.col("order_id").alias("id")), "id", "left_semi")))
    store("customer_products", product_changes(lines, buyers.withColumnRenamed("id", "order_id"), places))

    now = [run, *runs]
    results = gold.result_tables(_sums(spark, now, "customer_sales"), _sums(spark, now, "customer_products"), catalogue)
    for name, table in results.items():
        store(name, table)

    rows_before = {r.table_name: r.rows_after for r in _rows(spark, runs[:1], REPORT).collect()} if runs else {}
    kinds = {r.change: r["count"] for r in changed.groupBy("change").count().collect()}
    counts = {"fact_orders": (kinds.get("inserted", 0), kinds.get("updated", 0)),
              **{name: (rows.count(), 0) for name, rows in inserted.items()}}
    report = [(name, rows_before.get(name, 0), *counts[name], rows_before.get(name, 0) + counts[name][0]) for name in FACTS]
    return store(REPORT, spark.createDataFrame(
        report, "table_name string, rows_before bigint, inserted_rows bigint, updated_rows bigint, rows_after bigint").coalesce(1))


def merge_changes(spark: SparkSession, layer: str) -> int:
    """Join the newest change sets while the one before is about as small; returns how many were joined.

    The layer's tables stay the same.  Sums that came down to nothing are dropped.
    """
    runs = live_runs(spark, layer, COMPLETE)
    sizes = [_rows(spark, [r], ORDERS).count() + _rows(spark, [r], "fact_order_items").count() for r in runs]
    joined, rows = 1, sum(sizes[:1])
    while joined < len(runs) and sizes[joined] <= MERGE_RATIO * rows:
        rows += sizes[joined]
        joined += 1
    if joined < 2:
        return 0
    runs = runs[:joined]
    run = f"{next_version(spark, layer)}-{run_numbers(runs[-1])[1]:012d}"
    tables = {ORDERS: latest_versions(_rows(spark, runs, ORDERS)),
              PLACES: latest_versions(_rows(spark, runs, PLACES), "product_variant_id", "version"),
              **{name: _rows(spark, runs, name) for name in INSERTED_FACTS},
              **{name: _sums(spark, runs, name) for name in SUM_KEYS},
              **{name: _rows(spark, runs[:1], name) for name in (*RESULTS, REPORT)}}
    for name, table in tables.items():
        if name in SUM_KEYS:
            table = table.filter(" OR ".join(f"{c} != 0" for c in table.columns if c not in SUM_KEYS[name]))
        table.write.parquet(f"{run}/{name}")
    return joined
