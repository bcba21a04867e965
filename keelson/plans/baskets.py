"""Products that customers put into the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.versions import current_orders, unique_lines
from keelson.session import stored
from keelson.sources.tables import CATALOG_PRODUCTS, CATALOG_VARIANTS, ORDER_LINES, SHOP_ORDERS, read_table

MIN_ORDERS = 10


def order_baskets(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """``(order_id, items)``: the distinct existing products of every paid order that has any."""
    paid = (current_orders(shop_orders, [], {"_paid": F.col("status") == "paid"}).filter("_paid")
            .select(F.col("id").alias("order_id")))
    product_of = (variants.select(F.col("id").alias("product_variant_id"), "product_id")
                  .join(products.select(F.col("id").alias("product_id")), "product_id"))
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id"))
    return (lines.join(product_of, "product_variant_id").join(paid, "order_id", "left_semi")
            .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))


def frequent_sets(baskets: DataFrame, min_orders: int) -> DataFrame:
    """``(items, freq)``: every set of products, ascending, that at least ``min_orders`` baskets contain.

    Sets grow by one product a round.  Only those that stayed frequent grow
    further, each by the later products of the baskets that contain it, so no
    task ever holds the baskets of a product or a tree of them.
    """
    sold = baskets.select("order_id", F.explode("items").alias("product_id"))
    often = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_orders)
    found = [stored(often.select(F.array("product_id").alias("items"), "freq"), "frequent-sets")]
    often = found[0].select(F.col("items")[0].alias("product_id"))
    grown = (sold.join(often, "product_id", "left_semi").groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("_later"))
             .select(F.array().cast("array<bigint>").alias("items"), "_later"))
    grown = stored(_one_more(grown).filter(F.size("_later") > 0), "grown-sets")
    while True:
        grown = stored(_one_more(grown), "grown-sets")
        frequent = stored(grown.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_orders), "frequent-sets")
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(frequent)
        grown = grown.filter(F.size("_later") > 0).join(frequent.select("items"), "items", "left_semi")


def _one_more(grown: DataFrame) -> DataFrame:
    """Every set with each of the later products of its basket."""
    return (grown.select("items", "_later", F.posexplode("_later").alias("_at", "_next"))
            .select(F.concat("items", F.array("_next")).alias("items"),
                    F.slice("_later", F.col("_at") + 2, F.size("_later")).alias("_later")))


def frequently_bought_together(baskets: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Every set of two or more products found in ``min_orders`` baskets, with one row per member.

    ``confidence`` is the share of the baskets holding the other members that
    also hold this one; ``lift`` compares it with the member's share of all
    baskets.  Every part of a frequent set is frequent itself, so the counts
    that both figures need are among the sets found.
    """
    baskets = stored(baskets, "baskets")
    total = baskets.count()
    sets = frequent_sets(baskets, min_orders)
    counts = sets.select(F.array_join("items", ",").alias("if_product_ids"), F.col("freq").alias("_if"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("then_product_id"), F.col("freq").alias("_then"))
    members = (sets.filter(F.size("items") > 1)
               .select("items", F.col("freq").alias("orders_together"), F.explode("items").alias("then_product_id"))
               .withColumn("if_product_ids", F.array_join(F.array_remove("items", F.col("then_product_id")), ",")))
    confidence = F.col("orders_together") / F.col("_if")
    return (members.join(counts, "if_product_ids").join(single, "then_product_id")
            .select("if_product_ids", "then_product_id", "orders_together", confidence.alias("confidence"),
                    (confidence / (F.col("_then") / F.lit(total))).alias("lift")))


def frequently_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return frequently_bought_together(order_baskets(*[
        read_table(spark, root, name) for name in (SHOP_ORDERS, ORDER_LINES, CATALOG_VARIANTS, CATALOG_PRODUCTS)]))
