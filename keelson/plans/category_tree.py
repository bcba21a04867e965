"""Sales of categories with everything below them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.money import MONEY
from keelson.operators.versions import current_orders, unique_lines_by_order
from keelson.plans.customers import CURRENT_ORDERS_CTE
from keelson.session import stored
from keelson.sources.tables import CATALOG_PRODUCTS, CATALOG_VARIANTS, CATEGORIES, ORDER_LINES, SHOP_ORDERS, read_table


def category_trees(categories: DataFrame) -> DataFrame:
    """``(category_id, below)``: every category with itself and all categories that lead to it, each once.

    Each round joins the known paths with one another, which doubles the depth
    reached; a cycle adds no new pair and so ends the rounds.
    """
    ids = categories.filter(F.col("id").isNotNull())
    paths = stored(ids.select(F.col("id").alias("category_id"), F.col("id").alias("below")).unionByName(
        ids.filter(F.col("parent_category_id").isNotNull())
        .select(F.col("parent_category_id").alias("category_id"), F.col("id").alias("below"))).distinct(), "category-paths")
    known, found = -1, paths.count()
    while found > known:
        further = paths.select(F.col("category_id").alias("below"), F.col("below").alias("_end"))
        paths = stored(paths.join(further, "below").select("category_id", F.col("_end").alias("below")).distinct(),
                       "category-paths")
        known, found = found, paths.count()
    return paths


def category_tree_sales(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame, products: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Per category: paid units and revenue of its own and of its tree, and the orders with a line in the tree.

    Lines are summed per order and category first.  An order then counts once
    per tree, however many categories of the tree it has lines in.  All lines of
    an order stay in one task, so its sums and trees are not shuffled.
    """
    paid = (current_orders(shop_orders, [], {"_paid": F.col("status") == "paid"}).filter("_paid")
            .select(F.col("id").alias("order_id")))
    category_of = (variants.select(F.col("id").alias("product_variant_id"), "product_id")
                   .join(products.select(F.col("id").alias("product_id"), F.col("category_id").alias("below")), "product_id"))
    lines = (order_lines.select("id", "order_id", "product_variant_id", "quantity", "line_total")
             .join(category_of, "product_variant_id").drop("product_id", "product_variant_id"))
    sold = (unique_lines_by_order(lines).join(paid, "order_id", "left_semi")
            .groupBy("order_id", "below").agg(F.sum("quantity").alias("_units"), F.sum("line_total").alias("_revenue")))
    own = F.col("category_id") == F.col("below")
    trees = (sold.join(category_trees(categories), "below")
             .groupBy("category_id", "order_id")
             .agg(F.sum(F.when(own, F.col("_units"))).alias("own_units"), F.sum(F.when(own, F.col("_revenue"))).alias("own_revenue"),
                  F.sum("_units").alias("tree_units"), F.sum("_revenue").alias("tree_revenue"))
             .groupBy("category_id")
             .agg(*[F.sum(c).alias(c) for c in ("own_units", "own_revenue", "tree_units", "tree_revenue")],
                  F.count(F.lit(1)).alias("tree_orders")))
    named = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"), "parent_category_id")
    return named.join(trees, "category_id", "left").select(*named.columns, *[
        F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name) for name, kind in (
            ("own_units", "long"), ("own_revenue", MONEY), ("tree_units", "long"), ("tree_revenue", MONEY),
            ("tree_orders", "long"))])


def category_tree_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return category_tree_sales(*[read_table(spark, root, name) for name in (
        SHOP_ORDERS, ORDER_LINES, CATALOG_VARIANTS, CATALOG_PRODUCTS, CATEGORIES)])


CATEGORY_TREE_SALES_SQL = f"""
WITH RECURSIVE {CURRENT_ORDERS_CTE}, trees(category_id, below) AS (
    SELECT id, id FROM categories
    UNION
    SELECT t.category_id, c.id FROM trees t JOIN categories c ON c.parent_category_id = t.below
), sold AS (
    SELECT p.category_id AS below, l.order_id, l.quantity, l.line_total
    FROM cur_lines l JOIN cur_orders o ON o.id = l.order_id AND o.status = 'paid'
    JOIN catalog_variants v ON v.id = l.product_variant_id JOIN catalog_products p ON p.id = v.product_id
), sums AS (
    SELECT category_id, sum(quantity) FILTER (category_id = below) AS own_units,
           sum(line_total) FILTER (category_id = below) AS own_revenue, sum(quantity) AS tree_units,
           sum(line_total) AS tree_revenue, count(DISTINCT order_id) AS tree_orders
    FROM sold JOIN trees USING (below) GROUP BY 1
)
SELECT c.id AS category_id, c.name AS category_name, c.parent_category_id,
       CAST(coalesce(own_units, 0) AS BIGINT) AS own_units, CAST(coalesce(own_revenue, 0) AS DECIMAL(18,2)) AS own_revenue,
       CAST(coalesce(tree_units, 0) AS BIGINT) AS tree_units, CAST(coalesce(tree_revenue, 0) AS DECIMAL(18,2)) AS tree_revenue,
       coalesce(tree_orders, 0) AS tree_orders
FROM categories c LEFT JOIN sums s ON s.category_id = c.id
"""
