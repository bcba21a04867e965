"""What orders earn after the cost of their goods and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.money import MONEY
from keelson.operators.versions import current_orders, unique_lines
from keelson.plans.customers import CURRENT_ORDERS_CTE
from keelson.sources.tables import CATALOG_VARIANTS, ORDER_LINES, ORDER_RETURNS, SHOP_ORDERS, read_table


def paid_order_profit(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame,
                      order_returns: DataFrame) -> DataFrame:
    """Per paid order: revenue, cost of goods, units of unknown cost, refunds and profit.

    Lines and refunded returns are each summed per order before they meet it,
    so neither multiplies the other.  What is missing counts as zero.
    """
    orders = (current_orders(shop_orders, ["total"], {"_paid": F.col("status") == "paid"}).filter("_paid")
              .select(F.col("id").alias("order_id"), "total"))
    costs = variants.select(F.col("id").alias("product_variant_id"), "cost_price")
    goods = (unique_lines(order_lines.select("id", "order_id", "product_variant_id", "quantity"))
             .join(costs, "product_variant_id", "left")
             .groupBy("order_id").agg(
                 F.sum(F.col("quantity") * F.col("cost_price")).alias("_cost"),
                 F.sum(F.when(F.col("cost_price").isNull(), F.col("quantity"))).alias("_without_cost")))
    refunds = (order_returns.filter(F.col("status") == "refunded")
               .groupBy("order_id").agg(F.sum("total_refund_amount").alias("_refunds")))

    def amount(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(MONEY)

    return orders.join(goods, "order_id", "left").join(refunds, "order_id", "left").select(
        "order_id", amount("total").alias("revenue"), amount("_cost").alias("goods_cost"),
        F.coalesce(F.col("_without_cost"), F.lit(0)).cast("long").alias("units_without_cost"),
        amount("_refunds").alias("refunds"),
        (amount("total") - amount("_cost") - amount("_refunds")).cast(MONEY).alias("profit"))


def paid_order_profit_job(spark: SparkSession, root: str) -> DataFrame:
    return paid_order_profit(*[read_table(spark, root, name) for name in (
        SHOP_ORDERS, ORDER_LINES, CATALOG_VARIANTS, ORDER_RETURNS)])


PAID_ORDER_PROFIT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, goods AS (
    SELECT order_id, sum(quantity * cost_price) AS cost, sum(quantity) FILTER (cost_price IS NULL) AS without_cost
    FROM cur_lines l LEFT JOIN catalog_variants v ON v.id = l.product_variant_id GROUP BY 1
), refunded AS (SELECT order_id, sum(total_refund_amount) AS refunds FROM order_returns WHERE status = 'refunded' GROUP BY 1)
SELECT id AS order_id, coalesce(total, 0) AS revenue, CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS goods_cost,
       CAST(coalesce(without_cost, 0) AS BIGINT) AS units_without_cost,
       CAST(coalesce(r.refunds, 0) AS DECIMAL(18,2)) AS refunds,
       CAST(coalesce(total, 0) - coalesce(cost, 0) - coalesce(r.refunds, 0) AS DECIMAL(18,2)) AS profit
FROM cur_orders o LEFT JOIN goods g ON g.order_id = o.id LEFT JOIN refunded r ON r.order_id = o.id
WHERE o.status = 'paid'
"""
