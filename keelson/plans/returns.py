"""Returns analytics: what comes back, why, and how much is refunded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.money import MONEY
from keelson.operators.versions import unique_lines
from keelson.sources.tables import ORDER_LINES, ORDER_RETURNS, RETURN_LINES, read_table


def returns_by_reason(order_returns: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Per return reason and line action: returns, lines, units and refunded amount.

    Lines join their return (one row per return id); a null reason or action
    forms its own group.  The refunded amount is ``quantity * unit_refund_amount``
    summed exactly and rounded half up to cents once; a line with a null unit
    refund adds nothing.
    """
    r = order_returns.select(F.col("id").alias("return_id"), "reason")
    lines = return_lines.select("return_id", "quantity", "action", "unit_refund_amount")
    joined = lines.join(r, "return_id")
    agg = joined.groupBy("reason", "action").agg(
        F.count_distinct("return_id").alias("returns"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("_units"),
        F.sum(F.col("quantity") * F.col("unit_refund_amount")).alias("_refund"),
    )
    return agg.select(
        "reason", "action", F.col("returns").cast("long"), F.col("lines").cast("long"),
        F.col("_units").cast("decimal(18,3)").alias("returned_units"),
        F.round(F.col("_refund"), 2).cast(MONEY).alias("refund_amount"))


def return_reconciliation(order_returns: DataFrame, return_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every return against its lines and its order: refund gap, foreign lines, over-returned lines.

    A line is foreign when its order line is missing, unknown or of another
    order.  It is over-returned when all returns together took back more units
    of its order line than were sold.  A line lacking a quantity or a unit
    refund adds nothing to the refund.
    """
    sold = unique_lines(order_lines.select("id", "order_id", "quantity")).select(
        F.col("id").alias("order_item_id"), F.col("order_id").alias("_line_order"), F.col("quantity").alias("_sold"))
    taken_back = (return_lines.filter(F.col("order_item_id").isNotNull())
                  .groupBy("order_item_id").agg(F.sum("quantity").alias("_returned")))
    items = taken_back.join(sold, "order_item_id").select(
        "order_item_id", "_line_order", (F.col("_returned") > F.col("_sold")).alias("_over"))
    lines = (return_lines.select("return_id", "order_item_id",
                                 (F.col("quantity") * F.col("unit_refund_amount")).alias("_refund"))
             .join(items, "order_item_id", "left")
             .groupBy("return_id", "_line_order")
             .agg(F.count(F.lit(1)).alias("_lines"), F.sum("_refund").alias("_refund"),
                  F.count_if("_over").alias("_over")))
    of_order = F.coalesce(F.col("_line_order") == F.col("order_id"), F.lit(False))
    matched = (order_returns.select(F.col("id").alias("return_id"), "order_id", "total_refund_amount")
               .join(lines, "return_id", "left")
               .groupBy("return_id", "order_id", "total_refund_amount")
               .agg(F.coalesce(F.sum("_lines"), F.lit(0)).alias("line_count"),
                    F.round(F.coalesce(F.sum("_refund"), F.lit(0)), 2).cast(MONEY).alias("lines_refund"),
                    F.coalesce(F.sum(F.when(~of_order, F.col("_lines"))), F.lit(0)).alias("foreign_lines"),
                    F.coalesce(F.sum("_over"), F.lit(0)).alias("over_returned_lines")))
    return matched.select(
        "return_id", "order_id", "total_refund_amount", "line_count", "lines_refund",
        (F.col("total_refund_amount") - F.col("lines_refund")).cast(MONEY).alias("refund_difference"),
        "foreign_lines", "over_returned_lines")


def return_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return return_reconciliation(read_table(spark, root, ORDER_RETURNS), read_table(spark, root, RETURN_LINES),
                                 read_table(spark, root, ORDER_LINES))


def returns_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    return returns_by_reason(read_table(spark, root, ORDER_RETURNS), read_table(spark, root, RETURN_LINES))


RETURNS_BY_REASON_SQL = """
SELECT r.reason, l.action, count(DISTINCT l.return_id)::BIGINT AS returns, count(*)::BIGINT AS lines,
       CAST(sum(l.quantity) AS DECIMAL(18,3)) AS returned_units,
       CAST(round(sum(l.quantity * l.unit_refund_amount), 2) AS DECIMAL(18,2)) AS refund_amount
FROM return_lines l JOIN order_returns r ON r.id = l.return_id
GROUP BY r.reason, l.action
"""

RETURN_RECONCILIATION_SQL = """
WITH sold AS (SELECT id, any_value(order_id) AS order_id, any_value(quantity) AS quantity FROM order_lines GROUP BY id),
back AS (SELECT order_item_id, sum(quantity) AS units FROM return_lines GROUP BY 1)
SELECT r.id AS return_id, r.order_id, r.total_refund_amount, count(l.id) AS line_count,
       CAST(round(coalesce(sum(l.quantity * l.unit_refund_amount), 0), 2) AS DECIMAL(18,2)) AS lines_refund,
       CAST(r.total_refund_amount - CAST(round(coalesce(sum(l.quantity * l.unit_refund_amount), 0), 2)
            AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS refund_difference,
       count(*) FILTER (l.id IS NOT NULL AND s.order_id IS DISTINCT FROM r.order_id) AS foreign_lines,
       count(*) FILTER (b.units > s.quantity) AS over_returned_lines
FROM order_returns r
LEFT JOIN return_lines l ON l.return_id = r.id
LEFT JOIN sold s ON s.id = l.order_item_id
LEFT JOIN back b ON b.order_item_id = l.order_item_id
GROUP BY r.id, r.order_id, r.total_refund_amount
"""
