"""Customer retention: who comes back after the month of a first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.money import MONEY, half_up_div
from keelson.operators.versions import current_orders
from keelson.plans.customers import CURRENT_ORDERS_CTE
from keelson.sources.tables import SHOP_ORDERS, read_table


def customer_retention_cohorts(shop_orders: DataFrame) -> DataFrame:
    """Per month of first paid order and later month: customers buying, their revenue and share.

    Orders are first reduced to one row per customer and month, before any
    shuffle by customer, so a customer holding many orders costs one row per
    month.  Months in which nobody of a cohort buys have no row.
    """
    orders = current_orders(shop_orders, ["customer_id", "placed_at", "total"], {"_paid": F.col("status") == "paid"})
    monthly = (
        orders.filter(F.col("_paid") & F.col("customer_id").isNotNull() & F.col("placed_at").isNotNull())
        .groupBy("customer_id", F.trunc(F.to_date("placed_at"), "month").alias("_month"))
        .agg(F.sum("total").alias("_revenue"))
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    after = ((F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")).cast("int")
    cohorts = monthly.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").cast(MONEY).alias("revenue"))
    # every customer of a cohort buys in its first month, so that month's count is the cohort's size
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_after"))
    hundredths = half_up_div(F.col("active_customers") * 10000, F.col("cohort_size"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers", "revenue",
        (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)").alias("retention_pct"))


def customer_retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention_cohorts(read_table(spark, root, SHOP_ORDERS))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, paid AS (
    SELECT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, total
    FROM cur_orders WHERE status = 'paid' AND customer_id IS NOT NULL AND placed_at IS NOT NULL
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM paid GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, cohort_size,
       count(DISTINCT customer_id) AS active_customers, CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
       CAST((20000 * count(DISTINCT customer_id) + cohort_size) // (2 * cohort_size) / 100.0 AS DECIMAL(5,2))
           AS retention_pct
FROM paid JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""
