"""Store sales over the calendar: daily amounts and weekday averages on a gap-free range.

Store sales are current orders whose channel is exactly ``'pos'`` (no trimming or
re-casing), of any status; a null total counts as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.calendar import DAY_NAMES, days_between, iso_weekday, month_start, name_lookup
from keelson.functions.money import MONEY, half_up_div, money_average, to_cents
from keelson.operators.ranking import global_positions, rank_small
from keelson.operators.versions import current_orders, unique_lines
from keelson.plans.customers import CURRENT_ORDERS_CTE
from keelson.sources.tables import (
    CATALOG_PRODUCTS, CATALOG_VARIANTS, CATEGORIES, EMPLOYEES, ORDER_LINES, SHOP_ORDERS, STORE_LOCATIONS,
    read_table,
)

STORE_CHANNEL = "pos"


def daily_sales(shop_orders: DataFrame, channel: str = STORE_CHANNEL, statuses=None) -> DataFrame:
    """Sum of ``coalesce(total, 0)`` per date of ``placed_at`` for one channel.

    Orders with a null ``placed_at`` form one row with a null date.
    """
    keep = F.col("channel") == channel
    if statuses:
        keep = keep & F.col("status").isin(*statuses)
    cur = current_orders(shop_orders, ["total", "placed_at"], {"_keep": keep})
    sel = cur.filter(F.col("_keep"))
    return (
        sel.groupBy(F.to_date("placed_at").alias("sales_date"))
        .agg(F.sum(F.coalesce(F.col("total"), F.lit(0).cast(MONEY))).cast(MONEY).alias("sales_amount"))
    )


def placement_range(shop_orders: DataFrame, current: bool = True) -> DataFrame:
    """One row with the earliest and latest ``placed_at`` date."""
    src = current_orders(shop_orders, ["placed_at"]) if current else shop_orders.select("placed_at")
    return src.agg(F.min(F.to_date("placed_at")).alias("start"), F.max(F.to_date("placed_at")).alias("end"))


def daily_date_series(shop_orders: DataFrame | None = None, start: str | dt.date | None = None,
                      end: str | dt.date | None = None, spark: SparkSession | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Bounds default to the first and last non-null ``placed_at`` date of the
    stored orders.  The day list is exploded from a one-row range, so no join
    is needed and nothing is collected.
    """
    if start is not None and end is not None:
        session = spark or shop_orders.sparkSession
        from keelson.functions.calendar import date_series
        return date_series(session, start, end)
    bounds = placement_range(shop_orders, current=False)
    s = F.lit(dt.date.fromisoformat(str(start))) if start is not None else F.col("start")
    e = F.lit(dt.date.fromisoformat(str(end))) if end is not None else F.col("end")
    return bounds.select(days_between(s, e, "date"))


def weekday_sales(shop_orders: DataFrame, channel: str = STORE_CHANNEL) -> DataFrame:
    """Average daily store sales per ISO weekday over a gap-free calendar.

    The range runs from the first to the last placement date over all current
    orders (any channel or status); days without a sale count as zero.
    """
    bounds = placement_range(shop_orders)
    days = bounds.select(days_between(F.col("start"), F.col("end"), "date"))
    sales = daily_sales(shop_orders, channel).filter(F.col("sales_date").isNotNull())
    joined = days.join(sales, days["date"] == sales["sales_date"], "left")
    per_weekday = joined.groupBy(iso_weekday("date").alias("iso_day_of_week")).agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count_if(F.col("sales_date").isNull()).alias("days_without_sales"),
        F.sum(F.coalesce(F.col("sales_amount"), F.lit(0).cast(MONEY))).alias("_sum"),
    )
    avg = (half_up_div(to_cents("_sum"), "calendar_days").cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
    out = per_weekday.select(
        F.col("iso_day_of_week").cast("int").alias("iso_day_of_week"),
        name_lookup(F.col("iso_day_of_week"), DAY_NAMES).alias("day_name"),
        F.col("calendar_days").cast("long").alias("calendar_days"),
        F.col("days_without_sales").cast("long").alias("days_without_sales"),
        avg.alias("average_sales"),
    )
    return rank_small(out, [F.col("average_sales").asc(), F.col("iso_day_of_week").asc()], "sort_position")


def monthly_paid_sales(shop_orders: DataFrame) -> DataFrame:
    """Per month of placement and channel (exact value): paid orders, revenue and average ticket.

    Revenue is the sum of non-null order totals at order grain; orders without
    a placement date form a row with a null month.
    """
    cur = current_orders(shop_orders, ["total", "placed_at", "channel"], {"_paid": F.col("status") == "paid"})
    agg = cur.filter(F.col("_paid")).groupBy(month_start("placed_at").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum("total").alias("_revenue"))
    return agg.select("month", "channel", F.col("paid_orders").cast("long"),
                      F.col("_revenue").cast(MONEY).alias("paid_revenue"),
                      money_average("_revenue", "paid_orders").alias("average_ticket"))


def product_sales_ranking(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame,
                          products: DataFrame) -> DataFrame:
    """Per product: units, line revenue and orders from paid orders, positioned by units.

    Revenue here is item-level (``line_total``), never an allocation of order
    totals.  Lines must reach an existing variant and product; variants roll
    up to their product.  Positions run 1..n by units descending, then product
    id, with a distributed sort.
    """
    paid = current_orders(shop_orders, [], {"_paid": F.col("status") == "paid"}).filter(F.col("_paid")) \
        .select(F.col("id").alias("order_id"))
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id", "quantity", "line_total"))
    vp = (variants.select(F.col("id").alias("product_variant_id"), "product_id")
          .join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                "product_id"))
    sold = lines.join(vp, "product_variant_id").join(paid, "order_id")
    agg = sold.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_total").cast(MONEY).alias("line_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.first("product_name").alias("product_name"))
    ranked = global_positions(agg, [F.col("units").desc(), F.col("product_id").asc()], "ranking_position")
    return ranked.select("ranking_position", "product_id", "product_name", "units", "line_revenue",
                         F.col("orders").cast("long"))


def category_monthly_units(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame,
                           products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and month of placement: units and item-level revenue from paid orders.

    Lines reach their category through variant and product (a null category
    id drops out); the category name is looked up and may be null.
    """
    paid = current_orders(shop_orders, ["placed_at"], {"_paid": F.col("status") == "paid"}) \
        .filter(F.col("_paid")).select(F.col("id").alias("order_id"), month_start("placed_at").alias("month"))
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id", "quantity", "line_total"))
    vc = (variants.select(F.col("id").alias("product_variant_id"), "product_id")
          .join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id")
          .filter(F.col("category_id").isNotNull()))
    agg = (lines.join(vc, "product_variant_id").join(paid, "order_id")
           .groupBy("category_id", "month")
           .agg(F.sum("quantity").cast("long").alias("units"), F.sum("line_total").cast(MONEY).alias("line_revenue")))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return agg.join(names, "category_id", "left").select("category_id", "category_name", "month", "units",
                                                          "line_revenue")


def salesperson_performance(shop_orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Per salesperson: paid orders, revenue and average ticket, with the employee's name.

    Orders without a salesperson are left out; former staff keep their rows;
    a salesperson missing from the employee table keeps a null name.
    """
    cur = current_orders(shop_orders, ["salesperson_id", "total"], {"_paid": F.col("status") == "paid"})
    agg = (cur.filter(F.col("_paid") & F.col("salesperson_id").isNotNull())
           .groupBy("salesperson_id").agg(F.count(F.lit(1)).alias("paid_orders"), F.sum("total").alias("_revenue")))
    staff = employees.select(F.col("id").alias("salesperson_id"), "full_name", "is_active")
    return agg.join(staff, "salesperson_id", "left").select(
        "salesperson_id", "full_name", "is_active", F.col("paid_orders").cast("long"),
        F.col("_revenue").cast(MONEY).alias("paid_revenue"),
        money_average("_revenue", "paid_orders").alias("average_ticket"))


def location_monthly_sales(shop_orders: DataFrame, store_locations: DataFrame) -> DataFrame:
    """Per location and month of placement: paid orders and revenue, with the location's name and type."""
    cur = current_orders(shop_orders, ["location_id", "total", "placed_at"], {"_paid": F.col("status") == "paid"})
    agg = (cur.filter(F.col("_paid"))
           .groupBy("location_id", month_start("placed_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("paid_orders"), F.sum("total").alias("_revenue")))
    sites = store_locations.select(F.col("id").alias("location_id"), F.col("name").alias("location_name"),
                                   "location_type")
    return agg.join(sites, "location_id", "left").select(
        "location_id", "location_name", "location_type", "month", F.col("paid_orders").cast("long"),
        F.col("_revenue").cast(MONEY).alias("paid_revenue"))


# ---------------------------------------------------------------- jobs


def category_monthly_units_job(spark: SparkSession, root: str) -> DataFrame:
    return category_monthly_units(read_table(spark, root, SHOP_ORDERS), read_table(spark, root, ORDER_LINES),
                                  read_table(spark, root, CATALOG_VARIANTS), read_table(spark, root, CATALOG_PRODUCTS),
                                  read_table(spark, root, CATEGORIES))


def salesperson_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return salesperson_performance(read_table(spark, root, SHOP_ORDERS), read_table(spark, root, EMPLOYEES))


def location_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return location_monthly_sales(read_table(spark, root, SHOP_ORDERS), read_table(spark, root, STORE_LOCATIONS))



def product_sales_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return product_sales_ranking(read_table(spark, root, SHOP_ORDERS), read_table(spark, root, ORDER_LINES),
                                 read_table(spark, root, CATALOG_VARIANTS), read_table(spark, root, CATALOG_PRODUCTS))



def monthly_paid_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_paid_sales(read_table(spark, root, SHOP_ORDERS))


def daily_pos_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(read_table(spark, root, SHOP_ORDERS))


def weekday_pos_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_sales(read_table(spark, root, SHOP_ORDERS))


def daily_date_series_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_date_series(read_table(spark, root, SHOP_ORDERS))


# ---------------------------------------------------------------- DuckDB statements

DAILY_POS_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(placed_at AS DATE) AS sales_date,
       CAST(sum(coalesce(total, 0)) AS DECIMAL(18,2)) AS sales_amount
FROM cur_orders WHERE channel = 'pos'
GROUP BY 1
"""

WEEKDAY_POS_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
b AS (SELECT min(CAST(placed_at AS DATE)) AS s, max(CAST(placed_at AS DATE)) AS e FROM cur_orders),
days AS (SELECT CAST(g.d AS DATE) AS d FROM b, generate_series(b.s, b.e, INTERVAL 1 DAY) AS g(d)),
sales AS (SELECT CAST(placed_at AS DATE) AS d, sum(coalesce(total, 0)) AS amt
          FROM cur_orders WHERE channel = 'pos' AND placed_at IS NOT NULL GROUP BY 1),
w AS (
    SELECT isodow(days.d) AS wd, count(*) AS n, count(*) FILTER (WHERE sales.d IS NULL) AS empty,
           coalesce(sum(sales.amt), 0) AS total
    FROM days LEFT JOIN sales ON sales.d = days.d
    GROUP BY 1
),
a AS (
    SELECT wd, n, empty,
           CAST(sign(total) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + n) // (2 * n)) / 100.0
                AS DECIMAL(18,2)) AS average_sales
    FROM w
)
SELECT CAST(wd AS INTEGER) AS iso_day_of_week,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sábado', 'Domingo'][wd] AS day_name,
       n::BIGINT AS calendar_days, empty::BIGINT AS days_without_sales, average_sales,
       CAST(row_number() OVER (ORDER BY average_sales, wd) AS INTEGER) AS sort_position
FROM a
"""

MONTHLY_PAID_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, channel, count(*)::BIGINT AS paid_orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS paid_revenue,
       CAST(sign(sum(total)) * ((2 * abs(CAST(sum(total) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) / 100.0
            AS DECIMAL(18,2)) AS average_ticket
FROM cur_orders WHERE status = 'paid'
GROUP BY 1, 2
"""

PRODUCT_SALES_RANKING_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
s AS (
    SELECT p.id AS product_id, any_value(p.name) AS product_name, sum(l.quantity)::BIGINT AS units,
           CAST(sum(l.line_total) AS DECIMAL(18,2)) AS line_revenue, count(DISTINCT l.order_id)::BIGINT AS orders
    FROM cur_lines l
    JOIN cur_orders o ON o.id = l.order_id AND o.status = 'paid'
    JOIN catalog_variants v ON v.id = l.product_variant_id
    JOIN catalog_products p ON p.id = v.product_id
    GROUP BY p.id
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS ranking_position,
       product_id, product_name, units, line_revenue, orders
FROM s
"""

CATEGORY_MONTHLY_UNITS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
a AS (
    SELECT p.category_id, CAST(date_trunc('month', o.placed_at) AS DATE) AS month,
           sum(l.quantity)::BIGINT AS units, CAST(sum(l.line_total) AS DECIMAL(18,2)) AS line_revenue
    FROM cur_lines l
    JOIN cur_orders o ON o.id = l.order_id AND o.status = 'paid'
    JOIN catalog_variants v ON v.id = l.product_variant_id
    JOIN catalog_products p ON p.id = v.product_id
    WHERE p.category_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.category_id, c.name AS category_name, a.month, a.units, a.line_revenue
FROM a LEFT JOIN categories c ON c.id = a.category_id
"""

SALESPERSON_PERFORMANCE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
a AS (SELECT salesperson_id, count(*) AS n, sum(total) AS s FROM cur_orders
      WHERE status = 'paid' AND salesperson_id IS NOT NULL GROUP BY salesperson_id)
SELECT a.salesperson_id, e.full_name, e.is_active, a.n::BIGINT AS paid_orders,
       CAST(a.s AS DECIMAL(18,2)) AS paid_revenue,
       CAST(sign(a.s) * ((2 * abs(CAST(a.s * 100 AS HUGEINT)) + a.n) // (2 * a.n)) / 100.0 AS DECIMAL(18,2))
         AS average_ticket
FROM a LEFT JOIN employees e ON e.id = a.salesperson_id
"""

LOCATION_MONTHLY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
a AS (SELECT location_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, count(*) AS n, sum(total) AS s
      FROM cur_orders WHERE status = 'paid' GROUP BY 1, 2)
SELECT a.location_id, l.name AS location_name, l.location_type, a.month, a.n::BIGINT AS paid_orders,
       CAST(a.s AS DECIMAL(18,2)) AS paid_revenue
FROM a LEFT JOIN store_locations l ON l.id = a.location_id
"""

DAILY_DATE_SERIES_SQL = """
WITH b AS (SELECT min(CAST(placed_at AS DATE)) AS s, max(CAST(placed_at AS DATE)) AS e FROM shop_orders)
SELECT CAST(g.d AS DATE) AS date FROM b, generate_series(b.s, b.e, INTERVAL 1 DAY) AS g(d)
"""
