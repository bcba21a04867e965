"""Customer analytics: paid metrics, category diversity and the loyal-customer reports.

Business rules shared by every job here:

* orders are reduced to their current version (latest ``updated_at`` per id);
* a sale is an order whose status is exactly ``'paid'``;
* revenue is computed at order grain from ``shop_orders.total`` -- order totals
  are never copied down to item grain, so joins with lines cannot multiply it;
* a line's category comes through its variant and product.

Money is kept in ``decimal(18,2)``; averages are rounded half up once, at the end,
while rankings use the unrounded ratio.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.money import MONEY, money_average
from keelson.operators.ranking import rank_small, top_k
from keelson.operators.versions import current_orders, unique_lines
from keelson.sources.tables import (
    CATALOG_PRODUCTS, CATALOG_VARIANTS, CATEGORIES, ORDER_LINES, SHOP_ORDERS, SHOPPERS,
    read_table,
)

log = logging.getLogger(__name__)

PAID = ("paid",)
MIN_CATEGORIES = 13
TOP_K = 10
SHOPPER_ATTRIBUTES = (
    "person_type", "legal_name", "trade_name", "tax_id", "state_registration", "email",
    "phone", "is_active",
)


# ---------------------------------------------------------------- building blocks

def sale_orders(shop_orders: DataFrame, statuses: Sequence[str] = PAID,
                columns: Sequence[str] = ("customer_id", "total")) -> DataFrame:
    """Current orders whose status is one of ``statuses`` (exact match)."""
    cur = current_orders(shop_orders, list(columns), {"_sale": F.col("status").isin(*statuses)})
    return cur.filter(F.col("_sale")).select("id", *columns)


def variant_categories(variants: DataFrame, products: DataFrame, categories: DataFrame | None,
                       require_category: bool = True) -> DataFrame:
    """Variant id -> (product id, category id, category name).

    With ``require_category`` the category row must exist (inner join);
    otherwise only a non-null ``category_id`` is required and the name may be
    null.  The result has one row per variant at most, because variants,
    products and categories are unique by id.
    """
    v = variants.select(F.col("id").alias("product_variant_id"), "product_id")
    p = products.select(F.col("id").alias("product_id"), "category_id")
    vc = v.join(p, "product_id").filter(F.col("category_id").isNotNull())
    if categories is not None:
        c = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
        vc = vc.join(c, "category_id", "inner" if require_category else "left")
    return vc


def sale_lines(orders: DataFrame, order_lines: DataFrame, line_columns: Sequence[str] = ()) -> DataFrame:
    """Lines (one per line id) of the given orders, with the order's customer."""
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id", *line_columns))
    o = orders.select(F.col("id").alias("order_id"), "customer_id")
    return lines.drop("id").join(o, "order_id")


# ---------------------------------------------------------------- metrics

def customer_paid_metrics(shop_orders: DataFrame, statuses: Sequence[str] = PAID,
                          keep_ratio: bool = False) -> DataFrame:
    """Per customer: paid orders, paid revenue and average ticket at order grain.

    A null ``customer_id`` forms its own row.  ``keep_ratio`` adds the
    unrounded ticket ``_ticket`` used for ranking.
    """
    paid = sale_orders(shop_orders, statuses, ("customer_id", "total"))
    agg = paid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.sum("total").alias("_revenue")
    )
    return ticket_figures(agg, keep_ratio)


def ticket_figures(sums: DataFrame, keep_ratio: bool = False) -> DataFrame:
    """The paid metrics of ``sums(customer_id, paid_orders, _revenue)``."""
    cols = [
        "customer_id", "paid_orders",
        F.col("_revenue").cast(MONEY).alias("paid_revenue"),
        money_average("_revenue", "paid_orders").alias("average_ticket"),
    ]
    if keep_ratio:
        cols.append((F.col("_revenue") / F.col("paid_orders")).alias("_ticket"))
    return sums.select(*cols)


def customer_category_diversity(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame,
                                products: DataFrame, categories: DataFrame, by: str = "id",
                                statuses: Sequence[str] = PAID) -> DataFrame:
    """Per customer: distinct categories (by id or by exact name) in paid lines."""
    if by not in ("id", "name"):
        raise ValueError("by must be 'id' or 'name'")
    key = "category_id" if by == "id" else "category_name"
    vc = variant_categories(variants, products, categories, require_category=True)
    # lines meet the variant -> category map first (the smaller side), so lines
    # without a category are gone before the shuffle join with the orders
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id"))
    categorised = lines.join(vc, "product_variant_id").select("order_id", key)
    orders = sale_orders(shop_orders, statuses, ("customer_id",)).select(
        F.col("id").alias("order_id"), "customer_id")
    joined = categorised.join(orders, "order_id")
    return joined.groupBy("customer_id").agg(F.count_distinct(key).alias("category_diversity"))


def _ticket_and_diversity(shop_orders, order_lines, variants, products, categories, by="id"):
    metrics = customer_paid_metrics(shop_orders, keep_ratio=True).filter(F.col("customer_id").isNotNull())
    diversity = customer_category_diversity(shop_orders, order_lines, variants, products, categories, by)
    return metrics.join(diversity, "customer_id")


def rank_order():
    """Unrounded ticket descending (null last), then customer id ascending."""
    return [F.col("_ticket").desc_nulls_last(), F.col("customer_id").asc()]


def customer_ticket_diversity_ranking(shop_orders, order_lines, variants, products, categories) -> DataFrame:
    """Every paying customer's ticket and diversity, positioned by unrounded ticket.

    Uses a distributed positioning (range sort + per-partition offsets), never
    a single-task window.
    """
    from keelson.operators.ranking import global_positions

    both = _ticket_and_diversity(shop_orders, order_lines, variants, products, categories)
    ranked = global_positions(both, rank_order(), "ranking_position")
    return ranked.select("ranking_position", "customer_id", "average_ticket", "category_diversity")


def loyal_candidates(shop_orders, order_lines, variants, products, categories, by: str = "id",
                     min_categories: int = MIN_CATEGORIES) -> DataFrame:
    """Customers with at least ``min_categories`` categories in paid lines."""
    both = _ticket_and_diversity(shop_orders, order_lines, variants, products, categories, by)
    return both.filter(F.col("category_diversity") >= min_categories)


def loyal_top(shop_orders, order_lines, variants, products, categories, by: str = "id",
              min_categories: int = MIN_CATEGORIES, k: int = TOP_K) -> DataFrame:
    """The ``k`` eligible customers with the highest unrounded ticket, ranked."""
    eligible = loyal_candidates(shop_orders, order_lines, variants, products, categories, by, min_categories)
    return top_k(eligible, rank_order(), k, "ranking_position")


def loyal_customers_top10(shop_orders, order_lines, variants, products, categories, shoppers,
                          min_categories: int = MIN_CATEGORIES, k: int = TOP_K) -> DataFrame:
    """Gold table of the top loyal customers with their shopper attributes.

    The top-k is taken before the shopper lookup, so the lookup joins k rows.
    """
    return with_shopper_attributes(
        loyal_top(shop_orders, order_lines, variants, products, categories, "id", min_categories, k), shoppers)


def with_shopper_attributes(top: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The ranked loyal customers as stored in Gold."""
    attrs = shoppers.select(F.col("id").alias("customer_id"), *SHOPPER_ATTRIBUTES)
    out = top.join(attrs, "customer_id", "left")
    return out.select(
        "customer_id", "paid_orders", "paid_revenue", "average_ticket", "category_diversity",
        *SHOPPER_ATTRIBUTES, "ranking_position",
    )


def loyal_eligible_count(shop_orders, order_lines, variants, products, categories,
                         min_categories: int = MIN_CATEGORIES) -> DataFrame:
    """One row: how many customers meet the loyalty threshold."""
    eligible = loyal_candidates(shop_orders, order_lines, variants, products, categories, "id", min_categories)
    return eligible.agg(F.count(F.lit(1)).alias("eligible_customers"))


def loyal_customers_sql_top10(shop_orders, order_lines, variants, products, categories, shoppers,
                              min_categories: int = MIN_CATEGORIES, k: int = TOP_K) -> DataFrame:
    """The loyal top-k restricted to customers that exist in ``shoppers``."""
    top = loyal_top(shop_orders, order_lines, variants, products, categories, "id", min_categories, k)
    names = shoppers.select(F.col("id").alias("customer_id"), "legal_name")
    kept = top.join(names, "customer_id").drop("ranking_position")
    ranked = rank_small(kept, rank_order(), "ranking_position")
    return ranked.select("ranking_position", "customer_id", "legal_name", "average_ticket")


def loyal_categories_ranking(shop_orders, order_lines, variants, products, categories, shoppers,
                             min_categories: int = MIN_CATEGORIES, k: int = TOP_K) -> DataFrame:
    """Units per category bought in paid orders by the loyal top-k customers."""
    top = loyal_top(shop_orders, order_lines, variants, products, categories, "id", min_categories, k)
    chosen = F.broadcast(top.select("customer_id"))  # at most k rows
    orders = sale_orders(shop_orders, PAID, ("customer_id",)).join(chosen, "customer_id", "left_semi")
    lines = sale_lines(orders, order_lines, ("quantity",))
    vc = variant_categories(variants, products, categories, require_category=False)
    per_category = (
        lines.join(vc, "product_variant_id")
        .groupBy("category_id")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"),
             F.first("category_name").alias("category_name"))
    )
    return ranked_categories(per_category)


def ranked_categories(per_category: DataFrame) -> DataFrame:
    """``per_category(category_id, total_quantity, category_name)``, most units first."""
    ranked = rank_small(per_category, [F.col("total_quantity").desc(), F.col("category_id").asc()],
                        "ranking_position")
    return ranked.select("category_id", "total_quantity", "category_name", "ranking_position")


def top_loyal_category_by_name(shop_orders, order_lines, variants, products, categories,
                               min_categories: int = MIN_CATEGORIES, k: int = TOP_K) -> DataFrame:
    """The one category name with most units bought by the name-diversity top-k."""
    top = loyal_top(shop_orders, order_lines, variants, products, categories, "name", min_categories, k)
    chosen = F.broadcast(top.select("customer_id"))
    orders = sale_orders(shop_orders, PAID, ("customer_id",)).join(chosen, "customer_id", "left_semi")
    lines = sale_lines(orders, order_lines, ("quantity",))
    vc = variant_categories(variants, products, categories, require_category=True)
    per_name = (
        lines.join(vc, "product_variant_id")
        .groupBy("category_name")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"))
    )
    return per_name.orderBy(F.col("total_quantity").desc(), F.col("category_name").asc()).limit(1)


def paid_order_kpis(shop_orders: DataFrame, statuses: Sequence[str] = PAID) -> DataFrame:
    """One row: paid orders, revenue, average ticket and total discount."""
    paid = sale_orders(shop_orders, statuses, ("total", "discount_amount"))
    agg = paid.agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum("total").alias("_revenue"),
        F.sum("discount_amount").alias("_discount"),
    )
    return agg.select(
        "paid_orders",
        F.col("_revenue").cast(MONEY).alias("paid_revenue"),
        money_average("_revenue", "paid_orders").alias("average_ticket"),
        F.col("_discount").cast(MONEY).alias("total_discount"),
    )


def loyalty_reconciliation(shop_orders: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Check that per-customer metrics add up to the headline paid figures.

    Both sides are one-row aggregates; they are stacked and folded into one
    row instead of being joined.
    """
    metrics = customer_paid_metrics(shop_orders).agg(
        F.sum("paid_orders").cast("long").alias("metric_orders"),
        F.sum("paid_revenue").cast(MONEY).alias("metric_revenue"),
    )
    kpis = paid_order_kpis(shop_orders).select(
        F.col("paid_orders").alias("kpi_orders"), F.col("paid_revenue").alias("kpi_revenue"))
    both = metrics.unionByName(kpis, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("metric_orders", "metric_revenue", "kpi_orders", "kpi_revenue")]
    )
    revenue_gap = F.abs(F.coalesce(F.col("metric_revenue"), F.lit(0)) - F.coalesce(F.col("kpi_revenue"), F.lit(0)))
    return both.select(
        F.coalesce(F.col("metric_orders"), F.lit(0)).cast("long").alias("metric_orders"),
        "metric_revenue",
        F.col("kpi_orders").cast("long").alias("kpi_orders"),
        "kpi_revenue",
        ((F.coalesce(F.col("metric_orders"), F.lit(0)) == F.col("kpi_orders"))
         & (revenue_gap <= F.lit(tolerance).cast("decimal(18,2)"))).alias("passed"),
    )


# ---------------------------------------------------------------- jobs over a folder of raw tables

def _catalogue(spark: SparkSession, root: str):
    return (
        read_table(spark, root, SHOP_ORDERS),
        read_table(spark, root, ORDER_LINES),
        read_table(spark, root, CATALOG_VARIANTS),
        read_table(spark, root, CATALOG_PRODUCTS),
        read_table(spark, root, CATEGORIES),
    )


def customer_paid_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_paid_metrics(read_table(spark, root, SHOP_ORDERS))


def customer_category_diversity_job(spark: SparkSession, root: str, by: str = "id") -> DataFrame:
    return customer_category_diversity(*_catalogue(spark, root), by=by)


def customer_ticket_diversity_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_ticket_diversity_ranking(*_catalogue(spark, root))


def loyal_customers_top10_job(spark: SparkSession, root: str) -> DataFrame:
    """The loyal customers' table; how many were eligible is reported in the log, at level INFO."""
    if log.isEnabledFor(logging.INFO):
        log.info("loyal customers: %s", loyal_customer_eligibility_job(spark, root).first().asDict())
    return loyal_customers_top10(*_catalogue(spark, root), read_table(spark, root, SHOPPERS))


def loyal_customers_sql_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return loyal_customers_sql_top10(*_catalogue(spark, root), read_table(spark, root, SHOPPERS))


def loyal_categories_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return loyal_categories_ranking(*_catalogue(spark, root), read_table(spark, root, SHOPPERS))


def top_loyal_category_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    return top_loyal_category_by_name(*_catalogue(spark, root))


def paid_order_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return paid_order_kpis(read_table(spark, root, SHOP_ORDERS))


def loyalty_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_reconciliation(read_table(spark, root, SHOP_ORDERS))


# ---------------------------------------------------------------- DuckDB statements of the same results

CURRENT_ORDERS_CTE = """cur_orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), cur_lines AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id) = 1
)"""

# Half-up division of a two-place decimal sum S by a count N, on integer cents.
_AVG = ("CAST(sign({s}) * ((2 * abs(CAST({s} * 100 AS HUGEINT)) + {n}) // (2 * {n})) / 100.0"
        " AS DECIMAL(18,2))")

CUSTOMER_PAID_METRICS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, count(*)::BIGINT AS paid_orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS paid_revenue,
       {_AVG.format(s='sum(total)', n='count(*)')} AS average_ticket
FROM cur_orders WHERE status = 'paid'
GROUP BY customer_id
"""

_DIVERSITY_CTE = """div_lines AS (
    SELECT o.customer_id, c.id AS category_id, c.name AS category_name
    FROM cur_lines l
    JOIN cur_orders o ON o.id = l.order_id AND o.status = 'paid'
    JOIN catalog_variants v ON v.id = l.product_variant_id
    JOIN catalog_products p ON p.id = v.product_id
    JOIN categories c ON c.id = p.category_id
), metrics AS (
    SELECT customer_id, count(*) AS paid_orders, sum(total) AS revenue,
           sum(total) / count(*) AS ticket
    FROM cur_orders WHERE status = 'paid' GROUP BY customer_id
)"""

CUSTOMER_CATEGORY_DIVERSITY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_DIVERSITY_CTE}
SELECT customer_id, count(DISTINCT category_id)::BIGINT AS category_diversity
FROM div_lines GROUP BY customer_id
"""

CUSTOMER_TICKET_DIVERSITY_RANKING_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_DIVERSITY_CTE},
d AS (SELECT customer_id, count(DISTINCT category_id) AS diversity FROM div_lines GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY m.ticket DESC NULLS LAST, m.customer_id) AS INTEGER) AS ranking_position,
       m.customer_id,
       {_AVG.format(s='m.revenue', n='m.paid_orders')} AS average_ticket,
       d.diversity::BIGINT AS category_diversity
FROM metrics m JOIN d ON d.customer_id = m.customer_id
"""

_LOYAL_TOP_CTE = """d AS (SELECT customer_id, count(DISTINCT category_id) AS diversity
      FROM div_lines GROUP BY customer_id),
top AS (
    SELECT m.*, d.diversity,
           row_number() OVER (ORDER BY m.ticket DESC NULLS LAST, m.customer_id) AS pos
    FROM metrics m JOIN d ON d.customer_id = m.customer_id
    WHERE d.diversity >= 13
    QUALIFY pos <= 10
)"""

LOYAL_CUSTOMERS_TOP10_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_DIVERSITY_CTE}, {_LOYAL_TOP_CTE}
SELECT t.customer_id, t.paid_orders::BIGINT AS paid_orders,
       CAST(t.revenue AS DECIMAL(18,2)) AS paid_revenue,
       {_AVG.format(s='t.revenue', n='t.paid_orders')} AS average_ticket,
       t.diversity::BIGINT AS category_diversity,
       s.person_type, s.legal_name, s.trade_name, s.tax_id, s.state_registration, s.email,
       s.phone, s.is_active, CAST(t.pos AS INTEGER) AS ranking_position
FROM top t LEFT JOIN shoppers s ON s.id = t.customer_id
"""

LOYAL_CUSTOMERS_SQL_TOP10_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_DIVERSITY_CTE}, {_LOYAL_TOP_CTE}
SELECT CAST(row_number() OVER (ORDER BY t.pos) AS INTEGER) AS ranking_position,
       t.customer_id, s.legal_name,
       {_AVG.format(s='t.revenue', n='t.paid_orders')} AS average_ticket
FROM top t JOIN shoppers s ON s.id = t.customer_id
"""

LOYAL_CATEGORIES_RANKING_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_DIVERSITY_CTE}, {_LOYAL_TOP_CTE},
q AS (
    SELECT p.category_id, sum(l.quantity) AS total_quantity
    FROM cur_lines l
    JOIN cur_orders o ON o.id = l.order_id AND o.status = 'paid'
    JOIN top t ON t.customer_id = o.customer_id
    JOIN catalog_variants v ON v.id = l.product_variant_id
    JOIN catalog_products p ON p.id = v.product_id
    WHERE p.category_id IS NOT NULL
    GROUP BY p.category_id
)
SELECT q.category_id, q.total_quantity::BIGINT AS total_quantity, c.name AS category_name,
       CAST(row_number() OVER (ORDER BY q.total_quantity DESC, q.category_id) AS INTEGER) AS ranking_position
FROM q LEFT JOIN categories c ON c.id = q.category_id
"""

TOP_LOYAL_CATEGORY_BY_NAME_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_DIVERSITY_CTE},
d AS (SELECT customer_id, count(DISTINCT category_name) AS diversity FROM div_lines GROUP BY customer_id),
top AS (
    SELECT m.customer_id FROM metrics m JOIN d ON d.customer_id = m.customer_id
    WHERE d.diversity >= 13
    ORDER BY m.ticket DESC NULLS LAST, m.customer_id LIMIT 10
)
SELECT c.name AS category_name, sum(l.quantity)::BIGINT AS total_quantity
FROM cur_lines l
JOIN cur_orders o ON o.id = l.order_id AND o.status = 'paid'
JOIN top t ON t.customer_id = o.customer_id
JOIN catalog_variants v ON v.id = l.product_variant_id
JOIN catalog_products p ON p.id = v.product_id
JOIN categories c ON c.id = p.category_id
GROUP BY c.name
ORDER BY total_quantity DESC, category_name
LIMIT 1
"""

PAID_ORDER_KPIS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT count(*)::BIGINT AS paid_orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS paid_revenue,
       CASE WHEN count(*) = 0 THEN NULL ELSE {_AVG.format(s='sum(total)', n='count(*)')} END AS average_ticket,
       CAST(sum(discount_amount) AS DECIMAL(18,2)) AS total_discount
FROM cur_orders WHERE status = 'paid'
"""

LOYALTY_RECONCILIATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT customer_id, count(*) AS n, sum(total) AS r FROM cur_orders WHERE status = 'paid' GROUP BY customer_id),
a AS (SELECT coalesce(sum(n), 0)::BIGINT AS metric_orders, CAST(sum(r) AS DECIMAL(18,2)) AS metric_revenue FROM m),
k AS (SELECT count(*)::BIGINT AS kpi_orders, CAST(sum(total) AS DECIMAL(18,2)) AS kpi_revenue
      FROM cur_orders WHERE status = 'paid')
SELECT a.metric_orders, a.metric_revenue, k.kpi_orders, k.kpi_revenue,
       (a.metric_orders = k.kpi_orders
        AND abs(coalesce(a.metric_revenue, 0) - coalesce(k.kpi_revenue, 0)) <= 0.01) AS passed
FROM a, k
"""


def loyal_customer_eligibility_job(spark: SparkSession, root: str) -> DataFrame:
    """One row: customers meeting the loyalty threshold, the count the loyal build reports."""
    return loyal_eligible_count(*_catalogue(spark, root))


LOYAL_CUSTOMER_ELIGIBILITY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_DIVERSITY_CTE},
d AS (SELECT customer_id, count(DISTINCT category_id) AS diversity FROM div_lines GROUP BY customer_id)
SELECT count(*)::BIGINT AS eligible_customers
FROM metrics m JOIN d ON d.customer_id = m.customer_id
WHERE d.diversity >= 13
"""
