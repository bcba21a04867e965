"""Monthly demand per product name and a recursive three-month moving-average forecast.

Every product name is forecast in one job: the history of each series is
reduced to its last ``window`` observed months with a per-group top-k, the
recursion is unrolled into column expressions (each prediction feeds the next),
and the predictions are exploded into rows.  No Python runs per row or group.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.calendar import month_start
from keelson.functions.money import int_div
from keelson.operators.ranking import top_k_per_group
from keelson.operators.versions import current_orders, unique_lines
from keelson.plans.customers import CURRENT_ORDERS_CTE as _CUR
from keelson.sources.tables import CATALOG_PRODUCTS, CATALOG_VARIANTS, ORDER_LINES, SHOP_ORDERS, read_table

DEMAND_STATUSES = ("paid", "confirmed")
DEMAND_BEFORE = "2026-04-01"
TRAIN_END = "2025-12-01"   # last training month (first day)
WINDOW = 3
HORIZON = 3
DEFAULT_PRODUCT_NAME = "Sacola Retornável Marujo"

log = logging.getLogger(__name__)


def sales_lines(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame,
                products: DataFrame) -> DataFrame:
    """Every current order with its lines, variant and product; orders without lines kept."""
    o = current_orders(shop_orders, ["customer_id", "status", "channel", "placed_at"]).select(
        F.col("id").alias("order_id"), "customer_id", "status", "channel", "placed_at")
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id", "quantity")).select(
        F.col("id").alias("order_item_id"), "order_id", "product_variant_id", "quantity")
    v = variants.select(F.col("id").alias("product_variant_id"), "product_id",
                        F.col("is_active").alias("is_active_variant"))
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        F.col("is_active").alias("is_active_product"))
    joined = o.join(lines, "order_id", "left").join(v, "product_variant_id", "left").join(p, "product_id", "left")
    return joined.select(
        "order_id", "customer_id", "status", "channel", "placed_at", "order_item_id",
        "product_variant_id", "quantity", "product_id", "is_active_variant", "product_name",
        "is_active_product",
    )


def monthly_demand(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame, products: DataFrame,
                   statuses: Sequence[str] = DEMAND_STATUSES, before: str = DEMAND_BEFORE,
                   product_name: str | None = None) -> DataFrame:
    """Units per (product name, month) from demand lines; months without sales are absent.

    Filters are applied before the joins (status and date on orders, activity
    on variants and products), so only demand rows are shuffled.
    """
    o = (current_orders(shop_orders, ["placed_at"], {"_sale": F.col("status").isin(*statuses)})
         .filter(F.col("_sale") & (F.col("placed_at") < F.lit(dt.datetime.fromisoformat(before))))
         .select(F.col("id").alias("order_id"), month_start("placed_at").alias("month")))
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id", "quantity")).drop("id")
    v = variants.filter(F.col("is_active")).select(F.col("id").alias("product_variant_id"), "product_id")
    p = products.filter(F.col("is_active")).select(F.col("id").alias("product_id"),
                                                   F.col("name").alias("product_name"))
    if product_name is not None:
        p = p.filter(F.col("product_name") == product_name)
    demand = lines.join(v, "product_variant_id").join(p, "product_id").join(o, "order_id")
    return (demand.groupBy("product_name", "month")
            .agg(F.sum("quantity").cast("long").alias("total_quantity")))


def _ceil_div(total: Column, n: int) -> Column:
    """Exact ``ceil(total / n)`` for integers and a positive ``n``."""
    return int_div(total + F.pmod(-total, F.lit(n)), F.lit(n)).cast("long")


def moving_average_forecast(demand: DataFrame, train_end: str = TRAIN_END, window: int = WINDOW,
                            horizon: int = HORIZON) -> DataFrame:
    """Recursive moving-average forecast for every series in ``demand``.

    History is the observed months up to ``train_end`` (gaps skipped), left
    padded with zeros to ``window`` values.  Prediction h is
    ``ceil(sum(last window values) / window)`` and is appended to the history
    before prediction h + 1; actual values after ``train_end`` are never used.
    """
    end = dt.date.fromisoformat(train_end)
    hist = demand.filter(F.col("month") <= F.lit(end))
    last = top_k_per_group(hist, ["product_name"], [F.col("month").desc()], window, "_r")
    packed = last.groupBy("product_name").agg(
        F.sort_array(F.collect_list(F.struct("month", "total_quantity"))).alias("_h"))
    values = F.col("_h.total_quantity")
    padded = F.concat(F.array_repeat(F.lit(0).cast("long"), F.lit(window) - F.size(values)), values)
    series: list[Column] = [padded[i] for i in range(window)]
    preds = []
    for _ in range(horizon):
        total = series[-window]
        for c in series[-window + 1:]:
            total = total + c
        p = _ceil_div(total, window)
        preds.append(p)
        series.append(p)
    rows = F.array(*[
        F.struct(F.add_months(F.lit(end), h + 1).alias("month"), F.lit(h + 1).alias("horizon"),
                 preds[h].alias("predicted_quantity"))
        for h in range(horizon)
    ])
    return packed.select("product_name", F.inline(rows)).select(
        "product_name", "month", F.col("horizon").cast("int").alias("horizon"),
        F.col("predicted_quantity").cast("long").alias("predicted_quantity"))


def forecast_errors(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Actual vs predicted per series and month, matched by name and month (0 if no sales)."""
    actual = demand.select("product_name", "month", F.col("total_quantity").alias("_actual"))
    joined = forecast.join(actual, (forecast["product_name"].eqNullSafe(actual["product_name"]))
                           & (forecast["month"] == actual["month"]), "left")
    a = F.coalesce(F.col("_actual"), F.lit(0)).cast("long")
    return joined.select(
        forecast["product_name"], forecast["month"], a.alias("actual_quantity"),
        F.col("predicted_quantity"), F.abs(a - F.col("predicted_quantity")).cast("long").alias("absolute_error"))


def forecast_summary(errors: DataFrame, keys: Sequence[str] = ("product_name",)) -> DataFrame:
    """MAE, predicted and actual totals and their difference per series."""
    return errors.groupBy(*keys).agg(
        F.avg(F.col("absolute_error").cast("double")).alias("mae"),
        F.sum("predicted_quantity").cast("long").alias("predicted_total"),
        F.sum("actual_quantity").cast("long").alias("actual_total"),
    ).withColumn("difference", (F.col("actual_total") - F.col("predicted_total")).cast("long"))


def product_demand_forecast(shop_orders, order_lines, variants, products,
                            product_name: str = DEFAULT_PRODUCT_NAME) -> DataFrame:
    """One product name's three forecast months scored against actual demand.

    A name without training history still gets a forecast (all zeros).
    """
    demand = monthly_demand(shop_orders, order_lines, variants, products, product_name=product_name)
    spark = shop_orders.sparkSession
    end = dt.date.fromisoformat(TRAIN_END)
    seed = spark.createDataFrame([(product_name, end, 0)], "product_name string, month date, total_quantity long")
    # the zero row at the cut-off month only pads the history: it is the
    # newest value only when the series has no month at or before it, and
    # then all padding is zero anyway
    history = demand.filter(F.col("month") <= F.lit(end))
    padded = history.unionByName(seed.join(history.select("product_name"), "product_name", "left_anti"))
    forecast = moving_average_forecast(padded)
    errors = forecast_errors(forecast, demand)
    return errors.select("month", "actual_quantity", "predicted_quantity", "absolute_error")


def product_name_resolution(products: DataFrame) -> DataFrame:
    """Per exact product name: how many products carry it and the lenient (lowest) id."""
    return (products.filter(F.col("name").isNotNull())
            .groupBy(F.col("name").alias("product_name"))
            .agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("product_id"))
            .withColumn("is_unique", F.col("matches") == 1))


def resolve_product_id(products: DataFrame, name: str, strict: bool = True) -> int:
    """Product id for an exact name.

    Strict lookups fail on zero or several matches; lenient ones take the
    lowest id.  Only a one-row aggregate reaches the driver.
    """
    row = products.filter(F.col("name") == name).agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).first()
    if row["n"] == 0:
        raise ValueError(f"no product is named {name!r}")
    if strict and row["n"] > 1:
        raise ValueError(f"{row['n']} products are named {name!r}")
    return int(row["id"])


# ---------------------------------------------------------------- jobs

def _tables(spark, root):
    return (read_table(spark, root, SHOP_ORDERS), read_table(spark, root, ORDER_LINES),
            read_table(spark, root, CATALOG_VARIANTS), read_table(spark, root, CATALOG_PRODUCTS))


def forecast_sales_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(*_tables(spark, root))


def monthly_product_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_demand(*_tables(spark, root))


def moving_average_forecast_all_job(spark: SparkSession, root: str) -> DataFrame:
    return moving_average_forecast(monthly_demand(*_tables(spark, root)))


def forecast_errors_all_job(spark: SparkSession, root: str) -> DataFrame:
    demand = monthly_demand(*_tables(spark, root))
    return forecast_errors(moving_average_forecast(demand), demand)


def forecast_summary_all_job(spark: SparkSession, root: str) -> DataFrame:
    demand = monthly_demand(*_tables(spark, root))
    return forecast_summary(forecast_errors(moving_average_forecast(demand), demand))


def product_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The three forecast months; their error and totals are reported in the log."""
    errors = product_demand_forecast(*_tables(spark, root))
    months = spark.createDataFrame(errors.collect(), errors.schema)  # one row per forecast month
    log.info("forecast of %s: %s", DEFAULT_PRODUCT_NAME, forecast_summary(months, ()).first().asDict())
    return months


def product_name_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return product_name_resolution(read_table(spark, root, CATALOG_PRODUCTS))


# ---------------------------------------------------------------- DuckDB statements

MONTHLY_DEMAND_CTE = """demand AS (
    SELECT p.name AS product_name, CAST(date_trunc('month', o.placed_at) AS DATE) AS month,
           sum(l.quantity)::BIGINT AS total_quantity
    FROM cur_lines l
    JOIN cur_orders o ON o.id = l.order_id
    JOIN catalog_variants v ON v.id = l.product_variant_id
    JOIN catalog_products p ON p.id = v.product_id
    WHERE o.status IN ('paid', 'confirmed') AND o.placed_at < TIMESTAMP '2026-04-01'
      AND v.is_active AND p.is_active
    GROUP BY 1, 2
)"""

FORECAST_CTE = """hist AS (
    SELECT product_name, list(total_quantity ORDER BY month) AS vals
    FROM demand WHERE month <= DATE '2025-12-01' GROUP BY 1
), abc AS (
    SELECT product_name,
           CASE WHEN len(vals) >= 3 THEN vals[len(vals) - 2] ELSE 0 END AS a,
           CASE WHEN len(vals) >= 2 THEN vals[len(vals) - 1] ELSE 0 END AS b,
           vals[len(vals)] AS c
    FROM hist
), f1 AS (SELECT *, CAST(ceil((a + b + c) / 3.0) AS BIGINT) AS p1 FROM abc),
f2 AS (SELECT *, CAST(ceil((b + c + p1) / 3.0) AS BIGINT) AS p2 FROM f1),
f3 AS (SELECT *, CAST(ceil((c + p1 + p2) / 3.0) AS BIGINT) AS p3 FROM f2),
forecast AS (
    SELECT product_name, DATE '2026-01-01' AS month, 1 AS horizon, p1 AS predicted_quantity FROM f3
    UNION ALL SELECT product_name, DATE '2026-02-01', 2, p2 FROM f3
    UNION ALL SELECT product_name, DATE '2026-03-01', 3, p3 FROM f3
), errors AS (
    SELECT f.product_name, f.month, coalesce(d.total_quantity, 0)::BIGINT AS actual_quantity,
           f.predicted_quantity,
           abs(coalesce(d.total_quantity, 0) - f.predicted_quantity)::BIGINT AS absolute_error
    FROM forecast f LEFT JOIN demand d
      ON d.product_name IS NOT DISTINCT FROM f.product_name AND d.month = f.month
)"""

FORECAST_SALES_LINES_SQL = f"""
WITH {_CUR}
SELECT o.id AS order_id, o.customer_id, o.status, o.channel, o.placed_at,
       l.id AS order_item_id, l.product_variant_id, l.quantity, v.product_id,
       v.is_active AS is_active_variant, p.name AS product_name, p.is_active AS is_active_product
FROM cur_orders o
LEFT JOIN cur_lines l ON l.order_id = o.id
LEFT JOIN catalog_variants v ON v.id = l.product_variant_id
LEFT JOIN catalog_products p ON p.id = v.product_id
"""

MONTHLY_PRODUCT_DEMAND_SQL = f"""
WITH {_CUR}, {MONTHLY_DEMAND_CTE}
SELECT * FROM demand
"""

MOVING_AVERAGE_FORECAST_ALL_SQL = f"""
WITH {_CUR}, {MONTHLY_DEMAND_CTE}, {FORECAST_CTE}
SELECT product_name, month, CAST(horizon AS INTEGER) AS horizon, predicted_quantity FROM forecast
"""

FORECAST_ERRORS_ALL_SQL = f"""
WITH {_CUR}, {MONTHLY_DEMAND_CTE}, {FORECAST_CTE}
SELECT * FROM errors
"""

FORECAST_SUMMARY_ALL_SQL = f"""
WITH {_CUR}, {MONTHLY_DEMAND_CTE}, {FORECAST_CTE}
SELECT product_name, avg(absolute_error)::DOUBLE AS mae,
       sum(predicted_quantity)::BIGINT AS predicted_total,
       sum(actual_quantity)::BIGINT AS actual_total,
       (sum(actual_quantity) - sum(predicted_quantity))::BIGINT AS difference
FROM errors GROUP BY product_name
"""

PRODUCT_NAME_RESOLUTION_SQL = """
SELECT name AS product_name, count(*)::BIGINT AS matches, min(id) AS product_id, count(*) = 1 AS is_unique
FROM catalog_products WHERE name IS NOT NULL GROUP BY name
"""
