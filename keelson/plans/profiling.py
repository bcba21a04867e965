"""Exploratory profiling and data-quality reports over raw tables as stored.

Every report is one aggregate (or a union of one-row aggregates), so profiling a
table costs one scan rather than one job per question.  Repeated rows and
older versions count: these reports describe the export, not the business.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.money import MONEY, money_average, percent_half_up
from keelson.functions.quantiles import approx_quantiles, exact_quantiles
from keelson.operators.ranking import extremes
from keelson.operators.versions import current_orders, unique_lines
from keelson.plans.customers import CURRENT_ORDERS_CTE
from keelson.session import checkpoint_root
from keelson.sources.tables import ORDER_LINES, RAW_COLUMNS, RAW_TABLES, SHOP_ORDERS, SHOPPERS, Sources, read_table

IQR_K = 1.5
MONEY_TOLERANCE = "0.01"


def table_overview(orders: DataFrame, date_col: str = "created_at", value_col: str = "total") -> DataFrame:
    """Rows, columns, creation-date range and the range and mean of ``value_col``."""
    agg = orders.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.to_date(date_col)).alias("min_created_date"),
        F.max(F.to_date(date_col)).alias("max_created_date"),
        F.min(value_col).alias("min_total"),
        F.max(value_col).alias("max_total"),
        F.sum(value_col).alias("_sum"),
        F.count(value_col).alias("_n"),
    )
    return agg.select(
        "row_count", F.lit(len(orders.columns)).cast("int").alias("column_count"), "min_created_date",
        "max_created_date", F.col("min_total").cast(MONEY), F.col("max_total").cast(MONEY),
        money_average("_sum", "_n").alias("mean_total"))


def iqr_fences(orders: DataFrame, col: str = "total", k: float = IQR_K,
               approximate: bool = False) -> dict[str, float | None]:
    """Quartiles and Tukey fences of ``col`` (a few scalars on the driver).

    Exact by default; ``approximate`` uses one ``percentile_approx`` pass
    (rank error about n / 10,000) for very large tables.
    """
    if approximate:
        row = approx_quantiles(orders, col, [0.25, 0.75]).first()
        p25, p75 = row["p25"], row["p75"]
    else:
        (p25, p75), _ = exact_quantiles(orders, col, [0.25, 0.75])
    if p25 is None:
        return {"p25": None, "p75": None, "iqr": None, "lower_fence": None, "upper_fence": None}
    iqr = p75 - p25
    return {"p25": p25, "p75": p75, "iqr": iqr, "lower_fence": p25 - k * iqr, "upper_fence": p75 + k * iqr}


def _outside(col: str, fences: Mapping[str, float | None]):
    if fences["lower_fence"] is None:
        return F.lit(False)
    x = F.col(col).cast("double")
    return (x < F.lit(fences["lower_fence"])) | (x > F.lit(fences["upper_fence"]))


def iqr_summary(orders: DataFrame, col: str = "total", k: float = IQR_K, approximate: bool = False) -> DataFrame:
    """Quartiles, IQR, fences, outlier count and share of all rows (nulls in the denominator)."""
    f = iqr_fences(orders, col, k, approximate)
    agg = orders.agg(F.count_if(_outside(col, f)).alias("outlier_count"), F.count(F.lit(1)).alias("_rows"))
    return agg.select(
        *[F.lit(f[name]).cast("double").alias(name) for name in ("p25", "p75", "iqr", "lower_fence", "upper_fence")],
        F.col("outlier_count").cast("long"),
        percent_half_up("outlier_count", "_rows").alias("outlier_pct"))


def iqr_outliers(orders: DataFrame, col: str = "total", k: float = IQR_K, n: int = 5,
                 key: str = "id") -> DataFrame:
    """The ``n`` smallest and ``n`` largest values strictly outside the fences."""
    f = iqr_fences(orders, col, k)
    out = orders.filter(_outside(col, f)).select(key, col)
    ex = extremes(out, col, [F.col(key).asc()], n, "side", "position")
    return ex.select("side", "position", key, col)


def approx_total_quartiles(orders: DataFrame, col: str = "total", accuracy: int = 10000) -> DataFrame:
    """Approximate p25 and p75 for very large tables (one bounded-memory sketch per task)."""
    return approx_quantiles(orders, col, [0.25, 0.75], accuracy)


def null_profile(df: DataFrame, only_with_nulls: bool = False) -> DataFrame:
    """Per column: type, non-null and null counts, null percentage (one scan, then unpivot)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"_n{i}").alias("null_count"))
        for i, (c, t) in enumerate(df.dtypes)])).alias("_c"))
    out = stacked.select(
        "_c.column_name", "_c.data_type",
        (F.col("_rows") - F.col("_c.null_count")).cast("long").alias("non_null_count"),
        F.col("_c.null_count").cast("long").alias("null_count"),
        percent_half_up("_c.null_count", "_rows").alias("null_pct"))
    return out.filter(F.col("null_count") > 0) if only_with_nulls else out


def _distinct_with_null(col: str):
    """Distinct values of ``col`` with null counted as one value."""
    return F.count_distinct(F.col(col)) + F.when(F.count_if(F.col(col).isNull()) > 0, 1).otherwise(0)


def duplicate_profile(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table: rows, repeated keys and repeated whole rows (occurrences after the first).

    Rows are grouped whole once, with their copies counted before the shuffle;
    the keys are then counted from those groups.
    """
    parts = []
    for name, df in tables.items():
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        keys = rows.groupBy(key).agg(F.sum("_copies").alias("_n"), F.count(F.lit(1)).alias("_rows"))
        total = F.coalesce(F.sum("_n"), F.lit(0))
        parts.append(keys.agg(
            total.alias("row_count"), (total - F.count(F.lit(1))).alias("duplicate_keys"),
            (total - F.coalesce(F.sum("_rows"), F.lit(0))).alias("duplicate_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "duplicate_keys", "duplicate_rows"))
    return _union(parts)


def source_summary(tables: Mapping[str, DataFrame], expected_rows: Mapping[str, int] | None = None,
                   key: str = "id") -> DataFrame:
    """Per raw table: rows vs an optional expectation, columns, key duplicates, null cells."""
    expected_rows = expected_rows or {}
    parts = []
    for name, df in tables.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), _distinct_with_null(key).alias("_keys"),
                     nulls.alias("null_cells"))
        exp = expected_rows.get(name)
        exp_col = F.lit(exp).cast("long")
        parts.append(agg.select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long"), exp_col.alias("expected_rows"),
            (exp_col.isNull() | (exp_col == F.col("row_count"))).alias("rows_match"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            (F.col("row_count") - F.col("_keys")).cast("long").alias("key_duplicates"),
            F.col("null_cells").cast("long")))
    return _union(parts)


def nulls_by_group(orders: DataFrame, group: str = "channel", col: str = "salesperson_id") -> DataFrame:
    """Per group value (exact; null is a group): rows with and without ``col``."""
    return orders.groupBy(group).agg(
        F.count_if(F.col(col).isNotNull()).cast("long").alias("with_salesperson"),
        F.count_if(F.col(col).isNull()).cast("long").alias("without_salesperson"))


def money_checks(orders: DataFrame, tol: str = MONEY_TOLERANCE) -> DataFrame:
    """Counts of inconsistent order money; comparisons with a null never fail."""
    t = F.lit(tol).cast("decimal(18,2)")
    sub, disc, tot = F.col("subtotal"), F.col("discount_amount"), F.col("total")
    return orders.agg(
        F.count_if(F.abs(sub - disc - tot) > t).cast("long").alias("money_mismatch"),
        F.count_if(tot > sub).cast("long").alias("total_gt_subtotal"),
        F.count_if(disc > sub).cast("long").alias("discount_gt_subtotal"),
        (F.count_if(sub < 0) + F.count_if(disc < 0) + F.count_if(tot < 0)).cast("long").alias("negative_cells"))


def value_domains(orders: DataFrame, cols: Sequence[str] = ("channel", "status")) -> DataFrame:
    """Distinct values (exact; null included) of the given text columns, with occurrences."""
    stacked = orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_v"))
    return (stacked.groupBy("_v.column_name", "_v.value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("column_name", "value", "occurrences"))


def timestamp_checks(orders: DataFrame) -> DataFrame:
    """Null timestamps per column and rows updated before they were created."""
    return orders.agg(
        F.count_if(F.col("placed_at").isNull()).cast("long").alias("null_placed_at"),
        F.count_if(F.col("created_at").isNull()).cast("long").alias("null_created_at"),
        F.count_if(F.col("updated_at").isNull()).cast("long").alias("null_updated_at"),
        F.count_if(F.col("updated_at") < F.col("created_at")).cast("long").alias("updated_before_created"))


def orders_without_lines(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Current orders that no order line points to."""
    cur = current_orders(shop_orders, ["status", "channel", "total"])
    with_lines = order_lines.select(F.col("order_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return cur.join(with_lines, "id", "left_anti").select(
        F.col("id").alias("order_id"), "status", "channel", "total")


def orders_eda_report(orders: DataFrame, tol: str = MONEY_TOLERANCE, k: float = IQR_K) -> DataFrame:
    """One-row quality report: size, ranges, IQR outliers, duplicates, salespeople, money, timestamps.

    The quartiles are separate jobs.  Only the duplicates need whole rows; they
    come from a subquery, everything else from one narrow scan.
    """
    f = iqr_fences(orders, "total", k)
    repeated = duplicate_profile({SHOP_ORDERS: orders}).select(F.struct("duplicate_keys", "duplicate_rows")).scalar()
    t = F.lit(tol).cast("decimal(18,2)")
    sub, disc, tot = F.col("subtotal"), F.col("discount_amount"), F.col("total")
    agg = orders.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.to_date("created_at")).alias("min_created_date"),
        F.max(F.to_date("created_at")).alias("max_created_date"),
        F.min("total").cast(MONEY).alias("min_total"), F.max("total").cast(MONEY).alias("max_total"),
        F.sum("total").alias("_sum"), F.count("total").alias("_n"),
        F.count_if(_outside("total", f)).alias("outlier_count"),
        F.count_if((F.col("channel") == "ecommerce") & F.col("salesperson_id").isNull())
        .alias("ecommerce_without_salesperson"),
        F.count_if(F.abs(sub - disc - tot) > t).alias("money_mismatch"),
        (F.count_if(sub < 0) + F.count_if(disc < 0) + F.count_if(tot < 0)).alias("negative_cells"),
        F.count_if(F.col("updated_at") < F.col("created_at")).alias("updated_before_created"),
    )
    return agg.select(
        F.col("row_count").cast("long"), F.lit(len(orders.columns)).cast("int").alias("column_count"),
        "min_created_date", "max_created_date", "min_total", "max_total",
        money_average("_sum", "_n").alias("mean_total"),
        F.lit(f["p25"]).cast("double").alias("p25"), F.lit(f["p75"]).cast("double").alias("p75"),
        F.lit(f["upper_fence"]).cast("double").alias("upper_fence"),
        F.col("outlier_count").cast("long"), percent_half_up("outlier_count", "row_count").alias("outlier_pct"),
        repeated["duplicate_keys"].cast("long").alias("duplicate_keys"),
        repeated["duplicate_rows"].cast("long").alias("duplicate_rows"),
        F.col("ecommerce_without_salesperson").cast("long"), F.col("money_mismatch").cast("long"),
        F.col("negative_cells").cast("long"), F.col("updated_before_created").cast("long"))


def suspicious_orders(shop_orders: DataFrame, order_lines: DataFrame, shoppers: DataFrame,
                      tol: str = MONEY_TOLERANCE, k: float = IQR_K) -> DataFrame:
    """One row per current order and consistency rule that it breaks; nothing is removed or corrected.

    The current orders are stored once in the shared checkpoint folder, since
    the quartiles of their totals need several passes.  A comparison with a
    missing value breaks no rule.
    """
    checkpoint_root(shop_orders.sparkSession)
    orders = current_orders(shop_orders, ["customer_id", "status", "subtotal", "discount_amount", "total",
                                          "created_at"]).checkpoint()
    fences = iqr_fences(orders, "total", k)
    sums = (unique_lines(order_lines.select("id", "order_id", "line_total"))
            .groupBy("order_id").agg(F.sum("line_total").alias("_lines")))
    known = shoppers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known"))
    joined = orders.join(sums, orders["id"] == sums["order_id"], "left").drop("order_id").join(known, "customer_id", "left")
    tolerance, zero = F.lit(tol).cast(MONEY), F.lit(0)
    subtotal, discount, total = F.col("subtotal"), F.col("discount_amount"), F.col("total")
    rules = {
        "money_mismatch": F.abs(subtotal - discount - total) > tolerance,
        "discount_above_subtotal": discount > subtotal,
        "negative_amount": (subtotal < zero) | (discount < zero) | (total < zero),
        "updated_before_created": F.col("updated_at") < F.col("created_at"),
        "lines_mismatch": F.abs(subtotal - F.coalesce(F.col("_lines"), zero)) > tolerance,
        "unknown_customer": F.col("_known").isNull(),
        "total_outlier": _outside("total", fences),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return joined.select(F.col("id").alias("order_id"), F.explode(broken).alias("rule"), "status", "total")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def _orders(spark, root):
    return read_table(spark, root, SHOP_ORDERS)


def table_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return table_overview(_orders(spark, root))


def order_total_iqr_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return iqr_summary(_orders(spark, root))


def order_total_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return iqr_outliers(_orders(spark, root))


def approx_order_total_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_total_quartiles(_orders(spark, root))


def column_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(_orders(spark, root))


def duplicate_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_profile(Sources(spark, root).all())


def source_table_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return source_summary(Sources(spark, root).all())


def salesperson_null_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return nulls_by_group(_orders(spark, root))


def order_money_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return money_checks(_orders(spark, root))


def order_value_domains_job(spark: SparkSession, root: str) -> DataFrame:
    return value_domains(_orders(spark, root))


def order_timestamp_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return timestamp_checks(_orders(spark, root))


def orders_without_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_without_lines(_orders(spark, root), read_table(spark, root, ORDER_LINES))


def suspicious_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return suspicious_orders(_orders(spark, root), read_table(spark, root, ORDER_LINES),
                             read_table(spark, root, SHOPPERS))


def orders_eda_report_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_eda_report(_orders(spark, root))


# ---------------------------------------------------------------- DuckDB statements

_HALF_UP_PCT = "CAST(((20000 * {a} + {b}) // (2 * {b})) / 100.0 AS DOUBLE)"

TABLE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS row_count, 13 AS column_count,
       min(CAST(created_at AS DATE)) AS min_created_date, max(CAST(created_at AS DATE)) AS max_created_date,
       min(total) AS min_total, max(total) AS max_total,
       CAST(sign(sum(total)) * ((2 * abs(CAST(sum(total) * 100 AS HUGEINT)) + count(total)) // (2 * count(total)))
            / 100.0 AS DECIMAL(18,2)) AS mean_total
FROM shop_orders
"""

_QUARTILES_CTE = """q AS (
    SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total AS DOUBLE), 0.75) AS p75
    FROM shop_orders
), f AS (SELECT p25, p75, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q)"""

ORDER_TOTAL_IQR_SUMMARY_SQL = f"""
WITH {_QUARTILES_CTE},
c AS (SELECT count(*) FILTER (WHERE CAST(total AS DOUBLE) < f.lo OR CAST(total AS DOUBLE) > f.hi) AS o,
             count(*) AS n FROM shop_orders, f)
SELECT f.p25, f.p75, f.iqr, f.lo AS lower_fence, f.hi AS upper_fence, c.o::BIGINT AS outlier_count,
       {_HALF_UP_PCT.format(a='c.o', b='c.n')} AS outlier_pct
FROM f, c
"""

ORDER_TOTAL_OUTLIERS_SQL = f"""
WITH {_QUARTILES_CTE},
o AS (SELECT id, total FROM shop_orders, f WHERE CAST(total AS DOUBLE) < f.lo OR CAST(total AS DOUBLE) > f.hi),
s AS (SELECT 'smallest' AS side, row_number() OVER (ORDER BY total, id) AS position, id, total FROM o),
l AS (SELECT 'largest' AS side, row_number() OVER (ORDER BY total DESC, id) AS position, id, total FROM o)
SELECT side, CAST(position AS INTEGER) AS position, id, total FROM s WHERE position <= 5
UNION ALL
SELECT side, CAST(position AS INTEGER) AS position, id, total FROM l WHERE position <= 5
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, "
    f"{_HALF_UP_PCT.format(a=f'(count(*) - count({c}))', b='count(*)')} AS null_pct FROM shop_orders"
    for c, t in [("id", "bigint"), ("order_number", "string"), ("channel", "string"), ("customer_id", "bigint"),
                 ("salesperson_id", "bigint"), ("location_id", "bigint"), ("status", "string"),
                 ("subtotal", "decimal(18,2)"), ("discount_amount", "decimal(18,2)"), ("total", "decimal(18,2)"),
                 ("placed_at", "timestamp_ntz"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz")]
)

DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM {t})))::BIGINT AS duplicate_keys, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows FROM {t}"
    for t in RAW_TABLES
)

SALESPERSON_NULL_BY_CHANNEL_SQL = """
SELECT channel, count(salesperson_id)::BIGINT AS with_salesperson,
       (count(*) - count(salesperson_id))::BIGINT AS without_salesperson
FROM shop_orders GROUP BY channel
"""

ORDER_MONEY_CHECKS_SQL = """
SELECT count(*) FILTER (WHERE abs(subtotal - discount_amount - total) > 0.01)::BIGINT AS money_mismatch,
       count(*) FILTER (WHERE total > subtotal)::BIGINT AS total_gt_subtotal,
       count(*) FILTER (WHERE discount_amount > subtotal)::BIGINT AS discount_gt_subtotal,
       (count(*) FILTER (WHERE subtotal < 0) + count(*) FILTER (WHERE discount_amount < 0)
        + count(*) FILTER (WHERE total < 0))::BIGINT AS negative_cells
FROM shop_orders
"""

ORDER_VALUE_DOMAINS_SQL = """
SELECT 'channel' AS column_name, channel AS value, count(*)::BIGINT AS occurrences FROM shop_orders GROUP BY channel
UNION ALL
SELECT 'status', status, count(*)::BIGINT FROM shop_orders GROUP BY status
"""

ORDER_TIMESTAMP_CHECKS_SQL = """
SELECT (count(*) - count(placed_at))::BIGINT AS null_placed_at, (count(*) - count(created_at))::BIGINT AS null_created_at,
       (count(*) - count(updated_at))::BIGINT AS null_updated_at,
       count(*) FILTER (WHERE updated_at < created_at)::BIGINT AS updated_before_created
FROM shop_orders
"""

ORDERS_WITHOUT_LINES_SQL = """
WITH cur_orders AS (
    SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT id AS order_id, status, channel, total FROM cur_orders
WHERE id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
"""

SOURCE_TABLE_SUMMARY_SQL_TEMPLATE = (
    "SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, CAST(NULL AS BIGINT) AS expected_rows, "
    "true AS rows_match, {ncols} AS column_count, "
    "(count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM {t})))::BIGINT AS key_duplicates, "
    "({nulls})::BIGINT AS null_cells FROM {t}"
)

SOURCE_TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    SOURCE_TABLE_SUMMARY_SQL_TEMPLATE.format(
        t=t, ncols=len(cols), nulls=" + ".join(f"(count(*) - count({c}))" for c in cols))
    for t, cols in RAW_COLUMNS.items()
)

ORDERS_EDA_REPORT_SQL = f"""
WITH {_QUARTILES_CTE},
a AS (
    SELECT count(*) AS n, min(CAST(created_at AS DATE)) AS min_created_date,
           max(CAST(created_at AS DATE)) AS max_created_date, min(total) AS min_total, max(total) AS max_total,
           sum(total) AS s, count(total) AS nt,
           count(*) FILTER (WHERE channel = 'ecommerce' AND salesperson_id IS NULL) AS ews,
           count(*) FILTER (WHERE abs(subtotal - discount_amount - total) > 0.01) AS mm,
           count(*) FILTER (WHERE subtotal < 0) + count(*) FILTER (WHERE discount_amount < 0)
             + count(*) FILTER (WHERE total < 0) AS neg,
           count(*) FILTER (WHERE updated_at < created_at) AS ubc
    FROM shop_orders
),
o AS (SELECT count(*) AS o FROM shop_orders, f WHERE CAST(total AS DOUBLE) < f.lo OR CAST(total AS DOUBLE) > f.hi),
k AS (SELECT count(*) AS k FROM (SELECT DISTINCT id FROM shop_orders)),
r AS (SELECT count(*) AS r FROM (SELECT DISTINCT * FROM shop_orders))
SELECT a.n::BIGINT AS row_count, 13 AS column_count, a.min_created_date, a.max_created_date, a.min_total,
       a.max_total,
       CAST(sign(a.s) * ((2 * abs(CAST(a.s * 100 AS HUGEINT)) + a.nt) // (2 * a.nt)) / 100.0 AS DECIMAL(18,2))
         AS mean_total,
       f.p25, f.p75, f.hi AS upper_fence, o.o::BIGINT AS outlier_count,
       {_HALF_UP_PCT.format(a='o.o', b='a.n')} AS outlier_pct,
       (a.n - k.k)::BIGINT AS duplicate_keys, (a.n - r.r)::BIGINT AS duplicate_rows,
       a.ews::BIGINT AS ecommerce_without_salesperson, a.mm::BIGINT AS money_mismatch,
       a.neg::BIGINT AS negative_cells, a.ubc::BIGINT AS updated_before_created
FROM a, f, o, k, r
"""

SUSPICIOUS_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, q AS (
    SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total AS DOUBLE), 0.75) AS p75
    FROM cur_orders
), sums AS (SELECT order_id, sum(line_total) AS lines FROM cur_lines GROUP BY 1),
o AS (SELECT c.*, coalesce(s.lines, 0) AS lines FROM cur_orders c LEFT JOIN sums s ON s.order_id = c.id)
SELECT id AS order_id, 'money_mismatch' AS rule, status, total FROM o WHERE abs(subtotal - discount_amount - total) > 0.01
UNION ALL SELECT id, 'discount_above_subtotal', status, total FROM o WHERE discount_amount > subtotal
UNION ALL SELECT id, 'negative_amount', status, total FROM o WHERE subtotal < 0 OR discount_amount < 0 OR total < 0
UNION ALL SELECT id, 'updated_before_created', status, total FROM o WHERE updated_at < created_at
UNION ALL SELECT id, 'lines_mismatch', status, total FROM o WHERE abs(subtotal - lines) > 0.01
UNION ALL SELECT id, 'unknown_customer', status, total FROM o
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.id = customer_id)
UNION ALL SELECT id, 'total_outlier', status, total FROM o, q
WHERE CAST(total AS DOUBLE) < p25 - 1.5 * (p75 - p25) OR CAST(total AS DOUBLE) > p75 + 1.5 * (p75 - p25)
"""
