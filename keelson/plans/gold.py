"""The Gold star schema: five dimensions, four facts and three result tables.

Each builder is a projection of one raw table (plus lookups for the product
dimension); the checks below are aggregates that can run together, so a full
validation costs a handful of jobs rather than one job per assertion.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.calendar import date_key
from keelson.functions import calendar
from keelson.operators.joins import (
    CardinalityError, assert_unique, join_with_indicator, orphan_count, symmetric_difference, validated_join,
)
from keelson.operators.ranking import top_k
from keelson.operators.versions import current_orders, dealt, unique_lines, unique_lines_by_order
from keelson.plans import customers, recommend
from keelson.plans.forecast import resolve_product_id
from keelson.session import stored
from keelson.sources.tables import (
    BRANDS, CATALOG_PRODUCTS, CATALOG_VARIANTS, CATEGORIES, EMPLOYEES, ORDER_LINES, ORDER_RETURNS,
    RETURN_LINES, SHOP_ORDERS, SHOPPERS, STORE_LOCATIONS, Sources, read_table,
)

log = logging.getLogger(__name__)

# Gold tables in export order, with the key each one is sorted and checked by.
GOLD_KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_id",
    "dim_product": "product_variant_id",
    "dim_location": "location_id",
    "dim_employee": "employee_id",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
    "fact_returns": "return_id",
    "fact_return_items": "return_item_id",
    "aux_loyal_customers": "ranking_position",
    "aux_loyal_categories": "ranking_position",
    "aux_recommendations": "rank",
}

# Tables whose size is fixed by design (a calendar, a top-k, a handful of
# sites and staff) versus those that grow with the business.
BOUNDED_TABLES = ("dim_date", "dim_location", "dim_employee", "aux_loyal_customers",
                  "aux_loyal_categories", "aux_recommendations")

# Foreign-key rules: child table and column, parent table, whether null is a violation.
FOREIGN_KEYS = (
    ("fact_orders", "customer_id", "dim_customer", True),
    ("fact_orders", "location_id", "dim_location", True),
    ("fact_orders", "salesperson_id", "dim_employee", False),
    ("fact_orders", "date_key", "dim_date", True),
    ("fact_order_items", "order_id", "fact_orders", True),
    ("fact_order_items", "product_variant_id", "dim_product", True),
    ("fact_returns", "order_id", "fact_orders", True),
    ("fact_returns", "customer_id", "dim_customer", False),
    ("fact_return_items", "return_id", "fact_returns", True),
    ("fact_return_items", "order_item_id", "fact_order_items", True),
    ("fact_return_items", "exchange_variant_id", "dim_product", False),
    ("dim_employee", "primary_location_id", "dim_location", True),
)

AUDIT = ("created_at", "updated_at")


class UnknownKeyError(ValueError):
    """A reference to a row that does not exist."""


def _rename_id(df: DataFrame, new: str, drop_audit: bool = True) -> DataFrame:
    out = df.withColumnRenamed("id", new)
    return out.drop(*AUDIT) if drop_audit else out


def dim_customer(shoppers: DataFrame) -> DataFrame:
    """One row per shopper; attributes copied unchanged, audit columns dropped.

    The build is rejected if an id is null or repeated.
    """
    if not shoppers.where(F.col("id").isNull()).isEmpty():
        raise CardinalityError("dim_customer: null customer_id")
    assert_unique(shoppers, ["id"], "dim_customer")
    return _rename_id(shoppers, "customer_id")


def dim_location(store_locations: DataFrame) -> DataFrame:
    return _rename_id(store_locations, "location_id")


def dim_employee(employees: DataFrame, store_locations: DataFrame | None = None) -> DataFrame:
    """One row per employee, former staff included; hire and termination as dates.

    With ``store_locations`` the build is rejected if a primary location is unknown.
    """
    if store_locations is not None:
        unknown = orphan_count(employees, "primary_location_id", store_locations, "id", required=False).first()[0]
        if unknown:
            raise UnknownKeyError(f"dim_employee: {unknown} employees of unknown locations")
    out = _rename_id(employees, "employee_id")
    return out.withColumn("hire_date", F.to_date("hire_date")).withColumn(
        "termination_date", F.to_date("termination_date"))


def dim_product(variants: DataFrame, products: DataFrame, categories: DataFrame, brands: DataFrame,
                check_keys: bool = True) -> DataFrame:
    """One row per variant with its product, category and brand attributes.

    All three lookups are many-to-one left joins: unmatched references leave
    nulls and never drop the variant.  With ``check_keys`` the build fails
    when products, categories or brands repeat an id, which would fan out
    variants.
    """
    v = variants.select(
        F.col("id").alias("product_variant_id"), "product_id", "sku", "barcode_ean", "sale_price",
        "cost_price", "weight_kg", "icms_rate", "ipi_rate", F.col("is_active").alias("is_active_variant"))
    p = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "description", "brand_id",
        "category_id", "ncm_code", "unit_of_measure", F.col("is_active").alias("is_active_product"))
    c = categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name"), "slug",
        "parent_category_id", F.col("is_active").alias("is_active_category"))
    b = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name"), "country",
                      F.col("is_active").alias("is_active_brand"))
    out = v
    for key, lookup in (("product_id", p), ("category_id", c), ("brand_id", b)):
        out = validated_join(out, lookup, key, label="dim_product") if check_keys else out.join(lookup, key, "left")
    return out.select(
        "product_variant_id", "product_id", "sku", "barcode_ean", "sale_price", "cost_price", "weight_kg",
        "icms_rate", "ipi_rate", "is_active_variant", "product_name", "description", "brand_id",
        "category_id", "ncm_code", "unit_of_measure", "is_active_product", "category_name", "slug",
        "parent_category_id", "is_active_category", "brand_name", "country", "is_active_brand")


def dim_product_match_report(variants: DataFrame, products: DataFrame, categories: DataFrame,
                             brands: DataFrame) -> DataFrame:
    """One row: variants lacking a product, a category or a brand match."""
    d = variants.select("product_id")
    for lookup, key, kept in ((products, "product_id", ["category_id", "brand_id"]), (categories, "category_id", []),
                              (brands, "brand_id", [])):
        d = join_with_indicator(d, lookup.select(F.col("id").alias(key), *kept), key, f"_{key}")
    return d.agg(F.count(F.lit(1)).alias("variants"), *[
        F.count_if(F.col(f"_{name}_id") == "left_only").alias(f"without_{name}")
        for name in ("product", "category", "brand")])


def fact_orders(shop_orders: DataFrame, in_order: bool = False) -> DataFrame:
    """Current state of every order (all statuses) with a ``yyyyMMdd`` date key.

    ``in_order`` deals the orders in ranges of ids, for tables that are sorted afterwards.
    """
    cur = current_orders(shop_orders, in_order=in_order)
    return cur.select(
        F.col("id").alias("order_id"), "order_number", "channel", "customer_id", "salesperson_id",
        "location_id", "status", "subtotal", "discount_amount", "total", "placed_at",
        date_key("placed_at").alias("date_key"))


def fact_order_items(order_lines: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per order line id, item-level values only."""
    return unique_lines(order_lines, in_order).withColumnRenamed("id", "order_item_id")


def fact_returns(order_returns: DataFrame) -> DataFrame:
    """One row per return; audit timestamps kept."""
    return _rename_id(order_returns, "return_id", drop_audit=False)


def fact_return_items(return_lines: DataFrame) -> DataFrame:
    return _rename_id(return_lines, "return_item_id", drop_audit=False)


def sales_sums(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame,
               products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paid orders summed per customer, and their lines per customer and product, both stored.

    All result tables are built from these sums, so orders and lines are joined once.
    """
    paid = stored(customers.sale_orders(shop_orders).filter(F.col("customer_id").isNotNull()), "paid-orders")
    sales = paid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.count("total").alias("priced_orders"), F.sum("total").alias("revenue"))
    places = (variants.select(F.col("id").alias("product_variant_id"), "product_id")
              .join(products.select(F.col("id").alias("product_id"), "category_id"), "product_id"))
    lines = unique_lines_by_order(order_lines.select("id", "order_id", "product_variant_id", "quantity"))
    bought = lines.join(paid.select(F.col("id").alias("order_id"), "customer_id"), "order_id").join(places, "product_variant_id")
    bought = (dealt(bought.select("customer_id", "product_id", "category_id", "quantity"), "customer_id")
              .groupBy("customer_id", "product_id", "category_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.count("quantity").alias("counted_lines"), F.sum("quantity").alias("units")))
    return stored(sales, "customer-sales"), stored(bought, "customer-products")


def result_tables(sales: DataFrame, bought: DataFrame, catalogue: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The loyal-customer, loyal-category and recommendation tables from the two tables of sums."""
    names = catalogue[CATEGORIES].select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    revenue = F.when(F.col("priced_orders") > 0, F.col("revenue"))
    tickets = customers.ticket_figures(
        sales.filter("paid_orders > 0").select("customer_id", "paid_orders", revenue.alias("_revenue")), keep_ratio=True)
    bought = bought.filter("lines > 0")
    diversity = (bought.join(names, "category_id", "left_semi").groupBy("customer_id")
                 .agg(F.count_distinct("category_id").alias("category_diversity"))
                 .filter(F.col("category_diversity") >= customers.MIN_CATEGORIES))
    # two tables are made from these few rows
    top = stored(top_k(tickets.join(diversity, "customer_id"), customers.rank_order(), customers.TOP_K, "ranking_position"), "loyal-customers")
    units = F.when(F.sum("counted_lines") > 0, F.sum("units"))
    per_category = (bought.filter("category_id IS NOT NULL").join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi")
                    .groupBy("category_id").agg(units.alias("total_quantity"))
                    .join(names, "category_id", "left"))
    return {
        "aux_loyal_customers": customers.with_shopper_attributes(top, catalogue[SHOPPERS]),
        "aux_loyal_categories": customers.ranked_categories(per_category),
        "aux_recommendations": recommend.product_recommendations(
            bought.select("customer_id", "product_id"), catalogue[CATALOG_PRODUCTS]),
    }


def gold_tables(spark: SparkSession, root: str, in_order: bool = False) -> dict[str, DataFrame]:
    """All twelve Gold tables in export order; only the sums behind the result tables and the loyal customers are computed at once."""
    s = Sources(spark, root)
    orders, lines, variants, products, cats = (s.table(SHOP_ORDERS), s.table(ORDER_LINES),
                                               s.table(CATALOG_VARIANTS), s.table(CATALOG_PRODUCTS),
                                               s.table(CATEGORIES))
    results = result_tables(*sales_sums(orders, lines, variants, products),
                            {CATEGORIES: cats, SHOPPERS: s.table(SHOPPERS), CATALOG_PRODUCTS: products})
    return {
        "dim_date": calendar.dim_date(spark),
        "dim_customer": dim_customer(s.table(SHOPPERS)),
        "dim_product": dim_product(variants, products, cats, s.table(BRANDS), check_keys=False),
        "dim_location": dim_location(s.table(STORE_LOCATIONS)),
        "dim_employee": dim_employee(s.table(EMPLOYEES)),
        "fact_orders": fact_orders(orders, in_order),
        "fact_order_items": fact_order_items(lines, in_order),
        "fact_returns": fact_returns(s.table(ORDER_RETURNS)),
        "fact_return_items": fact_return_items(s.table(RETURN_LINES)),
        **results,
    }


# ---------------------------------------------------------------- checks

def _key_uses(tables: Mapping[str, DataFrame], keys: Mapping[str, str], rules: Sequence[tuple]) -> DataFrame:
    """Per keyed table and key value: rows having it as their key, and rows referring to it under each rule.

    Every table is read once and gives its key and all its references together;
    equal values are counted before the shuffle.  Tables go by their number and
    the rules of a table share columns ``use_1``, ``use_2`` ... (see ``_places``),
    so that a counted value takes little memory.
    """
    owners, places = list(keys), _places(rules)
    parts = []
    for name, table in tables.items():
        uses = [(name, keys[name], 0)] if name in keys else []
        uses += [(parent, column, places[i]) for i, (child, column, parent, _) in enumerate(rules) if child == name]
        if uses:
            parts.append(table.select(F.inline(F.array(*[
                F.struct(F.lit(owners.index(owner)).alias("owner"), F.col(column).cast("long").alias("value"), F.lit(use).alias("use"))
                for owner, column, use in uses]))))
    return reduce(DataFrame.unionByName, parts).groupBy("owner", "value").agg(
        F.count_if(F.col("use") == 0).alias("as_key"),
        *[F.count_if(F.col("use") == i).alias(f"use_{i}") for i in range(1, max(places, default=0) + 1)])


def _places(rules: Sequence[tuple]) -> list[int]:
    """Each rule's place among the rules of its parent table, from 1."""
    parents = [parent for _, _, parent, _ in rules]
    return [parents[:i + 1].count(parent) for i, parent in enumerate(parents)]


def _total(condition: Column, count: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, count)), F.lit(0)).cast("long")


def key_checks(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = GOLD_KEYS) -> DataFrame:
    """Per table: null keys and duplicate keys (rows - distinct non-null keys - null keys).

    Each table is grouped on its own: facts are dealt by their key already, so
    their keys are counted where they lie, and a task holds those of its share.
    """
    known, rows = F.col("value").isNotNull(), F.col("rows")
    return reduce(DataFrame.unionByName, [
        tables[name].groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .agg(_total(~known, rows).alias("null_keys"), _total(known, rows - 1).alias("duplicate_keys"))
        .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "duplicate_keys")
        for name, key in keys.items()])


def foreign_key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan references per rule; optional keys ignore nulls."""
    rules = [rule for rule in FOREIGN_KEYS if rule[1] in tables[rule[0]].columns]
    parents = {parent: GOLD_KEYS[parent] for _, _, parent, _ in rules}
    places, owners = _places(rules), list(parents)
    missing = F.col("value").isNull() | (F.col("as_key") == 0)
    totals = _key_uses(tables, parents, rules).agg(*[
        F.struct(F.lit(f"{child}.{column}").alias("rule"), F.lit(parent).alias("parent_table"),
                 F.lit(required).alias("required"),
                 _total((F.col("owner") == owners.index(parent)) & missing & (F.lit(required) | F.col("value").isNotNull()),
                        F.col(f"use_{places[i]}")).alias("violations")
                 ).alias(f"rule_{i}")
        for i, (child, column, parent, required) in enumerate(rules)])
    return totals.select(F.inline(F.array(*totals.columns)))


def dim_product_reconciliation(variants: DataFrame, dim: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Compare the product dimension with its variant source: counts, money, unchanged columns."""
    before = variants.select("id", "product_id", "sku", "sale_price")
    after = dim.select(F.col("product_variant_id").alias("id"), "product_id", "sku", "sale_price")
    changed = symmetric_difference(before, after).agg(F.count(F.lit(1)).alias("changed_rows"))
    b = before.agg(F.count(F.lit(1)).alias("rows_before"), F.sum("sale_price").alias("price_sum_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"), F.sum("sale_price").alias("price_sum_after"))
    cols = ["rows_before", "price_sum_before", "rows_after", "price_sum_after", "changed_rows"]
    stacked = b.unionByName(a, allowMissingColumns=True).unionByName(changed, allowMissingColumns=True)
    one = stacked.agg(*[F.max(c).alias(c) for c in cols])
    gap = F.abs(F.coalesce(F.col("price_sum_before"), F.lit(0)) - F.coalesce(F.col("price_sum_after"), F.lit(0)))
    return one.select(
        F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        F.col("price_sum_before").cast("decimal(18,2)"), F.col("price_sum_after").cast("decimal(18,2)"),
        F.col("changed_rows").cast("long"),
        ((F.col("rows_before") == F.col("rows_after")) & (gap <= F.lit(tolerance).cast("decimal(18,2)"))
         & (F.col("changed_rows") == 0)).alias("passed"))


# Column lists of the Gold tables, in order: the output contract the dashboard reads.
GOLD_COLUMNS = {
    "dim_date": ["date", "date_key", "year", "day_of_year", "day_of_month", "iso_day_of_week", "day_name_pt",
                 "week_of_year", "month", "year_month", "month_name", "quarter", "quarter_name", "semester",
                 "trimestre", "is_weekend"],
    "dim_customer": ["customer_id", "person_type", "legal_name", "trade_name", "tax_id", "state_registration",
                     "email", "phone", "is_active"],
    "dim_product": ["product_variant_id", "product_id", "sku", "barcode_ean", "sale_price", "cost_price",
                    "weight_kg", "icms_rate", "ipi_rate", "is_active_variant", "product_name", "description",
                    "brand_id", "category_id", "ncm_code", "unit_of_measure", "is_active_product",
                    "category_name", "slug", "parent_category_id", "is_active_category", "brand_name", "country",
                    "is_active_brand"],
    "dim_location": ["location_id", "name", "location_type", "postal_code", "street", "number", "complement",
                     "district", "city", "state", "country", "is_active"],
    "dim_employee": ["employee_id", "full_name", "cpf", "email", "role", "primary_location_id", "hire_date",
                     "termination_date", "is_active"],
    "fact_orders": ["order_id", "order_number", "channel", "customer_id", "salesperson_id", "location_id",
                    "status", "subtotal", "discount_amount", "total", "placed_at", "date_key"],
    "fact_order_items": ["order_item_id", "order_id", "product_variant_id", "quantity", "unit_price",
                         "icms_rate", "ipi_rate", "line_total"],
    "fact_returns": ["return_id", "return_number", "order_id", "customer_id", "received_at_location_id",
                     "status", "reason", "total_refund_amount", "created_at", "updated_at"],
    "fact_return_items": ["return_item_id", "return_id", "order_item_id", "quantity", "action",
                          "exchange_variant_id", "unit_refund_amount"],
    "aux_loyal_customers": ["customer_id", "paid_orders", "paid_revenue", "average_ticket", "category_diversity",
                            "person_type", "legal_name", "trade_name", "tax_id", "state_registration", "email",
                            "phone", "is_active", "ranking_position"],
    "aux_loyal_categories": ["category_id", "total_quantity", "category_name", "ranking_position"],
    "aux_recommendations": ["rank", "reference_product_id", "reference_product_name", "recommended_product_id",
                            "recommended_product_name", "similarity"],
}

# Columns that must never appear at a grain where they would be double counted.
FORBIDDEN_COLUMNS = {"fact_order_items": ["subtotal", "discount_amount", "total"]}

# Text formats the Gold tables promise.
TEXT_FORMATS = {("dim_date", "year_month"): r"^\d{4}-\d{2}$",
                ("dim_date", "quarter_name"): r"^Q[1-4]$",
                ("dim_date", "trimestre"): r"^T[1-4]$"}

# Type families each column must keep: keys stay numeric, codes with leading
# zeros stay text.
_NUMERIC = ("int", "bigint", "smallint", "double", "decimal")
_KEY_COLUMNS = set(GOLD_KEYS.values()) | {col for _, col, _, _ in FOREIGN_KEYS}
_TEXT_CODES = {"tax_id", "cpf", "postal_code", "barcode_ean", "state_registration", "phone"}


def contract_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Naming, required and forbidden columns, kept types and text formats, one row per check.

    Schema checks are evaluated from the schemas alone; only the text-format
    checks scan data, one ``count_if`` per checked column.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        cols = df.columns
        bad_names = [c for c in cols if not _snake(c) or c.lower().startswith("unnamed")]
        rows.append((name, "snake_case_names", len(bad_names), ",".join(bad_names)))
        missing = [c for c in GOLD_COLUMNS.get(name, []) if c not in cols]
        rows.append((name, "required_columns", len(missing), ",".join(missing)))
        order_ok = cols == GOLD_COLUMNS.get(name, cols)
        rows.append((name, "column_order", 0 if order_ok else 1, "" if order_ok else ",".join(cols)))
        forbidden = [c for c in FORBIDDEN_COLUMNS.get(name, []) if c in cols]
        rows.append((name, "forbidden_columns", len(forbidden), ",".join(forbidden)))
        types = dict(df.dtypes)
        wrong = [c for c in cols if c in _KEY_COLUMNS and not types[c].startswith(_NUMERIC)]
        wrong += [c for c in cols if c.startswith("is_") and types[c] != "boolean"]
        wrong += [c for c in cols if c in _TEXT_CODES and types[c] != "string"]
        rows.append((name, "kept_types", len(wrong), ",".join(wrong)))
    schema_report = spark.createDataFrame(rows, "table_name string, check string, failures long, detail string")
    parts = [schema_report]
    for (name, col), pattern in TEXT_FORMATS.items():
        if name in tables and col in tables[name].columns:
            parts.append(tables[name].agg(
                F.count_if(F.col(col).isNotNull() & ~F.col(col).rlike(pattern)).cast("long").alias("failures"))
                .select(F.lit(name).alias("table_name"), F.lit(f"format:{col}").alias("check"), "failures",
                        F.lit(pattern).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def _snake(name: str) -> bool:
    import re
    return re.fullmatch(r"[a-z][a-z0-9_]*", name) is not None


def result_checks(tables: Mapping[str, DataFrame], expectations: Mapping[str, object] | None = None) -> DataFrame:
    """Rules on the result tables, plus optional golden values.

    Rules: loyal customers are at most ten with positions 1..n, every one
    meeting the diversity threshold and tickets non-increasing by position;
    loyal categories have non-increasing quantities; recommendations have at
    most five rows, similarities in [0, 1] and non-increasing, and never the
    reference itself; the calendar is gap-free
    from its first to its last day.  ``expectations`` may give
    ``loyal_customer_ids`` (ranked list), ``recommended_product_ids`` and
    ``similarities`` (compared within 1e-6).
    """
    from pyspark.sql import Window

    expectations = expectations or {}
    lc, cat, rec, cal_ = (tables["aux_loyal_customers"], tables["aux_loyal_categories"],
                          tables["aux_recommendations"], tables["dim_date"])
    by_pos = Window.orderBy("ranking_position")
    by_rank = Window.orderBy("rank")
    checks = [
        lc.select((F.count(F.lit(1)) <= 10).alias("ok")).select(F.lit("loyal_customers_at_most_10").alias("check"), "ok"),
        lc.select(F.coalesce(F.bool_and(F.col("category_diversity") >= customers.MIN_CATEGORIES), F.lit(True))
                  .alias("ok")).select(F.lit("loyal_customers_diversity").alias("check"), "ok"),
        lc.select(F.coalesce(F.max("ranking_position"), F.lit(0)) == F.count(F.lit(1))).toDF("ok")
        .select(F.lit("loyal_customers_positions").alias("check"), "ok"),
        lc.withColumn("_prev", F.lag("average_ticket").over(by_pos))
        .select(F.coalesce(F.bool_and(F.col("_prev").isNull() | (F.col("average_ticket") <= F.col("_prev"))),
                           F.lit(True)).alias("ok"))
        .select(F.lit("loyal_customers_ticket_order").alias("check"), "ok"),
        cat.withColumn("_prev", F.lag("total_quantity").over(by_pos))
        .select(F.coalesce(F.bool_and(F.col("_prev").isNull() | (F.col("total_quantity") <= F.col("_prev"))),
                           F.lit(True)).alias("ok"))
        .select(F.lit("loyal_categories_order").alias("check"), "ok"),
        rec.select((F.count(F.lit(1)) <= 5).alias("ok")).select(F.lit("recommendations_at_most_5").alias("check"), "ok"),
        rec.select(F.coalesce(F.bool_and(F.col("similarity").between(0.0, 1.0)), F.lit(True)).alias("ok"))
        .select(F.lit("recommendations_similarity_range").alias("check"), "ok"),
        rec.withColumn("_prev", F.lag("similarity").over(by_rank))
        .select(F.coalesce(F.bool_and(F.col("_prev").isNull() | (F.col("similarity") <= F.col("_prev"))),
                           F.lit(True)).alias("ok"))
        .select(F.lit("recommendations_order").alias("check"), "ok"),
        rec.select(F.coalesce(F.bool_and(F.col("recommended_product_id") != F.col("reference_product_id")),
                              F.lit(True)).alias("ok"))
        .select(F.lit("recommendations_exclude_reference").alias("check"), "ok"),
        cal_.withColumn("_gap", F.datediff("date", F.lag("date").over(Window.orderBy("date"))))
        .select(F.coalesce(F.bool_and(F.col("_gap").isNull() | (F.col("_gap") == 1)), F.lit(True)).alias("ok"))
        .select(F.lit("calendar_gap_free").alias("check"), "ok"),
        cal_.select(((F.min("date") == F.lit(calendar.DIM_DATE_START).cast("date"))
                     & (F.max("date") == F.lit(calendar.DIM_DATE_END).cast("date"))).alias("ok"))
        .select(F.lit("calendar_bounds").alias("check"), "ok"),
    ]
    if "loyal_customer_ids" in expectations:
        want = list(expectations["loyal_customer_ids"])
        got = lc.orderBy("ranking_position").select(F.collect_list("customer_id").alias("ids"))
        checks.append(got.select((F.col("ids") == F.array(*[F.lit(x).cast("long") for x in want])).alias("ok"))
                      .select(F.lit("loyal_customer_ids").alias("check"), "ok"))
    if "recommended_product_ids" in expectations:
        want = list(expectations["recommended_product_ids"])
        got = rec.orderBy("rank").select(F.collect_list("recommended_product_id").alias("ids"))
        checks.append(got.select((F.col("ids") == F.array(*[F.lit(x).cast("long") for x in want])).alias("ok"))
                      .select(F.lit("recommended_product_ids").alias("check"), "ok"))
    if "similarities" in expectations:
        want = list(expectations["similarities"])
        exp = rec.sparkSession.createDataFrame(list(enumerate(want, start=1)), "rank int, expected double")
        checks.append(rec.join(exp, "rank", "full")
                      .select(F.coalesce(F.bool_and(F.coalesce(F.abs(F.col("similarity") - F.col("expected")) <= 1e-6, F.lit(False))),
                                         F.lit(True)).alias("ok"))
                      .select(F.lit("similarities_within_1e-6").alias("check"), "ok"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.coalesce(F.col("ok"), F.lit(False)).alias("passed"))


# ---------------------------------------------------------------- jobs

def dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer(read_table(spark, root, SHOPPERS))


def dim_product_job(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension; variants without a product, category or brand are reported in the log, at level INFO."""
    if log.isEnabledFor(logging.INFO):
        log.info("product dimension: %s", dim_product_lookup_gaps_job(spark, root).first().asDict())
    s = Sources(spark, root)
    return dim_product(s.table(CATALOG_VARIANTS), s.table(CATALOG_PRODUCTS), s.table(CATEGORIES), s.table(BRANDS))


def dim_location_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_location(read_table(spark, root, STORE_LOCATIONS))


def dim_employee_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_employee(read_table(spark, root, EMPLOYEES), read_table(spark, root, STORE_LOCATIONS))


def fact_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_orders(read_table(spark, root, SHOP_ORDERS))


def fact_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_order_items(read_table(spark, root, ORDER_LINES))


def fact_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_returns(read_table(spark, root, ORDER_RETURNS))


def fact_return_items_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_return_items(read_table(spark, root, RETURN_LINES))


def gold_key_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return key_checks(gold_tables(spark, root))


def gold_foreign_key_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_checks(gold_tables(spark, root))


def dim_product_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    variants = s.table(CATALOG_VARIANTS)
    dim = dim_product(variants, s.table(CATALOG_PRODUCTS), s.table(CATEGORIES), s.table(BRANDS), check_keys=False)
    return dim_product_reconciliation(variants, dim)


def gold_contract_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_checks(gold_tables(spark, root))


def gold_result_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return result_checks(gold_tables(spark, root), expected_results(spark, root))


def expected_results(spark: SparkSession, root: str) -> dict[str, list]:
    """Golden values of the result tables, found on another way than the tables themselves.

    Loyal customers come from the ranking of all customers, recommendations
    from the pairwise similarities.  Products sharing no buyer with the
    reference have no pair, so a list shorter than five sets no golden value.
    """
    s = Sources(spark, root)
    catalogue = [s.table(t) for t in (SHOP_ORDERS, ORDER_LINES, CATALOG_VARIANTS, CATALOG_PRODUCTS)]
    ranking = customers.customer_ticket_diversity_ranking(*catalogue, s.table(CATEGORIES))
    loyal = (ranking.filter(F.col("category_diversity") >= customers.MIN_CATEGORIES)
             .orderBy("ranking_position").limit(customers.TOP_K).collect())
    target = resolve_product_id(catalogue[3], recommend.REFERENCE_PRODUCT_NAME)
    pairs = (recommend.item_similarity(recommend.interactions(*catalogue), product=target)
             .filter(F.col("product_b") != target)
             .orderBy(F.col("similarity").desc(), "product_b").limit(recommend.K).collect())
    expected = {"loyal_customer_ids": [r["customer_id"] for r in loyal]}
    if len(pairs) == recommend.K:
        expected |= {"recommended_product_ids": [r["product_b"] for r in pairs],
                     "similarities": [r["similarity"] for r in pairs]}
    return expected


# ---------------------------------------------------------------- DuckDB statements

DIM_CUSTOMER_SQL = """
SELECT id AS customer_id, person_type, legal_name, trade_name, tax_id, state_registration, email, phone, is_active
FROM shoppers
"""

DIM_LOCATION_SQL = """
SELECT id AS location_id, name, location_type, postal_code, street, number, complement, district, city, state,
       country, is_active
FROM store_locations
"""

DIM_EMPLOYEE_SQL = """
SELECT id AS employee_id, full_name, cpf, email, role, primary_location_id, CAST(hire_date AS DATE) AS hire_date,
       CAST(termination_date AS DATE) AS termination_date, is_active
FROM employees
"""

DIM_PRODUCT_SQL = """
SELECT v.id AS product_variant_id, v.product_id, v.sku, v.barcode_ean, v.sale_price, v.cost_price, v.weight_kg,
       v.icms_rate, v.ipi_rate, v.is_active AS is_active_variant, p.name AS product_name, p.description,
       p.brand_id, p.category_id, p.ncm_code, p.unit_of_measure, p.is_active AS is_active_product,
       c.name AS category_name, c.slug, c.parent_category_id, c.is_active AS is_active_category,
       b.name AS brand_name, b.country, b.is_active AS is_active_brand
FROM catalog_variants v
LEFT JOIN catalog_products p ON p.id = v.product_id
LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN brands b ON b.id = p.brand_id
"""

FACT_ORDERS_SQL = f"""
WITH {customers.CURRENT_ORDERS_CTE}
SELECT id AS order_id, order_number, channel, customer_id, salesperson_id, location_id, status, subtotal,
       discount_amount, total, placed_at, CAST(strftime(placed_at, '%Y%m%d') AS INTEGER) AS date_key
FROM cur_orders
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH {customers.CURRENT_ORDERS_CTE}
SELECT id AS order_item_id, order_id, product_variant_id, quantity, unit_price, icms_rate, ipi_rate, line_total
FROM cur_lines
"""

FACT_RETURNS_SQL = """
SELECT id AS return_id, return_number, order_id, customer_id, received_at_location_id, status, reason,
       total_refund_amount, created_at, updated_at
FROM order_returns
"""

FACT_RETURN_ITEMS_SQL = """
SELECT id AS return_item_id, return_id, order_item_id, quantity, action, exchange_variant_id, unit_refund_amount
FROM return_lines
"""

DIM_PRODUCT_RECONCILIATION_SQL = f"""
WITH before AS (SELECT id, product_id, sku, sale_price FROM catalog_variants),
after AS (SELECT product_variant_id AS id, product_id, sku, sale_price FROM ({DIM_PRODUCT_SQL})),
diff AS (SELECT count(*) AS n FROM ((SELECT * FROM before EXCEPT ALL SELECT * FROM after)
                                     UNION ALL (SELECT * FROM after EXCEPT ALL SELECT * FROM before))),
b AS (SELECT count(*) AS rows_before, CAST(sum(sale_price) AS DECIMAL(18,2)) AS price_sum_before FROM before),
a AS (SELECT count(*) AS rows_after, CAST(sum(sale_price) AS DECIMAL(18,2)) AS price_sum_after FROM after)
SELECT b.rows_before::BIGINT AS rows_before, a.rows_after::BIGINT AS rows_after, b.price_sum_before,
       a.price_sum_after, diff.n::BIGINT AS changed_rows,
       (b.rows_before = a.rows_after
        AND abs(coalesce(b.price_sum_before, 0) - coalesce(a.price_sum_after, 0)) <= 0.01
        AND diff.n = 0) AS passed
FROM b, a, diff
"""

DIM_DATE_KEYS_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
FROM generate_series(DATE '2020-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS g(d)
"""

# Statement of each Gold table (only the key matters for the key checks).
_GOLD_SQL = {
    "dim_date": DIM_DATE_KEYS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_employee": DIM_EMPLOYEE_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "fact_returns": FACT_RETURNS_SQL,
    "fact_return_items": FACT_RETURN_ITEMS_SQL,
    "aux_loyal_customers": customers.LOYAL_CUSTOMERS_TOP10_SQL,
    "aux_loyal_categories": customers.LOYAL_CATEGORIES_RANKING_SQL,
    "aux_recommendations": recommend.PRODUCT_RECOMMENDATIONS_TOP5_SQL,
}

GOLD_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{key}' AS key_column, "
    f"(count(*) FILTER (WHERE {key} IS NULL))::BIGINT AS null_keys, "
    f"(count(*) - count(DISTINCT {key}) - count(*) FILTER (WHERE {key} IS NULL))::BIGINT AS duplicate_keys "
    f"FROM ({_GOLD_SQL[name]})"
    for name, key in GOLD_KEYS.items()
)

GOLD_FOREIGN_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS rule, '{parent}' AS parent_table, {str(req).lower()} AS required, "
    f"(SELECT count(*) FROM ({_GOLD_SQL[child]}) c WHERE "
    + (f"c.{col} IS NULL OR " if req else f"c.{col} IS NOT NULL AND ")
    + f"c.{col} NOT IN (SELECT {GOLD_KEYS[parent]} FROM ({_GOLD_SQL[parent]}) WHERE {GOLD_KEYS[parent]} IS NOT NULL)"
    f")::BIGINT AS violations"
    for child, col, parent, req in FOREIGN_KEYS
)


def dim_product_lookup_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """One row: variants, and variants lacking a product, category or brand match."""
    s = Sources(spark, root)
    return dim_product_match_report(s.table(CATALOG_VARIANTS), s.table(CATALOG_PRODUCTS), s.table(CATEGORIES),
                                    s.table(BRANDS))


DIM_PRODUCT_LOOKUP_GAPS_SQL = """
SELECT count(*)::BIGINT AS variants,
       count(*) FILTER (WHERE p.id IS NULL)::BIGINT AS without_product,
       count(*) FILTER (WHERE c.id IS NULL)::BIGINT AS without_category,
       count(*) FILTER (WHERE b.id IS NULL)::BIGINT AS without_brand
FROM catalog_variants v
LEFT JOIN catalog_products p ON p.id = v.product_id
LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN brands b ON b.id = p.brand_id
"""
