"""Readers for the raw operational tables.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames; callers select only the columns they need so that the scan's
``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_ORDERS = "shop_orders"
ORDER_LINES = "order_lines"
SHOPPERS = "shoppers"
CATALOG_PRODUCTS = "catalog_products"
CATALOG_VARIANTS = "catalog_variants"
CATEGORIES = "categories"
BRANDS = "brands"
STORE_LOCATIONS = "store_locations"
EMPLOYEES = "employees"
ORDER_RETURNS = "order_returns"
RETURN_LINES = "return_lines"

# The eleven raw sources of the star schema, in the order reports list them.
RAW_TABLES = (
    SHOP_ORDERS, ORDER_LINES, SHOPPERS, CATALOG_PRODUCTS, CATALOG_VARIANTS,
    CATEGORIES, BRANDS, STORE_LOCATIONS, EMPLOYEES, ORDER_RETURNS, RETURN_LINES,
)

# Declared schema of every raw table (DDL), in stored column order.
RAW_SCHEMAS = {
    SHOP_ORDERS: "id bigint, order_number string, channel string, customer_id bigint, salesperson_id bigint, "
                 "location_id bigint, status string, subtotal decimal(18,2), discount_amount decimal(18,2), "
                 "total decimal(18,2), placed_at timestamp_ntz, created_at timestamp_ntz, "
                 "updated_at timestamp_ntz",
    ORDER_LINES: "id bigint, order_id bigint, product_variant_id bigint, quantity int, unit_price decimal(18,2), "
                 "icms_rate decimal(9,4), ipi_rate decimal(9,4), line_total decimal(18,2)",
    SHOPPERS: "id bigint, person_type string, legal_name string, trade_name string, tax_id string, "
              "state_registration string, email string, phone string, is_active boolean, "
              "created_at timestamp_ntz, updated_at timestamp_ntz",
    CATALOG_PRODUCTS: "id bigint, name string, description string, brand_id bigint, category_id bigint, "
                      "ncm_code int, unit_of_measure string, is_active boolean, created_at timestamp_ntz, "
                      "updated_at timestamp_ntz",
    CATALOG_VARIANTS: "id bigint, product_id bigint, sku string, barcode_ean string, sale_price decimal(18,2), "
                      "cost_price decimal(18,2), weight_kg decimal(12,3), icms_rate decimal(9,4), "
                      "ipi_rate decimal(9,4), is_active boolean, created_at timestamp_ntz, "
                      "updated_at timestamp_ntz",
    CATEGORIES: "id bigint, name string, slug string, parent_category_id bigint, is_active boolean, "
                "created_at timestamp_ntz, updated_at timestamp_ntz",
    BRANDS: "id bigint, name string, country string, is_active boolean, created_at timestamp_ntz, "
            "updated_at timestamp_ntz",
    STORE_LOCATIONS: "id bigint, name string, location_type string, postal_code string, street string, "
                     "number int, complement string, district string, city string, state string, "
                     "country string, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz",
    EMPLOYEES: "id bigint, full_name string, cpf string, email string, role string, primary_location_id bigint, "
               "hire_date timestamp_ntz, termination_date timestamp_ntz, is_active boolean, "
               "created_at timestamp_ntz, updated_at timestamp_ntz",
    ORDER_RETURNS: "id bigint, return_number string, order_id bigint, customer_id bigint, "
                   "received_at_location_id bigint, status string, reason string, "
                   "total_refund_amount decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz",
    RETURN_LINES: "id bigint, return_id bigint, order_item_id bigint, quantity decimal(12,3), action string, "
                  "exchange_variant_id bigint, unit_refund_amount decimal(18,2)",
}

ORDER_COLUMNS_DDL = RAW_SCHEMAS[SHOP_ORDERS]

# Column names of every raw table, in stored order.
RAW_COLUMNS = {name: tuple(part.split()[0] for part in ddl.split(", ")) for name, ddl in RAW_SCHEMAS.items()}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Read one raw table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


class Sources:
    """Lazy access to every raw table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}
