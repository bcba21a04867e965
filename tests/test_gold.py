from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.operators.joins import CardinalityError
from keelson.plans import gold as G
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (G.dim_customer_job, G.DIM_CUSTOMER_SQL),
    (G.dim_product_job, G.DIM_PRODUCT_SQL),
    (G.dim_location_job, G.DIM_LOCATION_SQL),
    (G.dim_employee_job, G.DIM_EMPLOYEE_SQL),
    (G.fact_orders_job, G.FACT_ORDERS_SQL),
    (G.fact_order_items_job, G.FACT_ORDER_ITEMS_SQL),
    (G.fact_returns_job, G.FACT_RETURNS_SQL),
    (G.fact_return_items_job, G.FACT_RETURN_ITEMS_SQL),
    (G.dim_product_reconciliation_job, G.DIM_PRODUCT_RECONCILIATION_SQL),
    (G.gold_key_checks_job, G.GOLD_KEY_CHECKS_SQL),
    (G.gold_foreign_key_checks_job, G.GOLD_FOREIGN_KEY_CHECKS_SQL),
])
def test_gold_matches_sql(spark, small_root, duck, job, sql):
    assert_same_rows(job(spark, small_root), duck, sql)


def test_gold_columns_and_checks(spark, small_root):
    tables = G.gold_tables(spark, small_root)
    for name, df in tables.items():
        assert df.columns == G.GOLD_COLUMNS[name], name
    keys = G.key_checks(tables).collect()
    assert all(r["null_keys"] == 0 and r["duplicate_keys"] == 0 for r in keys)
    contract = G.contract_checks(tables).collect()
    assert all(r["passed"] for r in contract), [r for r in contract if not r["passed"]]
    results = G.result_checks(tables).collect()
    assert all(r["passed"] for r in results), [r for r in results if not r["passed"]]
    assert G.dim_product_reconciliation_job(spark, small_root).first()["passed"]


def test_result_checks_catch_wrong_golden_values(spark, small_root):
    tables = G.gold_tables(spark, small_root)
    bad = {r["check"]: r["passed"] for r in G.result_checks(tables, {"recommended_product_ids": [-1]}).collect()}
    assert bad["recommended_product_ids"] is False


def test_duplicate_lookup_keys_are_rejected(spark):
    variants = spark.createDataFrame(
        [(1, 10, "s", None, None, None, None, None, None, True)],
        "id long, product_id long, sku string, barcode_ean string, sale_price decimal(18,2), "
        "cost_price decimal(18,2), weight_kg decimal(12,3), icms_rate decimal(9,4), ipi_rate decimal(9,4), "
        "is_active boolean")
    products = spark.createDataFrame(
        [(10, "a", None, 1, 1, None, "UN", True), (10, "b", None, 1, 1, None, "UN", True)],
        "id long, name string, description string, brand_id long, category_id long, ncm_code int, "
        "unit_of_measure string, is_active boolean")
    cats = spark.createDataFrame([(1, "c", "c", None, True)],
                                 "id long, name string, slug string, parent_category_id long, is_active boolean")
    brands = spark.createDataFrame([(1, "b", "BR", True)], "id long, name string, country string, is_active boolean")
    with pytest.raises(CardinalityError):
        G.dim_product(variants, products, cats, brands)
    # a variant whose product is missing keeps its row
    ok = G.dim_product(variants, products.limit(0), cats, brands)
    assert ok.count() == 1 and ok.first()["product_name"] is None
    report = G.dim_product_match_report(variants, products.limit(0), cats, brands).first()
    assert report["without_product"] == 1


def test_seeded_orphans_are_counted(spark, small_root):
    tables = G.gold_tables(spark, small_root)
    tables["dim_location"] = tables["dim_location"].filter(F.col("location_id") != 1)
    rules = {r["rule"]: r["violations"] for r in G.foreign_key_checks(tables).collect()}
    assert rules["fact_orders.location_id"] > 0
