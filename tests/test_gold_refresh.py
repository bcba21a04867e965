"""Refreshing a stored Gold layer, rechecking exported files, and checks that must be able to fail."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from keelson.operators.joins import same_rows
from keelson.operators.versions import latest_versions
from keelson.plans import forecast, gold, gold_refresh
from keelson.plans.orders import live_runs, next_version
from keelson.sources import loading
from keelson.sources.tables import RAW_COLUMNS, Sources


ALL = (*gold_refresh.FACTS, *gold_refresh.RESULTS)


def assert_equals_full_build(spark, layer, tables, root):
    """Every table of the layer equals the one built from all exports at once."""
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    full = gold.gold_tables(spark, root)
    for name in ALL:
        assert same_rows(gold_refresh.layer_table(spark, layer, name), full[name]), name


def test_refresh_equals_a_full_build_and_reruns_change_nothing(spark, small_root, tmp_path):
    tables = Sources(spark, small_root).all()
    early = {**tables, **{t: tables[t].filter(F.col("id") % 3 != 0)
                          for t in ("shop_orders", "order_lines", "order_returns", "return_lines")}}
    layer = str(tmp_path / "layer")
    gold_refresh.refresh_layer(spark, layer, early, tables)
    report = {r.table_name: r for r in gold_refresh.refresh_layer(spark, layer, tables, tables).collect()}
    full = gold.gold_tables(spark, small_root)
    for name in gold_refresh.FACTS:
        assert report[name].inserted_rows == report[name].rows_after - report[name].rows_before > 0
        assert report[name].rows_after == full[name].count()
    for name in ALL:
        assert same_rows(gold_refresh.layer_table(spark, layer, name), full[name]), name
    again = gold_refresh.refresh_layer(spark, layer, tables, tables).collect()
    assert all((r.inserted_rows, r.updated_rows) == (0, 0) and r.rows_before == r.rows_after for r in again)


def test_small_changes_are_applied_to_the_sums(spark, small_root, tmp_path):
    """Cancelled, newly paid and reassigned orders, a late line, and products that move to another category."""
    tables = Sources(spark, small_root).all()
    layer = str(tmp_path / "layer")
    late = F.col("id") % 500 == 1
    gold_refresh.refresh_layer(spark, layer, {**tables, "order_lines": tables["order_lines"].filter(~late)}, tables)
    best = [r.customer_id for r in gold_refresh.layer_table(spark, layer, "aux_loyal_customers").collect()]

    current = latest_versions(tables["shop_orders"])
    later = (F.col("updated_at") + F.expr("INTERVAL 1 DAY")).alias("updated_at")
    status = F.when(F.col("status") == "paid", "cancelled").otherwise("paid").alias("status")
    owner = F.when(F.col("id") % 2 == 0, F.lit(best[-1])).otherwise(F.col("customer_id")).alias("customer_id")
    changed = (current.filter(F.col("customer_id").isin(best[:3]) | (F.col("id") % 100 == 0))
               .select(*[{"updated_at": later, "status": status, "customer_id": owner}.get(c, F.col(c)) for c in current.columns]))
    exports = {"shop_orders": changed, "order_lines": tables["order_lines"].filter(late),
               "order_returns": tables["order_returns"].limit(0), "return_lines": tables["return_lines"].limit(0)}
    category = F.when(F.col("id") % 7 == 0, F.lit(1)).otherwise(F.col("category_id")).cast("long")
    catalogue = {**tables, "catalog_products": tables["catalog_products"].withColumn("category_id", category)}
    report = {r.table_name: r for r in gold_refresh.refresh_layer(spark, layer, exports, catalogue).collect()}

    # The new change set holds the changed rows only.
    newest = live_runs(spark, layer, gold_refresh.COMPLETE)[0]
    assert spark.read.parquet(f"{newest}/{gold_refresh.ORDERS}").count() == changed.count() == report["fact_orders"].updated_rows
    assert spark.read.parquet(f"{newest}/fact_order_items").count() == report["fact_order_items"].inserted_rows > 0
    everything = {**catalogue, "shop_orders": tables["shop_orders"].unionByName(changed)}
    assert_equals_full_build(spark, layer, everything, str(tmp_path / "all"))

    # Small change sets are joined; an incomplete one does not count.
    restated = {**exports, "shop_orders": changed.withColumn("updated_at", later)}
    assert all((r.inserted_rows, r.updated_rows) == (0, 0)
               for r in gold_refresh.refresh_layer(spark, layer, restated, catalogue).collect())
    before = {name: gold_refresh.layer_table(spark, layer, name) for name in ALL}
    assert gold_refresh.merge_changes(spark, layer) == 2
    assert len(live_runs(spark, layer, gold_refresh.COMPLETE)) == 2
    spark.range(3).write.parquet(f"{next_version(spark, layer)}/{gold_refresh.ORDERS}")
    for name in ALL:
        assert same_rows(gold_refresh.layer_table(spark, layer, name), before[name]), name
    again = gold_refresh.refresh_layer(spark, layer, tables, catalogue).collect()
    assert all((r.inserted_rows, r.updated_rows) == (0, 0) for r in again)


def test_changes_compare_nulls_as_equal(spark):
    names = ["id", "channel", "updated_at"]
    rest = [F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS["shop_orders"] if c not in names]
    before = spark.createDataFrame([(1, None, 1), (2, "a", 1), (3, None, 1), (5, "x", 3)], "id int, channel string, updated_at int")
    after = spark.createDataFrame([(1, None, 2), (2, "b", 2), (3, "c", 2), (4, "d", 2), (5, "y", 2)],
                                  "id int, channel string, updated_at int")
    changes = gold_refresh.order_changes(after.select("*", *rest), before.select("*", *rest)).collect()
    assert {r.id: r.change for r in changes} == {1: "restated", 2: "updated", 3: "updated", 4: "inserted"}


def test_result_checks_fail_on_missing_rows(spark, small_root):
    tables = gold.gold_tables(spark, small_root)
    expected = gold.expected_results(spark, small_root)
    assert set(expected) == {"loyal_customer_ids", "recommended_product_ids", "similarities"}
    assert all(r.passed for r in gold.result_checks(tables, expected).collect())
    tables["aux_recommendations"] = tables["aux_recommendations"].filter("rank < 5")
    tables["dim_date"] = tables["dim_date"].filter("date < '2027-12-31'")
    failed = {r.check for r in gold.result_checks(tables, expected).collect() if not r.passed}
    assert failed == {"recommended_product_ids", "similarities_within_1e-6", "calendar_bounds"}


def test_employees_of_unknown_locations_are_rejected(spark, small_root):
    s = Sources(spark, small_root)
    with pytest.raises(gold.UnknownKeyError):
        gold.dim_employee(s.employees, s.store_locations.limit(0))


def test_forecast_reports_its_error_and_totals(spark, small_root, caplog):
    with caplog.at_level(logging.INFO):
        months = forecast.product_demand_forecast_job(spark, small_root).collect()
    assert f"'actual_total': {sum(r.actual_quantity for r in months)}" in caplog.text and "'mae'" in caplog.text


@pytest.mark.parametrize("value", ["05/03/2022", "2022-03-0510:00", "2022-02-30"])
def test_a_date_in_another_form_leaves_the_table_unchanged(spark, tmp_path, value):
    (tmp_path / "a.csv").write_text(f'id,day\n1,2022-03-05\n2,{value}\n')
    spark.createDataFrame([], "id int, day timestamp_ntz").write.parquet(str(tmp_path / "a"))
    with pytest.raises(Exception):
        loading.header_checked_load(spark, str(tmp_path / "a.csv"), str(tmp_path), "a")
    assert spark.read.parquet(str(tmp_path / "a")).count() == 0
