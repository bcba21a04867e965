"""Plan shape: no Python in batch jobs, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from keelson.plans import customers, forecast, profiling, recommend, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    customers.loyal_customers_top10_job,
    customers.customer_ticket_diversity_ranking_job,
    sales.weekday_pos_sales_job,
    forecast.moving_average_forecast_all_job,
    recommend.recommendations_all_products_job,
    profiling.orders_eda_report_job,
])
def test_no_python_in_batch_plans(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(customers.paid_order_kpis_job(spark, small_root))
    assert "ReadSchema: struct<id:bigint" in plan
    for unused in ("order_number", "salesperson_id", "placed_at", "created_at", "channel"):
        assert unused not in plan


def test_filters_reach_the_catalogue_scans(spark, small_root):
    plan = _plan(forecast.monthly_product_demand_job(spark, small_root))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)" in plan
