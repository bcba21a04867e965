"""Retention, return reconciliation, suspicious orders and customer recommendations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from keelson.plans import profiling, recommend, retention, returns
from keelson.sources.tables import RAW_SCHEMAS
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (retention.customer_retention_cohorts_job, retention.CUSTOMER_RETENTION_COHORTS_SQL),
    (returns.return_reconciliation_job, returns.RETURN_RECONCILIATION_SQL),
    (profiling.suspicious_orders_job, profiling.SUSPICIOUS_ORDERS_SQL),
    (profiling.duplicate_profile_job, profiling.DUPLICATE_PROFILE_SQL),
    (recommend.customer_recommendations_job, recommend.CUSTOMER_RECOMMENDATIONS_SQL),
])
def test_results_match_sql(spark, small_root, duck, job, sql):
    assert_same_rows(job(spark, small_root), duck, sql)


def test_cohorts_of_three_customers(spark):
    def order(i, customer, month, total, status="paid"):
        return (i, customer, status, total and Decimal(total), dt.datetime(2024 + month // 12, month % 12 + 1, 5),
                dt.datetime(2026, 1, 1))

    rows = [order(1, 7, 0, "10.00"), order(2, 7, 0, "5.00"), order(3, 7, 13, None), order(4, 8, 0, "1.00"),
            order(5, 9, 1, "2.00"), order(6, 8, 2, "9.00", "pending"), order(7, None, 0, "4.00")]
    orders = spark.createDataFrame(rows, "id long, customer_id long, status string, total decimal(18,2), "
                                         "placed_at timestamp_ntz, updated_at timestamp_ntz")
    found = [tuple(r) for r in retention.customer_retention_cohorts(orders).orderBy("cohort_month", "months_after").collect()]
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert found == [(january, 0, 2, 2, Decimal("16.00"), Decimal("100.00")),
                     (january, 13, 2, 1, None, Decimal("50.00")),
                     (february, 0, 1, 1, Decimal("2.00"), Decimal("100.00"))]


def test_units_returned_twice_count_in_both_returns(spark):
    lines = spark.createDataFrame([(1, 100, 5, 2, None, None, None, None)], RAW_SCHEMAS["order_lines"])
    heads = spark.createDataFrame(
        [(i, "r", 100, 1, 1, "done", "x", Decimal("10.00"), None, None) for i in (1, 2, 3)], RAW_SCHEMAS["order_returns"])
    items = spark.createDataFrame(
        [(1, 1, 1, Decimal(1), "refund", None, Decimal("5.00")), (2, 2, 1, Decimal(2), "refund", None, Decimal("5.00")),
         (3, 2, None, None, "refund", None, Decimal("5.00"))], RAW_SCHEMAS["return_lines"])
    found = {r.return_id: (r.line_count, r.lines_refund, r.refund_difference, r.foreign_lines, r.over_returned_lines)
             for r in returns.return_reconciliation(heads, items, lines).collect()}
    assert found == {1: (1, Decimal(5), Decimal(5), 0, 1), 2: (2, Decimal(10), Decimal(0), 1, 1),
                     3: (0, Decimal(0), Decimal(10), 0, 0)}


def test_recommendations_fill_up_with_products_sharing_no_buyer(spark):
    inter = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 3), (3, 4)], "customer_id long, product_id long")
    names = spark.createDataFrame([(i, f"p{i}") for i in range(1, 6)], "id long, name string")
    found = {(r.customer_id, r.rank): (r.recommended_product_id, r.score)
             for r in recommend.customer_recommendations(inter, names).collect()}
    assert found == {(1, 1): (3, 0.707106781), (1, 2): (4, 0.0), (2, 1): (2, 0.707106781), (2, 2): (4, 0.0),
                     (3, 1): (1, 0.0), (3, 2): (2, 0.0), (3, 3): (3, 0.0)}


def test_similarity_fails_without_any_interaction(spark):
    empty = spark.createDataFrame([], "customer_id long, product_id long")
    with pytest.raises(Exception, match="no interactions"):
        recommend.similarity_to(empty, 1).collect()
