from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from keelson.plans import customers as C
from tests.conftest import assert_same_rows


def test_paid_metrics_match_sql(spark, small_root, duck):
    assert_same_rows(C.customer_paid_metrics_job(spark, small_root), duck, C.CUSTOMER_PAID_METRICS_SQL)


def test_diversity_matches_sql(spark, small_root, duck):
    assert_same_rows(C.customer_category_diversity_job(spark, small_root), duck,
                     C.CUSTOMER_CATEGORY_DIVERSITY_SQL)


def test_ranking_matches_sql(spark, small_root, duck):
    assert_same_rows(C.customer_ticket_diversity_ranking_job(spark, small_root), duck,
                     C.CUSTOMER_TICKET_DIVERSITY_RANKING_SQL)


def test_loyal_top10_matches_sql(spark, small_root, duck):
    assert_same_rows(C.loyal_customers_top10_job(spark, small_root), duck, C.LOYAL_CUSTOMERS_TOP10_SQL)


def test_loyal_sql_top10_matches_sql(spark, small_root, duck):
    assert_same_rows(C.loyal_customers_sql_top10_job(spark, small_root), duck,
                     C.LOYAL_CUSTOMERS_SQL_TOP10_SQL)


def test_loyal_categories_match_sql(spark, small_root, duck):
    assert_same_rows(C.loyal_categories_ranking_job(spark, small_root), duck,
                     C.LOYAL_CATEGORIES_RANKING_SQL)


def test_top_category_by_name_matches_sql(spark, small_root, duck):
    assert_same_rows(C.top_loyal_category_by_name_job(spark, small_root), duck,
                     C.TOP_LOYAL_CATEGORY_BY_NAME_SQL)


def test_kpis_and_reconciliation_match_sql(spark, small_root, duck):
    assert_same_rows(C.paid_order_kpis_job(spark, small_root), duck, C.PAID_ORDER_KPIS_SQL)
    assert_same_rows(C.loyalty_reconciliation_job(spark, small_root), duck, C.LOYALTY_RECONCILIATION_SQL)
    assert C.loyalty_reconciliation_job(spark, small_root).first()["passed"] is True


ORDER_SCHEMA = ("id long, order_number string, channel string, customer_id long, salesperson_id long, "
                "location_id long, status string, subtotal decimal(18,2), discount_amount decimal(18,2), "
                "total decimal(18,2), placed_at timestamp_ntz, created_at timestamp_ntz, "
                "updated_at timestamp_ntz")


def _order(i, cust, status, total, updated=dt.datetime(2024, 1, 1)):
    ts = dt.datetime(2024, 1, 1)
    t = None if total is None else Decimal(total)
    return (i, f"N{i}", "pos", cust, None, 1, status, t, Decimal("0"), t, ts, ts, updated)


def test_metrics_hand_case(spark):
    rows = [
        _order(1, 10, "paid", "100.00"),
        _order(2, 10, "paid", "50.00"),
        _order(3, 10, "cancelled", "900.00"),
        # an older pending version of order 2 loses against the paid one
        _order(2, 10, "pending", "50.00", dt.datetime(2023, 12, 1)),
        _order(4, None, "paid", "10.00"),
        _order(5, 11, "paid", None),
        _order(6, 12, "Paid", "99.00"),
    ]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = {r["customer_id"]: r for r in C.customer_paid_metrics(orders).collect()}
    assert got[10]["paid_orders"] == 2
    assert got[10]["paid_revenue"] == Decimal("150.00")
    assert got[10]["average_ticket"] == Decimal("75.00")
    assert got[None]["paid_orders"] == 1
    assert got[11]["paid_revenue"] is None and got[11]["average_ticket"] is None
    assert 12 not in got


def test_half_up_rounding(spark):
    rows = [_order(1, 1, "paid", "0.01"), _order(2, 1, "paid", "0.00"),
            _order(3, 2, "paid", "0.05"), _order(4, 2, "paid", "0.00"), _order(5, 2, "paid", "0.00"),
            _order(6, 2, "paid", "0.00")]
    got = {r["customer_id"]: r["average_ticket"]
           for r in C.customer_paid_metrics(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert got[1] == Decimal("0.01")  # 0.005 rounds up
    assert got[2] == Decimal("0.01")  # 0.0125 rounds down


def test_kpis_without_paid_orders(spark):
    orders = spark.createDataFrame([_order(1, 1, "cancelled", "5.00")], ORDER_SCHEMA)
    row = C.paid_order_kpis(orders).first()
    assert row["paid_orders"] == 0
    assert row["paid_revenue"] is None and row["average_ticket"] is None and row["total_discount"] is None


def test_positions_do_not_depend_on_partitioning(spark):
    from keelson.operators.ranking import global_positions

    df = spark.range(0, 5000).withColumn("v", (F.col("id") * 7919) % 101)
    one = global_positions(df.repartition(1), [F.col("v").desc(), F.col("id")], "p")
    many = global_positions(df.repartition(13), [F.col("v").desc(), F.col("id")], "p")
    a = {r["id"]: r["p"] for r in one.collect()}
    b = {r["id"]: r["p"] for r in many.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
