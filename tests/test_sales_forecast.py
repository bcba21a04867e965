from __future__ import annotations

import datetime as dt
from decimal import Decimal

from keelson.functions import calendar as cal
from keelson.plans import forecast as FC
from keelson.plans import sales as S
from tests.conftest import assert_same_rows
from tests.test_customers import ORDER_SCHEMA


def test_daily_sales_match_sql(spark, small_root, duck):
    assert_same_rows(S.daily_pos_sales_job(spark, small_root), duck, S.DAILY_POS_SALES_SQL)


def test_weekday_sales_match_sql(spark, small_root, duck):
    assert_same_rows(S.weekday_pos_sales_job(spark, small_root), duck, S.WEEKDAY_POS_SALES_SQL)


def test_date_series_matches_sql(spark, small_root, duck):
    assert_same_rows(S.daily_date_series_job(spark, small_root), duck, S.DAILY_DATE_SERIES_SQL)


def test_date_series_bounds(spark):
    assert S.daily_date_series(start="2024-01-03", end="2024-01-01", spark=spark).count() == 0
    assert S.daily_date_series(start="2024-02-27", end="2024-03-01", spark=spark).count() == 4


def test_calendars(spark):
    d1 = cal.calendar_dimension(spark)
    d2 = cal.dim_date(spark)
    assert d1.count() == 3287 and d2.count() == 2922
    row = d1.filter("date = date'2021-01-03'").first()
    assert (row["day_of_week"], row["day_name"], row["week_of_year"], row["year"], row["is_weekend"]) == \
        (7, "Domingo", 53, 2021, True)
    assert row["month_year"] == "Janeiro/2021" and row["year_month"] == 202101
    g = d2.filter("date = date'2021-01-03'").first()
    assert (g["day_name_pt"], g["year_month"], g["trimestre"], g["date_key"]) == ("domingo", "2021-01", "T1", 20210103)


def test_stored_calendar_is_extended_not_duplicated(spark):
    import tempfile

    from keelson.plans.calendar_store import store_reporting_calendar

    path = tempfile.mkdtemp() + "/calendar"
    assert store_reporting_calendar(spark, path, "2024-01-01", "2024-01-31") == 31
    assert store_reporting_calendar(spark, path, "2024-01-01", "2024-01-31") == 0
    assert store_reporting_calendar(spark, path, "2024-01-15", "2024-02-10") == 10
    stored = spark.read.parquet(path)
    assert stored.count() == 41 and stored.select("date_key").distinct().count() == 41


def _o(i, channel, status, total, day):
    ts = dt.datetime.fromisoformat(day)
    return (i, f"N{i}", channel, 1, None, 1, status, Decimal(total), Decimal(0), Decimal(total), ts, ts, ts)


def test_weekday_hand_case(spark):
    rows = [_o(1, "pos", "paid", "100", "2024-01-01"), _o(2, "pos", "cancelled", "50", "2024-01-02"),
            _o(3, "ecommerce", "paid", "70", "2024-01-08")]
    got = {r["iso_day_of_week"]: r for r in S.weekday_sales(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert (got[1]["calendar_days"], got[1]["days_without_sales"], got[1]["average_sales"]) == (2, 1, Decimal("50.00"))
    assert (got[2]["calendar_days"], got[2]["days_without_sales"], got[2]["average_sales"]) == (1, 0, Decimal("50.00"))
    for wd in (3, 4, 5, 6, 7):
        assert (got[wd]["calendar_days"], got[wd]["days_without_sales"], got[wd]["average_sales"]) == (1, 1, Decimal("0.00"))
    assert got[1]["day_name"] == "Segunda-feira"


def test_forecast_queries_match_sql(spark, small_root, duck):
    assert_same_rows(FC.forecast_sales_lines_job(spark, small_root), duck, FC.FORECAST_SALES_LINES_SQL)
    assert_same_rows(FC.monthly_product_demand_job(spark, small_root), duck, FC.MONTHLY_PRODUCT_DEMAND_SQL)
    assert_same_rows(FC.moving_average_forecast_all_job(spark, small_root), duck,
                     FC.MOVING_AVERAGE_FORECAST_ALL_SQL)
    assert_same_rows(FC.forecast_errors_all_job(spark, small_root), duck, FC.FORECAST_ERRORS_ALL_SQL)
    assert_same_rows(FC.forecast_summary_all_job(spark, small_root), duck, FC.FORECAST_SUMMARY_ALL_SQL)
    assert_same_rows(FC.product_name_resolution_job(spark, small_root), duck, FC.PRODUCT_NAME_RESOLUTION_SQL)


def _demand(spark, values, start=(2025, 10)):
    rows = []
    y, m = start
    for v in values:
        rows.append(("x", dt.date(y, m, 1), v))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, "product_name string, month date, total_quantity long")


def test_recursion_hand_cases(spark):
    got = [r["predicted_quantity"] for r in
           FC.moving_average_forecast(_demand(spark, [10, 20, 31])).orderBy("month").collect()]
    assert got == [21, 24, 26]
    got = [r["predicted_quantity"] for r in
           FC.moving_average_forecast(_demand(spark, [4, 5], (2025, 11))).orderBy("month").collect()]
    assert got == [3, 4, 4]
    # negative sums round toward positive infinity
    got = [r["predicted_quantity"] for r in
           FC.moving_average_forecast(_demand(spark, [-1], (2025, 12))).orderBy("month").collect()]
    assert got == [0, 0, 0]


def test_actuals_never_change_predictions(spark):
    base = _demand(spark, [10, 20, 31])
    with_actuals = base.unionByName(_demand(spark, [999, 999, 999], (2026, 1)))
    a = [r["predicted_quantity"] for r in FC.moving_average_forecast(base).orderBy("month").collect()]
    b = [r["predicted_quantity"] for r in FC.moving_average_forecast(with_actuals).orderBy("month").collect()]
    assert a == b


def test_summary_hand_case(spark):
    errors = spark.createDataFrame(
        [("x", dt.date(2026, 1, 1), 20, 21, 1), ("x", dt.date(2026, 2, 1), 30, 24, 6),
         ("x", dt.date(2026, 3, 1), 26, 26, 0)],
        "product_name string, month date, actual_quantity long, predicted_quantity long, absolute_error long")
    row = FC.forecast_summary(errors).first()
    assert abs(row["mae"] - 7 / 3) < 1e-12
    assert (row["predicted_total"], row["actual_total"], row["difference"]) == (71, 76, 5)


def test_single_product_forecast(spark, small_root):
    rows = FC.product_demand_forecast_job(spark, small_root).orderBy("month").collect()
    assert [r["month"] for r in rows] == [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    for r in rows:
        assert r["absolute_error"] == abs(r["actual_quantity"] - r["predicted_quantity"])
