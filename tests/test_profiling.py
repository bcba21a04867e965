from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keelson.functions.quantiles import exact_quantiles
from keelson.plans import profiling as P
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (P.table_overview_job, P.TABLE_OVERVIEW_SQL),
    (P.order_total_iqr_summary_job, P.ORDER_TOTAL_IQR_SUMMARY_SQL),
    (P.order_total_outliers_job, P.ORDER_TOTAL_OUTLIERS_SQL),
    (P.column_null_profile_job, P.COLUMN_NULL_PROFILE_SQL),
    (P.duplicate_profile_job, P.DUPLICATE_PROFILE_SQL),
    (P.source_table_summary_job, P.SOURCE_TABLE_SUMMARY_SQL),
    (P.salesperson_null_by_channel_job, P.SALESPERSON_NULL_BY_CHANNEL_SQL),
    (P.order_money_checks_job, P.ORDER_MONEY_CHECKS_SQL),
    (P.order_value_domains_job, P.ORDER_VALUE_DOMAINS_SQL),
    (P.order_timestamp_checks_job, P.ORDER_TIMESTAMP_CHECKS_SQL),
    (P.orders_without_lines_job, P.ORDERS_WITHOUT_LINES_SQL),
    (P.orders_eda_report_job, P.ORDERS_EDA_REPORT_SQL),
])
def test_profiling_matches_sql(spark, small_root, duck, job, sql):
    assert_same_rows(job(spark, small_root), duck, sql)


def test_exact_quantiles_hand_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    (p25, p75), n = exact_quantiles(df, "x", [0.25, 0.75])
    assert (p25, p75, n) == (1.75, 5.5, 4)


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    # a hot value holding a third of the rows, plus a long tail
    values = [42.0] * 3000 + [rng.uniform(-1e4, 1e5) for _ in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got, _ = exact_quantiles(df, "x", probs, buckets=16, accuracy=100)
    s = sorted(values)
    for p, g in zip(probs, got):
        h = (len(s) - 1) * p
        lo, hi = int(h), min(int(h) + 1, len(s) - 1)
        want = s[lo] + (h - lo) * (s[hi] - s[lo])
        assert abs(g - want) < 1e-6, (p, g, want)


def test_exact_quantiles_split_large_buckets_again(spark, monkeypatch):
    from keelson.functions import quantiles

    monkeypatch.setattr(quantiles, "MAX_WALK_VALUES", 20)
    rng = random.Random(3)
    values = ([42.0] * 3000 + [rng.uniform(-1e4, 1e5) for _ in range(6000)]
              + [rng.choice([1.0, 2.0, 3.0]) for _ in range(2000)])
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.9, 1.0]
    got, _ = exact_quantiles(df, "x", probs, buckets=8, accuracy=50)
    s = sorted(values)
    for p, g in zip(probs, got):
        h = (len(s) - 1) * p
        lo, hi = int(h), min(int(h) + 1, len(s) - 1)
        assert abs(g - (s[lo] + (h - lo) * (s[hi] - s[lo]))) < 1e-6


def test_iqr_hand_case(spark):
    orders = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "id long, total double")
    f = P.iqr_fences(orders)
    assert (f["lower_fence"], f["upper_fence"]) == (-1.0, 7.0)
    out = P.iqr_outliers(orders).collect()
    assert {(r["side"], r["id"]) for r in out} == {("smallest", 4), ("largest", 4)}


def test_approx_quartiles_within_rank_error(spark, small_root):
    orders = spark.read.parquet(f"{small_root}/shop_orders.parquet")
    row = P.approx_order_total_quartiles_job(spark, small_root).first()
    values = sorted(float(r[0]) for r in orders.select("total").dropna().collect())
    n = len(values)
    import math
    for p, got in ((0.25, row["p25"]), (0.75, row["p75"])):
        lo = values[max(1, min(n, math.floor((p - 0.01) * n))) - 1]
        hi = values[max(1, min(n, math.ceil((p + 0.01) * n))) - 1]
        assert lo <= got <= hi


def test_duplicate_profile_hand_case(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")], "id long, v string")
    row = P.duplicate_profile({"t": df}).first()
    assert (row["duplicate_keys"], row["duplicate_rows"]) == (3, 2)


def test_money_checks_hand_case(spark):
    df = spark.createDataFrame([("10", "1", "8.99"), ("10", "1", "8.98")],
                               "subtotal string, discount_amount string, total string").select(
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("subtotal", "discount_amount", "total")])
    assert P.money_checks(df.limit(1)).first()["money_mismatch"] == 0
    assert P.money_checks(df).first()["money_mismatch"] == 1
