from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from keelson.operators.versions import current_orders
from keelson.plans.orders import current_orders_table, live_runs, upsert_latest, upsert_orders
from keelson.session import new_work_dir
from tests.test_customers import ORDER_SCHEMA


def _orders(seed: int, n_ids: int = 40):
    rng = random.Random(seed)
    rows = []
    for i in range(1, n_ids + 1):
        versions = rng.randint(1, 3)
        base = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
        for v in range(versions):
            status = "paid" if v == versions - 1 else "pending"
            total = Decimal(rng.randint(100, 10000)) / 100
            row = (i, f"N{i}", rng.choice(["pos", "ecommerce", None]), rng.choice([1, 2, None]), None, 1, status,
                   total, Decimal(0), total, base, base, base + dt.timedelta(hours=v))
            rows.append(row)
            if rng.random() < 0.3:
                rows.append(row)  # an identical repeated export
    return rows


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_versions_do_not_depend_on_order_or_partitioning(spark):
    rows = _orders(11)
    expected = None
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, ORDER_SCHEMA).repartition(seed + 2)
        got = _as_set(current_orders(df))
        expected = expected or got
        assert got == expected
    assert len(expected) == 40
    assert all(r[6] == "paid" for r in expected)


def test_upserts_in_any_order_and_again_change_nothing(spark):
    rows = _orders(5)
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    full = _as_set(current_orders(df))
    half = len(rows) // 2
    later, earlier = spark.createDataFrame(rows[half:], ORDER_SCHEMA), spark.createDataFrame(rows[:half], ORDER_SCHEMA)
    merged = upsert_latest(current_orders(later), earlier)
    assert _as_set(merged) == full
    assert _as_set(upsert_latest(merged, df)) == full


def test_stored_orders_stay_unchanged_by_reruns_and_failed_upserts(spark):
    rows = _orders(7)
    table, half = new_work_dir(spark, "test-orders"), len(rows) // 2
    for part in (rows[half:], rows[:half], rows, []):
        upsert_orders(spark.createDataFrame(part, ORDER_SCHEMA), table)
    full = _as_set(current_orders(spark.createDataFrame(rows, ORDER_SCHEMA)))
    assert _as_set(current_orders_table(spark, table)) == full
    # an upsert that stopped half way has bucket folders, but was never completed
    spark.createDataFrame(rows[:3], ORDER_SCHEMA).write.parquet(f"{table}/v={9:012d}/bucket=1")
    assert _as_set(current_orders_table(spark, table)) == full
    upsert_orders(spark.createDataFrame(rows[:3], ORDER_SCHEMA), table)
    assert _as_set(current_orders_table(spark, table)) == full


def test_small_batches_write_about_their_own_size(spark):
    table, day = new_work_dir(spark, "test-runs"), dt.datetime(2024, 1, 1)
    row = lambda i, v: (i, f"N{i}", "pos", 1, None, 1, "paid", Decimal(v), Decimal(0), Decimal(v), day, day, day + dt.timedelta(hours=v))
    upsert_orders(spark.createDataFrame([row(i, 0) for i in range(3_000)], ORDER_SCHEMA), table)
    written = []
    for v in range(1, 13):
        run = upsert_orders(spark.createDataFrame([row(i, v) for i in range(20 * v, 20 * v + 30)], ORDER_SCHEMA), table)
        written.append(spark.read.parquet(run).count())
        assert len(live_runs(spark, table)) <= 5
    assert written[0] == 30 and sum(written) < 12 * 30 * 5
    want = {i: max([v for v in range(1, 13) if 20 * v <= i < 20 * v + 30], default=0) for i in range(3_000)}
    assert {r.id: int(r.total) for r in current_orders_table(spark, table).collect()} == want
