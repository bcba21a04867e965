from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from keelson.plans.sales import daily_sales
from keelson.operators.versions import current_orders
from keelson.streaming import orders_stream
from tests.test_customers import ORDER_SCHEMA


def _row(i, channel, status, total, placed, updated):
    p = dt.datetime.fromisoformat(placed) if placed else None
    u = dt.datetime.fromisoformat(updated)
    return (i, f"N{i}", channel, 1, None, 1, status, Decimal(total) if total else None, Decimal(0),
            Decimal(total) if total else None, p, u, u)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_stream_matches_batch_with_late_and_repeated_rows(spark):
    batches = [
        [_row(1, "pos", "pending", "10.00", "2024-01-01 10:00:00", "2024-01-01 10:00:00"),
         _row(2, "pos", "paid", "20.00", "2024-01-01 11:00:00", "2024-01-01 11:00:00")],
        # order 1 becomes paid with a new total; order 2 is exported again unchanged
        [_row(1, "pos", "paid", "12.50", "2024-01-01 10:00:00", "2024-01-02 09:00:00"),
         _row(2, "pos", "paid", "20.00", "2024-01-01 11:00:00", "2024-01-01 11:00:00"),
         _row(3, "ecommerce", "paid", "99.00", "2024-01-02 08:00:00", "2024-01-02 08:00:00")],
        # an older version of order 1 arrives late and must change nothing; an
        # order placed months before it is exported still lands on its day
        [_row(1, "pos", "pending", "10.00", "2024-01-01 10:00:00", "2024-01-01 10:00:00"),
         _row(4, "pos", "paid", None, "2023-09-01 12:00:00", "2024-01-03 12:00:00"),
         _row(5, "POS", "paid", "7.00", "2024-01-01 09:00:00", "2024-01-03 13:00:00"),
         _row(6, "pos", "paid", "3.00", None, "2024-01-03 14:00:00")],
    ]
    src = tempfile.mkdtemp()
    for i, rows in enumerate(batches):
        path = os.path.join(src, f"batch-{i}")
        spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.rename(os.path.join(path, part), os.path.join(src, f"{i:03d}.parquet"))
        os.utime(os.path.join(src, f"{i:03d}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    out = tempfile.mkdtemp()
    q = orders_stream.start_order_stream(orders_stream.order_stream(spark, src), out, os.path.join(out, "_cp"),
                                         available_now=True)
    q.awaitTermination()
    everything = spark.createDataFrame([r for rows in batches for r in rows], ORDER_SCHEMA)
    assert _sorted(orders_stream.current_orders_table(spark, out)) == _sorted(current_orders(everything))
    got = {r["sales_date"]: r["sales_amount"] for r in orders_stream.daily_sales_table(spark, out).collect()}
    assert got == {r["sales_date"]: r["sales_amount"] for r in daily_sales(everything).collect()}
    assert got[dt.date(2024, 1, 1)] == Decimal("32.50")
    assert got[dt.date(2023, 9, 1)] == Decimal("0.00")
    assert got[None] == Decimal("3.00")
