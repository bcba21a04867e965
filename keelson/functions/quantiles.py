"""Exact and approximate quantiles of a numeric column.

``exact_quantiles`` returns the same values as linear interpolation between
order statistics (pandas' default), without sorting the whole column in one
task, which an exact ``percentile`` aggregate or an unpartitioned window would
do.  It works in three small steps:

1. one aggregate gives the row count and approximate split points;
2. the rows are bucketed by the splits (a JVM binary search) and counted per
   bucket -- one row per bucket reaches the driver;
3. only the buckets holding the wanted ranks are reduced to (value, count)
   pairs and walked with a running sum per bucket, from which the exact order
   statistics are read.

A value repeated in a third of the rows collapses into one (value, count) pair
in step 3, so hot values do not create a hot task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Distinct values of one bucket that a task may walk; larger buckets are split again.
MAX_WALK_VALUES = 4_000_000


def _order_statistics(values: DataFrame, col: str, ranks: Sequence[int], n: int, buckets: int,
                      accuracy: int, halves: Sequence[float] = ()) -> dict[int, object]:
    """Values at 0-based ``ranks`` of the sorted non-null ``col``.

    A target bucket holding more than about ``MAX_WALK_VALUES`` distinct values
    is split again (recursively, on its rows only), so the final walk never
    gives one task an unbounded group.  ``halves`` are extra split points that
    part the smallest value from the largest, so every split makes progress.
    """
    probs = [i / buckets for i in range(1, buckets)]
    splits_row = values.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("s")).first()
    splits = sorted({x for x in [*(splits_row["s"] or []), *halves] if x is not None and math.isfinite(x)})
    edges = [-math.inf] + splits + [math.inf]
    bucketed = Bucketizer(splits=edges, inputCol="_d", outputCol="_b", handleInvalid="keep").transform(
        values.withColumn("_d", F.col(col).cast("double")))
    stats = {int(r["_b"]): r for r in bucketed.groupBy("_b").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("_d").alias("values"),
        F.min("_d").alias("lo"), F.max("_d").alias("hi")).collect()}
    counts = {b: r["n"] for b, r in stats.items()}
    start, offsets = 0, {}
    for b in sorted(counts):
        offsets[b] = start
        start += counts[b]
    wanted: dict[int, list[tuple[int, int]]] = {}
    for r in ranks:
        for b in sorted(counts):
            if offsets[b] <= r < offsets[b] + counts[b]:
                wanted.setdefault(b, []).append((r, r - offsets[b]))
                break
    if not wanted:
        return {}
    out: dict[int, object] = {}
    for b in list(wanted):
        s = stats[b]
        if s["values"] > MAX_WALK_VALUES and s["lo"] < s["hi"]:
            inner = bucketed.filter(F.col("_b") == b).drop("_d", "_b")
            found = _order_statistics(inner, col, [local for _, local in wanted[b]], s["n"], buckets, accuracy,
                                      (s["lo"] + (s["hi"] - s["lo"]) / 2, s["hi"]))
            for global_rank, local in wanted.pop(b):
                out[global_rank] = found[local]
    if not wanted:
        return out
    w = Window.partitionBy("_b").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    walked = (bucketed.filter(F.col("_b").isin(list(wanted)))
              .groupBy("_b", col).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_cum", F.sum("_c").over(w)))
    conditions = None
    for b, items in wanted.items():
        for _, local in items:
            cond = (F.col("_b") == b) & (F.col("_cum") - F.col("_c") <= local) & (F.col("_cum") > local)
            conditions = cond if conditions is None else conditions | cond
    found = walked.filter(conditions).select("_b", col, "_c", "_cum").collect()
    for b, items in wanted.items():
        for global_rank, local in items:
            for row in found:
                if row["_b"] == b and row["_cum"] - row["_c"] <= local < row["_cum"]:
                    out[global_rank] = row[col]
    return out


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], buckets: int = 512,
                    accuracy: int = 10000) -> tuple[list[float | None], int]:
    """Exact quantiles with linear interpolation, and the non-null count.

    For ``probs`` p the result is ``x[lo] * (1 - d) + x[hi] * d``, ``d = h - lo``, with
    ``h = (n - 1) * p`` over the sorted non-null values.  Returns ``None`` per
    quantile when there is no value.
    """
    values = df.select(col).filter(F.col(col).isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in probs], 0
    plan = []
    ranks = set()
    for p in probs:
        h = (n - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        plan.append((h, lo, hi))
        ranks.update((lo, hi))
    stats = _order_statistics(values, col, sorted(ranks), n, buckets, accuracy)
    result = []
    for h, lo, hi in plan:
        a, b = float(stats[lo]), float(stats[hi])
        d = h - lo
        # the same floating-point form as Spark's exact percentile and SQL engines
        result.append(a * (1 - d) + b * d)
    return result, n


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row of approximate quantiles (rank error about ``n / accuracy``)."""
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                          for i, p in enumerate(probs)])
