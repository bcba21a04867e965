from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keelson.plans import recommend as R
from tests.conftest import assert_same_rows


def test_interactions_match_sql(spark, small_root, duck):
    assert_same_rows(R.customer_product_interactions_job(spark, small_root), duck,
                     R.CUSTOMER_PRODUCT_INTERACTIONS_SQL)


def test_item_similarity_matches_sql(spark, small_root, duck):
    assert_same_rows(R.item_cosine_similarity_job(spark, small_root), duck, R.ITEM_COSINE_SIMILARITY_SQL)


def test_similarity_to_product_matches_sql(spark, small_root, duck):
    assert_same_rows(R.similarity_to_product_job(spark, small_root), duck, R.SIMILARITY_TO_PRODUCT_SQL)


def test_top5_and_best_match_match_sql(spark, small_root, duck):
    assert_same_rows(R.product_recommendations_top5_job(spark, small_root), duck,
                     R.PRODUCT_RECOMMENDATIONS_TOP5_SQL)
    assert_same_rows(R.best_match_product_job(spark, small_root), duck, R.BEST_MATCH_PRODUCT_SQL)
    assert_same_rows(R.similar_products_paid_or_completed_job(spark, small_root), duck,
                     R.SIMILAR_PRODUCTS_PAID_OR_COMPLETED_SQL)


def test_all_products_match_sql(spark, small_root, duck):
    assert_same_rows(R.recommendations_all_products_job(spark, small_root), duck,
                     R.RECOMMENDATIONS_ALL_PRODUCTS_SQL)


def _inter(spark, pairs):
    return spark.createDataFrame(pairs, "customer_id long, product_id long")


def test_hand_case_similarity(spark):
    # buyers A=1 {1, 2, 3}, B=2 {1, 2}, C=3 {3}, D=4 {4}
    inter = _inter(spark, [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 3), (4, 4)])
    got = {r["product_id"]: r["similarity"] for r in R.similarity_to(inter, 1).collect()}
    assert got[1] == 1.0 and got[2] == 1.0 and got[4] == 0.0
    assert abs(got[3] - 0.5) < 1e-12


def test_customer_view_hand_case(spark):
    # products A {1, 2, 3}, B {1, 2}, C {3}, D {4} as customers' baskets seen per product
    inter = _inter(spark, [(1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (3, 12), (4, 13)])
    got = {r["recommended_product_id"]: r["similarity"] for r in R.recommendations_all(inter).collect()
           if r["reference_product_id"] == 10}
    assert abs(got[11] - 2 / math.sqrt(6)) < 1e-6 and abs(got[12] - 1 / math.sqrt(3)) < 1e-6
    assert got[13] == 0.0


def test_no_overflow_with_many_shared_buyers(spark):
    inter = _inter(spark, [(c, p) for c in range(200) for p in (1, 2)])
    sims = {(r["product_a"], r["product_b"]): (r["co_buyers"], r["similarity"])
            for r in R.item_similarity(inter).collect()}
    assert sims[(1, 2)] == (200, 1.0) and sims[(2, 1)] == (200, 1.0)


def test_salting_does_not_change_counts(spark):
    rows = [(c, p) for c in range(40) for p in range(c % 7, 60, 3)]
    inter = _inter(spark, rows)
    a = sorted(tuple(r) for r in R.co_purchases(inter, chunk=4).collect())
    b = sorted(tuple(r) for r in R.co_purchases(inter, chunk=10_000).collect())
    assert a == b
    brute = {}
    baskets = {}
    for c, p in rows:
        baskets.setdefault(c, set()).add(p)
    for items in baskets.values():
        for x in items:
            for y in items:
                if x < y:
                    brute[(x, y)] = brute.get((x, y), 0) + 1
    assert {(x, y): n for x, y, n in a} == brute


def test_fill_with_zero_similarity(spark):
    inter = _inter(spark, [(1, 5), (1, 6), (2, 7), (3, 8), (4, 9), (5, 10), (6, 11)])
    recs = R.recommendations_all(inter).filter(F.col("reference_product_id") == 5).orderBy("rank").collect()
    assert [r["recommended_product_id"] for r in recs] == [6, 7, 8, 9, 10]
    assert [r["similarity"] for r in recs] == [1.0, 0.0, 0.0, 0.0, 0.0]


def test_unknown_target_fails(spark):
    inter = _inter(spark, [(1, 1)])
    with pytest.raises(Exception, match="has no interactions"):
        R.similarity_to(inter, 99).collect()


def test_interaction_matrix(spark):
    inter = _inter(spark, [(1, 10), (1, 11), (2, 11), (3, 12)])
    m = {r["customer_id"]: (r["p_10"], r["p_11"]) for r in R.interaction_matrix(inter, [10, 11]).collect()}
    assert m == {1: (1, 1), 2: (0, 1), 3: (0, 0)}


def test_pairs_and_scores_are_never_shuffled(spark):
    # 60 customers with 40 of 80 products each: 96,000 pairs, 4,800 scores
    inter = _inter(spark, [(c, (c + 2 * p) % 80) for c in range(60) for p in range(40)])
    products = spark.range(80).select("id", F.col("id").cast("string").alias("name"))
    pairs = R.item_similarity(inter)
    assert pairs.count() == 2 * 40 * 40
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [_block") < plan.index("RepartitionByExpression [_block")
    got = R.customer_recommendations(inter, products).filter("customer_id = 0").orderBy("rank").collect()
    assert [(r.recommended_product_id, r.score) for r in got] == [(p, 0.0) for p in (1, 3, 5, 7, 9)]


def test_pairs_of_one_product_leave_other_baskets_out(spark):
    inter = _inter(spark, [(c, p) for c in range(40) for p in range(c % 5, 60, c % 7 + 2)])
    one = R.item_similarity(inter, chunk=4, product=3)
    assert sorted(one.collect()) == sorted(R.item_similarity(inter).filter("product_a = 3").collect())
    plan = one._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_recommendations_shuffle_baskets_only(spark):
    inter = _inter(spark, [(c, (c * 7 + p * p) % 90) for c in range(50) for p in range(c % 9 + 1)]).distinct()
    products = spark.range(90).select("id", F.col("id").cast("string").alias("name"))
    made = R.customer_recommendations(inter, products)
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [_block" in plan and "similarit" not in plan
    baskets, similar = {}, {(r.product_a, r.product_b): r.similarity for r in R.item_similarity(inter).collect()}
    for c, p in inter.collect():
        baskets.setdefault(c, set()).add(p)
    sold = set().union(*baskets.values())
    expected = set()
    for c, items in baskets.items():
        scores = {p: round(sum(similar.get((i, p), 0) for i in items), 9) for p in sold - items}
        expected |= {(c, i + 1, p, scores[p]) for i, p in enumerate(sorted(scores, key=lambda p: (-scores[p], p))[:5])}
    assert {(r.customer_id, r.rank, r.recommended_product_id, round(r.score, 9)) for r in made.collect()} == expected


def test_listed_customers_get_the_same_as_among_all(spark):
    inter = _inter(spark, [(c, p) for c in range(30) for p in range(c % 5, 50, c % 7 + 2)])
    products = spark.range(50).select("id", F.col("id").cast("string").alias("name"))
    some = spark.createDataFrame([(3,), (11,), (29,)], "customer_id long")
    everyone = {tuple(r) for r in R.customer_recommendations(inter, products).collect()}
    listed = {tuple(r) for r in R.customer_recommendations(inter, products, customers=some).collect()}
    assert len(everyone) == 150 and listed == {r for r in everyone if r[0] in (3, 11, 29)}
