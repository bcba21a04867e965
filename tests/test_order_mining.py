"""Product sets, category trees, profit, merged identities and the test of recommendations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keelson.plans import baskets, category_tree, identities, profit, recommend
from keelson.sources.tables import CATALOG_PRODUCTS, CATALOG_VARIANTS, ORDER_LINES, SHOP_ORDERS, read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (category_tree.category_tree_sales_job, category_tree.CATEGORY_TREE_SALES_SQL),
    (profit.paid_order_profit_job, profit.PAID_ORDER_PROFIT_SQL),
    (recommend.recommendation_holdout_test_job, recommend.RECOMMENDATION_HOLDOUT_TEST_SQL),
])
def test_results_match_sql(spark, small_root, duck, job, sql):
    assert_same_rows(job(spark, small_root), duck, sql)


def test_frequent_sets_equal_those_of_counting_all_subsets(spark, small_root):
    found = baskets.order_baskets(*[read_table(spark, small_root, name) for name in (
        SHOP_ORDERS, ORDER_LINES, CATALOG_VARIANTS, CATALOG_PRODUCTS)])
    items = [sorted(r["items"]) for r in found.collect()]
    counts = Counter(chosen for basket in items for size in range(1, len(basket) + 1)
                     for chosen in combinations(basket, size))
    expected = {}
    for chosen, n in counts.items():
        for then in chosen if n >= 10 and len(chosen) > 1 else ():
            others = tuple(i for i in chosen if i != then)
            confidence = n / counts[others]
            expected[",".join(map(str, others)), then] = (n, confidence, confidence / (counts[(then,)] / len(items)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in baskets.frequently_bought_together(found).collect()}
    assert expected and got == expected


def test_frequent_sets_of_few_or_no_baskets(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [2, 1]), (3, [1]), (4, [3])], "order_id long, items array<long>")
    got = {(r[0], r[1]): tuple(r)[2:] for r in baskets.frequently_bought_together(rows, 2).collect()}
    assert got == {("1", 2): (2, 2 / 3, 2 / 3 / (2 / 4)), ("2", 1): (2, 1.0, 1 / (3 / 4))}
    assert baskets.frequently_bought_together(rows, 5).isEmpty()
    assert baskets.frequently_bought_together(rows.limit(0), 2).isEmpty()


def test_frequent_sets_grow_only_from_frequent_ones(spark):
    # one basket of 2,000 products that nobody else buys, and sets of four found in three baskets
    rows = [(i, [4, 2, 3, 1]) for i in range(3)] + [(3, [1, 2]), (4, list(range(1, 2001)))]
    found = baskets.frequent_sets(spark.createDataFrame(rows, "order_id long, items array<long>"), 3)
    got = {tuple(r["items"]): r["freq"] for r in found.collect()}
    expected = {chosen: 4 for size in range(1, 5) for chosen in combinations((1, 2, 3, 4), size)}
    assert got == expected | {(1,): 5, (2,): 5, (1, 2): 5}


def test_category_trees_of_a_long_chain_and_a_cycle(spark):
    rows = [(i, i - 1 if i > 1 else None) for i in range(1, 21)] + [(31, 32), (32, 31), (40, 40), (41, 99)]
    found = defaultdict(set)
    for r in category_tree.category_trees(spark.createDataFrame(rows, "id long, parent_category_id long")).collect():
        found[r.category_id].add(r.below)
    assert all(found[i] == set(range(i, 21)) for i in range(1, 21))
    assert found[31] == found[32] == {31, 32} and found[40] == {40} and found[41] == {41}


def test_identities_are_linked_over_other_records(spark):
    # Made up for the test: four records of one person, two of nobody else.
    rows = [(5, "123.4", None, "A@x "), (6, "", "55-1", "a@X"), (3, None, "(551)", None), (9, "1234", "", ""), (7, None, None, ""),
            (8, "--", "", " ")]
    records = spark.createDataFrame(rows, "id long, tax_id string, phone string, email string")
    merged = identities.merged_identities(records, ["id"]).select("record.id", F.col("person.id").alias("p"), "record_count")
    assert {tuple(r) for r in merged.collect()} == {(5, 3, 4), (6, 3, 4), (3, 3, 4), (9, 3, 4), (7, 7, 1), (8, 8, 1)}
    assert identities.merged_identities(records.limit(0), ["id"]).isEmpty()
