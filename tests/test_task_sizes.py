"""What tasks hold and what is shuffled must not grow faster than the tables."""

import pyarrow as pa
from pyspark.sql import functions as F

from keelson.operators.versions import current_orders, unique_lines
from keelson.plans import category_tree, gold
from keelson.sources.inference import infer_types
from keelson.sources.tables import Sources


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_dealt_before_they_are_grouped(spark, small_root):
    s = Sources(spark, small_root)
    for df in (unique_lines(s.order_lines), current_orders(s.shop_orders), current_orders(s.shop_orders, ["customer_id"])):
        # the plan lists the last step first
        assert plan(df).rindex("Aggregate(") < plan(df).index("Exchange")


def test_category_trees_shuffle_no_sums_of_orders(spark, small_root):
    s = Sources(spark, small_root)
    made = category_tree.category_tree_sales(s.shop_orders, s.order_lines, s.catalog_variants, s.catalog_products, s.categories)
    assert not [line for line in plan(made).splitlines() if "Exchange hashpartitioning" in line and line.count("#") > 1 and "order_id#" in line]


def test_a_counted_key_takes_few_columns():
    assert max(gold._places(gold.FOREIGN_KEYS)) == 2


def test_keys_of_facts_are_counted_where_they_lie(spark, small_root):
    s = Sources(spark, small_root)
    tables = {"fact_orders": gold.fact_orders(s.shop_orders), "fact_order_items": gold.fact_order_items(s.order_lines)}
    checked = gold.key_checks(tables, {name: gold.GOLD_KEYS[name] for name in tables})
    assert plan(checked).count("Exchange hashpartitioning") == len(tables)


def test_types_of_unusual_cells(spark):
    cells = {"a": ["2024-02-30", "BIGINT"], "b": [" 12\t", "-7"], "c": ["+00012.50", ".5"], "d": ["9999999999", "1"], "e": ["007", "8"],
             "f": ["TRUE", "false"], "g": ["2024-02-29T10:00:00Z", "2024-01-01"], "h": ["99999999999999999999", "5"], "i": ["-", "1"]}
    df = spark.createDataFrame([[v[i] for v in cells.values()] for i in range(2)], ", ".join(f"{c} string" for c in cells))
    found = infer_types(df.select(*[F.col(c) for c in cells]))
    assert [e["inferred_type"] for e in found] == ["TEXT", "INTEGER", "NUMERIC", "BIGINT", "TEXT", "BOOLEAN", "TIMESTAMP", "NUMERIC", "TEXT"]
    assert (found[2]["precision"], found[2]["scale"]) == (4, 2)
