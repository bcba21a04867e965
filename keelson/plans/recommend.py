"""Item-to-item recommendations from customer purchase sets.

For 0/1 purchase vectors the cosine of two products is
``co(a, b) / sqrt(buyers(a) * buyers(b))``, where ``co`` counts customers who
bought both.  No dense matrix is built:

* one target against every product needs only the target's buyers
  (``similarity_to``): a semi-join on customer and a count per product;
* all pairs need co-purchase counts (``item_similarity``): every basket is sent
  to the blocks of products it touches, and each block counts its own pairs, so
  that baskets are shuffled instead of the far more numerous pairs.

Counts are ``bigint`` throughout, so large co-purchase counts cannot wrap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.ranking import global_positions, top_k, top_k_per_group
from keelson.operators.versions import current_orders, unique_lines
from keelson.plans.customers import CURRENT_ORDERS_CTE as _CUR
from keelson.plans.forecast import resolve_product_id
from keelson.session import checkpoint_root, stored
from keelson.sources.tables import CATALOG_PRODUCTS, CATALOG_VARIANTS, ORDER_LINES, SHOP_ORDERS, read_table

PAID = ("paid",)
PAID_OR_COMPLETED = ("paid", "completed")
REFERENCE_PRODUCT_NAME = "Sacola Retornável Marujo"
K = 5
# Products of one customer's basket in one row.
BASKET_CHUNK = 256
# Products are dealt into blocks with about this many pairs each, and into so many blocks at least.
BLOCK_PAIRS = 1 << 23
MIN_BLOCKS = 16
# Products bought by the customers that are scored together.
SCORED_ITEMS = 1 << 13
# Pairs of products that are counted together.
COUNTED_PAIRS = 1 << 21
# What a block of products is sent, in this order: all products with their buyers, baskets to count, baskets to score.
PRODUCT, COUNTED, SCORED = range(3)


def purchases(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame, products: DataFrame,
              statuses: Sequence[str] = PAID) -> DataFrame:
    """``(customer_id, product_id, placed_at)`` of every sold line; variants roll up to products.

    Orders without a customer are ignored and lines must reach an existing
    variant and product.
    """
    o = (current_orders(shop_orders, ["customer_id", "placed_at"], {"_sale": F.col("status").isin(*statuses)})
         .filter(F.col("_sale") & F.col("customer_id").isNotNull())
         .select(F.col("id").alias("order_id"), "customer_id", "placed_at"))
    lines = unique_lines(order_lines.select("id", "order_id", "product_variant_id")).drop("id")
    vp = (variants.select(F.col("id").alias("product_variant_id"), "product_id")
          .join(products.select(F.col("id").alias("product_id")), "product_id"))
    return (lines.join(vp, "product_variant_id").join(o, "order_id")
            .select("customer_id", "product_id", "placed_at"))


def interactions(shop_orders: DataFrame, order_lines: DataFrame, variants: DataFrame, products: DataFrame,
                 statuses: Sequence[str] = PAID) -> DataFrame:
    """Distinct (customer_id, product_id) purchase pairs; quantity and repeats do not matter."""
    return purchases(shop_orders, order_lines, variants, products, statuses).select("customer_id", "product_id").distinct()


def buyer_counts(inter: DataFrame) -> DataFrame:
    """``buyers(p)``: customers who bought each product."""
    return inter.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))


def _cosine(co: str, a: str, b: str):
    return F.col(co) / F.sqrt((F.col(a) * F.col(b)).cast("double"))


def co_purchases(inter: DataFrame, chunk: int = BASKET_CHUNK) -> DataFrame:
    """Co-purchase counts ``co(a, b)`` for every pair a < b sharing a customer."""
    return (_pair_counts(inter, chunk, product_blocks(inter)).filter(F.col("product_a") < F.col("product_b"))
            .select("product_a", "product_b", "co_buyers"))


def product_blocks(inter: DataFrame) -> int:
    """Into how many blocks the products are dealt so that the pairs of one block fit a task."""
    products = inter.select("product_id").distinct().count()
    met = inter.groupBy("customer_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    return max(MIN_BLOCKS, -(-min(products ** 2, met) // BLOCK_PAIRS))


def _block(product, blocks: int):
    return F.pmod(F.xxhash64(product), F.lit(blocks)).cast("int")


def _pair_counts(inter: DataFrame, chunk: int, blocks: int, product: int | None = None) -> DataFrame:
    """``co_buyers`` of every ordered pair, a = b included, with both buyer counts and the block of ``product_a``.

    Pairs are far more than purchases, so baskets are shuffled, not pairs: each
    goes once to every block it has products of, in pieces of ``chunk``
    products.  All pairs of a product then meet in one task, which counts them.
    With ``product`` only baskets that hold it are sent, for its own pairs.
    """
    bought = inter.join(buyer_counts(inter), "product_id")
    if product is not None:
        bought = bought.join(inter.filter(F.col("product_id") == product).select("customer_id"), "customer_id", "left_semi")
    baskets = bought.groupBy("customer_id").agg(F.collect_list(F.struct("product_id", "buyers")).alias("_items"))
    left = F.col("_items") if product is None else F.filter("_items", lambda item: item["product_id"] == product)
    owned = baskets.select("_items", left.alias("_left"), F.explode(F.array_distinct(
        F.transform(left, lambda item: _block(item["product_id"], blocks)))).alias("_block"))
    dealt = (owned.select("_block", F.filter("_left", lambda item: _block(item["product_id"], blocks) == F.col("_block")).alias("_own"),
                          "_items", F.explode(F.sequence(F.lit(1), F.size("_items"), F.lit(chunk))).alias("_from"))
             .select("_block", F.col("_own.product_id").alias("_a"), F.col("_own.buyers").alias("_na"),
                     F.slice("_items.product_id", F.col("_from"), chunk).alias("_b"),
                     F.slice("_items.buyers", F.col("_from"), chunk).alias("_nb"))
             .repartition("_block"))
    return (dealt.select("_block", "_b", "_nb", F.explode(F.arrays_zip("_a", "_na")).alias("_left"))
            .select("_block", "_left", F.explode(F.arrays_zip("_b", "_nb")).alias("_right"))
            .groupBy("_block", F.col("_left._a").alias("product_a"), F.col("_right._b").alias("product_b"),
                     F.col("_left._na").alias("_na"), F.col("_right._nb").alias("_nb"))
            .agg(F.count(F.lit(1)).alias("co_buyers")))


def item_similarity(inter: DataFrame, chunk: int = BASKET_CHUNK, blocks: int | None = None, product: int | None = None) -> DataFrame:
    """Cosine similarity for every ordered pair with a shared customer, diagonal included.

    With ``blocks`` the column ``_block`` tells the block of ``product_a``, by
    which the rows are dealt to the tasks.  With ``product`` only pairs whose
    ``product_a`` it is are counted.
    """
    if blocks is None:
        inter = stored(inter, "interactions")
    columns = ["product_a", "product_b", "co_buyers", _cosine("co_buyers", "_na", "_nb").alias("similarity")]
    return _pair_counts(inter, chunk, blocks or product_blocks(inter), product).select(*columns, *["_block"] * bool(blocks))


def similarity_to(inter: DataFrame, target_product_id: int) -> DataFrame:
    """Similarity of one product to every purchased product, zeros included.

    The plan stays lazy: the target's buyer count is an uncorrelated scalar
    subquery.  A target without interactions makes the query fail when it
    runs, also when there are no interactions at all: ``check`` never adds a
    row, it only raises.
    """
    target_buyers = inter.filter(F.col("product_id") == target_product_id).select("customer_id")
    counted = target_buyers.agg(F.count(F.lit(1)).alias("_n"))
    missing = F.raise_error(F.lit(f"product {target_product_id} has no interactions")).cast("boolean")
    check = counted.filter(F.when(F.col("_n") > 0, F.lit(False)).otherwise(missing)).select(
        F.col("_n").alias("product_id"), F.col("_n").alias("co_buyers"), F.lit(0.0).alias("similarity"))
    co = (inter.join(target_buyers, "customer_id", "left_semi")
          .groupBy("product_id").agg(F.count(F.lit(1)).alias("_co")))
    shared = F.coalesce(F.col("_co"), F.lit(0)).cast("long")
    return (buyer_counts(inter).join(co, "product_id", "left")
            .select("product_id", shared.alias("co_buyers"),
                    F.try_divide(shared, F.sqrt((F.col("buyers") * counted.scalar()).cast("double"))).alias("similarity"))
            .unionByName(check))


def recommend_for(inter: DataFrame, products: DataFrame, target_product_id: int, k: int = K) -> DataFrame:
    """The ``k`` products most similar to the target (similarity desc, id asc), ranked."""
    sims = similarity_to(inter, target_product_id).filter(F.col("product_id") != target_product_id)
    best = top_k(sims, [F.col("similarity").desc(), F.col("product_id").asc()], k, "rank")
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("recommended_product_name"))
    return (best.join(names, "product_id", "left")
            .select("rank", F.col("product_id").alias("recommended_product_id"),
                    "recommended_product_name", "similarity"))


def product_recommendations(inter: DataFrame, products: DataFrame,
                            reference_product_name: str = REFERENCE_PRODUCT_NAME, k: int = K) -> DataFrame:
    """Gold recommendation table for a reference product named exactly once in the catalogue."""
    ref = resolve_product_id(products, reference_product_name, strict=True)
    recs = recommend_for(inter, products, ref, k)
    return recs.select(
        "rank", F.lit(ref).cast("long").alias("reference_product_id"),
        F.lit(reference_product_name).alias("reference_product_name"),
        "recommended_product_id", "recommended_product_name", "similarity")


def recommendations_all(inter: DataFrame, k: int = K, chunk: int = BASKET_CHUNK) -> DataFrame:
    """Top-``k`` similar products for every purchased product.

    Products sharing no buyer have similarity 0 and rank after every positive
    one, by id.  Such zero-similarity candidates are needed only for products
    with fewer than ``k`` positive partners, and they are always among the
    ``2k + 1`` lowest product ids; that short list is a scalar subquery
    exploded next to each such product, so no join without keys is needed.
    The best partners are stored, so that the pairs are counted only once.
    """
    inter = stored(inter, "interactions")
    sims = (item_similarity(inter, chunk, product_blocks(inter)).select("product_a", "product_b", "similarity")
            .filter(F.col("product_a") != F.col("product_b")))
    positive = stored(top_k_per_group(sims, ["product_a"], [F.col("similarity").desc(), F.col("product_b").asc()], k), "partners")
    buyers = buyer_counts(inter)
    lowest = (buyers.select("product_id").orderBy("product_id").limit(2 * k + 1)
              .agg(F.collect_list("product_id")).scalar())
    short = (buyers.select(F.col("product_id").alias("product_a"))
             .join(positive.groupBy("product_a").agg(F.count(F.lit(1)).alias("_m")), "product_a", "left")
             .filter(F.coalesce(F.col("_m"), F.lit(0)) < k))
    zeros = (short.select("product_a", F.explode(lowest).alias("product_b"))
             .filter(F.col("product_a") != F.col("product_b"))
             .join(positive.select("product_a", "product_b"), ["product_a", "product_b"], "left_anti")
             .withColumn("similarity", F.lit(0.0)))
    merged = positive.select("product_a", "product_b", "similarity").unionByName(zeros)
    ranked = top_k_per_group(merged, ["product_a"], [F.col("similarity").desc(), F.col("product_b").asc()], k)
    return ranked.select(F.col("product_a").alias("reference_product_id"), "rank",
                         F.col("product_b").alias("recommended_product_id"), "similarity")


def customer_recommendations(inter: DataFrame, products: DataFrame, k: int = K,
                             customers: DataFrame | None = None) -> DataFrame:
    """For every customer, or those listed in ``customers``, the ``k`` products not yet bought most similar to those bought.

    A product's score is the sum of its similarities to the customer's products,
    rounded to nine decimals; equal scores rank by product id.  Nearly every
    customer has a score for nearly every product, so neither scores nor
    similarities are shuffled, only baskets: a task counts the pairs of one block
    of products, then reads the baskets and keeps each customer's ``k`` best of
    the block.
    """
    inter = stored(inter, "interactions")
    blocks = product_blocks(inter)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")
    sold = buyer_counts(inter).select(every, "product_id", "buyers").select(
        "_block", F.lit(PRODUCT).alias("_step"), F.col("product_id").alias("id"),
        F.array("buyers", (_block("product_id", blocks) == F.col("_block")).cast("long")).alias("items"))
    baskets = inter.groupBy(F.col("customer_id").alias("id")).agg(F.collect_list("product_id").alias("items"))
    touched = F.explode(F.array_distinct(F.transform("items", lambda item: _block(item, blocks)))).alias("_block")
    wanted = baskets if customers is None else baskets.join(customers.select(F.col("customer_id").alias("id")), "id", "left_semi")
    best = (sold.unionByName(baskets.select(touched, F.lit(COUNTED).alias("_step"), "id", "items"))
            .unionByName(wanted.select(every, F.lit(SCORED).alias("_step"), "id", "items"))
            .repartition("_block").sortWithinPartitions("_block", "_step", "id")
            .mapInArrow(partial(_best_of_blocks, k=k), "customer_id long, product_id long, score double"))
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("recommended_product_name"))
    return (top_k_per_group(best, ["customer_id"], [F.col("score").desc(), F.col("product_id").asc()], k).join(names, "product_id")
            .select("customer_id", "rank", F.col("product_id").alias("recommended_product_id"),
                    "recommended_product_name", "score"))


def _best_of_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each customer's ``k`` best products of every block, whose rows come in the order of their steps."""
    block, sold, pairs, is_scaled = None, [], None, False
    for batch in batches:
        numbers, steps = batch.column("_block").to_numpy(), batch.column("_step").to_numpy()
        starts = np.flatnonzero(np.diff(numbers * 3 + steps, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(numbers)]):
            part = batch.slice(start, end - start)
            if numbers[start] != block:
                block, sold, pairs, is_scaled = numbers[start], [], None, False
            if steps[start] == PRODUCT:
                sold.append(part)
                continue
            pairs = pairs or _BlockPairs(sold)
            if steps[start] == COUNTED:
                pairs.count(part)
            elif len(pairs.targets):
                if not is_scaled:
                    pairs.scale()
                    is_scaled = True
                yield from _best_of_block(part, pairs.targets, pairs.sources, pairs.table, k)


class _BlockPairs:
    """The similarities of all products, in ascending order, to those of one block: a row for each of the former."""

    def __init__(self, sold: list[pa.RecordBatch]) -> None:
        self.sources = np.concatenate([r.column("id").to_numpy() for r in sold])
        self.buyers, is_target = np.concatenate([r.column("items").flatten().to_numpy() for r in sold]).reshape(-1, 2).T
        self.targets = self.sources[is_target == 1]
        self.column = np.where(is_target == 1, np.cumsum(is_target) - 1, -1)
        self.table = np.zeros((len(self.sources), len(self.targets)))

    def count(self, baskets: pa.RecordBatch) -> None:
        """Add the customers who bought a product of the block together with any product."""
        sizes = baskets.column("items").value_lengths().to_numpy()
        row = np.searchsorted(self.sources, baskets.column("items").flatten().to_numpy())
        own = np.flatnonzero(self.column[row] >= 0)
        basket = np.repeat(np.arange(len(sizes)), sizes)[own]
        begins, lengths = (np.cumsum(sizes) - sizes)[basket], sizes[basket].astype(np.int64)
        ends, first = np.cumsum(lengths), 0
        while first < len(own):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + COUNTED_PAIRS, "right")))
            n = lengths[first:last]
            place = np.arange(ends[last - 1] - done) + np.repeat(begins[first:last] - (np.cumsum(n) - n), n)
            cells = row[place] * len(self.targets) + np.repeat(self.column[row[own[first:last]]], n)
            np.add.at(self.table.reshape(-1), cells, 1.0)
            first = last

    def scale(self) -> None:
        """Turn the counts into cosines."""
        for i, buyers in enumerate(self.buyers):
            self.table[i] /= np.sqrt((buyers * self.buyers[self.column >= 0]).astype(float))


def _best_of_block(baskets: pa.RecordBatch, targets: np.ndarray, sources: np.ndarray, table: np.ndarray,
                   k: int) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(baskets.column("items").value_lengths().to_numpy())
    items, customers = baskets.column("items").flatten().to_numpy(), baskets.column("id").to_numpy()
    row = np.searchsorted(sources, items)
    column = np.minimum(np.searchsorted(targets, items), len(targets) - 1)
    bought = targets[column] == items
    first, k = 0, min(k, len(targets))
    while first < len(customers):
        begin = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + SCORED_ITEMS, "right")))
        limits = np.concatenate([[begin], ends[first:last]]) - begin
        scores = np.stack([table[row[begin + a:begin + b]].sum(axis=0) for a, b in zip(limits, limits[1:])])
        # whole billionths, so that equal scores are equal and rank by product id
        scores = np.floor(scores * 1e9 + 0.5)
        mine = np.flatnonzero(bought[begin:begin + limits[-1]])
        scores[np.searchsorted(limits, mine, "right") - 1, column[begin + mine]] = -1
        keys = scores.astype(np.int64) * len(targets) + np.arange(len(targets))[::-1]
        best = np.argpartition(keys, len(targets) - k, axis=1)[:, len(targets) - k:]
        found = np.take_along_axis(scores, best, axis=1)
        who, place = np.nonzero(found >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(customers[first:last][who]), pa.array(targets[best[who, place]]),
                                          pa.array(found[who, place] / 1e9)], ["customer_id", "product_id", "score"])
        first = last


def popular_products(inter: DataFrame, customers: DataFrame, k: int = K) -> DataFrame:
    """For every listed customer, the ``k`` products with most buyers that the customer hasn't bought.

    Whoever bought ``b`` products finds them among the ``b + k`` most popular.
    """
    pair = ["customer_id", "product_id"]
    ranked = global_positions(buyer_counts(inter), [F.col("buyers").desc(), F.col("product_id")], "_position")
    reach = (inter.join(customers, "customer_id", "left_semi").groupBy("customer_id")
             .agg((F.count(F.lit(1)) + k).cast("int").alias("_reach")))
    candidates = (reach.select("customer_id", F.explode(F.sequence(F.lit(1), "_reach")).alias("_position"))
                  .join(ranked, "_position").join(inter, pair, "left_anti"))
    return top_k_per_group(candidates, ["customer_id"], [F.col("_position")], k).select(*pair, "rank")


def recommendation_holdout_test(bought: DataFrame, products: DataFrame, split: str = "2026-01-01",
                                end: str = "2026-04-01", k: int = K) -> DataFrame:
    """How often recommendations made on ``split`` name what customers first buy before ``end``.

    One row for the similarity of products and one for their mere popularity.
    Both see only what was bought before ``split``; the customers tested are
    those who bought something then and something new later.
    """
    checkpoint_root(bought.sparkSession)
    first = (bought.filter(F.col("placed_at") < F.lit(end).cast("timestamp_ntz"))
             .groupBy("customer_id", "product_id").agg(F.min("placed_at").alias("_first"))
             .select("customer_id", "product_id", (F.col("_first") < F.lit(split).cast("timestamp_ntz")).alias("_known"))
             .checkpoint())
    known = first.filter("_known").drop("_known")
    new = first.filter("NOT _known").drop("_known").join(known, "customer_id", "left_semi").checkpoint()
    tested = new.select("customer_id").distinct()
    methods = {"similarity": customer_recommendations(known, products, k, tested)
               .withColumnRenamed("recommended_product_id", "product_id"),
               "popularity": popular_products(known, tested, k)}
    size = new.agg(F.struct(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("new_pairs"))).scalar()
    reports = [
        made.select("customer_id", "product_id")
        .join(new.withColumn("_hit", F.lit(True)), ["customer_id", "product_id"], "left")
        .agg(F.count(F.lit(1)).alias("recommended"), F.count("_hit").alias("hits"),
             F.count_distinct(F.when(F.col("_hit"), F.col("customer_id"))).alias("customers_hit"),
             F.count_distinct("product_id").alias("products_recommended"))
        .select(F.lit(method).alias("method"), size.alias("_size"), "*")
        for method, made in methods.items()]
    return reports[0].unionByName(reports[1]).select(
        "method", "_size.customers", "_size.new_pairs", "recommended", "hits", "customers_hit", "products_recommended",
        F.try_divide("hits", "recommended").alias("hit_rate"),
        F.try_divide("hits", "_size.new_pairs").alias("recall"))


def interaction_matrix(inter: DataFrame, product_ids: Sequence[int]) -> DataFrame:
    """Wide customer x product 0/1 matrix for a caller-bounded list of products.

    One row per interacting customer; one ``p_<id>`` column per listed product.
    The column list is the caller's, so the width never grows with the data.
    """
    ids = [int(x) for x in product_ids]
    wide = (inter.withColumn("_one", F.lit(1))
            .groupBy("customer_id").pivot("product_id", ids).agg(F.max("_one")))
    return wide.select("customer_id", *[F.coalesce(F.col(str(i)), F.lit(0)).cast("int").alias(f"p_{i}")
                                        for i in ids])


# ---------------------------------------------------------------- jobs

def _tables(spark, root):
    return (read_table(spark, root, SHOP_ORDERS), read_table(spark, root, ORDER_LINES),
            read_table(spark, root, CATALOG_VARIANTS), read_table(spark, root, CATALOG_PRODUCTS))


def customer_product_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    return interactions(*_tables(spark, root)).withColumn("interaction", F.lit(1))


def item_cosine_similarity_job(spark: SparkSession, root: str) -> DataFrame:
    return item_similarity(interactions(*_tables(spark, root)))


def similarity_to_product_job(spark: SparkSession, root: str, target_product_id: int = 1) -> DataFrame:
    return similarity_to(interactions(*_tables(spark, root)), target_product_id)


def product_recommendations_top5_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return product_recommendations(interactions(*t), t[3])


def best_match_product_job(spark: SparkSession, root: str) -> DataFrame:
    return (product_recommendations_top5_job(spark, root).filter(F.col("rank") == 1)
            .select("recommended_product_id", "recommended_product_name", "similarity"))


def customer_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return customer_recommendations(interactions(*t), t[3])


def recommendation_holdout_test_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return recommendation_holdout_test(purchases(*t), t[3])


def recommendations_all_products_job(spark: SparkSession, root: str) -> DataFrame:
    return recommendations_all(interactions(*_tables(spark, root)))


def similar_products_paid_or_completed_job(spark: SparkSession, root: str,
                                           product_name: str = REFERENCE_PRODUCT_NAME) -> DataFrame:
    t = _tables(spark, root)
    target = resolve_product_id(t[3], product_name, strict=False)
    return recommend_for(interactions(*t, statuses=PAID_OR_COMPLETED), t[3], target)


def interaction_matrix_job(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Matrix over the ``top`` most-bought products (ties by id), a bounded list."""
    inter = interactions(*_tables(spark, root))
    chosen = [r["product_id"] for r in buyer_counts(inter)
              .orderBy(F.col("buyers").desc(), F.col("product_id")).limit(top).collect()]
    return interaction_matrix(inter, chosen)


# ---------------------------------------------------------------- DuckDB statements

def _interactions_cte(statuses: str, condition: str = "true") -> str:
    return f"""inter AS (
    SELECT DISTINCT o.customer_id, v.product_id
    FROM cur_lines l
    JOIN cur_orders o ON o.id = l.order_id AND o.status IN ({statuses}) AND o.customer_id IS NOT NULL
         AND {condition}
    JOIN catalog_variants v ON v.id = l.product_variant_id
    JOIN catalog_products p ON p.id = v.product_id
), buyers AS (SELECT product_id, count(*) AS n FROM inter GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co
    FROM inter a JOIN inter b ON a.customer_id = b.customer_id GROUP BY 1, 2
)"""


INTERACTIONS_CTE = _interactions_cte("'paid'")

CUSTOMER_PRODUCT_INTERACTIONS_SQL = f"""
WITH {_CUR}, {INTERACTIONS_CTE}
SELECT customer_id, product_id, 1 AS interaction FROM inter
"""

ITEM_COSINE_SIMILARITY_SQL = f"""
WITH {_CUR}, {INTERACTIONS_CTE}
SELECT p.product_a, p.product_b, p.co::BIGINT AS co_buyers,
       p.co / sqrt(CAST(ba.n * bb.n AS DOUBLE)) AS similarity
FROM pairs p JOIN buyers ba ON ba.product_id = p.product_a JOIN buyers bb ON bb.product_id = p.product_b
"""

SIMILARITY_TO_PRODUCT_SQL = f"""
WITH {_CUR}, {INTERACTIONS_CTE},
t AS (SELECT n FROM buyers WHERE product_id = 1)
SELECT b.product_id, coalesce(p.co, 0)::BIGINT AS co_buyers,
       coalesce(p.co, 0) / sqrt(CAST(b.n * t.n AS DOUBLE)) AS similarity
FROM buyers b CROSS JOIN t LEFT JOIN pairs p ON p.product_a = 1 AND p.product_b = b.product_id
"""

_TOP5_BODY = """
, ref AS (SELECT id, name FROM catalog_products WHERE name = 'Sacola Retornável Marujo'),
t AS (SELECT b.n, ref.id, ref.name FROM buyers b JOIN ref ON b.product_id = ref.id),
s AS (
    SELECT b.product_id, coalesce(p.co, 0) / sqrt(CAST(b.n * t.n AS DOUBLE)) AS similarity, t.id AS ref_id,
           t.name AS ref_name
    FROM buyers b CROSS JOIN t LEFT JOIN pairs p ON p.product_a = t.id AND p.product_b = b.product_id
    WHERE b.product_id <> t.id
), r AS (
    SELECT *, row_number() OVER (ORDER BY similarity DESC, product_id) AS rnk FROM s QUALIFY rnk <= 5
)"""

PRODUCT_RECOMMENDATIONS_TOP5_SQL = f"""
WITH {_CUR}, {INTERACTIONS_CTE} {_TOP5_BODY}
SELECT CAST(r.rnk AS INTEGER) AS rank, r.ref_id AS reference_product_id, r.ref_name AS reference_product_name,
       r.product_id AS recommended_product_id, c.name AS recommended_product_name, r.similarity
FROM r LEFT JOIN catalog_products c ON c.id = r.product_id
"""

BEST_MATCH_PRODUCT_SQL = f"""
WITH {_CUR}, {INTERACTIONS_CTE} {_TOP5_BODY}
SELECT r.product_id AS recommended_product_id, c.name AS recommended_product_name, r.similarity
FROM r LEFT JOIN catalog_products c ON c.id = r.product_id WHERE r.rnk = 1
"""

RECOMMENDATIONS_ALL_PRODUCTS_SQL = f"""
WITH {_CUR}, {INTERACTIONS_CTE},
s AS (
    SELECT a.product_id AS a, b.product_id AS b,
           coalesce(p.co, 0) / sqrt(CAST(a.n * b.n AS DOUBLE)) AS similarity
    FROM buyers a JOIN buyers b ON a.product_id <> b.product_id
    LEFT JOIN pairs p ON p.product_a = a.product_id AND p.product_b = b.product_id
)
SELECT a AS reference_product_id,
       CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
       b AS recommended_product_id, similarity
FROM s QUALIFY rank <= 5
"""

SIMILAR_PRODUCTS_PAID_OR_COMPLETED_SQL = f"""
WITH {_CUR}, {_interactions_cte("'paid', 'completed'")},
ref AS (SELECT min(id) AS id FROM catalog_products WHERE name = 'Sacola Retornável Marujo'),
t AS (SELECT b.n, ref.id FROM buyers b JOIN ref ON b.product_id = ref.id),
s AS (
    SELECT b.product_id, coalesce(p.co, 0) / sqrt(CAST(b.n * t.n AS DOUBLE)) AS similarity
    FROM buyers b CROSS JOIN t LEFT JOIN pairs p ON p.product_a = t.id AND p.product_b = b.product_id
    WHERE b.product_id <> t.id
), r AS (SELECT *, row_number() OVER (ORDER BY similarity DESC, product_id) AS rnk FROM s QUALIFY rnk <= 5)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.product_id AS recommended_product_id,
       c.name AS recommended_product_name, r.similarity
FROM r LEFT JOIN catalog_products c ON c.id = r.product_id
"""

def _customer_recommendations_sql(condition: str) -> str:
    return f"""
WITH {_CUR}, {_interactions_cte("'paid'", condition)}, n AS (SELECT product_id, count(*) AS buyers FROM inter GROUP BY 1),
co AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS shared
       FROM inter a JOIN inter b ON a.customer_id = b.customer_id GROUP BY 1, 2),
sims AS (SELECT a, b, shared / sqrt(CAST(na.buyers * nb.buyers AS DOUBLE)) AS similarity
         FROM co JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b),
scores AS (SELECT i.customer_id, s.b AS product_id, round(sum(s.similarity), 9) AS score
           FROM inter i JOIN sims s ON s.a = i.product_id GROUP BY 1, 2),
open AS (SELECT c.customer_id, n.product_id FROM (SELECT DISTINCT customer_id FROM inter) c, n
         EXCEPT SELECT customer_id, product_id FROM inter),
ranked AS (SELECT customer_id, product_id, coalesce(score, 0) AS score,
                  row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(score, 0) DESC, product_id) AS rank
           FROM open LEFT JOIN scores USING (customer_id, product_id))
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id AS recommended_product_id,
       p.name AS recommended_product_name, score
FROM ranked JOIN catalog_products p ON p.id = product_id WHERE rank <= 5
"""


CUSTOMER_RECOMMENDATIONS_SQL = _customer_recommendations_sql("true")

RECOMMENDATION_HOLDOUT_TEST_SQL = f"""
WITH similar_products AS ({_customer_recommendations_sql("o.placed_at < TIMESTAMP '2026-01-01'")}),
{_CUR}, {_interactions_cte("'paid'", "o.placed_at < TIMESTAMP '2026-01-01'")},
later AS (WITH {_interactions_cte("'paid'", "o.placed_at < TIMESTAMP '2026-04-01'")} SELECT * FROM inter),
new AS (SELECT * FROM (SELECT * FROM later EXCEPT SELECT * FROM inter) WHERE customer_id IN (SELECT customer_id FROM inter)),
tested AS (SELECT DISTINCT customer_id FROM new),
popular AS (
    SELECT customer_id, product_id
    FROM (SELECT customer_id, product_id, n FROM tested, buyers) ANTI JOIN inter USING (customer_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) <= 5
), made AS (
    SELECT 'similarity' AS method, customer_id, recommended_product_id AS product_id
    FROM similar_products SEMI JOIN tested USING (customer_id)
    UNION ALL SELECT 'popularity', * FROM popular
)
SELECT method, (SELECT count(*) FROM tested) AS customers, (SELECT count(*) FROM new) AS new_pairs, count(*) AS recommended,
       count(hit) AS hits, count(DISTINCT customer_id) FILTER (hit) AS customers_hit,
       count(DISTINCT product_id) AS products_recommended, count(hit) / count(*) AS hit_rate,
       count(hit) / (SELECT count(*) FROM new) AS recall
FROM made LEFT JOIN (SELECT *, true AS hit FROM new) USING (customer_id, product_id) GROUP BY method
"""
