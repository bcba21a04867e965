"""Ranked lexical search: the best documents for each query, by sequential reads of impact-sorted lists.

Documents are read once.  Every task indexes its documents block by block, for
the terms of the queries only, and answers all queries over each block without
random access: lists are read from the highest impact down, and every document has
a lower and an upper bound of its score until what is left cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import on_driver, read_table, stored
from keelson.llm.words import WordTable

BEST = 10
# Queries are answered in blocks of about this many terms, which each task holds in memory.
BLOCK_TERMS = 100_000
# Size of the filter that tells which words can be a query's: fixed, whatever the number of queries.
FILTER_BITS = 22
# Entries of each list read at first; doubled from one read to the next.
FIRST_READ = 64
# Weight of a document's length, in percent.
LENGTH_PERCENT = 75

# Terms are runs of digits, letters and all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def describe(word: bytes) -> tuple[int]:
    return (xxhash.xxh64_intdigest(word),)


def term_counts(texts: DataFrame, keep: np.ndarray | None = None) -> DataFrame:
    """``(key, n, terms, counts)`` of every row of ``texts(key, text)``.

    ``n`` counts all terms with repeats; ``terms`` holds the hashes of the distinct
    ones, only those that ``keep`` admits.
    """
    shared = texts.sparkSession.sparkContext.broadcast(keep) if keep is not None else None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordTable(describe, ("u8",))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = text.encode(errors="replace").translate(TERM_BYTES).split() if isinstance(text, str) else []
                (codes,) = known.look_up(words)
                if shared is not None:
                    codes = codes[shared.value[(codes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]
                rows.append((len(words), *np.unique(codes.view(np.int64), return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"]).assign(key=batch["key"].astype("Int64"))[["key", "n", "terms", "counts"]]

    return texts.mapInPandas(count, "key long, n long, terms array<long>, counts array<long>")


def best_of_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """``best`` and the documents of a block together: the ``k`` highest ``(-score, id)``.

    ``lists`` holds for each term the documents (numbers into ``ids``) and their
    contributions, the highest first.  The result is final once no other document can
    reach the k-th place, ties included, and the scores of those that can are exact.
    """
    lower = np.zeros(len(ids), np.int64)
    start, stop = 0, FIRST_READ
    while True:
        for docs, gains in lists:
            lower[docs[start:stop]] += gains[start:stop]
        # The next entry of a list gains at most what the last one read did.
        ahead = [int(gains[stop - 1]) if len(gains) > stop else 0 for _, gains in lists]
        scores = np.append(lower, [-s for s, _ in best])
        place = max(int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0, 1)
        if sum(ahead) < place:
            missing = np.full(len(ids), sum(ahead))
            for (docs, _), gain in zip(lists, ahead):
                if gain:
                    missing[docs[:stop]] -= gain
            open_ = np.flatnonzero(lower + missing >= place)
            if not missing[open_].any():
                return sorted([*best, *((-int(lower[d]), int(ids[d])) for d in open_)])[:k]
        start, stop = stop, 2 * stop


def best_documents(index: DataFrame, items: DataFrame, weights: DataFrame, total: Row, k: int) -> DataFrame:
    """``(key, doc_id, score)``: the ``k`` best documents of every partition for each of a block of queries."""
    gains = on_driver(items.select("key", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("count"))))
                      .join(weights, "term").where("weight > 0").select("key", "term", (F.col("count") * F.col("weight")).alias("gain")))
    terms, place = np.unique(gains["term"].to_numpy(np.int64), return_inverse=True)
    asked = {key: list(zip(place[rows], gains["gain"].to_numpy(np.int64)[rows])) for key, rows in gains.groupby("key").indices.items()}
    shared = index.sparkSession.sparkContext.broadcast((terms, asked))
    documents, words = int(total.documents), int(total.words)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, asked = shared.value
        best: dict[int, list[tuple[int, int]]] = {key: [] for key in asked}
        for batch in batches:
            length = batch["n"].to_numpy(np.int64)
            shortness = 8 * (100 - LENGTH_PERCENT + LENGTH_PERCENT * length * documents // words)
            held, counts = np.concatenate(batch["terms"].to_list()), np.concatenate(batch["counts"].to_list())
            owner = np.repeat(np.arange(len(batch)), batch["terms"].map(len))
            term = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
            wanted = np.flatnonzero(terms[term] == held)
            term, counts, owner = term[wanted], counts[wanted], owner[wanted]
            impact = 1_000_000_000 * counts // (1000 * counts + shortness[owner])
            order = np.lexsort((-impact, term))
            impact, owner = impact[order], owner[order]
            bounds = np.searchsorted(term[order], np.arange(len(terms) + 1))
            ids = batch["key"].to_numpy(np.int64)
            for key, query in asked.items():
                lists = [(owner[a:b], gain * impact[a:b]) for a, b, gain in ((bounds[t], bounds[t + 1], gain) for t, gain in query) if b > a]
                best[key] = best_of_block(lists, ids, best[key], k)
        rows = [(key, doc_id, -score) for key, found in best.items() for score, doc_id in found]
        yield pd.DataFrame(rows, columns=["key", "doc_id", "score"])

    if not asked:
        return index.sparkSession.createDataFrame([], "key long, doc_id long, score long")
    return index.where("key IS NOT NULL AND size(terms) > 0").mapInPandas(search, "key long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for every row of ``queries(item_id, text)``.

    The score sums, over the query's terms with repeats, the weight of the term (rare
    ones weigh more) times a share that grows with its count in the document and
    falls with the document's length.  Only scores above 0 count; equal ones are
    ranked by ascending id.  Null and empty texts match nothing.  Equal rows of
    ``queries`` count once; an id with different texts is ranked for each of them.
    Documents that repeat an id are ranked one by one, those without an id not at
    all, though their words count.  Other columns are ignored.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().withColumn("key", F.monotonically_increasing_id())
    asked = stored(asked, "queries")
    items = stored(term_counts(asked.select("key", "text")), "query-terms")
    terms = items.select(F.explode("terms").alias("term")).distinct()
    # One bit per leading bits of a term's hash: at most 2 ** FILTER_BITS numbers reach the driver.
    keep = np.zeros(1 << FILTER_BITS, bool)
    keep[on_driver(terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("slot")).distinct())["slot"].to_numpy(np.int64)] = True
    index = stored(term_counts(docs.select(F.col("doc_id").cast("long").alias("key"), "text"), keep), "document-terms")
    total = index.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("words")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = stored(terms.join(held, "term").select(
        "term", F.floor(1000 * F.log((2.0 * total.documents + 2) / (2.0 * F.col("count") + 1))).cast("long").alias("weight")), "weights")

    blocks = max(1, -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    found = best_documents(index, dealt.where("block = 0"), weights, total, k)
    for block in range(1, blocks):
        found = found.unionByName(best_documents(index, dealt.where(F.col("block") == block), weights, total, k))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .join(asked.select("key", "item_id"), "key").select("item_id", "rank", "doc_id", "score"))


def ranked_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
