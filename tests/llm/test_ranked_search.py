"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import ranked_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    filled = sum(1 for _, c in counts if c)
    words = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in set(queries):
        scores = []
        for i, c in counts:
            n = sum(c.values())
            m = 100 - 75 + (75 * n * filled) // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.fixture(scope="module")
def queries(spark, odd_docs):
    some = [d.text for d in odd_docs.where("doc_id BETWEEN 20 AND 60").orderBy("doc_id").collect()]
    rows = [(i, t) for i, t in enumerate(some)] + [(0, some[0]), (90, None), (91, ""), (92, "?!"), (93, "nowhere"), (94, " ".join(some)), (95, "One one, ONE")]
    return spark.createDataFrame(rows, "item_id long, text string").withColumn("key", F.lit("clash"))


def test_ranks_equal_scores_of_all_documents(odd_docs, no_docs, queries, monkeypatch):
    want = plainly([(d.doc_id, d.text) for d in odd_docs.collect()], [(q.item_id, q.text) for q in queries.collect()], 10)
    assert sorted(map(tuple, ranked_search.ranked_documents(odd_docs, queries).collect())) == want
    # Short reads stop early; small blocks of queries are searched one after the other.
    monkeypatch.setattr(ranked_search, "FIRST_READ", 1)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 400)
    assert sorted(map(tuple, ranked_search.ranked_documents(odd_docs, queries).collect())) == want
    assert ranked_search.ranked_documents(no_docs, queries).count() == 0
    assert ranked_search.ranked_documents(odd_docs, queries.limit(0)).count() == 0


def test_reading_stops_before_the_end_of_the_lists():
    class Watched(np.ndarray):
        furthest = 0

        def __getitem__(self, key):
            if isinstance(key, slice) and key.stop:
                Watched.furthest = max(Watched.furthest, min(key.stop, len(self)))
            return super().__getitem__(key)

    gains = np.concatenate([np.arange(1000, 900, -1), np.ones(9_900, np.int64)])
    lists = [(np.arange(10_000).view(Watched), gains)]
    assert ranked_search.best_of_block(lists, np.arange(10_000), [], 10) == [(-1000 + i, i) for i in range(10)]
    assert Watched.furthest < 1_000
