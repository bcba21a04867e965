"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np

from keelson.llm import minmax


def shingles(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plainly(docs):
    """Expected rows: sets are joined while any two of different groups are similar."""
    sets = {shingles(t) for _, t in docs} - {frozenset()}
    group = {s: s for s in sets}
    for a in sets:
        for b in sets:
            if group[a] != group[b] and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[a], group[b]
                group = {s: new if g == old else g for s, g in group.items()}
    first = {}
    for i, t in docs:
        if shingles(t) and i is not None:
            key = group[shingles(t)]
            first[key] = min(first.get(key, i), i)
    found = [(i, shingles(t), first.get(group[shingles(t)]) if shingles(t) else i) for i, t in docs]
    return Counter((i, len(s), c, i == c) for i, s, c in found)


def test_groups_equal_a_comparison_of_all_pairs(odd_docs, no_docs):
    rows = minmax.similar_documents(odd_docs).collect()
    want = plainly([(d.doc_id, d.text) for d in odd_docs.collect()])
    assert Counter(map(tuple, rows)) == want
    assert sum(not r.kept for r in rows) > 20
    assert minmax.similar_documents(no_docs).count() == 0


def test_large_groups_are_dealt_out_without_losing_links(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 64, 60, np.uint64)
    sets = []
    for node in range(60):
        own = base.copy()
        own[:node % 12] = rng.integers(0, 1 << 64, node % 12, np.uint64)
        sets.append(np.unique(own))
    table = spark.createDataFrame([(i, len(s), s.tobytes()) for i, s in enumerate(sets)], "node long, n_shingles long, shingles binary")
    groups = spark.createDataFrame([(1, i, i, i % 3 == 0) for i in range(60)], "group long, node long, label long, scout boolean")
    want = {(a, b) for a in range(0, 60, 3) for b in range(60) if a != b
            and 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))}
    for size in (1_000_000, 500):
        assert {tuple(r) for r in minmax.similar_labels(groups, table, 85, size).collect()} == want
    assert len(want) > 50


def test_signatures_agree_as_often_as_the_sets_are_similar():
    rng = np.random.default_rng(6)
    shared, agreed = 0.9, []
    for _ in range(200):
        a = rng.integers(0, 1 << 64, 190, np.uint64)
        b = np.concatenate([a[:180], rng.integers(0, 1 << 64, 10, np.uint64)])
        agreed.append((minmax.band_keys(np.sort(a)) == minmax.band_keys(np.sort(b))).mean())
    assert abs(np.mean(agreed) - shared ** minmax.BAND_VALUES) < 0.04 and min(agreed) > 0
