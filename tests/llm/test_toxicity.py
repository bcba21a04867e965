"""Sentence evidence and noisy-or scores against plain versions."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from keelson.llm import toxicity


def made_texts(n: int) -> list[tuple[int, str]]:
    """Texts made up for the test; the ones with an id divisible by three hold one sentence with an insult."""
    rng = random.Random(5)
    texts = []
    for i in range(n):
        sentences = [" ".join(rng.choices("river stone market lamp garden winter".split(), k=6)) + "." for _ in range(5)]
        if i % 3 == 0:
            sentences[rng.randrange(5)] = f"You {rng.choice(['blockhead', 'blockheads'])} ruin the {rng.choice(['lamp', 'market'])}!"
        texts.append((i, " ".join(sentences)))
    return texts


@pytest.fixture(scope="module")
def weights(spark):
    texts = spark.createDataFrame(made_texts(240), "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = toxicity.train_toxicity(texts.repartition(1), labels)
    assert toxicity.train_toxicity(texts.repartition(7), labels) == found
    return found


def test_scores_equal_a_plain_noisy_or(spark, weights):
    texts = [*made_texts(30), (30, None), (31, " \n"), (32, "blockhead"), (33, "river stone. " * 20_000 + "You blockhead!")]
    judged = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", toxicity.toxicity(F.col("text"), weights).alias("t"))
    got = {r.doc_id: r.t for r in judged.collect()}
    for doc_id, text in texts:
        clean, offending = 1.0, []
        for sentence in re.split(r"(?<=[.!])\s+", (text or "").strip()):
            if sentence:
                odds = weights[""] + sum(weights.get(f, 0) for word in sentence.lower().split() for f in toxicity.word_features(word))
                clean *= 1 - 1 / (1 + math.exp(-odds))
                offending += [sentence] * (odds >= 0)
        assert got[doc_id].score == pytest.approx(1 - clean, abs=1e-9), doc_id
        assert got[doc_id].offending == offending
    assert [i for i, _ in texts[:30] if got[i].score >= 0.5] == list(range(0, 30, 3))


def test_evidence_counts_equal_sentences_once():
    active = lambda word: {"a": [0], "b": [1]}.get(word.rstrip("."), [])
    assert toxicity.sentence_evidence("A x b. B a b. y z. a. a", active) == (1, [[0], [0, 1]], [2, 2])
    assert toxicity.sentence_evidence("", active) == (0, [], [])
