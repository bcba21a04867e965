"""Toxic documents by multiple-instance learning over their sentences."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import on_driver, read_table, stored
from keelson.llm.words import WordTable

# The classifier is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = {1: 2_500, 0: 7_500}
PREFIXES = (4, 5, 6)
STRIPPED = ".,;:!?\"'()[]{}<>|*&%$#@…«»“”„-_/\\=+~^`"
SENTENCE_ENDS = (".", "!", "?", "…", "。")
# A feature is kept if it is in this many toxic documents and so many times likelier there.
LEAST_SUPPORT = 3
LEAST_LIFT = 4.0


def word_features(word: str) -> list[str]:
    """The bare word, and its beginnings, which inflected forms share."""
    bare = word.strip(STRIPPED)
    return [bare, *(f"{bare[:n]}*" for n in PREFIXES if len(bare) > n)] if bare else []


def ends_sentence(word: str) -> bool:
    return word.rstrip("\"')]*&%$#»”").endswith(SENTENCE_ENDS)


def sentence_bounds(ends: np.ndarray) -> np.ndarray:
    """First word of each sentence, from the flags of words that end one."""
    return np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1])


def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and how many clean documents of a batch hold each feature."""
    for batch in batches:
        features = cache(word_features)
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["toxic"]):
            seen[label].update(set(chain.from_iterable(map(features, set(text.lower().split())))))
        found = sorted(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"feature": found, "in_toxic": [seen[1][f] for f in found], "in_clean": [seen[0][f] for f in found]})


def sentence_evidence(text: str, active: Callable[[str], list[int]]) -> tuple[int, list[list[int]], list[int]]:
    """The chosen features of a text's sentences: how many have none, the distinct sets of the others, and how often each occurs."""
    sets: Counter[tuple[int, ...]] = Counter()
    sentence: set[int] = set()
    words = text.lower().split()
    for i, word in enumerate(words):
        sentence.update(active(word))
        if i + 1 == len(words) or ends_sentence(word):
            sets[tuple(sorted(sentence))] += 1
            sentence = set()
    plain = sets.pop((), 0)
    kinds = sorted(sets)
    return plain, [list(kind) for kind in kinds], [sets[kind] for kind in kinds]


def fit_sentence_weights(evidence: list[tuple[int, int, list[list[int]], list[int]]], chosen: list[str],
                         steps: int = 300) -> dict[str, float]:
    """Weights of the ``chosen`` features, and of ``""`` for the intercept, from each document's label and evidence.

    A document is toxic if any of its sentences is: its probability is the
    noisy-or of the sentences' logistic scores.  Only document labels are known;
    the gradient gives each sentence its share of the blame.
    """
    docs = len(evidence)
    y, plain = np.array([e[0] for e in evidence], float), np.array([e[1] for e in evidence], float)
    kinds = [(doc, kind, n) for doc, (_, _, sets, times) in enumerate(evidence) for kind, n in zip(sets, times)]
    owner, times = np.array([k[0] for k in kinds], np.int64), np.array([k[2] for k in kinds], float)
    rows = np.repeat(np.arange(len(kinds)), [len(k[1]) for k in kinds]).astype(np.int64)
    cols = np.array(list(chain.from_iterable(k[1] for k in kinds)), np.int64)
    weights, bias = np.zeros(len(chosen)), -6.0
    moment, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, weights[cols], len(owner)), -30, 30)))
        base = 1 / (1 + math.exp(-bias))
        none_toxic = np.exp(np.bincount(owner, times * np.log1p(-np.minimum(score, 1 - 1e-12)), docs) + plain * math.log1p(-base))
        blame = np.where(y == 1, none_toxic / np.maximum(1 - none_toxic, 1e-9), -1.0)
        pull = blame[owner] * score * times
        slope = np.append(np.bincount(cols, pull[rows], len(chosen)), pull.sum() + (blame * plain).sum() * base)
        slope = slope / max(1, docs) - 1e-5 * np.append(weights, 0)
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights + move[:-1], min(-2.0, bias + move[-1])
    return {"": float(bias), **{f: float(w) for f, w in zip(chosen, weights)}}


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: dict[int, int] | None = None) -> dict[str, float]:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks.

    The fit uses at most ``sample`` labels of each class, the first by a hash of
    their id, so the labels that are sent to the documents have a fixed bound.
    Texts stay with the executors; the fit gets the chosen features of their
    sentences only.  Documents without a text and labels other than 0 and 1 are
    left out.  Without toxic examples every document scores near zero.
    """
    drawn = [labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int")).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in (sample or SAMPLE_PER_CLASS).items()]
    texts = stored(docs.where("text IS NOT NULL").select("doc_id", "text")
                   .join(F.broadcast(reduce(DataFrame.unionByName, drawn)), "doc_id").select("text", "toxic"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    telling = (texts.mapInPandas(count_features, "feature string, in_toxic long, in_clean long")
               .groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
               .where((F.col("in_toxic") >= LEAST_SUPPORT)
                      & (F.col("in_toxic") / toxic >= LEAST_LIFT * (F.col("in_clean") + 0.5) / clean)))
    chosen = sorted(on_driver(telling.select("feature"))["feature"])
    number = {f: i for i, f in enumerate(chosen)}

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        active = cache(lambda word: [number[f] for f in word_features(word) if f in number])
        for batch in batches:
            yield pd.DataFrame([(label, *sentence_evidence(text, active)) for text, label in zip(batch["text"], batch["toxic"])],
                               columns=["toxic", "plain", "sets", "times"])

    evidence = texts.mapInPandas(describe, "toxic int, plain long, sets array<array<int>>, times array<long>").toArrow()
    # In a fixed order, so that the weights do not depend on how the texts were spread.
    return fit_sentence_weights(sorted(zip(*[evidence[c].to_pylist() for c in ("toxic", "plain", "sets", "times")])), chosen)


def toxicity(text: Column, weights: dict[str, float]) -> Column:
    """``struct(score, offending)`` of a text: its noisy-or score, and the sentences scoring 0.5 or more.

    Null and empty texts have no sentence, so they score 0.
    """
    bias = weights[""]

    def describe(word: str) -> tuple:
        return sum(weights.get(f, 0.0) for f in word_features(word)), ends_sentence(word)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordTable(describe, ("f8", "?"))
        for batch in batches:
            scores, offending = [], []
            for value in batch:
                words = value.lower().split() if isinstance(value, str) else []
                if not words:
                    scores.append(0.0)
                    offending.append([])
                    continue
                weight, ends = known.look_up(words)
                starts = sentence_bounds(ends)
                odds = np.clip(bias + np.add.reduceat(weight, starts), -30, 30)
                scores.append(float(-np.expm1(-np.logaddexp(0, odds).sum())))
                bad = np.flatnonzero(odds >= 0)
                if len(bad):
                    written, stops = value.split(), np.append(starts[1:], len(words))
                    offending.append([" ".join(written[starts[i]:stops[i]]) for i in bad])
                else:
                    offending.append([])
            yield pd.DataFrame({"score": scores, "offending": offending})

    return F.pandas_udf(score, "score double, offending array<string>")(text)


def is_held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: the checksum of its id is divisible by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier fitted on ``labels`` scores below 0.5, all columns unchanged."""
    weights = train_toxicity(docs, labels)
    return docs.where(toxicity(F.col("text"), weights)["score"] < 0.5)


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    judged = toxicity(F.col("text"), train_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"), 5))))
    return (docs.select("doc_id", is_held_out(F.col("doc_id"), 5).alias("held_out"), judged.alias("judged"))
            .select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= 0.5).cast("int").alias("predicted"),
                    "judged.offending"))
