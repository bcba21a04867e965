"""Language-model scores by context-tree weighting over the bytes of a text.

Each byte is coded as eight binary decisions.  For every context of up to
``depth`` preceding bytes a Krichevsky-Trofimov estimator predicts the decision,
and context-tree weighting mixes the estimators of all depths by how well each
context, against its longer ones, explains the training text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import on_driver, read_table, stored
from keelson.llm.toxicity import is_held_out

DEPTH = 5
# Entries of the look-up tables that every task holds; all others are joined.
COMMON_GRAMS, COMMON_WORDS = 1 << 20, 1 << 19
HASHES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
FREE = np.uint64(1 << 63)
# No UTF-8 text holds this byte: it stands before the first and after the last byte of a text.
EDGE = b"\xff"
PADDING = 7
CHUNK_BYTES = 2_000_000
# Distinct grams or words a task counts before it hands them on.
HELD_COUNTS = 2_000_000


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together are about a chunk long."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text) + PADDING + 1
        if held >= CHUNK_BYTES:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, and each text's end, with its context; and where each text starts.

    A gram holds the coded byte in its lowest eight bits and the context above
    it, the latest byte highest, so dropping the oldest byte leads to the parent.
    """
    joined = b"".join(x for text in texts for x in (EDGE * PADDING, text, EDGE))
    eight = np.ndarray((len(joined) - PADDING,), "<u8", joined, strides=(1,))
    unused = np.uint64(8 * (8 - depth))
    code = (eight << np.uint64(8) >> unused << np.uint64(8)) | (eight >> np.uint64(56))
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    real = np.ones(len(code), bool)
    # The padding before every text but the first is itself no text.
    gaps = starts[1:] + PADDING * np.arange(len(texts) - 1)
    real[(gaps[:, None] + np.arange(PADDING)).ravel()] = False
    return code[real], starts


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys))


def corpus_counts(docs: DataFrame, depth: int) -> DataFrame:
    """``(gram, word, n)``: how often each gram and each word occurs in the training texts.

    ``docs(text, held_out)``.  Either gram or word is null; the word that stands
    for the end of a text is empty.  Grams of held-out texts alone count 0.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        words: Counter = Counter()

        def gram_rows() -> pd.DataFrame:
            keys, n = merged(found)
            return pd.DataFrame({"gram": pd.array(keys.astype(np.int64), "Int64"), "word": None, "n": n.astype(np.int64)})

        def word_rows() -> pd.DataFrame:
            return pd.DataFrame({"gram": pd.array([None] * len(words), "Int64"), "word": list(words), "n": list(words.values())})

        for batch in batches:
            for held, group in batch.groupby("held_out"):
                texts = [t.encode().lower() if isinstance(t, str) else b"" for t in group["text"]]
                for a, b in chunks(texts):
                    keys, n = np.unique(grams(texts[a:b], depth)[0], return_counts=True)
                    found.append((keys, n * (not held)))
                    if len(found) == 16:
                        found = [merged(found)]
                if not held:
                    for text in texts:
                        words.update(text.split())
                    words[b""] += len(texts)
            if found and len(found[0][0]) > HELD_COUNTS:
                yield gram_rows()
                found = []
            if len(words) > HELD_COUNTS // 2:
                yield word_rows()
                words.clear()
        if found:
            yield gram_rows()
        if words:
            yield word_rows()

    return (docs.select("text", "held_out").mapInPandas(count, "gram long, word binary, n long")
            .groupBy("gram", "word").agg(F.sum("n").alias("n")))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by seven."""
    product = x.copy()
    for i in range(1, 7):
        product *= x + i
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(product)


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def decisions(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """The binary decisions of each gram as rows: nodes with their zeros and ones, the node of each row, its bit.

    A node is a context and, below it, a one followed by the bits already known.
    """
    byte, context = gram & 255, gram >> 8
    key = np.concatenate([context << 8 | 1 << k | byte >> (8 - k) for k in range(8)])
    bit = np.concatenate([byte >> (7 - k) & 1 for k in range(8)])
    nodes, at = np.unique(key, return_inverse=True)
    times = np.tile(n, 8)
    ones = np.bincount(at, times * bit, len(nodes))
    return nodes, np.bincount(at, times, len(nodes)) - ones, ones, at, bit


def climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray, steps: int) -> tuple:
    """Go ``steps`` contexts shorter; also returns what ``descend`` needs of each step.

    ``weighted`` is the log of the weighted probability: half the node's own
    estimate and half the product of its longer contexts'.
    """
    path = []
    for _ in range(steps):
        nodes, up = np.unique((nodes >> 16 << 8) | (nodes & 255), return_inverse=True)
        zeros, ones, longer = (np.bincount(up, x, len(nodes)) for x in (zeros, ones, weighted))
        own = kt_log_probability(zeros, ones)
        weighted = np.logaddexp(own, longer) - math.log(2)
        path.append((up, zeros, ones, np.exp(own - math.log(2) - weighted)))
    return nodes, zeros, ones, weighted, path


def descend(sure: np.ndarray, open_: np.ndarray, path: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates from short to long contexts, given the mixture above the shortest.

    ``sure`` is the probability of a one gathered so far and ``open_`` the weight
    still to be given.  Returns both, and where the next longer nodes find theirs.
    """
    up = np.arange(len(sure))
    for longer, zeros, ones, own in reversed(path):
        sure = sure[up] + open_[up] * own * (ones + 0.5) / (zeros + ones + 1)
        open_ = open_[up] * (1 - own)
        up = longer
    return sure, open_, up


def gram_scores(counts: DataFrame, depth: int) -> DataFrame:
    """``(gram, n, score)``: the log10 probability of each gram's byte after its context.

    The subtrees of the latest two context bytes are worked out apart from each
    other.  Only their roots meet: at most 256 x 256 contexts of 255 nodes,
    however large the corpus.
    """
    steps = depth - 2
    dealt = counts.repartition(F.shiftrightunsigned("gram", 8 * (depth - 1)))

    def whole(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
        parts = [(b["gram"].to_numpy(np.int64), b["n"].to_numpy(float)) for b in batches]
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0))

    def subtree_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, n = whole(batches)
        if len(gram):
            nodes, zeros, ones, _, _ = decisions(gram, n)
            nodes, zeros, ones, weighted, _ = climb(nodes, zeros, ones, kt_log_probability(zeros, ones), steps)
            yield pd.DataFrame({"node": nodes, "zeros": zeros, "ones": ones, "weighted": weighted})

    roots = on_driver(dealt.mapInPandas(subtree_roots, "node long, zeros double, ones double, weighted double"))
    top = [roots[c].to_numpy() for c in roots]
    latest = np.unique((top[0] >> 16 << 8) | (top[0] & 255))
    empty_context, *_, path_to_empty = climb(*top, 2)
    sure, open_, _ = descend(np.zeros(len(empty_context)), np.ones(len(empty_context)), path_to_empty)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, n = whole(batches)
        if len(gram):
            nodes, zeros, ones, at, bit = decisions(gram, n)
            tops, *_, path = climb(nodes, zeros, ones, kt_log_probability(zeros, ones), steps)
            above = np.searchsorted(latest, (tops >> 16 << 8) | (tops & 255))
            mixed, rest, up = descend(sure[above], open_[above], path)
            one = mixed[up] + rest[up] * (ones + 0.5) / (zeros + ones + 1)
            chance = np.where(bit == 1, one[at], 1 - one[at])
            yield pd.DataFrame({"gram": gram, "n": n.astype(np.int64), "score": np.log10(chance).reshape(8, -1).sum(axis=0)})

    return dealt.mapInPandas(scores, "gram long, n long, score double")


def common(counts: DataFrame, most: int) -> pd.DataFrame:
    """The rows with the highest counts ``n``: at most ``most``, and all or none of those with equal counts."""
    sizes = on_driver(counts.groupBy("n").count()).sort_values("n", ascending=False)
    within = sizes["n"][sizes["count"].cumsum() <= most]
    return on_driver(counts.where(F.col("n") >= (int(within.min()) if len(within) else 1 << 62)))


def slot_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash table in two arrays, at most half full; keys that find all their slots taken are left out."""
    bits = max(1, 2 * len(keys)).bit_length()
    bits -= 1 << (bits - 1) == 2 * len(keys)
    table, held = np.full(1 << bits, FREE, np.uint64), np.zeros(1 << bits, np.float32)
    for factor in HASHES:
        slot = (keys * factor >> np.uint64(64 - bits)).astype(np.int64)
        first = np.zeros(len(keys), bool)
        first[np.unique(slot, return_index=True)[1]] = True
        first &= (table[slot] == FREE) & (keys != FREE)
        table[slot[first]], held[slot[first]] = keys[first], values[first]
        keys, values = keys[~first], values[~first]
    return table, held


def find(keys: np.ndarray, table: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the keys, 0 where a key is missing; and the positions of the missing."""
    out, left, unused = np.zeros(len(keys)), None, np.uint64(65 - len(table).bit_length())
    for factor in HASHES:
        sought = keys if left is None else keys[left]
        slot = (sought * factor >> unused).astype(np.int64)
        hit = table[slot] == sought
        if left is None:
            out = np.where(hit, held[slot], 0.0)
            left = np.flatnonzero(~hit)
        else:
            out[left[hit]] = held[slot[hit]]
            left = left[~hit]
    return out, left


def score_documents(docs: DataFrame, depth: int = DEPTH, common_grams: int = COMMON_GRAMS,
                    common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every row of ``docs(doc_id, text, held_out)`` after learning from those not held out.

    ``score`` is the model's log10 probability of the whole text and its end, in
    lower case; ``bits_per_byte`` is the code length that follows from it.
    ``base_score`` is that of the text's words under their smoothed frequencies,
    ``n_known`` counts the words seen in training and ``train_tokens`` all
    training words.  A null text counts as empty: its one token is the end.
    Repeated rows are scored, and learned from, as often as they occur.

    Tasks look up the commonest grams and words in tables of fixed size.  What
    they don't find there is rare, and is joined with the full tables.
    """
    spark = docs.sparkSession
    counts = stored(corpus_counts(docs, depth), "corpus-counts")
    gram_table = stored(gram_scores(counts.where("gram IS NOT NULL").select("gram", "n"), depth), "gram-scores")
    word_table = counts.where("word IS NOT NULL").select("word", "n")
    total, distinct = word_table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    per_token = math.log10(total + 0.1 * (distinct + 1))
    often = common(gram_table, common_grams).sort_values("n", ascending=False)
    slots = spark.sparkContext.broadcast(slot_table(often["gram"].to_numpy(np.uint64), often["score"].to_numpy()))
    known = common(word_table.select(F.xxhash64("word").alias("hash"), "n"), common_words).sort_values("n", ascending=False)
    words = spark.sparkContext.broadcast(slot_table(known["hash"].to_numpy().view(np.uint64), np.log10(known["n"].to_numpy() + 0.1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values: dict[bytes, float] = {}
        for batch in batches:
            if len(values) > HELD_COUNTS // 4:
                values.clear()
            texts = [t.encode().lower() if isinstance(t, str) else b"" for t in batch["text"]]
            rows = []
            for a, b in chunks(texts):
                code, starts = grams(texts[a:b], depth)
                chances, missing = find(code, *slots.value)
                sums = np.add.reduceat(chances, starts)
                rare = np.split(code[missing].astype(np.int64), np.searchsorted(missing, starts[1:]))
                for text, sum_, rare_grams in zip(texts[a:b], sums.tolist(), rare):
                    tokens = [*text.split(), b""]
                    if new := list(set(tokens).difference(values)):
                        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in new], np.uint64)
                        logs, absent = find(hashes, *words.value)
                        logs[absent] = math.nan
                        values.update(zip(new, logs.tolist()))
                    found = np.fromiter(map(values.__getitem__, tokens), float, len(tokens))
                    unknown = np.flatnonzero(np.isnan(found))
                    rows.append((len(text) + 1, len(tokens), len(tokens) - len(unknown), float(np.nansum(found)), sum_,
                                 [tokens[i] for i in unknown], rare_grams))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "n_known", "base", "score", "words", "grams"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            out.insert(1, "held_out", batch["held_out"].array)
            yield out

    scored = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInPandas(
        score, "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base double, score double, "
               "words array<binary>, grams array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    slots.destroy()
    words.destroy()
    from_grams = (scored.select("row", F.explode("grams").alias("gram")).join(gram_table, "gram")
                  .select("row", "score", F.lit(0.0).alias("base"), F.lit(0).alias("seen")))
    from_words = (scored.select("row", F.explode("words").alias("word")).join(word_table, "word", "left")
                  .select("row", F.lit(0.0).alias("score"), F.log10(F.coalesce("n", F.lit(0)) + 0.1).alias("base"),
                          F.col("n").isNotNull().cast("int").alias("seen")))
    rest = from_grams.unionByName(from_words).groupBy("row").agg(
        F.sum("score").alias("more_score"), F.sum("base").alias("more_base"), F.sum("seen").alias("more_known"))
    whole = scored.drop("words", "grams").join(rest, "row", "left").fillna(0, ["more_score", "more_base", "more_known"])
    return whole.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + F.col("more_score")).alias("score"),
        (-(F.col("score") + F.col("more_score")) * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from nine tenths of them."""
    docs = read_table(spark, root, "documents")
    return score_documents(docs.select("doc_id", "text", is_held_out(F.col("doc_id"), 10).alias("held_out")))
