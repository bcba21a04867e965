"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on the characters nearby,
phrases into phrases of phrases, and so on.  Equal passages therefore get equal
phrases, wherever they stand, except at their very ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table

# A level's phrases hold about three of the level below, so these are some 30 characters long.
LEVELS = 3
SKETCH_BYTES = 128
CHUNK_CHARS = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.cumprod(np.full(64, 0xC2B2AE3D27D4EB4F, np.uint64), dtype=np.uint64)
draw = np.random.default_rng(20)
FACTORS = draw.integers(0, 1 << 31, SKETCH_BYTES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = draw.integers(0, 1 << 32, SKETCH_BYTES, dtype=np.uint32)
NO_ID = -(1 << 63)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def toss(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: neighbours that differ get much smaller labels that differ.

    The label is the lowest bit position in which a value differs from the one
    before it, and the value's bit there.
    """
    one = values.dtype.type(1)
    unlike = np.empty_like(values)
    unlike[1:] = values[1:] ^ values[:-1]
    unlike[starts] = one
    place = np.bitwise_count((unlike & (~unlike + one)) - one)
    return (place << 1) | ((values >> place.astype(values.dtype)) & one).astype(np.uint8)


def parsed(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several symbol sequences laid end to end, and where each sequence's begin."""
    fresh = np.ones(len(names), bool)
    fresh[1:] = names[1:] != names[:-1]
    fresh[starts] = True
    runs = np.flatnonzero(fresh)
    lengths = np.diff(runs, append=len(names)).astype(np.uint64)
    names, starts = mixed(names[runs] + lengths * ODD), np.searchsorted(runs, starts)
    labels = toss(names, starts)
    for _ in range(3):
        labels = toss(labels, starts)
    # A phrase begins at each label above both neighbours of the same sequence.
    cut = np.zeros(len(names), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[starts[1:] - 1] = False
    cut[starts] = True
    begins = np.flatnonzero(cut)
    place = np.arange(len(names)) - np.repeat(begins, np.diff(begins, append=len(names)))
    return mixed(np.add.reduceat(names * PLACES[place & 63], begins)), np.searchsorted(begins, starts)


def sketches(texts: list[str], levels: int = LEVELS) -> np.ndarray:
    """One row of bytes per text; two rows agree in about the share of phrases that the texts have in common.

    Byte i stands for the phrase name that comes first in the i-th random order.
    Empty texts have zeros.
    """
    out = np.zeros((len(texts), SKETCH_BYTES), np.uint8)
    waiting: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        if text:
            waiting.append(i)
            held += len(text)
        if waiting and (held >= CHUNK_CHARS or i + 1 == len(texts)):
            sizes = np.array([len(texts[j]) for j in waiting])
            names = np.frombuffer("".join([texts[j] for j in waiting]).encode("utf-32-le"), "<u4").astype(np.uint64)
            starts = np.cumsum(sizes) - sizes
            for _ in range(levels):
                names, starts = parsed(names, starts)
            ranks = (names >> np.uint64(32)).astype(np.uint32)[:, None] * FACTORS + SHIFTS
            out[waiting] = (np.minimum.reduceat(ranks, starts) * np.uint32(0x9E3779B1)) >> np.uint32(24)
            waiting, held = [], 0
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of their phrases that two texts have in common, from 0 to 1, row by row."""
    equal = (a == b).mean(axis=1)
    jaccard = np.maximum(0, (equal - 1 / 256) / (1 - 1 / 256))
    return 2 * jaccard / (1 + jaccard)


def with_following(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``docs(doc_id, text)`` in partitions sorted by falling id, each with what follows it.

    A partition holds one range of ids.  Its last rows, marked ``borrowed``, are
    copies of the first of the next lower range; the lowest range borrows from the
    highest.  Only the ranges' limits and highest ids pass through the driver.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"))
    limits = sorted(set(rows.approxQuantile("place", [i / buckets for i in range(1, buckets)], 0.1 / buckets)))
    limits = np.array(limits, np.float64)

    @F.pandas_udf("int")
    def bucket(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, place.to_numpy(np.float64), side="right"))

    tops = sorted((r.bucket, r.top) for r in rows.groupBy(bucket("place").alias("bucket")).agg(F.max("place").alias("top")).collect())
    lender = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<struct<bucket: int, borrowed: boolean>>")
    def targets(place: pd.Series) -> pd.Series:
        own = np.searchsorted(limits, place.to_numpy(np.float64), side="right").tolist()
        return pd.Series([[{"bucket": b, "borrowed": False}] + ([{"bucket": lender[p], "borrowed": True}] if p in lender else [])
                          for b, p in zip(own, place.tolist())])

    sent = rows.withColumn("target", F.explode(targets("place"))).select("doc_id", "text", "place", "target.*")
    return (sent.repartitionById(len(limits) + 1, F.col("bucket"))
            .sortWithinPartitions("borrowed", F.desc("place"), "text").select("doc_id", "text", "borrowed"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edit_fingerprints(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprint every row of ``docs(doc_id, text)``, and its text after a large edit.

    The edit puts the beginning of the next document, by falling id, in place of
    the text's last half; after the last document comes the first.  Rows with
    equal ids follow each other by their texts, and rows without an id come last.
    A null text counts as empty.  Empty texts are like each other and unlike any other.
    """
    conf = docs.sparkSession.conf
    ordered = with_following(docs, buckets or int(conf.get("spark.sql.shuffle.partitions")))

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pd.concat([last, batch], ignore_index=True)
            last = batch.iloc[-1:]
            rows = int((~batch["borrowed"].iloc[:-1]).sum())
            if not rows:
                continue
            texts = batch["text"].iloc[:rows + 1].tolist()
            for first in range(0, rows, 1000):
                some = texts[first:min(first + 1000, rows) + 1]
                changed = [edited(a, b) for a, b in zip(some, some[1:])]
                own, other = sketches(some), sketches(changed)
                count = len(changed)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first:first + count].astype("Int64").array,
                    "n_chars": [len(t) for t in some[:count]],
                    "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
                    "fingerprint": [x.tobytes().hex() for x in own[:count]],
                    "edited_fingerprint": [x.tobytes().hex() for x in other],
                    "near_edited": likeness(own[:count], other),
                    "near_next": likeness(own[:count], own[1:])})

    return ordered.mapInPandas(fingerprint, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return edit_fingerprints(read_table(spark, root, "documents"))
