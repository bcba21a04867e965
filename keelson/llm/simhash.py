"""Near-duplicate documents by SimHash, compared bit-sliced within shared bands."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import numbered_rows, only_rows, read_table, stored
from keelson.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints compared with each other in one block; larger buckets are split.
BLOCK = 4096
# counts of set bits per byte value: row v holds the eight bits of v
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words.

    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.encode().lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), stops[size - 1:].tolist())], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text)``."""
    def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "fingerprint": [text_fingerprint(t, shingle_words) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        hash_texts, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row i packs bit i of all values into 64-bit words, padded with zeros."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(queries: np.ndarray, block: np.ndarray, max_bits: int, bits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query number, block number) whose values differ in at most ``max_bits`` of ``bits``.

    The block lies in memory as bit planes, so one word operation updates the
    distances of 64 members.  Distances are bit-sliced counters fed by
    carry-save adders: a carry waits for a second one of its weight, and the two
    are added to their counter together.  The counters start so that the top
    carry means "beyond the radius".  A query is abandoned once all members of
    the block are.
    """
    planes, levels = bit_planes(block), int(max_bits).bit_length()
    start = (1 << levels) - 1 - max_bits
    width = planes.shape[1]
    left = np.arange(len(queries))
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    beyond = np.zeros((len(queries), width), np.uint64)
    beyond[:, -1] = ones << np.uint64(len(block) % 64) if len(block) % 64 else np.uint64(0)
    counters = [np.full((len(queries), width), ones if start >> i & 1 else 0, np.uint64) for i in range(levels)]
    waiting: list[np.ndarray | None] = [None] * levels

    def add(level: int, carry: np.ndarray) -> None:
        while level < levels:
            if waiting[level] is None:
                waiting[level] = carry
                return
            other, waiting[level], count = waiting[level], None, counters[level]
            either = other ^ carry
            carry = (other & carry) | (either & count)
            counters[level] = either ^ count
            level += 1
        np.bitwise_or(beyond, carry, out=beyond)

    for i, bit in enumerate(bits):
        flipped = np.uint64(0) - ((queries[left] >> np.uint64(bit)) & np.uint64(1))
        add(0, planes[bit][None, :] ^ flipped[:, None])
        if i % 8 == 7 and all(w is None for w in waiting):
            open_ = (beyond != ones).any(axis=1)
            if not open_.all():
                left, beyond = left[open_], beyond[open_]
                counters = [c[open_] for c in counters]
                if not len(left):
                    break
    for level in range(levels):
        if waiting[level] is not None:
            add(level, np.zeros_like(waiting[level]))
    hits = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")
    query, member = np.nonzero(hits)
    return left[query], member


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each linked member of ``range(size)`` to the smallest one it is connected with."""
    label = np.arange(size)
    while True:
        low = label.copy()
        np.minimum.at(low, left, label[right])
        np.minimum.at(low, right, label[left])
        low = low[low]
        if (low == label).all():
            linked = np.flatnonzero(label != np.arange(size))
            return linked, label[linked]
        label = low


def banding(distinct: int, max_bits: int, block: int = BLOCK) -> list[int]:
    """Masks such that values within the radius agree under at least one of them.

    The 64 bits are cut into n parts, of which at most ``max_bits`` can differ;
    each mask keeps the other parts.  More values call for more parts, which
    keeps the expected bucket below a block.
    """
    n = max_bits + 1
    while distinct / 2 ** (64 * (n - max_bits) / n) > block and n < max_bits + 4:
        n += 1
    cuts = [round(64 * i / n) for i in range(n + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(kept) for kept in combinations(parts, n - max_bits)]


def near_links(values: DataFrame, max_bits: int, masks: list[int], block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes within ``max_bits`` of each other.

    ``values(node, fingerprint)`` holds distinct fingerprints.  They meet in
    buckets of equal masked bits.  A bucket larger than a block is dealt into
    parts, and each pair of parts is a task's work of its own.  Every block
    gives a spanning forest of its links instead of all pairs.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    banded = values.select("node", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("band", "bucket"))
    sizes = banded.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    dealt = (banded.join(sizes, ["band", "bucket"])
             .withColumn("parts", F.ceil(F.col("size") / block).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("band", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "node", "fingerprint"))
    keys = ["band", "bucket", "low", "high"]
    free_bits = [[b for b in range(64) if not m >> b & 1] for m in masks]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        node, value = group["node"].to_numpy(), group["fingerprint"].to_numpy().view(np.uint64)
        band, low, high = (int(group[c].iloc[0]) for c in ("band", "low", "high"))
        part = group["part"].to_numpy()
        here, there = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links = [np.zeros((2, 0), np.int64)]
        for first in range(0, len(here), 512):
            some = here[first:first + 512]
            a, b = within_radius(value[some], value[there], max_bits, free_bits[band])
            links.append(np.stack(spanning_links(len(node), some[a], there[b])))
        a, b = spanning_links(len(node), *np.concatenate(links, axis=1))
        return pd.DataFrame({"a": node[a], "b": node[b]})

    def by_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rest[keys].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            if len(cuts):
                bounds = [0, *cuts]
                yield pd.concat([compare(rest.iloc[a:b]) for a, b in zip(bounds, bounds[1:])])
                rest = rest.iloc[cuts[-1]:]
        if rest is not None and len(rest):
            yield compare(rest)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(by_bucket, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links.  Copies share
    a fingerprint, so only distinct fingerprints are compared.  Texts without
    words, null ones included, have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated.  A null ``doc_id`` is kept and gets the group of
    its fingerprint, null if no row of the group has an id.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    known = distinct.where("node IS NOT NULL")
    groups = connected_components(near_links(known, max_bits, banding(known.count(), max_bits)))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged: the one with the smallest id.

    Rows are told apart by a number stored with them, as ids may be missing or
    repeated: different texts of one id are judged on their own, and a row without
    an id stays only if no other row of its group has one.
    """
    numbered, row = numbered_rows(docs)
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_bits)
    ids = numbered.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    kept = groups.join(ids, F.col("doc_id") == F.col("row")).groupBy("component_id").agg(first.alias(row)).select(row)
    return only_rows(numbered, row, kept).drop(row)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
