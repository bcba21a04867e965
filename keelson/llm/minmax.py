"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every permutation gives two signature values, the smallest and the largest
shingle under it, so half as many permutations are evaluated as with minimum
hashing.  Documents that agree in a band of values are compared on their full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, stored
from keelson.operators.components import connected_components

SHINGLE_WORDS = 3
# Documents are linked from this similarity on, in percent.
LEAST_PERCENT = 85
# 24 bands of 5 values: two sets of 85 % similarity share no band once in a million times.
BANDS, BAND_VALUES = 24, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
# Shingles that one task holds of each side of a comparison.
TASK_SHINGLES = 2_000_000

# Odd factors permute the 32-bit numbers; sets are compared in full later, so 32 bits are enough here.
FACTORS = np.random.default_rng(7).integers(0, 1 << 31, PERMUTATIONS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_CODES = np.where(IS_BLANK, np.uint64(0), np.random.default_rng(9).integers(0, 1 << 64, 256, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """One hash for every word of a text, in lower case: a sum over its bytes, each weighted by its place in the word."""
    content = np.frombuffer(text.encode(errors="replace").lower(), np.uint8)
    blank = IS_BLANK[content]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    content, starts = content[starts[0]:], starts - starts[0]
    place = np.arange(len(content)) - np.repeat(starts, np.diff(np.append(starts, len(content))))
    weights = np.multiply.accumulate(np.full(place.max() + 1, MIX))
    return mixed(np.add.reduceat(BYTE_CODES[content] * weights[place], starts))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; fewer words than ``size`` are one shingle."""
    words = word_hashes(text or "")
    size = min(size, len(words))
    if not size:
        return words
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mixed(shingles ^ words[i:i + len(shingles)])
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the set's signature, the minima and maxima of all permutations."""
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    extremes = []
    for first in range(0, len(shingles), 512):
        permuted = shingles[first:first + 512] * FACTORS
        extremes.append((permuted.min(axis=1), permuted.max(axis=1)))
    low, high = zip(*extremes)
    signature = np.concatenate([np.min(low, axis=0), np.max(high, axis=0)]).astype(np.uint64).reshape(BAND_VALUES, BANDS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for values in signature:
        keys = mixed(keys ^ values)
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, set_key, bands)`` for every row of ``docs(doc_id, text)``."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"],
                                "n_shingles": [len(s) for s in sets],
                                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "bands": [band_keys(s) if len(s) else [] for s in sets]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInPandas(
        sign, "doc_id long, text_hash long, n_shingles long, set_key binary, bands array<long>")


def overlaps(owners: np.ndarray, shingles: np.ndarray, wanted: np.ndarray, count: int) -> np.ndarray:
    """How many of the ``wanted`` shingles each of ``count`` sets holds; ``shingles`` is sorted, ``owners`` tells whose each is."""
    low, high = np.searchsorted(shingles, wanted, "left"), np.searchsorted(shingles, wanted, "right")
    found = high - low
    at = np.arange(found.sum()) + np.repeat(low - np.append(0, np.cumsum(found)[:-1]), found)
    return np.bincount(owners[at], minlength=count)


def compare(scouts: pd.DataFrame, members: pd.DataFrame, least_percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels ``(a, b)`` of each scout and of the members similar to it, every label once."""
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    size, label = np.array([len(s) for s in sets]), members["label"].to_numpy()
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    for own, content in zip(scouts["label"], scouts["shingles"]):
        wanted = np.frombuffer(content, np.uint64)
        open_ = (label != own) & (100 * np.minimum(size, len(wanted)) >= least_percent * np.maximum(size, len(wanted)))
        if open_.any():
            common = overlaps(owners, shingles, wanted, len(sets))
            found = np.unique(label[open_ & (100 * common >= least_percent * (size + len(wanted) - common))])
            yield np.full(len(found), own), found


def similar_labels(groups: DataFrame, sets: DataFrame, least_percent: int, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Links ``(a, b)`` between labels of which a scout and another member of its group are similar.

    ``groups(group, node, label, scout)``, ``sets(node, n_shingles, shingles)``.
    Scouts are compared with all members of other labels on the full sets.  A large
    group is dealt out: every part of its scouts meets every part of its members in
    a task of its own.
    """
    sized = groups.join(sets.select("node", "n_shingles"), "node")
    parts = sized.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / task_shingles).cast("int").alias("member_parts"),
        F.ceil(F.sum(F.when(F.col("scout"), F.col("n_shingles"))) / task_shingles).cast("int").alias("scout_parts"))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    place = lambda scouts, members, as_scout: F.struct(scouts.alias("scouts"), members.alias("members"), F.lit(as_scout).alias("as_scout"))
    places = F.concat(F.transform(every("scout_parts"), lambda i: place(i, own("member_parts"), False)),
                      F.when(F.col("scout"), F.transform(every("member_parts"), lambda i: place(own("scout_parts"), i, True)))
                      .otherwise(F.array()))
    dealt = (groups.join(parts, "group").select("group", "node", "label", F.inline(places))
             .join(sets.select("node", "shingles"), "node"))
    keys = ["group", "scouts", "members"]

    def by_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            key = rows[keys].to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(rows)]
            found = [(np.zeros(0, np.int64),) * 2]
            for a, b in zip(cuts, cuts[1:]):
                group, as_scout = rows.iloc[a:b], rows["as_scout"].to_numpy()[a:b]
                if as_scout.any() and not as_scout.all():
                    found += compare(group[as_scout], group[~as_scout], least_percent)
            a, b = map(np.concatenate, zip(*found))
            return pd.DataFrame({"a": a, "b": b})

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            key = batch[keys].to_numpy()
            if waiting and (key[-1] == waiting[0][keys].to_numpy()[-1]).all():
                waiting.append(batch)
                continue
            last = int((key != key[-1]).any(axis=1).sum())
            yield links(pd.concat([*waiting, batch.iloc[:last]]))
            waiting = [batch.iloc[last:]]
        if waiting:
            yield links(pd.concat(waiting))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(by_group, "a long, b long")


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(node, n_shingles, shingles)``: the shingle sets of ``wanted(node, row)``, read again from one of their texts."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "n_shingles": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").join(
        wanted.select("node", F.col("row.doc_id").alias("id"), F.col("row.text_hash").alias("hash")),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    return texts.select("node", "text").dropDuplicates(["node"]).mapInPandas(collect, "node long, n_shingles long, shingles binary")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their sets of word shingles have a Jaccard similarity of
    at least ``least_percent``; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the document that has it.  Texts without words, null
    ones included, are linked with nothing.  Repeated rows stay repeated and are
    marked alike.  A row without an id takes the group of its text; if no row of the
    group has an id, ``component_id`` is null and the row is kept.  Other columns
    are ignored.

    Equal sets are one node.  In every bucket of nodes that agree in a band, all are
    first compared with one of them.  That joins large groups of copies in linear
    work; only nodes left outside a bucket's largest group are compared with the rest.
    """
    marked = stored(signatures(docs, shingle_words), "signatures")
    nodes = stored(marked.where("n_shingles > 0").groupBy("set_key")
                   .agg(F.min("doc_id").alias("first_id"), F.max(F.struct("doc_id", "text_hash")).alias("row"), F.any_value("bands").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    banded = nodes.select("node", F.posexplode("bands").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("group"))
    # Buckets of the same nodes, as most pairs have in several bands, are one.
    buckets = banded.groupBy("group").agg(F.min("node").alias("pivot"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("content"))
    buckets = buckets.where("size > 1").groupBy("pivot", "size", "content").agg(F.min("group").alias("group"))
    members = stored(banded.join(buckets.select("group", "pivot"), "group").where("node <> pivot"), "members")

    stars = members.select(F.col("pivot").alias("group"), "node").distinct()
    scouts = members.select(F.col("pivot").alias("group"), F.col("pivot").alias("node")).distinct()
    sets = stored(full_sets(docs, nodes.join(stars.select("node").union(scouts.select("node")).distinct(), "node", "left_semi"), shingle_words), "sets")
    pairs = stars.withColumn("scout", F.lit(False)).unionByName(scouts.withColumn("scout", F.lit(True))).withColumn("label", F.col("node"))
    first = stored(connected_components(similar_labels(pairs, sets, least_percent)), "groups")

    labelled = stored(members.join(first, "node", "left").select("group", "node", F.coalesce("component", "node").alias("label")), "labelled")
    mixed_buckets = (labelled.groupBy("group", "label").count().groupBy("group")
                     .agg(F.max_by("label", "count").alias("main"), F.count("*").alias("labels")).where("labels > 1"))
    rest = labelled.join(mixed_buckets, "group").select("group", "node", "label", (F.col("label") != F.col("main")).alias("scout"))
    second = connected_components(similar_labels(rest, sets, least_percent)).select(F.col("node").alias("label"), F.col("component").alias("joined"))

    named = (nodes.select("set_key", "first_id", "node").join(first, "node", "left").withColumn("label", F.coalesce("component", "node"))
             .join(second, "label", "left").select("set_key", "first_id", F.coalesce("joined", "label").alias("label")))
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(smallest, "label").select("set_key", "component_id"), "components")
    return (marked.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by the similarity of its words, and whether it stays when one of each group does."""
    return similar_documents(read_table(spark, root, "documents"))
