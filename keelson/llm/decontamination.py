"""Benchmark passages in documents, found by their templates.

Numbers, names and units become typed placeholders, so a question asked again
with other values has the same template windows as the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import numbered_rows, on_driver, read_table, stored
from keelson.llm.words import WordTable

WINDOW_WORDS = 8
# A passage counts if this share of an item's windows lies in one place of a document ...
LEAST_COVERAGE = 0.5
# ... and this share of its placeholder values is replaced the same way throughout.
LEAST_CONSISTENCY = 0.8
# Windows need this many ordinary words; the rest may be placeholders.
LEAST_LITERALS = 4
# Items without a template window are evidence of a leak from this many words (a power of two) on, and while this few documents hold them.
LEAST_PHRASE_WORDS, COMMON_DOCUMENTS = 4, 20
# Size of the filter that tells which windows can be a benchmark's: fixed, whatever the benchmark's size.
FILTER_BITS = 22
# Words put in or left out shift what follows; windows shifted by up to this many words more or less are one place.
NEAR_SHIFTS = 8

LITERAL, NUMBER, UNIT, NAME, PLAIN = range(5)
UNITS = frozenset("""% $ € £ mm cm m km in ft yd mi miles mg g kg t lb lbs oz ml cl l gal s sec seconds min minutes
h hr hours day days week weeks month months year years kph mph km/h m/s w kw v a hz j n pa bar k °c °f dollars euros
cents""".split())
# Words that are no names, though they often have a capital.
PLAIN_WORDS = frozenset("""a an the this that these those i you he she it we they his her its our your their my who whom whose
what when where which why how is are was were am be been do does did has have had can could would should shall must if and or
but nor not no so then than as at by for from into of off on onto out over to under until up upon with without about above
after again against all also although any because before below between both each either every few first here however
last later many more most much neither next now once only other since some still such there therefore though through
thus today together too what's while yes yet find calculate determine let suppose given name write""".split())
EDGES = re.compile(r"^[^\w$€£%°]+|[^\w$€£%°]+$")
NUMERIC = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*(?:st|nd|rd|th|%|€)?", re.IGNORECASE)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# ``span`` is 0 for template windows, else the number of words that must be the same.
WINDOWS_SCHEMA = "key long, span int, position int, window long, slots array<string>"


def describe(word: str) -> tuple[int, int, bool, bool]:
    """Hash of the bare lower-case word (of a lone mark as it is), its type, whether it is empty, whether a sentence ends after it."""
    bare = EDGES.sub("", word)
    kind = LITERAL
    if NUMERIC.fullmatch(bare):
        kind = NUMBER
    elif bare.lower() in UNITS:
        kind = UNIT
    elif bare.lower() in PLAIN_WORDS:
        kind = PLAIN
    elif bare[:1].isupper():
        kind = NAME
    return xxhash.xxh64_intdigest((bare.lower() or word).encode(errors="replace")), kind, not bare, word.rstrip("\"')]").endswith((".", "!", "?", ":"))


def template_windows(text: str, known: WordTable, size: int, keep: np.ndarray | None) -> list[tuple]:
    """``(position, window hash, placeholder values)`` of a text's windows, only those that ``keep`` admits.

    Capitalised words and those that open a sentence are names, except plain
    words such as "the"; a unit is one only after a number.  Neighbouring names of
    a sentence are one placeholder, and so are neighbouring numbers, so a name may
    be replaced by a longer one.  Whether a word is a placeholder never depends on
    the rest of the text: a passage has the same windows wherever it stands.
    """
    words = text.split()
    if len(words) < size:
        return []
    code, kind, empty, ends = known.look_up(words)
    opens = np.concatenate([[True], ends[:-1]])
    if empty.any():
        kept = np.flatnonzero(~empty)
        # A sentence that ended in a dropped mark still ended.
        opens = np.array([opens[a:b + 1].any() for a, b in zip(np.append(0, kept[:-1] + 1), kept)], bool) \
            if len(kept) else np.zeros(0, bool)
        code, kind = code[kept], kind[kept]
    else:
        kept = np.arange(len(words))
    if len(code) < size:
        return []
    after_number = np.concatenate([[False], kind[:-1] == NUMBER])
    kind = np.where((kind == LITERAL) & opens, NAME, kind)
    slot = (kind == NUMBER) | (kind == NAME) | ((kind == UNIT) & after_number)
    code = np.where(slot, kind.astype(np.uint64), code)
    starts = ~slot | opens
    starts[1:] |= code[1:] != code[:-1]
    first = np.flatnonzero(starts)
    code, slot = code[first], slot[first]
    if len(code) < size:
        return []
    first = np.append(first, len(kept))
    count = len(code) - size + 1
    window = np.zeros(count, np.uint64)
    for i in range(size):
        window = (window ^ code[i:i + count]) * MULTIPLIER
        window ^= window >> np.uint64(29)
    literals = np.concatenate([[0], np.cumsum(~slot)])
    chosen = literals[size:] - literals[:-size] >= min(LEAST_LITERALS, size)
    if keep is not None:
        chosen &= keep[(window >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
    out = []
    for at in np.flatnonzero(chosen):
        slots = [" ".join([EDGES.sub("", words[i]).lower() for i in kept[first[j]:first[j + 1]]])
                 for j in range(at, at + size) if slot[j]]
        if keep is None:
            # A document may go on with more names before or after the item: a space marks these two ends.
            if at == 0 and slot[0]:
                slots[0] = " " + slots[0]
            if at == count - 1 and slot[-1]:
                slots[-1] += " "
        out.append((int(at), int(window[at].astype(np.int64)), slots))
    return out


def same_words(text: str, known: WordTable, spans: set[int] | None, keep: np.ndarray | None) -> list[tuple]:
    """``(span, position, hash, [])`` of the text's runs of ``span`` words, with their values.

    Spans are powers of two.  Without ``spans``, the first and the last run of the
    longest span that fits are given: together they cover the whole text.
    """
    words = text.split()
    if not words:
        return []
    longest = max(spans) if spans else 1 << (len(words).bit_length() - 1)
    run, span, out = known.look_up(words)[0] * MULTIPLIER, 1, []
    while True:
        mixed = run ^ (run >> np.uint64(29))
        if spans is None and span == longest:
            return [(span, at, int(mixed[at].astype(np.int64)), []) for at in sorted({0, len(words) - span})]
        if spans and span in spans:
            found = np.flatnonzero(keep[(mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            out += [(span, int(at), int(mixed[at].astype(np.int64)), []) for at in found]
        if span >= longest or len(run) <= span:
            return out
        run = ((mixed[:-span] * MULTIPLIER) ^ mixed[span:]) * MULTIPLIER
        span *= 2


def windows(texts: DataFrame, size: int, keep: np.ndarray | None = None, spans: set[int] | None = None) -> DataFrame:
    """Windows of ``texts(key, text)``.

    Without ``keep`` the texts are benchmark items, and those without a template
    window give the runs of words that stand for the whole item.
    """
    shared = texts.sparkSession.sparkContext.broadcast(keep) if keep is not None else None

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordTable(describe, ("u8", "i1", "?", "?"))
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"].array, batch["text"].array):
                if isinstance(text, str):
                    found = [(0, *row) for row in template_windows(text, known, size, shared and shared.value)]
                    if spans or (shared is None and not found):
                        found += same_words(text, known, spans, shared and shared.value)
                    rows += [(None if pd.isna(key) else int(key), *row) for row in found]
            yield pd.DataFrame(rows, columns=["key", "span", "position", "window", "slots"]).astype({"key": "Int64"})

    return texts.mapInPandas(find, WINDOWS_SCHEMA)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       least_coverage: float = LEAST_COVERAGE,
                       least_consistency: float = LEAST_CONSISTENCY) -> DataFrame:
    """One row per document and benchmark item whose passage it holds.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``.  Returns doc_id,
    item_id, coverage (share of the item's windows found in one place),
    consistency (share of its placeholder values that one value each replaces)
    and exact (no value was changed).  Null and empty texts hold nothing.  Items
    without a template window (short ones, lists of names or figures) are found
    where all their words follow each other with the same values, so an item of one
    word is in every document with that word.  A null ``doc_id`` is reported as
    null.  Repeated rows count once.
    """
    size = window_words
    items = stored(windows(benchmark.select(F.col("item_id").cast("long").alias("key"), "text"), size)
                   .withColumnsRenamed({"key": "item_id", "position": "item_position", "slots": "item_slots"})
                   .dropDuplicates(["item_id", "span", "item_position", "window"]), "benchmark-windows")
    # One bit per leading bits of a window's hash: at most 2 ** FILTER_BITS numbers reach the driver.
    keep = np.zeros(1 << FILTER_BITS, bool)
    slots = on_driver(items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("slot"), "span").distinct())
    keep[slots["slot"].to_numpy(np.int64)] = True
    spans = {int(n) for n in slots["span"].unique()} - {0}

    found = windows(docs.select(F.col("doc_id").cast("long").alias("key"), "text"), size, keep, spans)
    matched = (found.join(items, ["window", "span"]).where(F.size("slots") == F.size("item_slots"))
               .withColumn("shift", F.col("position") - F.col("item_position")))
    shifts = matched.groupBy("key", "item_id", "span", "shift").agg(
        F.collect_set("item_position").alias("positions"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values"))
    # Each shift is judged alone and together with its neighbours, in spans that overlap by half.
    near = F.floor(F.col("shift") / NEAR_SHIFTS)
    place = lambda joined, at: F.struct(F.lit(joined).alias("joined"), at.cast("long").alias("at"))
    alone = place(False, F.col("shift"))
    places = (shifts.withColumn("place", F.explode(F.when(F.col("span") > 0, F.array(alone))
                                                   .otherwise(F.array(alone, place(True, near), place(True, near + 1)))))
              .groupBy("key", "item_id", "span", "place")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("found"),
                   F.array_distinct(F.flatten(F.collect_list("values"))).alias("values")))
    totals = items.groupBy("item_id", "span").agg(F.count_distinct("item_position").alias("windows"))
    inner = F.filter("values", lambda v: v["item_slots"] == F.trim(v["item_slots"]))
    asked = F.size(F.array_distinct(F.transform(inner, lambda v: v["item_slots"])))
    unchanged = lambda v: ((v["item_slots"] == v["slots"])
                           | (v["item_slots"].startswith(" ") & F.concat(F.lit(" "), v["slots"]).endswith(v["item_slots"]))
                           | (v["item_slots"].endswith(" ") & F.concat(v["slots"], F.lit(" ")).startswith(v["item_slots"])))
    judged = places.join(totals, ["item_id", "span"]).select(
        F.col("key").alias("doc_id"), "item_id", "span", (F.col("found") / F.col("windows")).alias("coverage"),
        F.when(F.size(inner) == 0, 1.0).otherwise(asked / F.size(inner)).alias("consistency"),
        F.forall("values", unchanged).alias("exact"))
    return (judged.where((F.col("coverage") >= F.when(F.col("span") > 0, 1.0).otherwise(least_coverage)) & (F.col("consistency") >= least_consistency))
            .groupBy("doc_id", "item_id")
            .agg(F.max("coverage").alias("coverage"), F.max("consistency").alias("consistency"),
                 F.bool_or("exact").alias("exact")))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, all columns unchanged.

    Rows are told apart by a number stored with them, as ids may be missing or
    repeated.  An item that is only found word for word (see ``benchmark_passages``)
    says little if its words are common: it removes nothing if it has fewer than
    ``LEAST_PHRASE_WORDS`` words, or if it is in more than ``COMMON_DOCUMENTS``
    documents and in more than one of a thousand.
    """
    numbered, row = numbered_rows(docs)
    held = stored(benchmark_passages(numbered.select(F.col(row).alias("doc_id"), "text"), benchmark), "passages")
    phrases = (windows(benchmark.select(F.col("item_id").cast("long").alias("key"), "text"), WINDOW_WORDS).where("span > 0")
               .groupBy(F.col("key").alias("item_id")).agg(F.max("span").alias("span")))
    most = max(COMMON_DOCUMENTS, numbered.count() // 1000)
    common = held.join(phrases, "item_id").groupBy("item_id", "span").count().where((F.col("span") < LEAST_PHRASE_WORDS) | (F.col("count") > most))
    leaked = stored(held.join(common, "item_id", "left_anti").select(F.col("doc_id").alias(row)).distinct(), "contaminated")
    return numbered.join(leaked, row, "left_anti").drop(row)


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it comes from."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
