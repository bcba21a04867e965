"""Fill-in-the-middle examples: every document cut in two places and reordered around the gap.

Cuts fall between tokens.  To find them, a rolling hash cuts texts into chunks
whose borders depend on the content alone, so passages that many documents share
give the same chunks.  What a chunk adds to the counts of a text is worked out
once and remembered under the chunk's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table
from keelson.llm.words import WordTable

SEED = 42
# Percentage of documents that are cut, and of these the percentage whose suffix comes first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"

# A chunk ends where the hash of the last 16 bytes starts with 8 zero bits: every 256 bytes on average.
BORDER_BITS = 8
LONGEST_CHUNK = 4096
REMEMBERED_CHUNKS = 50_000
MULTIPLIERS = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)]
BYTE_HASHES = np.random.default_rng(SEED).integers(0, 1 << 32, 256, np.uint32)
IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def characters(content: bytes) -> int:
    """Code points that start in a piece of UTF-8."""
    return len(content.translate(None, CONTINUATION_BYTES))


def chunk_ends(content: bytes) -> np.ndarray:
    """Ends of the content-defined chunks of a text; the last one is the end of the text."""
    rolling = BYTE_HASHES[np.frombuffer(content, np.uint8)]
    for step, multiplier in enumerate(MULTIPLIERS):
        rolling = rolling[:-(1 << step)] * multiplier + rolling[1 << step:]
    border = rolling < 1 << 32 - BORDER_BITS
    border[1:] &= ~border[:-1]
    ends = np.append(np.flatnonzero(border) + (1 << len(MULTIPLIERS)), len(content))
    ends = ends[:-1] if len(ends) > 1 and ends[-2] == len(content) else ends
    starts = np.append(0, ends[:-1])
    if (ends - starts).max() > LONGEST_CHUNK:
        ends = np.concatenate([np.append(np.arange(a + LONGEST_CHUNK, b, LONGEST_CHUNK), b) for a, b in zip(starts, ends)])
    return ends


def summarise(chunk: bytes) -> tuple[int, int, bool, bool]:
    """Characters, words that end before the chunk does, whether it starts and ends with white space."""
    ends_blank = chunk[-1:].isspace()
    return characters(chunk), len(chunk.split()) - (not ends_blank), chunk[:1].isspace(), ends_blank


def token_cuts(text: str, known: WordTable, first: int, second: int) -> tuple[int, int, int]:
    """Number of tokens n, and the characters before the cuts after ``first % (n + 1)`` and ``second % (n + 1)`` tokens, the smaller first.

    A token is a word with the white space before it, or white space at the end.
    """
    content = text.encode(errors="replace")
    if not content:
        return 0, 0, 0
    ends = chunk_ends(content)
    starts = np.append(0, ends[:-1])
    length, inside, starts_blank, ends_blank = known.look_up([content[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
    # A word also ends between two chunks, if the left one ends with a word and the right one doesn't go on with it.
    closed = ~ends_blank & np.append(starts_blank[1:], True)
    words, chars = np.cumsum(inside + closed), np.cumsum(length)
    n = int(words[-1]) + bool(ends_blank[-1])

    def before(tokens: int) -> int:
        if tokens == 0:
            return 0
        if tokens > words[-1]:
            return int(chars[-1])
        at = int(np.searchsorted(words, tokens))
        left = tokens - int(words[at] - inside[at] - closed[at])
        if left > inside[at]:
            return int(chars[at])
        chunk = content[starts[at]:ends[at]]
        blank = IS_BLANK[np.frombuffer(chunk, np.uint8)]
        end = np.flatnonzero(~blank[:-1] & blank[1:])[left - 1] + 1
        return int(chars[at] - length[at]) + characters(chunk[:end])

    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, before(low), before(high)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs(doc_id, text)``.

    ``n`` is the number of tokens.  ``form`` tells what ``output`` is: ``plain``,
    the text; ``psm``, prefix, suffix, middle; ``spm``, suffix, prefix, middle, each
    behind its mark.  Empty texts and texts that hold a mark stay plain; a null text
    is an empty one.  The draw depends on the id alone, so repeated rows give equal
    results, and rows without an id share one draw.  Other columns are ignored.
    """
    @F.pandas_udf("n long, low long, high long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WordTable(summarise, ("i8", "i8", "?", "?"), REMEMBERED_CHUNKS)
        for texts, first, second in batches:
            yield pd.DataFrame([token_cuts(*row) for row in zip(texts, [known] * len(texts), first, second)],
                               columns=["n", "low", "high"], dtype="int64")

    first, second, third, fourth = draws(F.col("doc_id"), seed)
    text, low, high = F.col("text"), F.col("cuts.low").cast("int"), F.col("cuts.high").cast("int")
    marked = F.lit(False)
    for mark in (PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK):
        marked |= text.contains(mark)
    cut = F.col("form") != "plain"
    prefix = F.concat(F.lit(PREFIX_MARK), F.substring(text, F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE_MARK), F.substring(text, low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX_MARK), F.substring(text, high + 1, F.length(text)))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("cuts", cuts("text", first, second))
            .withColumn("form", F.when((text == "") | marked | (third % 100 >= cut_percent), "plain")
                        .when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm"))
            .select("doc_id", F.col("cuts.n").alias("n"), "form",
                    F.when(cut, low.cast("long")).alias("prefix_chars"), F.when(cut, (high - low).cast("long")).alias("middle_chars"),
                    F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
                    .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output")))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    p, s, m = PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*){s}(.*){m}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*){p}(.*){m}(.*)$", "$2$3$1")).otherwise(output))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document: where it is cut, and digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
