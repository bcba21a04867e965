"""Best-two-fit packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Tokens held by one task before it packs them and lets finished sequences go.
WINDOW_TOKENS = 6_000_000
# Words whose token ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 700_000

PIECES_SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
                 "sequence_id long, offset long")

# The tokenizer's own split of a word into separately merged units.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Texts with these need the tokenizer itself: written-out special tokens, a
# capital whose lower case depends on its neighbours, separators that only
# Python's split() takes for white space.
NOT_BY_WORD = ("<|", "Σ", "İ", "\x1c", "\x1d", "\x1e", "\x1f")


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before remembered.

    The vocabulary never merges across white space, so the ids of a text are the
    ids of its words in order.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.units: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def unit_ids(self, unit: str) -> bytes:
        if unit.isascii():
            ids = [token.id for token in self.tokenizer.model.tokenize(unit)]
        else:
            ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
        self.units[unit] = out = np.array(ids, "<u4").tobytes()
        return out

    def text_ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if any(mark in text for mark in NOT_BY_WORD):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > REMEMBERED_WORDS or len(self.units) > REMEMBERED_WORDS:
            self.words, self.units = {}, {}
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        known, words = self.words, text.lower().split()
        for word in set(words).difference(known):
            known[word] = b"".join([self.units.get(u) or self.unit_ids(u) for u in UNITS.findall(word)])
        return b"".join(map(known.__getitem__, words))


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Group item numbers into bins whose lengths sum to at most ``capacity``.

    A bin is filled greedily with the longest item that still fits.  When a gap
    is left, the bin's shortest item gives way to the two unpacked items that
    fill the widened gap best, if they fill it better.  Bit i of ``free`` tells
    whether an item of length i is unpacked, so each search is a few operations
    on one machine-level integer however many items there are.
    """
    waiting: dict[int, list[int]] = {}
    for item, length in enumerate(lengths):
        waiting.setdefault(length, []).append(item)
    free = sum(1 << n for n in waiting)
    mirrored = sum(1 << (capacity - n) for n in waiting)
    below = [(1 << (n + 1)) - 1 for n in range(capacity + 1)]

    def take(length: int) -> int:
        nonlocal free, mirrored
        items = waiting[length]
        item = items.pop()
        if not items:
            free ^= 1 << length
            mirrored ^= 1 << (capacity - length)
        return item

    def give_back(item: int) -> None:
        nonlocal free, mirrored
        length = lengths[item]
        waiting[length].append(item)
        free |= 1 << length
        mirrored |= 1 << (capacity - length)

    bins = []
    while free:
        bin_, gap = [], capacity
        while gap and (fits := free & below[gap]):
            length = fits.bit_length() - 1
            bin_.append(take(length))
            gap -= length
        if gap and free:
            shortest = lengths[bin_[-1]]
            for total in range(gap + shortest, shortest, -1):
                pairs = free & below[total] & (mirrored >> (capacity - total))
                if total % 2 == 0 and pairs >> (total // 2) & 1 and len(waiting[total // 2]) < 2:
                    pairs ^= 1 << (total // 2)
                if pairs:
                    longer = pairs.bit_length() - 1
                    replaced = bin_.pop()
                    bin_ += [take(longer), take(total - longer)]
                    give_back(replaced)
                    break
        bins.append(bin_)
    return bins


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack the documents into sequences.

    One row per piece: its token ids (little-endian 32-bit), where it starts in
    its document and where it lies in its sequence.  Only documents longer than a
    sequence are cut.  Documents are dealt to the tasks and ordered there by a hash,
    so every task has long and short ones to combine, however the table is sorted,
    and a lost task repeats with the same result.  A task keeps at most ``window_tokens`` tokens and carries the worst filled sequences over
    into its next window.

    A null or empty text is a document of the end token alone.  Rows that repeat
    are packed as often as they occur; a null ``doc_id`` stays null.  An empty
    table gives no rows; other columns are ignored.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 32
        tokenizer = worker_tokenizer(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        pieces: list[tuple] = []
        held = 0

        def packed(last: bool) -> pd.DataFrame:
            nonlocal pieces, held, sequence
            lengths = [len(p[3]) // 4 for p in pieces]
            bins = best_two_fit(lengths, max_tokens)
            filled = [sum(lengths[i] for i in b) for b in bins]
            carried: set[int] = set()
            if not last:
                held = 0
                for b in sorted(range(len(bins)), key=filled.__getitem__):
                    if filled[b] >= max_tokens - 8 or held >= window_tokens // 4:
                        break
                    carried.add(b)
                    held += filled[b]
            rows = []
            for b, items in enumerate(bins):
                if b in carried:
                    continue
                offset = 0
                for i in items:
                    rows.append((*pieces[i][:3], lengths[i], pieces[i][3], sequence, offset))
                    offset += lengths[i]
                sequence += 1
            pieces = [pieces[i] for b in sorted(carried) for i in bins[b]]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = (b"" if text is None or text is pd.NA else tokenizer.text_ids(text)) + end
                key = None if pd.isna(doc_id) else int(doc_id)
                for piece, start in enumerate(range(0, len(ids) // 4, max_tokens)):
                    part = ids[4 * start:4 * (start + max_tokens)]
                    pieces.append((key, piece, start, part))
                    held += len(part) // 4
                if held >= window_tokens:
                    yield packed(last=False)
        if pieces:
            yield packed(last=True)

    dealt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .withColumn("deal", F.xxhash64("doc_id", "text")).repartition("deal").sortWithinPartitions("deal"))
    return dealt.select("doc_id", "text").mapInPandas(pack, PIECES_SCHEMA)


TOKENIZERS: dict[str, WordTokenizer] = {}


def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept with its remembered words between tasks."""
    if path not in TOKENIZERS:
        TOKENIZERS[path] = WordTokenizer(path)
    return TOKENIZERS[path]


def packed_sequences_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document of the corpus; each piece comes with a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(read_table(spark, root, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
