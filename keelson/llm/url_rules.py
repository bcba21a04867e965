"""URL filter rules with wildcards, all matched at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table

# Between host and path of a canonical URL; neither can hold it.
SEPARATOR = "\n"


class Rule(NamedTuple):
    """``glob`` is matched against the canonical URL; ``label`` is what reports show, None for general patterns."""
    verdict: str
    glob: str
    label: str | None


def site_rule(verdict: str, prefix: str) -> Rule:
    """A rule like ``example.com/en/``: the host, its subdomains, and all paths that start so."""
    host, slash, path = prefix.partition("/")
    return Rule(verdict, f"*.{host}{SEPARATOR}{slash}{path}*", prefix)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
# Hosts and paths that no site rule names are blocked if they look like spam, adverts or adult pages.
GENERAL_PATTERNS = tuple(Rule("block", glob, None) for glob in (
    f"*casino*{SEPARATOR}*", f"*poker*{SEPARATOR}*", f"*betting*{SEPARATOR}*", f"*pills*{SEPARATOR}*",
    f"*viagra*{SEPARATOR}*", f"*adult*{SEPARATOR}*", f"*porn*{SEPARATOR}*", f"*xxx*{SEPARATOR}*",
    f"*.ads.*{SEPARATOR}*", f"*.ads-*{SEPARATOR}*", f"*.adserver.*{SEPARATOR}*", f"*.tracker.*{SEPARATOR}*",
    f"*{SEPARATOR}*/wp-login*", f"*{SEPARATOR}*/cgi-bin/*",
))


class GlobAutomaton:
    """Globs packed into the bits of several 64-bit words, one bit per literal character.

    Bit i is set while the text read so far matches its glob up to character i.
    A step shifts all bits by one, across words, and keeps those whose character
    was read; a bit followed by ``*`` also stays.  ``?`` is any one byte.
    """

    def __init__(self, globs: Sequence[str]):
        letters: list[tuple[int, int | None]] = []
        first, anywhere, loops, self.ends = [], [], [], []
        self.always = np.zeros(len(globs), bool)
        for number, glob in enumerate(globs):
            begun = len(letters)
            starts_free = glob.startswith("*")
            for byte in glob.encode():
                if byte == ord("*"):
                    if len(letters) > begun:
                        loops.append(len(letters) - 1)
                else:
                    letters.append((len(letters), None if byte == ord("?") else byte))
            if len(letters) == begun:
                self.always[number] = starts_free
                self.ends.append(-1)
                continue
            first.append(begun)
            if starts_free:
                anywhere.append(begun)
            self.ends.append(len(letters) - 1)
        self.words = max(1, -(-len(letters) // 64))
        self.first, self.anywhere, self.loops = (self.mask(x) for x in (first, anywhere, loops))
        wild = [at for at, byte in letters if byte is None]
        self.reads = np.stack([self.mask(wild + [at for at, own in letters if own == byte]) for byte in range(256)])

    def mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for bit in bits:
            out[bit // 64] |= np.uint64(1 << bit % 64)
        return out

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Whether text i as a whole matches glob j.  All texts advance together, longest first."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        starts = np.cumsum(sizes) - sizes
        joined = np.frombuffer(b"".join(texts), np.uint8)
        state = np.zeros((len(texts), self.words), np.uint64)
        running = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        for step, count in enumerate(running):
            now = state[:count]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved = (moved & ~self.first) | (self.first if step == 0 else self.anywhere)
            state[:count] = (moved & self.reads[joined[starts[order[:count]] + step]]) | (now & self.loops)
        out = np.zeros((len(texts), len(self.ends)), bool)
        for number, end in enumerate(self.ends):
            if end >= 0:
                out[order, number] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) == 1
            else:
                out[:, number] = self.always[number] | (sizes == 0)
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path as written; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, parts, 2))


def judge_urls(pages: DataFrame, site_rules: Sequence[Rule] = SITE_RULES,
               general: Sequence[Rule] = GENERAL_PATTERNS) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    The longest matching site rule decides, the first in order among equally long
    ones; without one any matching general pattern does, and a URL that none
    matches is allowed.  Null URLs and those without ``://`` have an empty host
    and path, match no site rule and are allowed.
    """
    rules = [*sorted(site_rules, key=lambda r: -len(r.label)), *general]
    automaton = GlobAutomaton([r.glob for r in rules])
    labels = np.array([r.label for r in rules] + [None], object)
    verdicts = np.array([r.verdict for r in rules] + ["allow"], object)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            canonical = [f".{h}{SEPARATOR}{p}".encode() for h, p in zip(
                batch["host"].str.replace(SEPARATOR, "%0A"), batch["path"].str.replace(SEPARATOR, "%0A"))]
            hits = automaton.matches(canonical)
            best = np.where(hits.any(axis=1), hits.argmax(axis=1), len(rules))
            yield batch.assign(rule=labels[best], verdict=verdicts[best])

    host, path = host_and_path(F.coalesce("url", F.lit("")))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path")).mapInPandas(
        judge, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read_table(spark, root, "pages"))
