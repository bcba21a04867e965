"""Main text of web pages by wrapper induction over the pages of a host."""

from __future__ import annotations

import html
import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, stored
from keelson.llm.url_rules import host_and_path

# A text is part of the template if it stands in the same slot with this share of a host's articles,
# and the host has enough pages, and enough different articles on them, to tell.
TEMPLATE_SHARE = 0.8
LEAST_PAGES, LEAST_ARTICLES, ARTICLE_SHARE = 10, 3, 0.2
DRAWS = 5
# Elements nested deeper belong to their ancestor's slot at this depth.
DEEPEST = 250

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style noscript template svg iframe object textarea select title math canvas".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr""".split())
# An opening tag on the left ends an open element on the right, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body div article main section aside header footer nav form table ul ol dl blockquote td th li".split())

# What an element's tag, class, id or role says about it.
NEVER_TEXT = frozenset("""head nav aside footer form button dialog menu navbar navigation sidebar ad ads advert adverts
advertisement advertising sponsored sponsor promo promotion banner comment comments disqus cookie cookies consent notice
notices newsletter subscribe share sharing social related recommended breadcrumb breadcrumbs popup modal overlay login
signup search widget pagination pager copyright complementary contentinfo alert footnav topbar toolbar""".split())
# Of these, the ones that an element around the whole page may carry too, such as "has-sidebar".
AROUND_PAGES = frozenset("""form sidebar widget banner search share sharing social toolbar topbar notice notices alert modal
popup overlay""".split())
# Words that go with them in a class name, as in "ad-slot".  Within an article other words may turn the meaning: "social-science".
FILLERS = frozenset("""area bar block body bottom box button buttons container content group head inner item items left link links list
outer panel post posts right row section slot text title top unit wrap wrapper""".split())
UNWANTED = "!"
HEADING_AREA = frozenset(["header", "masthead", "banner"])
MAIN = frozenset(["article", "main"])


class Page(NamedTuple):
    """``skeleton``: parent number and label of every slot; ``pieces``: texts in page order with their slots.

    Neighbouring siblings with one label share a slot, so a list of any length
    looks the same.  A piece with slot -1 parts two blocks.
    """
    skeleton: tuple[tuple[int, str], ...]
    pieces: list[tuple[int, str]]


@lru_cache(100_000)
def label_of(tag: str, attributes: str) -> str:
    """Tag and words of an element's names, and ``UNWANTED`` if one name as a whole says that it holds no text of the article."""
    names = [set(re.findall("[a-z]+", name)) for found in NAMES.findall(attributes) for x in found for name in x.lower().split()]
    unwanted = any(words & NEVER_TEXT and words <= NEVER_TEXT | FILLERS for words in names)
    return " ".join([tag, *sorted(set().union(*names)), *[UNWANTED] * unwanted])


def parse_page(source: str) -> Page:
    slots: list[tuple[int, str]] = [(-1, "")]
    latest_child: list[int] = [0]
    stack: list[tuple[str, int]] = [("", 0)]
    pieces: list[tuple[int, str]] = []
    at = 0

    def text_until(end: int) -> None:
        if end > at:
            text = source[at:end]
            pieces.append((stack[-1][1], html.unescape(text) if "&" in text else text))

    while found := TOKEN.search(source, at):
        text_until(found.start())
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            pieces.append((-1, " "))
        if found[1] or found[4]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] in CONTAINERS:
                    break
            continue
        if tag in VOID:
            continue
        if tag in UNREAD:
            if (found[3] or found[6] or "").endswith("/"):
                continue
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
            at = close.end() if close else len(source)
            continue
        ended = ENDS.get(tag) or (frozenset() if tag in INLINE else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ended:
                del stack[i:]
                break
            if stack[i][0] in CONTAINERS:
                break
        parent = slots_at = stack[-1][1]
        if len(stack) <= DEEPEST:
            label, last = label_of(tag, found[3] or found[6] or ""), latest_child[parent]
            if last and slots[last][1] == label:
                slots_at = last
            else:
                slots_at = latest_child[parent] = len(slots)
                slots.append((parent, label))
                latest_child.append(0)
        stack.append((tag, slots_at))
    text_until(len(source))
    return Page(tuple(slots), pieces)


@lru_cache(20_000)
def content_slots(skeleton: tuple[tuple[int, str], ...], around: frozenset[int] = frozenset()) -> frozenset[int]:
    """Slots that can hold main text, judged by the names of all elements around them.

    Slots ``around`` the page's text are not judged by names that such elements may carry.
    """
    inside: list[tuple[bool, bool]] = []
    for slot, (parent, label) in enumerate(skeleton):
        main, never = inside[parent] if parent >= 0 else (False, False)
        names = set(label.split())
        tag = label.partition(" ")[0]
        own_main = bool(names & MAIN) and not names & {"comment", "comments"}
        if main:
            names = {tag} | (names & NEVER_TEXT if UNWANTED in names else set())
        if slot in around:
            never = never and not own_main
            names -= AROUND_PAGES
        never = never or (tag not in ("html", "body") and not own_main and
                          bool(names & NEVER_TEXT or (not main and names & HEADING_AREA)))
        inside.append((main or (own_main and not never), never))
    kept = [i for i, (main, never) in enumerate(inside) if main and not never]
    return frozenset(kept or [i for i, (_, never) in enumerate(inside) if not never])


@lru_cache(20_000)
def aligned(page: tuple[tuple[int, str], ...], reference: tuple[tuple[int, str], ...]) -> dict[int, int]:
    """Slots of a page and those of the reference they match, by simple tree matching.

    The largest matching that keeps labels, parents and the order of siblings.
    """
    children = [[[] for _ in tree] for tree in (page, reference)]
    for own, tree in zip(children, (page, reference)):
        for slot, (parent, _) in enumerate(tree):
            if parent >= 0:
                own[parent].append(slot)

    # Equal subtrees have one number, whichever tree they are in.
    numbers: dict[tuple, int] = {}
    shapes, sizes = [[0] * len(page), [0] * len(reference)], [1] * len(page)
    for own, tree, shape in zip(children, (page, reference), shapes):
        for slot in range(len(tree) - 1, -1, -1):
            shape[slot] = numbers.setdefault((tree[slot][1], *(shape[child] for child in own[slot])), len(numbers))
    for slot in range(len(page) - 1, 0, -1):
        sizes[page[slot][0]] += sizes[slot]

    def split(a: int, b: int) -> tuple[list[tuple[int, int]], list[int], list[int]]:
        """Equal children at both ends, which match each other, and the rest of both lists in between."""
        left, right = children[0][a], children[1][b]
        most, first = min(len(left), len(right)), 0
        while first < most and shapes[0][left[first]] == shapes[1][right[first]]:
            first += 1
        last = 0
        while last < most - first and shapes[0][left[-1 - last]] == shapes[1][right[-1 - last]]:
            last += 1
        equal = [*zip(left[:first], right[:first]), *zip(left[len(left) - last:], right[len(right) - last:])]
        return equal, left[first:len(left) - last], right[first:len(right) - last]

    def table(left: list[int], right: list[int]) -> list[list[int]]:
        rows = [[0] * (len(right) + 1)]
        for x in left if right else []:
            row = [0]
            for j, y in enumerate(right):
                row.append(max(row[j], rows[-1][j + 1], rows[-1][j] + size(x, y)))
            rows.append(row)
        return rows

    @cache
    def size(a: int, b: int) -> int:
        if page[a][1] != reference[b][1]:
            return 0
        equal, left, right = split(a, b)
        return 1 + sum(sizes[x] for x, _ in equal) + table(left, right)[-1][-1]

    matched, open_ = {}, [(0, 0)]
    while open_:
        a, b = open_.pop()
        matched[a] = b
        equal, left, right = split(a, b)
        open_ += equal
        rows = table(left, right)
        i, j = len(rows) - 1, len(right)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                open_.append((left[i], right[j]))
    return matched


@lru_cache(20_000)
def read_skeleton(text: str) -> tuple[tuple[int, str], ...]:
    return tuple((parent, label) for parent, label in json.loads(text))


def keyed_pieces(page: Page, reference: str | None) -> Iterator[tuple[int, str, int | None]]:
    """Pieces with the key of their block: its text and its slot on the host's reference page.

    None stands for blocks without text and those that the reference has no slot for.
    """
    match = aligned(page.skeleton, read_skeleton(reference)) if reference else {}
    for parts, block in groupby(page.pieces, lambda piece: piece[0] < 0):
        pieces, key = list(block), None
        if not parts and pieces[0][0] in match and (text := " ".join("".join([t for _, t in pieces]).split())):
            key = xxhash.xxh64_intdigest(f"{match[pieces[0][0]]} {text}".encode(errors="replace")) >> 1
        yield from ((slot, text, key) for slot, text in pieces)


def around_text(skeleton: tuple[tuple[int, str], ...], texts: list[tuple[int, str]], content: frozenset[int]) -> frozenset[int]:
    """Slots around most of a page's varying text, if their names leave next to nothing of it as content."""
    within = [0] * len(skeleton)
    for slot, text in texts:
        within[slot] += len(text.strip())
    kept = sum([within[slot] for slot in content])
    for slot in range(len(skeleton) - 1, 0, -1):
        within[skeleton[slot][0]] += within[slot]
    if within[0] <= 4 * kept:
        return frozenset()
    return frozenset(slot for slot, n in enumerate(within) if n > max(4 * kept, within[0] / 2))


def main_text(page: Page, reference: str | None, template: set[int]) -> str:
    pieces = list(keyed_pieces(page, reference if template else None))
    content = content_slots(page.skeleton)
    varies = [(slot, text) for slot, text, key in pieces if slot >= 0 and (key is None or key not in template)]
    if around := around_text(page.skeleton, varies, content):
        content = content_slots(page.skeleton, around)
    kept = [(text, key) for slot, text, key in pieces if slot < 0 or slot in content]
    varying = " ".join("".join([text for text, key in kept if key is None or key not in template]).split())
    # Pages that are all alike have no varying slot; then nothing tells template from content.
    return varying or " ".join("".join([text for text, _ in kept]).split())


def article_key(page: Page, draw: int) -> int:
    """A number that near copies of an article share: the hash of one of its texts.

    The hashes decide which text it is, longer ones being likelier, so pages agree
    as often as they have their text in common.
    """
    content = content_slots(page.skeleton)
    texts = {text.strip() for slot, text in page.pieces if slot in content} - {""}
    hashes = [(xxhash.xxh64_intdigest(text.encode(errors="replace"), draw), len(text)) for text in texts]
    return min(hashes, key=lambda x: -math.log((x[0] + 1) / 2**64) / x[1], default=(0, 0))[0] >> 1


def host_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(host, reference, template)`` of ``pages(host, html)``.

    The reference is the host's commonest page structure.  All pages are aligned
    with it; texts that stay the same in their slot with most articles are template.
    An article counts once, however many near copies of its page the host has.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for host, source in zip(batch["host"], batch["html"]):
                page = parse_page(source)
                seen[host, page.skeleton, None, None] += 1
                seen.update((host, None, draw, article_key(page, draw)) for draw in range(DRAWS))
        yield pd.DataFrame([(host, skeleton and json.dumps(skeleton), draw, article, n) for (host, skeleton, draw, article), n in seen.items()],
                           columns=["host", "skeleton", "draw", "article", "n"]).astype({"draw": "Int32", "article": "Int64"})

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for host, source, reference, draw in zip(batch["host"], batch["html"], batch["reference"], batch["draw"]):
                page = parse_page(source)
                article = article_key(page, draw)
                seen |= {(host, key, article) for _, _, key in keyed_pieces(page, reference) if key is not None}
            yield pd.DataFrame(list(seen), columns=["host", "key", "article"])

    described = stored(pages.mapInPandas(describe, "host string, skeleton string, draw int, article long, n long"), "page-structures")
    structures = (described.where("skeleton IS NOT NULL").groupBy("host", "skeleton").agg(F.sum("n").alias("n"))
                  .groupBy("host").agg(F.sum("n").alias("pages"), F.max_by("skeleton", F.struct("n", "skeleton")).alias("reference")))
    # A text that all pages have may decide one draw, so the draw that tells most articles apart counts.
    articles = (described.where("draw IS NOT NULL").select("host", "draw", "article").distinct().groupBy("host", "draw").count()
                .groupBy("host").agg(F.max("count").alias("articles"), F.max_by("draw", "count").alias("draw")))
    hosts = stored(structures.join(articles, "host").where(
        (F.col("pages") >= least_pages) & (F.col("articles") >= F.greatest(F.lit(LEAST_ARTICLES), ARTICLE_SHARE * F.col("pages")))), "hosts")
    texts = pages.join(hosts.select("host", "reference", "draw"), "host").mapInPandas(repeated, "host string, key long, article long").distinct()
    constant = (texts.groupBy("host", "key").agg(F.count("*").alias("n")).join(hosts, "host")
                .where(F.col("n") >= share * F.col("articles")).groupBy("host").agg(F.collect_list("key").alias("template")))
    return hosts.join(constant, "host").select("host", "reference", "template")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    The text is the article's: without template texts, which the pages of a host
    share, and without elements named as menus, adverts, comments and the like.
    White space within it is single.  A null or empty page has an empty text; a
    page without a host, or of a host with few pages, is judged by names alone.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
                        host_and_path(F.coalesce("url", F.lit("")))[0].alias("host"))
    templates = stored(host_templates(rows.select("host", "html")), "host-templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(parse_page(source), reference, set() if template is None else set(template.tolist()))
                     for source, reference, template in zip(batch["html"], batch["reference"], batch["template"])]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    return rows.join(templates, "host", "left").select("page_id", "url", "html", "reference", "template").mapInPandas(
        extract, "page_id long, url string, text string")


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
