"""Fill-in-the-middle examples against a plain tokeniser, and an exact round trip."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from keelson.llm import infill
from keelson.llm.words import WordTable

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return doc_id, len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_a_plain_tokeniser_and_give_back_the_text(odd_docs, no_docs):
    made = infill.fill_in_middle(odd_docs)
    rows = made.withColumn("back", infill.original_text(F.col("output"), F.col("form"))).collect()
    given = [(d.doc_id, d.text) for d in odd_docs.collect()]
    assert Counter(tuple(r)[:-1] for r in rows) == Counter(plainly(*d) for d in given)
    assert Counter((r.doc_id, r.back) for r in rows) == Counter((i, t or "") for i, t in given)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(no_docs).count() == 0


def test_every_cut_lies_between_tokens_of_long_and_repetitive_texts():
    rng, known = random.Random(3), WordTable(infill.summarise, ("i8", "i8", "?", "?"))
    for text in ("x" * 20_000, " " * 9_000, "é " * 3_000, "".join(rng.choices("ab漢 \n", k=15_000)), " a", "a ", "a"):
        ends = [0]
        for token in TOKEN.findall(text):
            ends.append(ends[-1] + len(token))
        for _ in range(20):
            a, b = sorted(rng.choices(range(len(ends)), k=2))
            assert infill.token_cuts(text, known, b, a) == (len(ends) - 1, ends[a], ends[b])


def test_shared_passages_give_the_same_chunks():
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=6_000)).encode()
    chunks = [{t[a:b] for a, b in zip([0, *infill.chunk_ends(t)], infill.chunk_ends(t))} for t in (passage, b"something before " + passage)]
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2 > 5
