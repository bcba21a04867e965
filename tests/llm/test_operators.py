"""Training-data operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, labels, pages and tool calls here are made up for the tests.
"""

from __future__ import annotations

import fnmatch
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import context_tree, decontamination, packing, phrases, simhash, toxicity, url_rules, wrapper
from keelson.llm.fixity import fixity_audit
from keelson.llm.tool_calls import link_tool_calls

DOCS = "doc_id long, text string, key string, label string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(120)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Every odd row at once: nulls, empty texts, repeated rows, a very long text, columns with clashing names."""
    rows = [(i, t, "k", "l") for i, t in enumerate(texts)]
    rows += [(200, None, None, None), (201, "", "", ""), (202, " \n", "x", "y"), (3, texts[3], "k", "l"), (None, texts[4], "k", "l"),
             (203, texts[5], "k", "l"), (204, " ".join(texts * 8), "k", "l")]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_keeps_every_token_in_few_sequences(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, max_tokens=512, window_tokens=5_000).collect()
    want = Counter((d.doc_id, tuple(tokenizer.encode(d.text or "", add_special_tokens=False).ids + [1])) for d in docs.collect())
    pieces: dict = {}
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        pieces.setdefault((r.doc_id, r.start), []).append(tuple(np.frombuffer(r.ids, "<u4").tolist()))
    whole = {k: sum((p[0] for (d, _), p in sorted(pieces.items(), key=lambda x: x[0][1]) if d == k), ()) for k in {d for d, _ in pieces}}
    assert all((k, v) in want for k, v in whole.items()) and len(pieces[3, 0]) == 2
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert packing.pack_documents(nothing, path).count() == 0


def test_packing_combines_documents_of_all_partitions(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    made = spark.createDataFrame([(i, "7 " * (299 if i < 200 else 199)) for i in range(400)], "doc_id long, text string").coalesce(1)
    by_length = made.where("doc_id < 200").union(made.where("doc_id >= 200"))
    rows = packing.pack_documents(by_length, path, max_tokens=500).collect()
    assert sum(r.length for r in rows) == 100_000 and len({r.sequence_id for r in rows}) < 250


def test_two_items_replace_the_smallest_when_they_fit_better():
    lengths = [60, 30, 22, 17]
    bins = packing.best_two_fit(lengths, 100)
    assert sorted(map(sum, [[lengths[i] for i in b] for b in bins])) == [30, 99]


def test_near_duplicate_groups_equal_brute_force(docs, nothing):
    rows = simhash.near_duplicate_groups(docs, shingle_words=2, max_bits=12).collect()
    assert len(rows) == docs.count()
    prints = {r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {f: f for f in prints}
    for _ in prints:
        low = {f: min(group[g] for g in prints if (f ^ g).bit_count() <= 12) for f in prints}
        if low == group:
            break
        group = low
    smallest: dict = {}
    for r in rows:
        if r.doc_id is not None:
            key = group[r.fingerprint & (1 << 64) - 1]
            smallest[key] = min(smallest.get(key, r.doc_id), r.doc_id)
    assert all(r.component_id == smallest[group[r.fingerprint & (1 << 64) - 1]] for r in rows)
    assert simhash.near_duplicate_groups(nothing).count() == 0
    kept = simhash.without_near_duplicates(docs).where("doc_id IS NOT NULL")
    assert kept.columns == docs.columns and kept.where("doc_id IN (3, 203, 201, 202)").count() == 1


def test_large_buckets_are_split_without_losing_links(spark):
    near = [(i, 1 << i % 60 | 1 << i * 7 % 60) for i in range(300)]
    values = spark.createDataFrame(list({v: (i, v) for i, v in near}.values()), "node long, fingerprint long")
    links = [simhash.near_links(values, 4, simhash.banding(300, 4), block=b).collect() for b in (4096, 16)]
    assert [len({x for link in found for x in link}) for found in links] == [values.count()] * 2


def test_reparameterised_benchmark_items_are_found(spark, docs, nothing):
    item = "A farmer sells Anna 12 kg of apples at 3 dollars each week, then gives Anna 5 more apples for free on every second visit."
    changed = item.replace("Anna", "Boris").replace("12", "40")
    mixed_up = item.replace("sells Anna", "sells Boris").replace("gives Anna", "gives Clara")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(
        [(1, f"intro words {item} and more"), (2, changed), (3, "nothing of the kind is in this text, whatever it says"), (4, None),
         (None, item), (5, mixed_up)], "doc_id long, text string"), benchmark, least_consistency=0.9).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(1, 1, True), (2, 1, False), (None, 1, True)}
    assert decontamination.benchmark_passages(docs, benchmark).count() == 0
    assert decontamination.benchmark_passages(nothing, nothing.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_items_with_other_names_are_found_wherever_the_names_stand(spark):
    tom = ("Tom has 12 apples in a big basket. Tom gives 5 of them to his old neighbour. "
           "Tom eats 2 more on the way home. How many apples are left?")
    anna = "On Monday Anna buys 3 red pens for the school. Anna loses 1 of them in the bus and Anna lends 1 to a friend."
    texts = [tom, tom.replace("Tom", "Ben").replace("12", "30"), anna.replace("Anna", "Mary Ann"), f"Apple Problem {tom}",
             tom.replace("big", "big and rather old").replace("Tom", "Ben"), f"some words before {anna} and after",
             "Ben has a cat in a big basket. Ben gives it to his old neighbour. How many cats are left?"]
    found = decontamination.benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                               spark.createDataFrame([(1, tom), (2, anna)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {
        (0, 1, True), (1, 1, False), (2, 2, False), (3, 1, True), (4, 1, False), (5, 2, True)}


def test_items_without_a_template_are_found_word_for_word(spark):
    items = ["Who wrote Pride and Prejudice?", "Oslo, Rome, Bern, Paris, Kiev, Riga, Lima, Cairo, Tunis, Dakar, Accra", "12 + 7 = 19", "Paris"]
    texts = [f"A quiz. {items[0]} Nobody knew.", "Who wrote Pride and other books on Prejudice?", f"The towns are {items[1]} and Quito",
             items[1].replace("Riga", "Bonn").replace("Paris", "Nice"), f"so {items[2]} holds", "so 12 - 7 = 19 fails and 12 + 7 = 18 too", "in Paris"]
    found = decontamination.benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                               spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.exact} == {(0, 0), (2, 1), (4, 2), (2, 3), (6, 3)} and len(found) == 5


def test_clean_documents_without_an_id_are_kept(spark):
    item = "A farmer sells 12 kg of apples at 3 dollars each week and keeps the rest for the long winter."
    made = spark.createDataFrame([(None, item, 1), (None, "a clean text", 2), (7, "another one", 3), (7, item, 4)], "doc_id long, text string, row_number int")
    kept = decontamination.without_benchmark_passages(made, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == made.columns and {r.row_number for r in kept.collect()} == {2, 3}


def test_context_tree_probabilities_sum_to_one_and_base_is_exact(docs, nothing):
    held = docs.withColumn("held_out", docs.doc_id % 5 == 0).fillna({"held_out": False})
    rows = context_tree.score_documents(held, depth=3).collect()
    few = context_tree.score_documents(held, depth=3, common_grams=50, common_words=5).collect()
    key = lambda r: (str(r.doc_id), r.n_tokens, round(r.base_score, 2))
    for a, b in zip(sorted(rows, key=key), sorted(few, key=key)):
        assert a.n_known == b.n_known and math.isclose(a.score, b.score, rel_tol=1e-5) and math.isclose(a.base_score, b.base_score, rel_tol=1e-5)
    tokens = lambda r: [*(r.text or "").encode().lower().split(), b""]
    counts = Counter(t for r in held.collect() if not r.held_out for t in tokens(r))
    total, distinct = sum(counts.values()), len(counts)
    want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for r in held.collect() for t in tokens(r))
    assert math.isclose(sum(r.base_score for r in rows), want, rel_tol=1e-5)
    spark = docs.sparkSession
    every = spark.createDataFrame([(ord("a") << 24 | ord("b") << 16 | ord("c") << 8 | b, int(b == 97) * 9) for b in range(256)], "gram long, n long")
    assert math.isclose(sum(10 ** r.score for r in context_tree.gram_scores(every, 3).collect()), 1, rel_tol=1e-9)
    assert context_tree.score_documents(nothing.selectExpr("*", "false AS held_out")).count() == 0


def test_toxicity_on_held_out_documents(spark, docs, texts, nothing):
    rng = random.Random(1)
    made = [(i, t + (f". you {rng.choice(['grobian', 'grobians', 'grobianly'])} there. " if i % 3 == 0 else ". ") + t[:50])
            for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(None, 1), (500, 1), (91, None)], "doc_id long, toxic int")
    weights = toxicity.train_toxicity(spark.createDataFrame(made, "doc_id long, text string"), labels)
    judged = spark.createDataFrame(made[90:], "doc_id long, text string").withColumn("t", toxicity.toxicity(F.col("text"), weights))
    for r in judged.collect():
        assert (r.t.score >= 0.5) == (r.doc_id % 3 == 0) and all("grobian" in s for s in r.t.offending)
    assert docs.where(docs.text.isNull()).select(toxicity.toxicity(docs.text, weights)["score"]).first()[0] == 0
    assert toxicity.without_toxic(nothing, labels).count() == 0


def test_fingerprints_follow_the_order_of_ids(docs, nothing):
    rows = phrases.edit_fingerprints(docs, buckets=5).collect()
    ordered = sorted(docs.collect(), key=lambda r: (-(r.doc_id if r.doc_id is not None else phrases.NO_ID), r.text or ""))
    want = Counter((a.doc_id, hashlib.sha256(phrases.edited(a.text or "", b.text or "").encode()).hexdigest())
                   for a, b in zip(ordered, ordered[1:] + ordered[:1]))
    assert Counter((r.doc_id, r.edited_sha256) for r in rows) == want
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[203] == prints[5] and prints[200] == prints[201] != prints[1]
    assert phrases.edit_fingerprints(nothing, buckets=3).count() == 0


def test_globs_match_like_fnmatch():
    rng = random.Random(3)
    globs = ["".join(rng.choices("ab*?", k=rng.randint(0, 9))) for _ in range(80)] + ["*" + "ab" * 50 + "*", "x" * 70]
    read = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(100)] + ["ab" * 60, "x" * 70, "x" * 71]
    hits = url_rules.GlobAutomaton(globs).matches([t.encode() for t in read])
    assert all(hits[i, j] == fnmatch.fnmatchcase(t, g) for i, t in enumerate(read) for j, g in enumerate(globs))


def test_longest_site_rule_decides(spark):
    urls = ["http://www.example.com/en/1", "http://m.EXAMPLE.com/en/1?x", "http://com", "http://a.net/fr/", "http://a.org/x.com/",
            "http://casino.example.org/", "no address", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert got == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: (None, "allow"), 3: ("net/fr/", "block"),
                   4: (None, "allow"), 5: (None, "block"), 6: (None, "allow"), 7: (None, "allow")}


def test_main_text_without_names_or_template(spark):
    page = ('<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>Story {0}</h1><p>One <b>bo</b>ld {0}&nbsp;&amp;<br>two {0}'
            '<p>Read our paper<script>x</script><div class="comments">hey</div></article><footer>f</footer>')
    rows = [(i, f"http://site.org/{i}", page.format(i)) for i in range(12)] + [(20, "http://b.org/", page.format(20)), (21, None, None)]
    got = {r.page_id: r.text for r in wrapper.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 One bold 3 & two 3" and got[20] == "Story 20 One bold 20 & two 20 Read our paper" and got[21] == ""


def test_elements_around_the_whole_page_do_not_hide_its_text():
    story = "<p>A long story about the sea.</p><p>It goes on and on for a while.</p>"
    side = "<div class='sidebar'>Other things</div><nav>Home News</nav>"
    for page in (f"<body><form id='page'><div>{story}</div>{side}</form></body>", f"<div class='has-sidebar'><div>{story}</div>{side}</div>",
                 f"<div class='widget-container'><article>{story}</article>{side}</div>"):
        assert wrapper.main_text(wrapper.parse_page(page), None, set()) == "A long story about the sea. It goes on and on for a while."
    assert wrapper.main_text(wrapper.parse_page(f"<p>Short text.</p><div class='sidebar'>{story}</div><nav>{story}</nav>"), None, set()) != ""
    assert wrapper.main_text(wrapper.parse_page(f"<nav>{story}</nav>"), None, set()) == ""


def test_fixity_audit_finds_exactly_the_damage(spark):
    rows = [(f"f{i % 3}", i, "x" * 1000 * (i % 400)) for i in range(600)] + [("f0", 9999, None)]
    first = spark.createDataFrame(rows, "file string, place long, record string")
    damaged = [(f, p, "y" + r[1:] if p in (7, 500) else r) for f, p, r in rows if p != 599]
    found = fixity_audit(first, spark.createDataFrame(damaged, first.schema)).collect()
    assert sorted((r.file, r.finding) for r in found) == [("f1", "changed"), ("f2", "changed"), ("f2", "missing in second")]
    assert fixity_audit(first, first).count() == 0 and fixity_audit(first.limit(0), first.limit(0)).count() == 0


def test_fixity_audit_locates_lost_and_shortened_records_inside_files(spark):
    # The damage is made up for the test.
    rows = [(f"f{i % 2}", i, f"{i} " * 3000) for i in range(400)] + [("f0", None, "a"), ("f0", None, "b"), ("f0", None, "c")]
    first = spark.createDataFrame(rows, "file string, place long, record string")
    damaged = [(f, p, r[:50] if p == 101 else r) for f, p, r in rows if p != 100 and r != "b"]
    second = spark.createDataFrame(damaged, first.schema)
    assert sorted((r.file, r.finding, r.first_length) for r in fixity_audit(first, second).collect()) == [
        ("f0", "missing in second", 1), ("f0", "missing in second", 12000), ("f1", "changed", 12000)]
    assert {r.finding for r in fixity_audit(second, first).collect()} == {"missing in first", "changed"}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "add", '{"y": 2, "x": 1}', []), (1, 2, "b", "add", '{"x": "one"}', ["a"]), (1, 3, "c", "add", "no json", ["b", "a"]),
        (1, 1, "a", "add", '{"y": 2, "x": 1}', []), (2, 1, "p", "gone", None, ["q"]), (2, 2, "q", "add", '{"x":1,"y":1,"z":1}', ["p"]),
        (3, 1, None, "add", "{}", None)], "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 5, "a", "3"), (1, 6, "zz", "?")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)],
                                    "tool string, argument string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "no result"), (1, "c"): (2, "no result"), (1, "zz"): (None, "no call"),
        (2, "p"): (None, "no result"), (2, "q"): (None, "no result")}
    assert got[1, "a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}' and got[1, "a"].problems == []
    assert got[1, "b"].problems == ["missing argument y", "wrong type of x"] and got[2, "q"].problems == ["unknown argument z"]
    assert got[1, "c"].problems == ["arguments are no JSON object"] and got[2, "p"].problems == ["unknown tool"]
