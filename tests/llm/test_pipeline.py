"""What the training-corpus pipeline keeps and drops; all documents, labels and items are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from keelson.llm.decontamination import without_benchmark_passages
from keelson.llm.simhash import without_near_duplicates

ITEM = "A farmer sells Anna 12 kg of apples at 3 dollars each week, then gives Anna 5 more apples for free on every second visit."


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefghijklmno", k=5)) for _ in range(count))


def test_texts_that_share_an_id_are_kept_and_copies_are_not(spark):
    rng = random.Random(1)
    a, b, c = (words(rng, 80) for _ in range(3))
    rows = [(3, a, "x"), (7, a, "y"), (7, b, "z"), (None, c, "u"), (None, c, "v"), (None, a, "w"), (9, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = {(r.doc_id, r.text) for r in kept.collect()}
    assert found == {(3, a), (7, b), (None, c), (9, None)} and kept.count() == 4


def test_items_of_common_words_remove_no_document(spark):
    rng = random.Random(2)
    question = "Who wrote Pride and Prejudice?"
    rows = [(1, "He said yes and went home."), (2, words(rng, 20) + f" {question} " + words(rng, 20)), (3, words(rng, 30))]
    rows += [(10 + i, words(rng, 10) + " what is your name " + words(rng, 5)) for i in range(30)]
    items = spark.createDataFrame([(1, "Yes"), (2, question), (3, "What is your name?"), (4, ""), (5, None)], "item_id long, text string")
    kept = without_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {2}


def test_final_sequences_hold_the_clean_documents_alone(spark, tmp_path):
    rng = random.Random(3)
    clean = {i: words(rng, 120) for i in range(60)}
    rows = list(clean.items())
    rows += [(100 + i, clean[i]) for i in range(10)]
    rows += [(200 + i, words(rng, 60) + f" {ITEM} " + words(rng, 60)) for i in range(5)]
    rows += [(300 + i, words(rng, 50) + " vile stupid scum get lost you idiots " + words(rng, 50)) for i in range(40)]
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 300)) for i, _ in rows if i % 4 or i < 100], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(clean)
