"""Documents for the tests of the training-data operators; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, key string, label string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies in all degrees, nulls, blanks, marks, repeated rows and ids, a very long text, and columns with clashing names."""
    rng = random.Random(11)
    words = ["".join(rng.choices("aBcdeéß漢", k=rng.randint(1, 6))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    for base in range(12):
        for changed in range(6):
            copy = texts[base].split(" ")
            for _ in range(changed):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" \n ".join(copy))
    rows = [(i + 10, t, "k", "l") for i, t in enumerate(texts)]
    rows += [(1, None, None, None), (2, "", "", ""), (3, " \n\t", "x", "y"), (4, " ".join(texts * 5), "k", "l"), (5, "a <P> b", "k", "l"),
             (12, texts[2], "k", "l"), (12, "another text of the same id", "k", "l"), (None, texts[3], "k", "l"), (None, "no id and no copy", "k", "l"),
             (6, texts[5] + " ", "k", "l"), (7, texts[5].upper(), "k", "l"), (8, "one", "k", "l"), (9, "ONE ", "k", "l")]
    return spark.createDataFrame(rows, DOCS).repartition(4).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
