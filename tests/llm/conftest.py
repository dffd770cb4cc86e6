"""Texts made up for the tests: copies, near copies, shared lines and odd rows."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "ra", "s", "vel", "dor", "", "ti")]


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    rng = random.Random(3)
    text = lambda n: "\n".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(n))
    texts = [text(rng.randint(3, 12)) for _ in range(40)]
    near = []
    for t in texts[:12]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        near.append(" ".join(words))
    shared = "A line that Several documents share"
    odd = [None, "", " \n\t\n", "...", "É É É", "x", shared, "  " + shared.lower() + "\r", texts[0] + "\n" + shared,
           "ΣΟΦΟΣ ΣΟΦΟΣ", "word " * 3000, "a" * 3000]
    rows = texts + near + texts[:6] + odd
    rng.shuffle(rows)
    return [(i, t, ("en", "fr", None)[i % 3], ("big", "big", "small", None)[i % 4]) for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with extra columns named like those the operators add."""
    rows = [(*r, 0, "x", -1) for r in corpus]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, slot int, ids string, score int")


@pytest.fixture(scope="session")
def strange(spark):
    """Repeated rows, and rows with a null in every column."""
    return spark.createDataFrame(
        [(1, "same words here", "en", "a")] * 3 + [(None, "same words here", None, None), (None, None, None, None)],
        "doc_id long, text string, lang string, source string")
