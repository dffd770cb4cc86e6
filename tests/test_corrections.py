"""Corrected searches against a comparison with every known term."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pagefold.operators import corrections


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _terms(text) -> list[str]:
    return [t.lower() for t in re.findall(r"[^\W\d_]+", text or "")]


def _expected(articles, searches) -> dict:
    df = Counter(t for words in articles for t in set(words))
    out = {}
    for search in set(searches):
        words, edits = [], 0
        for term in _terms(search):
            reach = 0 if term in df or len(term) < 3 else 1 if len(term) <= 5 else 2
            near = [(d, -n, t) for t, n in df.items() if reach and abs(len(t) - len(term)) <= reach
                    and (d := _distance(term, t)) <= reach]
            best = min(near, key=lambda x: (x[0], x[1], x[2].encode()), default=(0, 0, term))
            words.append(best[2])
            edits += best[0]
        if edits:
            out[search] = (" ".join(words), edits)
    return out


def test_every_term_in_reach_is_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 9)))
    texts = [[word() for _ in range(8)] for _ in range(60)]
    articles = spark.createDataFrame([(w[0], w[1:3], " 7 ".join(w[3:])) for w in texts] + [(None, None, None)],
                                     "title string, redirects array<string>, body string")
    searches = [f"{word().upper()}, {word()}!" for _ in range(250)] + ["", None, "12", "abcabcab abcabcab"] * 2
    found = corrections.search_corrections(articles, spark.createDataFrame([(s,) for s in searches], "prefix string"))
    expected = _expected(texts, searches)
    rows = found.collect()
    assert len(rows) == len(expected) > 50
    assert {r.prefix: (r.suggestion, r.edits) for r in rows} == expected
