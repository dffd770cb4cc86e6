"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random

import pytest

from pagefold.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[word]:
            form[word] = best
    rows = {}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, n, len(near[word]), words.get(form.get(word)))
    return rows


# With small boxes and leaves the trees have many splits.
@pytest.mark.parametrize("box_words, leaf_words", [(30_000, 256), (15, 4)])
def test_equal_all_pairs(spark, monkeypatch, box_words, leaf_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    rng = random.Random(8)
    words = {}
    for _ in range(120):
        word = "".join(rng.choices("abcdeéÿxyz", k=rng.randint(6, 9)))
        words[word] = rng.choice([2, 30, 500, 500, 9000])
        for _ in range(3):
            at, letter = rng.randrange(len(word)), rng.choice("abcdeéÿxyz")
            word = word[:at] + rng.choice(["", letter, letter + word[at]]) + word[at + 1:]
            words[word] = rng.choice([2, 3, 40, 500])
    words |= {"b" * 5000: 9, "b" * 4999: 90, "banana": 2, "bananna": 20, "anabnna": 200}
    table = spark.createDataFrame(list(words.items()), "word string, n long").selectExpr("*", "'x' AS form", "0 AS root")
    rows = spelling.group_spellings(table, box_words=box_words).collect()
    assert len(rows) == len(words)
    assert {r.word: tuple(r)[1:] for r in rows} == by_hand(words)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Éclairs ÉCLAIRS eclairs2eclairs", "short, naïveté-NAÏVETÉ", None, "", "ΣΟΦΟΣΟΦΟΣ"]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    words = docs.select(spelling.word_runs(docs["text"]).alias("words"))
    found = spelling.vocabulary(words.selectExpr("explode(words) AS word")).collect()
    # Only A-Z are lower-cased.
    assert {r.word: r.n for r in found} == {"Éclairs": 4, "eclairs": 4, "naïveté": 2, "naÏvetÉ": 2}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.group_spellings(none).collect() == []
