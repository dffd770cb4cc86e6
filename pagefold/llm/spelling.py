"""Spelling variants: words one edit apart, found through their letter counts.

One inserted, deleted or replaced letter raises at most one letter count and
lowers at most one, so the counts are at most two apart in all. A k-d tree over
the counts, one per word length, leaves few words to compare letter by letter.

Counts are written in unary, a bit for "at least one" and one for "at least two"
of each letter. A split of the tree is then one bit, and what a word lacks or has
too many of for a box takes two bit counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefold.llm.text import ascii_lower
from pagefold.session import shared_dir

MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10          # how many times as frequent the form of a variant is
LETTERS = 32            # a to z by themselves, all others dealt over the last six
BOX_WORDS = 30_000      # words of a box that one task searches
SAMPLE_WORDS = 100_000  # words that the boxes are fitted to
LEAF_WORDS = 256        # words compared without further splits
PAIRS = 1 << 22         # compared at once
_BITS = np.arange(2 * LETTERS, dtype=np.uint64)


def word_runs(text: Column, min_letters: int = MIN_LETTERS) -> Column:
    """Runs of Latin letters in a text, A-Z lower-cased; shorter ones are left out (null: none)."""
    found = F.regexp_extract_all(ascii_lower(text), F.lit(f"[a-z\\u00C0-\\u00FF]{{{min_letters},}}"), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: the distinct values of ``words(word)`` that are long and frequent enough."""
    return (words.where(F.length("word") >= min_letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _unary(letters: np.ndarray) -> np.ndarray:
    """Letter counts up to two, in unary."""
    low = letters.astype(np.int64) - ord("a")
    kinds = np.where((low >= 0) & (low < 26), low, 26 + letters % 6)
    bits = np.zeros(len(letters), np.uint64)
    for column in kinds.T:
        one = np.uint64(1) << column.astype(np.uint64)
        bits |= np.where(bits & one, one << np.uint64(LETTERS), one)
    return bits


def _middle_bit(bits: np.ndarray) -> int | None:
    """The bit that splits the words most evenly, None if they are all equal."""
    held = ((bits[:, None] >> _BITS) & np.uint64(1)).sum(axis=0)
    best = int(np.minimum(held, len(bits) - held).argmax())
    return best if 0 < held[best] < len(bits) else None


def _boxes(bits: np.ndarray, parts: float) -> list[tuple[int, int]]:
    """Leaves of a k-d tree over a sample: the bits that a leaf's words all hold, and all lack."""
    leaves, todo = [], [(bits, 0, 0, parts)]
    while todo:
        some, held, lacked, parts = todo.pop()
        at = _middle_bit(some) if parts > 1 and len(some) > 1 else None
        if at is None:
            leaves.append((held, lacked))
            continue
        has = (some >> np.uint64(at)) & np.uint64(1) == 1
        todo += [(some[has], held | 1 << at, lacked, parts * has.mean()),
                 (some[~has], held, lacked | 1 << at, parts * (~has).mean())]
    return leaves


def _within(bits: np.ndarray, held: np.ndarray, lacked: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Whether a box can hold words with ``more`` letters added to these and ``fewer`` taken away."""
    return ((np.bitwise_count(held & ~bits) <= more) & (np.bitwise_count(bits & lacked) <= fewer))


def _deal(boxes: dict[int, np.ndarray]):
    """Sends each word to its own box and to the others that a search from it must visit."""
    everything = np.zeros((1, 2), np.uint64)

    def deal(batches):
        for batch in batches:
            lengths = batch["word"].str.len().to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                bits = _unary(_letters(batch["word"].to_numpy()[rows], length))[:, None]
                for step in (0, 1):
                    held, lacked = boxes.get(int(length) + step, everything).T
                    word, box = np.nonzero(_within(bits, held, lacked, 1, 1 - step))
                    at_home = np.zeros(len(word), bool)
                    if step == 0:
                        home = _within(bits, held, lacked, 0, 0).argmax(axis=1)
                        # A pair of equal length meets in the later of its boxes only.
                        word, box = (x[box >= home[word]] for x in (word, box))
                        at_home = box == home[word]
                    yield batch.iloc[rows[word]].assign(length=length + step, box=box, home=at_home)
    return deal


def _candidates(bits: np.ndarray, wanted: np.ndarray, more: int, fewer: int):
    """Pairs ``(wanted, bits)`` whose letter counts one edit can explain, by k-d tree search."""
    todo = [(np.arange(len(bits)), np.arange(len(wanted)))]
    while todo:
        inside, asking = todo.pop()
        if not len(inside):
            continue
        own = bits[inside]
        near = _within(wanted[asking], np.bitwise_and.reduce(own), ~np.bitwise_or.reduce(own), more, fewer)
        asking = asking[near]
        if not len(asking):
            continue
        step = max(1, len(own) // 1_000)    # a thousand words are enough to choose a split
        at = _middle_bit(own[::step]) if len(inside) > LEAF_WORDS else None
        if at is not None:
            has = (own >> np.uint64(at)) & np.uint64(1) == 1
            todo += [(inside[has], asking), (inside[~has], asking)]
            continue
        rows = max(1, PAIRS // len(own))
        for low in range(0, len(asking), rows):
            part = asking[low:low + rows]
            x, y = np.nonzero(_within(wanted[part, None], own, ~own, more, fewer))
            yield part[x], inside[y]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns each row of ``a`` into that of ``b``, as long or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def _search(part: pd.DataFrame) -> pd.DataFrame:
    """Near words within a box: their number for each word, and the most frequent one."""
    words, n, home = (part[c].to_numpy() for c in ("word", "n", "home"))
    length = int(part["length"].iloc[0])
    sizes = part["word"].str.len().to_numpy()
    inside = np.flatnonzero(home)
    letters = _letters(words[inside], length)
    bits = _unary(letters)
    pairs = [np.empty((2, 0), np.int64)]
    for size in (length - 1, length):
        asking = np.flatnonzero(sizes == size)
        own = _letters(words[asking], size)
        same = size == length
        for x, y in _candidates(bits, _unary(own), 1, int(same)):
            near = _one_edit(own[x], letters[y])
            if same:
                # Two words of this box meet twice.
                near &= ~home[asking[x]] | (asking[x] < inside[y])
            pairs.append(np.stack([asking[x[near]], inside[y[near]]]))
    a, b = np.concatenate(pairs, axis=1)
    found = pd.DataFrame({"word": words[np.r_[a, b]], "near": words[np.r_[b, a]], "near_n": n[np.r_[b, a]]})
    found = found.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    counts = found.groupby("word", sort=False).size()
    return found.drop_duplicates("word").assign(n_near=counts.to_numpy())


def near_words(words: DataFrame, box_words: int = BOX_WORDS) -> DataFrame:
    """``(word, n_near, near, near_n)`` for every word of ``words(word, n)`` with another one edit away.

    ``near`` is the most frequent of them, the smallest in code-point order if
    several are. The trees are fitted to a sample of ``SAMPLE_WORDS``; every word is
    searched.
    """
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count()
             .where(F.col("count") > box_words).collect()}
    total = max(1, sum(sizes.values()))
    picked = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < SAMPLE_WORDS / total * (1 << 30)
    sample = (words.where(F.length("word").isin(*sizes) & picked).select("word").limit(2 * SAMPLE_WORDS)
              .toPandas()["word"] if sizes else pd.Series([], dtype=str))
    boxes = {}
    for length, some in sample.groupby(sample.str.len()):
        bits = _unary(_letters(some.to_numpy(), length))
        boxes[length] = np.array(_boxes(bits, sizes[length] / box_words), np.uint64)
    dealt = words.select("word", "n").mapInPandas(
        _deal(boxes), "word string, n long, length int, box int, home boolean")
    found = dealt.groupBy("length", "box").applyInPandas(
        _search, "word string, near string, near_n long, n_near long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def group_spellings(words: DataFrame, dominance: int = DOMINANCE, box_words: int = BOX_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words(word, n)``.

    ``words`` holds distinct words with their counts, as :func:`vocabulary` makes
    them; other columns are ignored. Two words are near if they differ by exactly
    one inserted, deleted or replaced letter. A word's ``form`` is its most
    frequent near word (ties: the smallest in code-point order) if that is at
    least ``dominance`` times as frequent, else null. ``root`` is where the forms
    lead in the end, the word itself if it has none. An empty table gives an
    empty result; words of any length are compared whole.
    """
    shared_dir(words.sparkSession)
    words = words.select("word", "n").where("word IS NOT NULL").checkpoint()
    near = near_words(words, box_words).select(F.col("word").alias("_word"), "n_near", "near", "near_n")
    formed = F.col("near_n") >= dominance * F.col("n")
    known = words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n")).checkpoint()
    # Each form is far more frequent than its variant, so chains are short.
    roots = known.where("form IS NOT NULL").select(F.col("word").alias("_word"), F.col("form").alias("root"))
    while True:
        above = roots.select(F.col("_word").alias("_from"), F.col("root").alias("_to"))
        jumped = roots.join(above, F.col("root") == F.col("_from"), "left").checkpoint()
        roots = jumped.select("_word", F.coalesce("_to", "root").alias("root"))
        if jumped.where("_to IS NOT NULL").isEmpty():
            break
    return known.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
