"""Language identification with error-correcting output codes.

Every language has a binary codeword. One classifier per bit predicts it from
character n-grams, and the codeword with the smallest weighted loss wins, so a
wrong bit or two does not change the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 4096
SAMPLE_TEXTS = 2_000    # labelled texts to learn from, about equally many per language
MIN_TEXTS = 5           # labelled texts a language needs to be learned
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_BLOCK = 1 << 20


def _has_letter(text: str) -> bool:
    """Whether the text has a letter; numbers such as ½ or ² also match a word character."""
    return any(map(str.isalpha, chain.from_iterable(m.group() for m in _WORD.finditer(text))))


def features(text: str) -> np.ndarray:
    """Hashed counts of the text's n-grams of 1 to 3 characters, scaled to length one."""
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(FEATURES)
    for low in range(0, len(points), _BLOCK):
        part = points[low:low + _BLOCK + 2]
        grams = np.zeros(len(part), np.uint32)
        for n in range(3):
            if len(part) <= n:
                break
            grams = (grams[:len(part) - n] * np.uint32(0x01000193)) ^ part[n:] * np.uint32(0x9E3779B1)
            hashed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(20)
            counts += np.bincount(hashed[:_BLOCK], minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language, rows far apart and columns all different.

    Up to five languages use every way to split them in two; beyond that, the
    best of many random codes.
    """
    if languages <= 5:
        splits = [c for c in product([1, -1], repeat=languages) if c[0] == 1 and -1 in c]
        return np.array(splits or [[1] * languages]).T
    bits = int(np.ceil(10 * np.log2(languages)))
    rng = np.random.default_rng(seed)
    tries = rng.choice([-1, 1], size=(200, languages, bits))
    worst = [(c @ c.T - 2 * bits * np.eye(languages)).max() for c in tries]
    return tries[int(np.argmin(worst))]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray       # languages x bits
    weights: np.ndarray     # (features + 1) x bits
    trust: np.ndarray       # weight of each bit, by how well it was learned

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every codeword, turned into shares that sum to one."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes) @ self.trust
        share = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        return share / share.sum(axis=1, keepdims=True)


def fit(texts: pd.Series, languages: pd.Series, rounds: int = 200) -> LanguageModel:
    """Learn one logistic classifier per bit by gradient descent with momentum."""
    names = sorted(languages.unique())
    codes = codewords(len(names))
    x = np.stack([features(t) for t in texts])
    x = np.c_[x, np.ones(len(x), np.float32)]
    at = languages.map({name: i for i, name in enumerate(names)}).to_numpy()
    y = codes[at]
    y = y.astype(np.float32)
    per_row = (1 / np.bincount(at)[at])[:, None].astype(np.float32) / len(names)
    weights = np.zeros((x.shape[1], codes.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        miss = -y * per_row / (1 + np.exp(y * (x @ weights)))
        speed = np.float32(0.9) * speed - np.float32(20) * (x.T @ miss + np.float32(1e-6) * weights)
        weights += speed
    right = ((x @ weights) * y > 0).mean(axis=0)
    return LanguageModel(names, codes, weights, right / right.mean())


def learn(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Learn from labelled rows of ``docs(doc_id, text, lang)``; None without any.

    The sample is picked by a hash of ``doc_id``, about ``sample_texts`` rows in
    all and whole texts; languages with fewer than ``MIN_TEXTS`` rows are left out.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .groupBy("lang").count().where(F.col("count") >= MIN_TEXTS).collect()}
    if not counts:
        return None
    wanted = sample_texts / len(counts)
    part = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, wanted / n)))
                        for lang, n in counts.items()])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part * (1 << 30)
    sample = labelled.where(picked).select("text", "lang").limit(2 * sample_texts).toPandas()
    return fit(sample["text"], sample["lang"]) if len(sample) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred``, ``score`` and ``ambiguous``.

    ``score`` is the share of the winning codeword (0 to 1); ``ambiguous`` marks
    texts whose runner-up comes close. Null texts, texts without letters and
    every text without a model are ``und`` with score 0. Ties go to the
    language first in order.
    """
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "ambiguous": False}, index=batch.index)
            known = [i for i, t in enumerate(batch) if model and t is not None and _has_letter(t)]
            for low in range(0, len(known), 1_000):
                at = known[low:low + 1_000]
                shares = model.scores(np.stack([features(batch.iat[i]) for i in at]))
                best = shares.argmax(axis=1)
                top = np.sort(shares, axis=1)[:, ::-1]
                out.iloc[at, 0] = np.array(model.languages, object)[best]
                out.iloc[at, 1] = top[:, 0]
                out.iloc[at, 2] = (top[:, 0] < 2 * top[:, 1]) if shares.shape[1] > 1 else False
            yield out

    guess = F.pandas_udf(predict, "lang_pred string, score double, ambiguous boolean")
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.select(*own, guess("text").alias("_guess")).select(*own, "_guess.*")
