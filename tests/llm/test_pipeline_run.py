"""The whole pipeline over a small corpus made up for the test."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the piece model")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"en": "abdeiklmnorstu", "ru": "абвгдеиклмнорст"}
SHARED = "a line that two documents share"


def _write(spark, rows, folder) -> str:
    spark.createDataFrame([(i, t, lang, f"s{(i or 0) % 2}", len(t or "")) for i, t, lang in rows], COLUMNS
                          ).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    import sentencepiece

    rng = random.Random(8)
    word = lambda lang: "".join(rng.choices(LETTERS[lang], k=rng.randint(3, 8)))
    text = lambda lang: "\n".join(" ".join(word(lang) for _ in range(12)) for _ in range(3))
    kept = {i: (text(lang), lang) for i in range(16) for lang in [("en", "ru")[i % 2]]}
    near = "\n".join(line.rsplit(" ", 1)[0] + " other" for line in kept[0][0].split("\n"))
    own, repeated, unlabelled = text("en"), text("en"), text("ru")
    rows = [(i, t, lang) for i, (t, lang) in kept.items()] + [
        (20, near, "en"),                       # three words differ from document 0
        (21, SHARED + "\n" + own, "en"), (22, text("en") + "\n " + SHARED.upper(), "en"),
        (23, None, "en"), (24, "", None), (25, "12 - 34!", "en"),
        (26, repeated, "en"), (26, repeated, "en"),
        (27, kept[1][0], "ru"), (28, kept[1][0], "ru"),     # lose all lines, then one of them stays
        (29, unlabelled, None)]
    expected = [(i, t, lang) for i, (t, lang) in kept.items()] + [
        (21, SHARED + "\n" + own, "en"), (22, rows[18][1].rsplit("\n", 1)[0], "en"),
        (26, repeated, "en"), (26, repeated, "en"), (27, "", "ru"), (29, unlabelled, "ru")]

    out = corpus_pipeline.run(spark, _write(spark, rows, tmp_path)).collect()
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"))
    assert sorted((r.doc_id, r.lang, r.ids) for r in out) == sorted(
        (i, lang, model.encode(t)) for i, t, lang in expected)
    assert all(r.n_tokens == len(r.ids) for r in out)
    assert sorted(r.place for r in out) == list(range(len(expected)))


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, [], tmp_path)).count() == 0
