"""Fill-in-the-middle texts against cuts made by hand."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pagefold.llm import fill_middle


def cut_by_hand(doc_id, text: str) -> tuple:
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, order = (int(digits[at:at + 8], 16) for at in (0, 8, 16, 24))
    first, second = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    start, middle, end = text[:first], text[first:second], text[second:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return len(text), "plain", None, None, text
    output = f"<S>{end}<P>{start}<M>{middle}" if order % 100 < 20 else f"<P>{start}<S>{end}<M>{middle}"
    return len(text), "spm" if order % 100 < 20 else "psm", first, second - first, output


def test_parts_are_cut_and_restored(spark, docs, corpus):
    odd = [(900, "𠮷é\r\n\x00 <M"), (901, "a <S> b"), (902, "<P"), (900, "𠮷é\r\n\x00 <M"), (None, "no id"),
           (903, "é" * 200_000)]
    more = spark.createDataFrame(odd, "doc_id long, text string")
    moved = fill_middle.fill_in_middle(docs.select("doc_id", "text", F.lit("x").alias("output")).unionByName(
        more, allowMissingColumns=True))
    rows = moved.withColumn("restored", fill_middle.restore_text(F.col("output"), F.col("form"))).collect()
    texts = [(i, t or "") for i, t, *_ in corpus] + odd
    key = lambda row: (str(row[0]), row[-1])
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in rows), key=key)
    assert got == sorted(((i, *cut_by_hand(i, t), t) for i, t in texts), key=key)
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_fall_between_units(spark):
    texts = spark.range(200).selectExpr("id AS doc_id", "IF(id = 7, 'no line end', 'one\n' || id || '\nthree\n') AS text")
    for r in fill_middle.fill_in_middle(texts, unit=r"[^\n]*\n").collect():
        if r.doc_id == 7:
            assert (r.n, r.form, r.output) == (None, "plain", "no line end")
        elif r.form != "plain":
            parts = r.output.replace("<P>", "|").replace("<S>", "|").replace("<M>", "|").split("|")[1:]
            assert r.n == 3 and all(part == "" or part.endswith("\n") for part in parts)
