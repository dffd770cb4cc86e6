"""Stages that turn documents into token ids."""

from __future__ import annotations

import corpus_pipeline
from pagefold.llm import source_mix


def test_the_mix_keeps_its_order_over_several_files(spark, tmp_path):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "IF(id % 5 = 0, 'small', 'big') AS source", "repeat('x', int(id % 90)) AS text")
    mixed = source_mix.interleave(docs).repartitionByRange(4, "place").sortWithinPartitions("place")
    mixed.select(docs.columns).write.parquet(str(tmp_path / "mixed"))
    written = spark.read.parquet(str(tmp_path / "mixed"))
    assert len(written.inputFiles()) == 4
    rows = corpus_pipeline.number_as_written(written).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(4000))
    assert [r.doc_id for r in rows] == [r.doc_id for r in mixed.orderBy("place").collect()]


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "ещё слова", None), (3, "12 - 7!", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]
