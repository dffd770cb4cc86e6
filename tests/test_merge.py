"""The per-key merge against the golden dump and a page-by-page replay."""

from __future__ import annotations

import bz2

import pytest
from pyspark.sql import functions as F

from pagefold.operators import merge, pages
from pagefold.tables import read_pages
from tests.reference_merge import replay


def _write(tmp_path, name, data: bytes):
    path = tmp_path / name
    path.write_bytes(data)
    return str(path)


def _ordered_pages(spark, folder):
    df = read_pages(spark, folder)
    rows = df.select(
        "arrived", "page_id", "revision_id", "title", "ns",
        F.col("redirect._title").alias("redirect"),
        F.try_element_at("revision", F.lit(-1)).alias("last")).collect()
    rows = [r for r in rows if r.ns == 0]
    rows.sort(key=lambda r: (r.arrived, r.page_id, r.revision_id))
    return [{"title": r.title, "redirect": r.redirect,
             "ts": r["last"].timestamp if r["last"] else None,
             "format": r["last"].format if r["last"] else None,
             "text": r["last"].text if r["last"] else None} for r in rows]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("lists", ["raw", "distinct"])
def test_aggregate_equals_page_by_page_replay(spark, data_dir, folder_name, lists):
    folder = str(data_dir / folder_name)
    expected = replay(_ordered_pages(spark, folder), lists)
    kept = pages.keyed_pages(read_pages(spark, folder))
    got = {r.doc_key: r for r in merge.build_articles(kept, lists=lists).collect()}
    assert set(got) == set(expected)
    for key, doc in expected.items():
        row = got[key]
        assert (row.title, list(row.redirects), list(row.suggest.input), row.suggest.output,
                row.body, row.format, row.has_article) == (
            doc["title"], doc["redirects"], doc["input"], doc["output"], doc["body"],
            doc["format"], doc["has_article"]), key
        assert row.timestamp == doc["timestamp"], key


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = pages.keyed_pages(read_pages(spark, sf001))
    one = merge.build_articles(base.repartition(1), lists="raw").collect()
    many = merge.build_articles(base.repartition(13, "page_id"), lists="raw").collect()
    assert sorted(map(str, one)) == sorted(map(str, many))
