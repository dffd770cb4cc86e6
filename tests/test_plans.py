"""Physical plans of the core steps: parse once, one shuffle, pushed filters, no Python."""

from __future__ import annotations

import re

from pagefold.operators import merge, pages
from pagefold.tables import read_pages

# A made-up dump of three small pages.
DUMP = ('<mediawiki xmlns="http://example.invalid/">\n'
        "  <siteinfo><sitename>T</sitename></siteinfo>\n"
        + "".join(f"  <page><title>P{i}</title><ns>0</ns><id>{i}</id>"
                  f"<revision><timestamp>2024-01-0{i + 1}T00:00:00Z</timestamp>"
                  f"<text>body {i}</text></revision></page>\n" for i in range(3))
        + "</mediawiki>\n")


def _plan(df) -> str:
    # The plan before execution: adaptive execution later adds a final plan
    # beside the initial one.
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_shuffles_once_and_prunes_the_scan(spark, sf001):
    kept = pages.keyed_pages(read_pages(spark, sf001))
    plan = _plan(merge.build_articles(kept, lists="raw"))
    assert len(re.findall(r"Exchange hashpartitioning\(doc_key", plan)) == 1
    assert len(re.findall(r"Exchange ", plan)) == 1
    assert "Python" not in plan
    assert "EqualTo(ns,0)" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "title#" in scanned and "dump#" not in scanned


def test_distinct_lists_keep_text_out_of_their_shuffles(spark, sf001):
    kept = pages.keyed_pages(read_pages(spark, sf001))
    plan = _plan(merge.build_articles(kept, lists="distinct"))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    # One scan reads revisions for the winner; the title lists read none.
    assert sorted("revision#" in cols for cols in scans) == [False, True]
    # The title pairs are deduplicated before the per-key lists are built.
    assert re.search(r"Exchange hashpartitioning\(doc_key#\d+, title#\d+, is_redirect", plan)
    assert "Python" not in plan
