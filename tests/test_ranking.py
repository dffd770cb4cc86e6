"""Ranked search and link rank against plain computations."""

from __future__ import annotations

import math

import numpy as np

from pagefold.operators import link_graph


def test_a_circle_of_links_settles(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    ranks = link_graph.link_rank(spark.createDataFrame([("a",), ("b",), ("c",)], "doc_key string"), links).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-12
    assert abs(next(r["rank"] for r in ranks if r.doc_key == "c") - 0.05) < 1e-8
