"""The largest inner products against all products."""

from __future__ import annotations

import numpy as np
import pytest

from pagefold.llm import top_products


def by_hand(vectors: list[tuple], asked: list[tuple], top: int) -> list[tuple]:
    ids, rows = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    found = []
    for i, vector in asked:
        scores = rows @ np.array(vector)
        order = [at for at in np.lexsort((ids, -scores)) if ids[at] != i][:top]
        found += [(i, rank, int(ids[at]), float(scores[at])) for rank, at in enumerate(order, 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, query_values", [(8192, 1 << 23), (30, 100)])
def test_equal_all_products(spark, monkeypatch, longest, query_values):
    monkeypatch.setattr(top_products, "LONGEST", longest)
    monkeypatch.setattr(top_products, "QUERY_VALUES", query_values)
    rng = np.random.default_rng(1)
    # Lengths differ widely, most of the length lies in few directions, and many scores tie.
    x = np.floor(rng.normal(size=(600, 8)) * [9, 5, 2, 1, 1, 1, 1, 1] * rng.choice([0.2, 1, 4], (600, 1)))
    x[50:60], x[70] = x[3], 0
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1e6] * 8)]
    schema = "vec_id long, vector array<double>"
    table = spark.createDataFrame(vectors + vectors[:9] + odd, schema).selectExpr("*", "1 AS score", "2 AS rank")
    found = top_products.top_products(table, table.where("vec_id % 20 = 0"), top=7)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(vectors, vectors[::20], 7)


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(1, [1.0, -2.0]), (2, [-3.0]), (3, [])], "vec_id long, vector array<double>")
    assert sorted(tuple(r) for r in top_products.top_products(table, table.where("vec_id < 3")).collect()) == [
        (1, 1, 3, 0.0), (1, 2, 2, -3.0), (2, 1, 3, 0.0), (2, 2, 1, -3.0)]
    none = table.limit(0)
    assert top_products.top_products(none, none).count() == 0
    assert top_products.top_products(none, table).count() == 0
