"""Components of paths, stars and random links."""

from __future__ import annotations

import random

from pagefold.llm.components import smallest_reachable


def test_components_of_awkward_graphs(spark):
    rng = random.Random(2)
    path = [(i, i + 1) for i in range(100, 140)]
    zigzag = [(200 + i, 240 - i) for i in range(20)] + [(240 - i, 201 + i) for i in range(19)]
    star = [(399, i) for i in range(300, 330)]
    loose = [(500 + rng.randrange(60), 500 + rng.randrange(60)) for _ in range(45)]
    links = path + zigzag + star + loose + [(7, 7)]
    group = {i: i for pair in links for i in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.id: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: g for i, g in group.items() if any(i in pair and pair[0] != pair[1] for pair in links)}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0
