"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.session import stored


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``(id, component)`` to the end by pointer jumping."""
    while True:
        above = parents.select(F.col("id").alias("at"), F.col("component").alias("up"))
        jumped = parents.join(above, parents["component"] == above["at"]).select(
            "id", F.col("up").alias("component"), (F.col("up") != F.col("component")).alias("moved")).transform(stored)
        parents = jumped.select("id", "component")
        if jumped.where("moved").isEmpty():
            return parents


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it reaches.

    Each round every id points to its smallest neighbour, pointers are followed
    to their ends, and the links are redrawn between those ends, so a group of
    any size soon shrinks to one id. Every round is stored in the shared
    folder. Hubs are safe: their neighbours are reduced to a minimum in
    every task before they are shuffled.
    """
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = links.where("a != b").select(*ordered("a", "b")).distinct().transform(stored)
    labels = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        roots = _roots(both.groupBy(F.col("a").alias("id")).agg(
            F.least(F.col("id"), F.min("b")).alias("component")).transform(stored))
        ends = roots.select(F.col("id").alias("from"), F.col("component").alias("to"))
        labels = roots if labels is None else labels.join(
            ends, labels["component"] == ends["from"], "left").select(
                "id", F.coalesce("to", "component").alias("component")).transform(stored)
        edges = (edges.join(ends.select(F.col("from").alias("a"), F.col("to").alias("x")), "a")
                 .join(ends.select(F.col("from").alias("b"), F.col("to").alias("y")), "b")
                 .where("x != y").select(*ordered("x", "y")).distinct().transform(stored))
        if edges.isEmpty():
            return labels
