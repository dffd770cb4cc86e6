"""Exact search for the largest inner products.

Vectors are processed by descending length. No product exceeds the lengths of
its two vectors, so a query is done with all vectors too short to reach its best
scores. For the others the first coordinates, after a rotation that gathers most
of the length in them, and the lengths of what remains bound the product;
only pairs whose bound is high enough are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefold.session import shared_dir

TOP = 20
LONGEST = 8_192         # vectors that give every query its first threshold
QUERY_VALUES = 1 << 23  # numbers in the queries that a pass sends to every task
TILE_ROWS = 256         # queries compared with a batch of vectors at once
MARGIN = 1e-9           # for rounding in the bounds


def _rows(vectors: pd.Series, dim: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to ``dim``."""
    out = np.zeros((len(vectors), dim))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


class _Side:
    """Vectors of one side with their rotated head and the length of the rest."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, basis: np.ndarray, head: int):
        self.ids, self.rows, self.length = ids, rows, _lengths(rows)
        turned = rows @ basis
        self.head, self.rest = turned[:, :head], _lengths(turned[:, head:])


def _basis(rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Rotation to the singular vectors, and how many of them hold 80 % of the squared length."""
    rows = rows / max(1.0, np.abs(rows).max())
    _, held, turn = np.linalg.svd(rows.T @ rows)
    return turn.T, 1 + int(np.searchsorted(np.cumsum(held), 0.8 * held.sum()))


def _first_floor(longest: pd.DataFrame, dim: int, top: int):
    """Adds to each query the ``top``-th score it reaches among the longest vectors."""
    ids, rows = longest["vec_id"].to_numpy(), _rows(longest["vector"], dim)

    def floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), TILE_ROWS):
                part = batch.iloc[at:at + TILE_ROWS]
                scores = _rows(part["vector"], dim) @ rows.T
                scores[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                found.append(np.partition(scores, -top, axis=1)[:, -top] if len(ids) >= top
                             else np.full(len(part), -np.inf))
            yield batch.assign(floor=np.concatenate(found))
    return floor


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Rows among the ``top`` of their query, sorted by query, score and id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.empty(0, int)
    place = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.r_[starts, len(ranked)]))
    return order[place < top]


def _search(shared, dim: int, top: int):
    """The best vectors of a partition for every query of a pass."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, floors, basis = shared.value
        queries = _Side(*queries, basis[0], basis[1])
        floors, found = floors.copy(), [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for batch in batches:
            near = _Side(batch["vec_id"].to_numpy(), _rows(batch["vector"], dim), *basis)
            slack = MARGIN * (1 + queries.length * near.length.max())
            reach = np.flatnonzero(queries.length * near.length.max() + slack >= floors)
            fresh = [found]
            for at in range(0, len(reach), TILE_ROWS):
                q = reach[at:at + TILE_ROWS]
                bound = queries.head[q] @ near.head.T + queries.rest[q, None] * near.rest
                may = bound + slack[q, None] >= floors[q, None]
                left, right = np.flatnonzero(may.any(axis=1)), np.flatnonzero(may.any(axis=0))
                scores = queries.rows[q[left]] @ near.rows[right].T
                kept = ((scores >= floors[q[left], None])
                        & (queries.ids[q[left], None] != near.ids[right]))
                x, y = np.nonzero(kept)
                fresh.append([q[left][x], near.ids[right][y], scores[x, y]])
            if len(fresh) > 1:
                found = [np.concatenate(column) for column in zip(*fresh)]
                kept = _best(*found, top)
                found = [column[kept] for column in found]
                last = np.flatnonzero(np.bincount(found[0], minlength=len(floors)) == top)
                ends = np.searchsorted(found[0], last, side="right") - 1
                floors[last] = np.maximum(floors[last], found[2][ends])
        yield pd.DataFrame({"query_id": queries.ids[found[0]], "vec_id": found[1], "score": found[2]})
    return search


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` largest inner products of every query.

    Both tables have ``vec_id`` and ``vector`` (numbers). Ranks start at 1, ties
    go to the smaller ``vec_id``, and a vector is no result of its own id. With
    fewer vectors a query gets all of them. Rows with a null id, vectors that are
    null or hold null or non-finite numbers take no part; shorter vectors count
    as filled up with zeros. Repeated rows count once, an id with several
    vectors once for each. Other columns are ignored and an empty table gives
    an empty result. Scores are exact for whole numbers below 2**53.

    Queries go to the tasks in passes of bounded size; each pass reads the
    vectors where they lie and returns at most ``top`` rows per query and
    partition. The ``LONGEST`` vectors only set the first threshold and the
    rotation: they make the search faster, not the result smaller.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    fit = (F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
           & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    usable = lambda rows: rows.where(fit).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x)
    # The order within a partition survives the checkpoint.
    sorted_rows = (usable(vectors).distinct().withColumn("length", F.sqrt(squared))
                   .repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")).checkpoint())
    asked = usable(queries).distinct().checkpoint()
    count, dim = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    dim = max(dim or 0, sorted_rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    longest = sorted_rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).toPandas()
    basis = _basis(_rows(longest["vector"], dim)) if len(longest) else (np.eye(dim), dim)

    passes = max(1, -(-count * dim // QUERY_VALUES))
    asked = asked.mapInPandas(_first_floor(longest, dim, top), "vec_id long, vector array<double>, floor double")
    asked = asked.withColumn("pass", F.pmod(F.xxhash64("vec_id"), F.lit(passes))).checkpoint()
    results = []
    for number in range(passes):
        part = asked.where(F.col("pass") == number).toPandas()
        shared = spark.sparkContext.broadcast(
            ((part["vec_id"].to_numpy(), _rows(part["vector"], dim)), part["floor"].to_numpy(), basis))
        found = sorted_rows.select("vec_id", "vector").mapInPandas(
            _search(shared, dim, top), "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        results.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                       .select("query_id", "rank", "vec_id", "score").checkpoint())
        shared.unpersist()
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
