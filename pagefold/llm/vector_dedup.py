"""Near-duplicate vectors by iterative quantisation.

A learned rotation turns each vector into a balanced binary code. Codes are cut
into substrings, one hash table each, so that vectors a few bits apart meet in
some table; the original vectors decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefold.llm.components import smallest_reachable
from pagefold.session import shared_dir

COSINE = 0.93
RECALL = 0.95       # share of pairs exactly at the threshold to catch; closer pairs do better
SAMPLE_ROWS = 20_000
TILE_ROWS = 1_024   # vectors of a bucket compared as one side of a block
COMPARISONS = 16    # of two vectors, that cost as much as one more entry in a table
PART_ROWS = 20_000  # rows of blocks handled by one task at a time


def learn_rotations(sample: np.ndarray, rotations: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample, and rotations whose signs lose little of the vectors.

    Each starts from another random rotation and alternates between the nearest
    binary codes and the rotation that fits them best.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    found = []
    for seed in range(rotations):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(centred @ turn >= 0, 1.0, -1.0).T @ centred)
            turn = (u @ v).T
        found.append(turn)
    return mean, np.stack(found)


def table_plan(rows: int, dim: int, cosine: float, recall: float, shared: float) -> tuple[int, int, int]:
    """``(width, tables, rotations)``: the cheapest substrings, and enough of them to catch
    ``recall`` of the pairs at the threshold.

    ``shared`` is the length of the unit vectors' mean. Taking it off widens the
    angles that the codes see. Longer substrings let fewer unrelated vectors
    meet but need more tables; with width 0 all vectors meet in one.
    """
    centred = 1 - (1 - cosine) / max(1 - shared * shared, 1e-9)
    same_bit = 1 - math.acos(min(1.0, max(-1.0, centred))) / math.pi
    plans = [(1 + rows / COMPARISONS, 0, 1)]
    for width in range(1, min(dim, 62, math.ceil(math.log2(max(rows, 2))) + 2) + 1):
        hit = min(same_bit ** width, 1 - 1e-9)
        if hit > 1e-9:
            tables = math.ceil(math.log(1 - recall) / math.log1p(-hit))
            plans.append((tables * (1 + rows / 2 ** width / COMPARISONS), width, tables))
    _, width, tables = min(plans)
    return width, tables, math.ceil(tables / (dim // width)) if width else 1


def _unit(vectors: pd.Series, dim: int) -> np.ndarray:
    """Unit vectors as rows, padded with zeros to ``dim``."""
    out = np.zeros((len(vectors), dim))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _encode(dim: int, mean: np.ndarray, rotations: np.ndarray, width: int, tables: int):
    """Adds to each vector its key in every table."""
    per = dim // width if width else 1
    powers = 1 << np.arange(width, dtype=np.int64)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centred = _unit(batch["vector"], dim) - mean
            keys = [(centred @ turn >= 0)[:, :per * width].reshape(len(batch), per, width) @ powers
                    for turn in rotations]
            yield batch.assign(keys=list(np.concatenate(keys, axis=1)[:, :tables]))
    return encode


def _block_links(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id each vector of a block reaches inside the block."""
    most = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(near, right, most).min(axis=1))
        new_right = np.minimum(right, np.where(near.T, new_left, most).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(dim: int, cosine: float):
    """Compares the two sides of every block in a part."""
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["block", "side"], ignore_index=True)
        unit, keys = _unit(part["vector"], dim), np.stack(part["keys"].to_numpy())
        ids, copies, table = (part[c].to_numpy() for c in ("id", "copies", "tab"))
        links, low = np.zeros(len(part), np.int64), ids.copy()
        block, side = part["block"].to_numpy(), part["side"].to_numpy()
        starts = np.r_[0, np.flatnonzero(block[1:] != block[:-1]) + 1, len(part)]
        for a, z in zip(starts[:-1], starts[1:]):
            middle = a + int(np.searchsorted(side[a:z], 1))
            whole = middle == z     # a tile with itself
            x, y = slice(a, middle), slice(a, z) if whole else slice(middle, z)
            near = unit[x] @ unit[y].T >= cosine
            if whole:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            low_x, low_y = _block_links(near, low[x], low[y])
            low[y], low[x] = low_y, low_x
            # A pair that meets in several tables counts in the first of them.
            for t in range(table[a]):
                near &= keys[x, t][:, None] != keys[y, t]
            links[x] += near @ copies[y]
            if not whole:
                links[y] += copies[x] @ near
        return pd.DataFrame({"id": ids, "links": links, "low": low})
    return compare


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL,
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Vectors link when
    their labels and lengths are equal and their cosine is at least ``cosine``,
    computed in double precision. ``n_links`` counts the vectors linked
    directly, ``component_id`` is the smallest id reachable. Null labels and
    vectors that are null, zero or hold null or non-finite components link with
    nothing; so do rows without an id, which are kept.

    The rotations are learned from about ``sample_rows`` vectors picked by
    hash. Every vector is indexed. Equal vectors are compared once and counted
    as often as they occur. Buckets are compared in blocks of bounded size and
    give a count and one edge per vector, never a row per pair.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    infinite = F.lit(float("inf"))
    fit = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
           & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < infinite))
           & F.exists("embedding", lambda x: x != 0))
    same = ["label", "dim", "h1", "h2"]
    usable = vectors.where(fit).select(
        "vec_id", F.col("label").cast("string").alias("label"), F.size("embedding").alias("dim"),
        F.xxhash64("embedding").alias("h1"),
        F.hash("embedding").alias("h2"), "embedding")
    distinct = usable.groupBy(same).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.first("embedding").alias("vector")).checkpoint()
    groups = distinct.groupBy("label", "dim").agg(F.count(F.lit(1)).alias("n"))
    rows, largest, dim = groups.agg(F.sum("n"), F.max("n"), F.max("dim")).first()
    alone = vectors.where(~F.coalesce(fit, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not rows:
        return alone.withColumn("kept", F.lit(True))

    picked = F.pmod("h1", F.lit(1 << 30)) < min(1.0, sample_rows / rows) * (1 << 30)
    sample = distinct.where(picked).select("vector").limit(2 * sample_rows).toPandas()["vector"]
    if not len(sample):
        sample = distinct.select("vector").limit(1).toPandas()["vector"]
    sample = _unit(sample, dim)
    shared = float(np.linalg.norm(sample.mean(axis=0)))
    width, tables, rotations = table_plan(largest, dim, cosine, recall, shared)
    mean, turns = learn_rotations(sample, rotations)
    coded = distinct.select("id", "label", "dim", "copies", "vector").mapInPandas(
        _encode(dim, mean, turns, width, tables),
        "id long, label string, dim int, copies long, vector array<double>, keys array<long>").checkpoint()

    at = coded.select("id", "label", "dim", F.posexplode("keys").alias("tab", "key"))
    bucket = ["label", "dim", "tab", "key"]
    sizes = at.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"),
                                   F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    tiled = at.join(sizes, bucket).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    blocks = tiled.select(
        "id", "tab", (F.col("tile") > F.col("other")).cast("int").alias("side"),
        F.xxhash64(*bucket, F.least("tile", "other"), F.greatest("tile", "other")).alias("block"))
    blocks = blocks.checkpoint()
    parts = 1 + blocks.count() // PART_ROWS
    found = (blocks.join(coded.select("id", "copies", "vector", "keys"), "id")
             .groupBy(F.pmod("block", F.lit(parts)).alias("part"))
             .applyInPandas(_compare(dim, cosine), "id long, links long, low long").checkpoint())

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = smallest_reachable(found.where("id != low").select(F.col("id").alias("a"), F.col("low").alias("b")))
    result = (distinct.select(*same, "id", "copies").join(counts, "id", "left")
              .join(reached, "id", "left")
              .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    linked = usable.drop("embedding").join(result, same).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
